"""Basket queries as jobs over a lakehouse folder: ``job(spark, folder) -> DataFrame``.

Each job reads the raw tables of ``folder`` and returns a lazy DataFrame; the
caller decides whether to collect, display or write it.  Jobs that write tables
live in :mod:`basketlake.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.model import RAW_SPECS
from basketlake.operators import changes, conform, dedupe, marts, measures, quality, reports
from basketlake.operators.quantiles import approx_quantiles
from basketlake.plans import layers
from basketlake.sources.tables import read_raw, read_raw_tables, read_table


def _silver(spark: SparkSession, folder: str, **kw) -> layers.Silver:
    return layers.silver(read_raw_tables(spark, folder), **kw)


def _fact(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return _silver(spark, folder, **kw).fact


def _gold(spark: SparkSession, folder: str) -> layers.Gold:
    return layers.gold(_fact(spark, folder))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, its lineage cut.

    Marts read their gold table more than once (ranks count values, then join
    back); a checkpointed gold table is computed once instead of once per read.
    Without a checkpoint folder the plan is returned unchanged.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


# --- silver ----------------------------------------------------------------------------

def dedupe_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id: the latest landed version."""
    return dedupe.dedupe_orders(read_raw(spark, folder, "shop_orders"))


def dedupe_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """One line per (order, product): the latest load, lowest cart position."""
    return dedupe.dedupe_order_lines(read_raw(spark, folder, "order_lines"))


def dedupe_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue row per product: its latest restatement, names as landed."""
    return dedupe.dedupe_products(read_raw(spark, folder, "products"))


def order_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed order row with the first-order, weekend and repeat-order flags."""
    return conform.order_flags(read_raw(spark, folder, "shop_orders"))


def enrich_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated products joined to their aisle and department names."""
    return _silver(spark, folder).products_enriched


def enrich_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated order lines with product, aisle and department names."""
    return _silver(spark, folder).lines_enriched


def order_line_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide order-line fact."""
    return _fact(spark, folder)


def silver_key_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per key column and duplicated keys of each raw table."""
    raw = read_raw_tables(spark, folder)
    parts = [quality.key_profile(df, name, RAW_SPECS[name].key) for name, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- gold ------------------------------------------------------------------------------

def product_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: fact lines, lines outside first orders, and their share."""
    return measures.product_popularity(_fact(spark, folder))


def department_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: fact lines, distinct products and reorder share."""
    return measures.department_summary(_fact(spark, folder))


def aisle_reorder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per aisle and department: distinct orders, reordered lines and their share."""
    return measures.aisle_reorder(_fact(spark, folder))


def order_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekday and hour: distinct orders and mean basket size."""
    return measures.order_time(_fact(spark, folder))


def user_behaviour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: orders, lines, cart position, gaps, distinct products, basket size."""
    return measures.user_behaviour(_fact(spark, folder))


def product_reorder_line_basis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per product reorder rate from each line's own rebuy flag."""
    fact = _fact(spark, folder, keep_line_reordered=True)
    return measures.product_popularity(fact, reorder_basis="line")


def user_gap_order_weighted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per user mean days between orders, each order counted once."""
    return measures.user_gap_order_weighted(_fact(spark, folder))


def slot_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of orders per weekday-hour slot."""
    return marts.slot_quantiles(_gold(spark, folder).order_time)


def approx_slot_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of orders per slot (rank error 0.01)."""
    return approx_quantiles(_gold(spark, folder).order_time, "total_orders")


# --- marts -----------------------------------------------------------------------------

def product_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.product_mart(materialized(product_popularity_job(spark, folder)))


def department_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.department_mart(materialized(department_summary_job(spark, folder)))


def aisle_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.aisle_mart(materialized(aisle_reorder_job(spark, folder)))


def time_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.time_mart(materialized(order_time_job(spark, folder)))


def user_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.user_mart(materialized(user_behaviour_job(spark, folder)))


def department_global_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return marts.department_global_rank(materialized(department_summary_job(spark, folder)))


# --- reports ---------------------------------------------------------------------------

def top_products_job(spark: SparkSession, folder: str, k: int = 50,
                     department: str = "All") -> DataFrame:
    return reports.top_products(product_mart_job(spark, folder), k, department)


def department_options_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_options(top_products_job(spark, folder))


def product_kpis_job(spark: SparkSession, folder: str, department: str = "All") -> DataFrame:
    return reports.product_kpis(top_products_job(spark, folder, department=department))


def department_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_leaderboard(department_mart_job(spark, folder))


def department_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.department_share(department_mart_job(spark, folder))


def order_heatmap_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_heatmap(time_mart_job(spark, folder))


def orders_by_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_by_traffic(time_mart_job(spark, folder))


def top_aisles_job(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return reports.top_aisles(aisle_mart_job(spark, folder), k)


def _segmented_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user mart without its ranks, for reports that show none."""
    return marts.user_segments(user_behaviour_job(spark, folder))


def user_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_kpis(_segmented_users(spark, folder))


def segment_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_counts(_segmented_users(spark, folder))


def user_sample_job(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return reports.user_sample(_segmented_users(spark, folder), n, seed)


# --- checks ----------------------------------------------------------------------------

def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product-mart rows with a NULL product name."""
    return quality.check_not_null(product_mart_job(spark, folder), "product_name", ["product_id"])


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Aisle ids repeated in the aisle aggregate (an aisle under two departments)."""
    return quality.check_unique(aisle_reorder_job(spark, folder), "aisle_id")


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated orders whose eval_set is not exactly prior, train or test."""
    return quality.check_accepted_values(dedupe_orders_job(spark, folder), "eval_set",
                                         ("prior", "train", "test"), ["order_id"])


def check_weekday_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_weekday_range(time_mart_job(spark, folder))


def check_rate_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rate_range(product_mart_job(spark, folder))


def check_orders_positive_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_orders_positive(department_mart_job(spark, folder))


def check_segment_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_segment_coverage(_segmented_users(spark, folder))


def aisle_department_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    """Aisles spread over several departments in the fact."""
    return quality.aisle_department_spread(_fact(spark, folder))


# --- loads and changes -------------------------------------------------------------------

def load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw table and load."""
    return changes.load_audit(read_raw_tables(spark, folder))


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every raw table, the landed records and the metric samples."""
    tables = dict(read_raw_tables(spark, folder))
    tables["landed_records"] = read_table(spark, folder, "landed_records")
    tables["metric_samples"] = read_table(spark, folder, "metric_samples")
    return measures.row_counts(tables)


def validate_load_job(spark: SparkSession, folder: str,
                      manifest: dict[str, int] | None = None,
                      load_id: str | None = None) -> DataFrame:
    """Compare the raw tables with a manifest of expected row counts.

    Without a manifest, the expectation is one row per distinct key of each table,
    which flags the repeated rows that reruns land.
    """
    raw = read_raw_tables(spark, folder)
    if manifest is None:
        expected = measures.row_counts({n: dedupe.dedupe_table(df, n) for n, df in raw.items()},
                                       count_col="expected_rows")
    else:
        expected = spark.createDataFrame(list(manifest.items()),
                                         "table_name STRING, expected_rows BIGINT")
    return changes.validate_load(raw, expected, load_id)


def rows_after_watermark_job(spark: SparkSession, folder: str,
                             watermark=None) -> DataFrame:
    """Order lines landed after a watermark; by default the first load's time."""
    lines = read_raw(spark, folder, "order_lines")
    if watermark is None:
        watermark = lines.agg(F.min("loaded_at")).scalar()
    return changes.rows_after_watermark(lines, watermark)


def amend_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated orders with invalid weekdays deleted and eval_set normalised."""
    return changes.amend(dedupe_orders_job(spark, folder), **changes.default_order_amendment())
