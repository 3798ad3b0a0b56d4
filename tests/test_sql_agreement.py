"""Each basket job agrees with its SQL restatement run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from basketlake.plans import basket_jobs as bj
from basketlake.plans import basket_sql as bs
from tests.helpers import duck, rows_of, sql_rows

RAW = ["departments", "aisles", "products", "shop_orders", "order_lines",
       "landed_records", "metric_samples"]

PAIRS = {
    "dedupe_orders": (bj.dedupe_orders_job, bs.DEDUPE_ORDERS_SQL),
    "dedupe_order_lines": (bj.dedupe_order_lines_job, bs.DEDUPE_ORDER_LINES_SQL),
    "dedupe_products": (bj.dedupe_products_job, bs.DEDUPE_PRODUCTS_SQL),
    "order_flags": (bj.order_flags_job, bs.ORDER_FLAGS_SQL),
    "enrich_products": (bj.enrich_products_job, bs.ENRICH_PRODUCTS_SQL),
    "enrich_lines": (bj.enrich_lines_job, bs.ENRICH_LINES_SQL),
    "silver_key_profile": (bj.silver_key_profile_job, bs.SILVER_KEY_PROFILE_SQL),
    "product_popularity": (bj.product_popularity_job, bs.PRODUCT_POPULARITY_SQL),
    "department_summary": (bj.department_summary_job, bs.DEPARTMENT_SUMMARY_SQL),
    "aisle_reorder": (bj.aisle_reorder_job, bs.AISLE_REORDER_SQL),
    "order_time": (bj.order_time_job, bs.ORDER_TIME_SQL),
    "user_behaviour": (bj.user_behaviour_job, bs.USER_BEHAVIOUR_SQL),
    "product_reorder_line_basis": (bj.product_reorder_line_basis_job,
                                   bs.PRODUCT_REORDER_LINE_BASIS_SQL),
    "user_gap_order_weighted": (bj.user_gap_order_weighted_job, bs.USER_GAP_ORDER_WEIGHTED_SQL),
    "slot_quantiles": (bj.slot_quantiles_job, bs.SLOT_QUANTILES_SQL),
    "product_mart": (bj.product_mart_job, bs.PRODUCT_MART_SQL),
    "department_mart": (bj.department_mart_job, bs.DEPARTMENT_MART_SQL),
    "aisle_mart": (bj.aisle_mart_job, bs.AISLE_MART_SQL),
    "time_mart": (bj.time_mart_job, bs.TIME_MART_SQL),
    "user_mart": (bj.user_mart_job, bs.USER_MART_SQL),
    "department_global_rank": (bj.department_global_rank_job, bs.DEPARTMENT_GLOBAL_RANK_SQL),
    "top_products": (bj.top_products_job, bs.TOP_PRODUCTS_SQL),
    "department_options": (bj.department_options_job, bs.DEPARTMENT_OPTIONS_SQL),
    "product_kpis": (bj.product_kpis_job, bs.PRODUCT_KPIS_SQL),
    "department_leaderboard": (bj.department_leaderboard_job, bs.DEPARTMENT_LEADERBOARD_SQL),
    "department_share": (bj.department_share_job, bs.DEPARTMENT_SHARE_SQL),
    "order_heatmap": (bj.order_heatmap_job, bs.ORDER_HEATMAP_SQL),
    "orders_by_traffic": (bj.orders_by_traffic_job, bs.ORDERS_BY_TRAFFIC_SQL),
    "top_aisles": (bj.top_aisles_job, bs.TOP_AISLES_SQL),
    "user_kpis": (bj.user_kpis_job, bs.USER_KPIS_SQL),
    "segment_counts": (bj.segment_counts_job, bs.SEGMENT_COUNTS_SQL),
    "check_not_null": (bj.check_not_null_job, bs.CHECK_NOT_NULL_SQL),
    "check_unique": (bj.check_unique_job, bs.CHECK_UNIQUE_SQL),
    "check_accepted_values": (bj.check_accepted_values_job, bs.CHECK_ACCEPTED_VALUES_SQL),
    "check_weekday_range": (bj.check_weekday_range_job, bs.CHECK_WEEKDAY_RANGE_SQL),
    "check_rate_range": (bj.check_rate_range_job, bs.CHECK_RATE_RANGE_SQL),
    "check_orders_positive": (bj.check_orders_positive_job, bs.CHECK_ORDERS_POSITIVE_SQL),
    "check_segment_coverage": (bj.check_segment_coverage_job, bs.CHECK_SEGMENT_COVERAGE_SQL),
    "load_audit": (bj.load_audit_job, bs.LOAD_AUDIT_SQL),
    "table_row_counts": (bj.table_row_counts_job, bs.TABLE_ROW_COUNTS_SQL),
    "rows_after_watermark": (bj.rows_after_watermark_job, bs.ROWS_AFTER_WATERMARK_SQL),
    "amend_orders": (bj.amend_orders_job, bs.AMEND_ORDERS_SQL),
}


def _folders(data_dir: str) -> list[str]:
    odd = os.path.join(data_dir, "odd")
    found = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_its_sql(spark, data_dir, name):
    job, sql = PAIRS[name]
    for folder in _folders(data_dir):
        df = job(spark, folder)
        cols, expected = sql_rows(duck(folder, RAW), sql)
        assert df.columns == cols, (folder, df.columns, cols)
        assert rows_of(df) == expected, folder
