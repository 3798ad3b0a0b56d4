"""Writing pipelines: silver, gold, marts, staged copies, views, and the full refresh.

Every table goes through :class:`~basketlake.sources.storage.Warehouse`, so each
write replaces the table for later readers without deleting anything, and a run
that stops part way leaves no half-written table visible.  Each layer is computed
from the *stored* tables of the layer below: the fact is written once and its five
readers (the gold jobs) scan it instead of recomputing deduplication and joins.

A refresh carries a run id.  Restarted with the same run id, it skips every table
already committed by that run and redoes the rest, ending exactly where an
uninterrupted run would.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.model import GOLD_SPECS, RAW_TABLES
from basketlake.operators import changes, conform, dedupe, quality
from basketlake.operators.measures import row_counts
from basketlake.plans import layers
from basketlake.sources import landing
from basketlake.sources.storage import Attempt, Warehouse, folder_key, shared_root
from basketlake.sources.tables import read_raw, read_raw_tables, read_table

SILVER_JOINED = ("enrich_products", "enrich_lines", "order_line_fact")
RULES = "checks/quality_rule_suite"
FINISHED = "runs/finished"
MART_NAMES = ("product_mart", "department_mart", "aisle_mart", "time_mart", "user_mart")


class RefreshStopped(RuntimeError):
    """Raised by a refresh told to stop after a given step (used to exercise restarts)."""


def warehouse_for(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """The warehouse of an input folder, under ``root`` or the session's shared folder."""
    base = root or f"{shared_root(spark)}/basketlake"
    return Warehouse(spark, f"{base}/{folder_key(folder)}")


class _Run:
    """Bookkeeping of one refresh: commits per table, restart skipping, stop injection."""

    def __init__(self, wh: Warehouse, run_id: str | None, stop_after: int | None):
        self.wh = wh
        # Only a named run can be resuming; a fresh one never finds its own commits.
        self.resuming = run_id is not None
        self.attempt = Attempt(run_id or uuid.uuid4().hex)
        self.stop_after = stop_after
        self.steps = 0

    def _write(self, name: str, build: Callable[[], DataFrame], partition_by=(),
               note: Callable[[DataFrame], str] | None = None) -> DataFrame:
        last = self.wh.last_commit(name) if self.resuming else None
        if last is None or last["run_id"] != self.attempt.run_id:
            df = build()
            generation = self.wh.write(df, name, partition_by, self.attempt, note and note(df))
        else:
            generation = last["generation"]
        return self.wh.read(name, generation)

    def tables(self, layer: str, builds: dict[str, Callable[[], DataFrame]],
               partition_by: dict[str, tuple[str, ...]] | None = None) -> dict[str, DataFrame]:
        """Write tables that do not depend on each other, as Spark jobs side by side."""
        names = list(builds)
        if self.stop_after is not None:
            names = names[:self.stop_after - self.steps]
        with ThreadPoolExecutor(len(builds)) as pool:
            out = dict(zip(names, pool.map(lambda name: self._write(
                f"{layer}/{name}", builds[name], (partition_by or {}).get(name, ())), names)))
        self._stepped(len(names), f"{layer}/{names[-1]}")
        return out

    def table(self, name: str, build: Callable[[], DataFrame],
              note: Callable[[DataFrame], str] | None = None) -> DataFrame:
        out = self._write(name, build, note=note)
        self._stepped(1, name)
        return out

    def _stepped(self, steps: int, last: str) -> None:
        self.steps += steps
        if self.stop_after is not None and self.steps >= self.stop_after:
            raise RefreshStopped(f"stopped after step {self.steps} ({last})")

    def finish(self) -> None:
        """Commit the end of the run."""
        done = self.wh.spark.createDataFrame([(self.attempt.id,)], "attempt_id STRING")
        self.wh.write(done, FINISHED, attempt=self.attempt)


def silver_base(run: _Run, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the five deduplicated base tables (orders with their flags)."""
    def build(name: str) -> DataFrame:
        d = dedupe.dedupe_table(raw[name], name)
        return conform.order_flags(d) if name == "shop_orders" else d
    return run.tables("silver", {name: partial(build, name) for name in RAW_TABLES})


def silver_joined(run: _Run, base: dict[str, DataFrame], raw_products: DataFrame
                  ) -> dict[str, DataFrame]:
    """Write the enriched products, the enriched lines and the fact, each from stored inputs."""
    pe = run.table("silver/enrich_products", lambda: conform.enrich_products(
        base["products"], base["aisles"], base["departments"]))
    le = run.table("silver/enrich_lines", lambda: conform.enrich_lines(
        base["order_lines"], pe, bound_by=raw_products))
    # From the plain lines: the enriched ones would carry their names through the join to orders.
    fact = run.table("silver/order_line_fact", lambda: conform.order_line_fact(
        base["order_lines"], base["shop_orders"],
        products_enriched=conform.bounded_broadcast(pe, bound_by=raw_products)))
    return {"enrich_products": pe, "enrich_lines": le, "order_line_fact": fact}


def gold_layer(run: _Run, fact: DataFrame) -> dict[str, DataFrame]:
    """Write the five gold tables, four of them partitioned."""
    g = layers.gold(fact).tables()
    return run.tables("gold", {name: partial(g.get, name) for name in GOLD_SPECS},
                      {name: spec.partition_by for name, spec in GOLD_SPECS.items()})


def mart_layer(run: _Run, gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    m = layers.mart_layer(gold).tables()
    return run.tables("mart", {name: partial(m.get, name) for name in MART_NAMES})


def build_silver(spark: SparkSession, folder: str, wh: Warehouse | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Write the eight silver tables; one row per table with its row count."""
    wh = wh or warehouse_for(spark, folder)
    run = _Run(wh, run_id, None)
    raw = read_raw_tables(spark, folder)
    base = silver_base(run, raw)
    joined = silver_joined(run, base, raw["products"])
    return row_counts({**base, **joined})


def silver_base_tables(spark: SparkSession, folder: str, wh: Warehouse | None = None
                       ) -> DataFrame:
    """Write the five deduplicated base tables; one row per table with its row count."""
    run = _Run(wh or warehouse_for(spark, folder), None, None)
    return row_counts(silver_base(run, read_raw_tables(spark, folder)))


def fresh_gold(spark: SparkSession, folder: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Write silver and gold anew from the raw tables; the five gold tables as written."""
    run = _Run(wh, None, None)
    raw = read_raw_tables(spark, folder)
    fact = silver_joined(run, silver_base(run, raw), raw["products"])["order_line_fact"]
    return gold_layer(run, fact)


def quality_rule_suite(spark: SparkSession, folder: str, wh: Warehouse | None = None
                       ) -> DataFrame:
    """Write gold and marts from a fact built once, and evaluate all rules on them."""
    wh = wh or warehouse_for(spark, folder)
    gold = fresh_gold(spark, folder, wh)
    return quality.run_rules({**gold, **mart_layer(_Run(wh, None, None), gold)})


def gold_tables_write(spark: SparkSession, folder: str, wh: Warehouse | None = None
                      ) -> DataFrame:
    """Write the five gold tables from a freshly built fact and report rows per partition."""
    wh = wh or warehouse_for(spark, folder)
    parts = []
    for name, df in fresh_gold(spark, folder, wh).items():
        by = GOLD_SPECS[name].partition_by
        value = F.col(by[0]).cast("string") if by else F.lit(None).cast("string")
        parts.append(df.groupBy(value.alias("partition_value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "partition_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _failed_rules(rules: DataFrame) -> list[str]:
    """The failed rules as ``table:column:rule``, sorted."""
    return sorted(f"{r.table_name}:{r.column_name or ''}:{r.rule}"
                  for r in rules.where(~F.col("passed")).collect())


def _refresh(run: _Run, raw: dict[str, DataFrame], fail_on_rules: bool) -> DataFrame:
    """Build every layer from the five raw tables, run the rules and report the rows."""
    spark = run.wh.spark
    base = silver_base(run, raw)
    joined = silver_joined(run, base, raw["products"])
    gold = gold_layer(run, joined["order_line_fact"])
    marts = mart_layer(run, gold)

    def check() -> DataFrame:
        # One row per rule: collected so that the tables are checked once, not per reader.
        rules = quality.run_rules({**gold, **marts})
        return spark.createDataFrame(rules.collect(), rules.schema)

    rules = run.table(RULES, check, note=lambda df: json.dumps(_failed_rules(df)))
    run.finish()
    failed = len(_failed_rules(rules))
    if fail_on_rules and failed:
        raise RuntimeError(f"{failed} data-quality rules failed")
    out = spark.createDataFrame([("checks", "failed_rules", failed)],
                                "layer STRING, table_name STRING, rows BIGINT")
    for layer, tables in (("silver", {**base, **joined}), ("gold", gold), ("mart", marts)):
        out = out.unionByName(row_counts(tables).withColumn("layer", F.lit(layer)))
    return out


def full_refresh(spark: SparkSession, folder: str, wh: Warehouse | None = None,
                 run_id: str | None = None, stop_after: int | None = None,
                 fail_on_rules: bool = False, keep: int | None = None) -> DataFrame:
    """Rebuild silver, gold and marts from the raw tables and run the quality rules.

    Returns ``(layer, table_name, rows)`` per written table plus
    ``('checks', 'failed_rules', n)``.  With ``fail_on_rules`` a failed rule raises
    after everything has been written.  ``stop_after`` stops the run after that
    many table steps; rerunning with the same ``run_id`` resumes it.  ``keep`` then
    removes all but that many generations of each table written through ``wh``.
    """
    wh = wh or warehouse_for(spark, folder)
    report = _refresh(_Run(wh, run_id, stop_after), read_raw_tables(spark, folder), fail_on_rules)
    if keep is not None:
        wh.prune(keep)
    return report


def refresh_from_files(spark: SparkSession, folder: str, wh: Warehouse | None = None,
                       run_id: str | None = None, fail_on_rules: bool = False) -> DataFrame:
    """A full refresh from landed files: typed bronze tables first, then all that follows.

    Orders and lines come from the landed JSON lines, the catalogue from the staged CSV
    files.  The report also has one row per bronze table with its rows as landed.
    """
    wh = wh or warehouse_for(spark, folder)
    run = _Run(wh, run_id, None)
    tables = landing.bronze_tables(read_table(spark, folder, "landed_records"))
    bronze = run.tables("bronze", {name: partial(tables.get, name) for name in RAW_TABLES})
    return _refresh(run, bronze, fail_on_rules).unionByName(
        row_counts(bronze).withColumn("layer", F.lit("bronze")))


def _fresh_store(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, f"{warehouse_for(spark, folder).root}/runs/{uuid.uuid4().hex}")


def prune_generations(spark: SparkSession, folder: str, keep: int = 2, runs: int = 3
                      ) -> DataFrame:
    """Refresh a new store several times, keeping the newest generations of each table.

    One row per table and generation: whether its data is still stored, and its rows.
    """
    wh = _fresh_store(spark, folder)
    for _ in range(runs):
        full_refresh(spark, folder, wh, keep=keep)
    return generations(wh)


def generations(wh: Warehouse) -> DataFrame:
    """Every committed generation of the silver, gold and mart tables, oldest first.

    Columns: layer, table_name, generation (from 1), stored, rows (NULL once removed).
    """
    commits, pruned = wh.all_commits(), wh.pruned()
    by_age = Window.partitionBy("table_name").orderBy("generation")
    listed = commits.withColumn("nth", F.row_number().over(by_age).cast("long"))
    gone = set() if pruned is None else {r.generation for r in pruned.collect()}
    rows = [(*r.table_name.split("/"), r.nth, r.generation) for r in
            listed.select("table_name", "nth", "generation").collect()
            if r.table_name.split("/")[0] in ("silver", "gold", "mart")]
    counts = row_counts({gen: wh.read(f"{layer}/{name}", gen)
                         for layer, name, _, gen in rows if gen not in gone})
    known = wh.spark.createDataFrame(
        [(*r, r[3] not in gone) for r in rows],
        "layer STRING, table_name STRING, generation BIGINT, _id STRING, stored BOOLEAN")
    return (known.join(counts.select(F.col("table_name").alias("_id"), "rows"), "_id", "left")
            .select("layer", "table_name", "generation", "stored", "rows"))


def refresh_history(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """Refresh a new store several times and list its runs."""
    wh = _fresh_store(spark, folder)
    for _ in range(runs):
        full_refresh(spark, folder, wh)
    return refresh_runs(wh)


def refresh_runs(wh: Warehouse) -> DataFrame:
    """One row per run that committed a table, read from the tables' commit records.

    A run that stopped, or built some layers only, has no end; a restart is a run of its own.  ``failed_rules`` is NULL
    if the rules did not run.
    """
    commits = wh.all_commits().where(F.col("attempt_id").isNotNull())
    name = F.split_part("table_name", F.lit("/"), F.lit(2))
    is_table = ~F.col("table_name").isin(FINISHED, RULES)
    return (commits.groupBy(F.col("attempt_id").alias("run_id"))
            .agg(F.min("attempt_started_at").alias("started_at"),
                 F.max(F.when(F.col("table_name") == FINISHED, F.col("committed_at")))
                 .alias("ended_at"),
                 F.array_sort(F.collect_set(F.when(is_table, name))).alias("tables_written"),
                 F.from_json(F.max(F.when(F.col("table_name") == RULES, F.col("note"))),
                             "array<string>").alias("failed_rules"))
            .where(F.size("tables_written") > 0))


def refresh_after_stop(spark: SparkSession, folder: str, wh: Warehouse | None = None,
                       stop_after: int = 9) -> DataFrame:
    """Stop a refresh after ``stop_after`` table steps, restart it, and report its output."""
    wh = wh or warehouse_for(spark, folder)
    run_id = uuid.uuid4().hex
    try:
        full_refresh(spark, folder, wh, run_id=run_id, stop_after=stop_after)
    except RefreshStopped:
        pass
    return full_refresh(spark, folder, wh, run_id=run_id)


def stage_gold_copies(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Write the gold tables, copy each to a staged table and check the copy row for row."""
    wh = wh or warehouse_for(spark, folder)
    parts = []
    for name, gold in fresh_gold(spark, folder, wh).items():
        copy = wh.read(f"staging/{name}", wh.write(gold, f"staging/{name}"))
        same = copy.schema == gold.schema and \
            copy.exceptAll(gold).isEmpty() and gold.exceptAll(copy).isEmpty()
        parts.append(copy.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(same).alias("identical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_job(spark: SparkSession, folder: str, name: str, cutoff=None,
               wh: Warehouse | None = None) -> DataFrame:
    """Merge rows landed after ``cutoff`` into the table deduplicated up to it; write it.

    The default cutoff is the median load time of the table, so that the target
    and the changes both hold real rows.
    """
    wh = wh or warehouse_for(spark, folder)
    raw = read_raw(spark, folder, name)
    if cutoff is None:
        t = F.timestamp_micros(raw.agg(
            F.percentile_approx(F.unix_micros("loaded_at"), 0.5).cast("long")).scalar())
    else:
        t = F.lit(cutoff).cast("timestamp")
    target = dedupe.dedupe_table(raw.where(F.col("loaded_at") <= t), name)
    stored_target = wh.read(f"changes/{name}_target", wh.write(target, f"changes/{name}_target"))
    changed = raw.where(F.col("loaded_at") > t)
    merged = changes.upsert_table(stored_target, changed, name)
    return wh.read(f"changes/{name}_merged", wh.write(merged, f"changes/{name}_merged"))


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_job(spark, folder, "shop_orders")


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_job(spark, folder, "products")


def amend_orders(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Amend deduplicated orders and write the result to a new table."""
    wh = wh or warehouse_for(spark, folder)
    orders = dedupe.dedupe_orders(read_raw(spark, folder, "shop_orders"))
    amended = changes.amend(orders, **changes.default_order_amendment())
    return wh.read("changes/amended_orders", wh.write(amended, "changes/amended_orders"))


def register_mart_views(spark: SparkSession, folder: str, wh: Warehouse | None = None
                        ) -> DataFrame:
    """Write the gold tables and register the five mart views over them."""
    from basketlake.plans.views import register_mart_views as register
    wh = wh or warehouse_for(spark, folder)
    fresh_gold(spark, folder, wh)
    return register(spark, wh)


def incremental_fact_load(spark: SparkSession, folder: str, wh: Warehouse | None = None,
                          cutoffs=None) -> DataFrame:
    """Maintain the fact through a sequence of increments, in a fresh incremental store.

    Returns the maintained fact without its audit columns.
    """
    from basketlake.plans.incremental import incremental_fact_load as run
    wh = wh or _fresh_store(spark, folder)
    return run(spark, folder, wh, cutoffs)


def _written(spark: SparkSession, folder: str, name: str, df: DataFrame,
             partition_by=(), wh: Warehouse | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of the folder's warehouse and return it read back."""
    wh = wh or warehouse_for(spark, folder)
    return wh.read(name, wh.write(df, name, partition_by))


def enrich_products_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched product table and return its rows."""
    from basketlake.plans import basket_jobs as bj
    return _written(spark, folder, "silver/enrich_products", bj.enrich_products_job(spark, folder))


def enrich_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched line table and return its rows."""
    from basketlake.plans import basket_jobs as bj
    return _written(spark, folder, "silver/enrich_lines", bj.enrich_lines_job(spark, folder))


def order_line_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order-line fact once and return its rows."""
    from basketlake.plans import basket_jobs as bj
    return _written(spark, folder, "silver/order_line_fact", bj.order_line_fact_job(spark, folder))


def _gold_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    from basketlake.plans import basket_jobs as bj
    df = getattr(bj, f"{name}_job")(spark, folder)
    return _written(spark, folder, f"gold/{name}", df, GOLD_SPECS[name].partition_by)


def product_popularity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product gold table, partitioned by department, and return its rows."""
    return _gold_table(spark, folder, "product_popularity")


def department_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the department gold table, partitioned by department, and return its rows."""
    return _gold_table(spark, folder, "department_summary")


def aisle_reorder_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the aisle gold table, partitioned by department, and return its rows."""
    return _gold_table(spark, folder, "aisle_reorder")


def order_time_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekday-hour gold table, partitioned by weekday, and return its rows."""
    return _gold_table(spark, folder, "order_time")


def user_behaviour_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user gold table, unpartitioned, and return its rows."""
    return _gold_table(spark, folder, "user_behaviour")
