"""Incremental maintenance of the order-line fact from a stored watermark.

Each run reads only the raw rows landed after the stored watermark and up to its
cutoff, appends them to stored base tables, and builds only the fact rows they can
change:

* every line of an order whose order row or any line row changed;
* every line of a product whose catalogue row changed, or whose aisle or
  department row changed.

These rows, and markers for lines that no longer match, are appended to the fact, so an
increment writes what it changes and no more.  Readers keep the latest version of each
key; :func:`compact` merges the versions now and then.

The bases, the fact and the watermark are each committed; a run stopped between commits
is simply run again from the stored watermark.  Appending the same rows again changes
nothing for readers, so no row is lost or doubled.  The result equals a full rebuild over
all rows landed so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.model import RAW_TABLES
from basketlake.operators import conform, dedupe
from basketlake.operators.conform import FACT_COLUMNS
from basketlake.operators.history import unmatched_lines
from basketlake.sources.storage import GENERATION, Warehouse
from basketlake.sources.tables import read_raw_tables

WATERMARK = "incremental/watermark"
FACT = "incremental/fact"
TOUCHED = "incremental/touched_lines"


def stored_watermark(wh: Warehouse):
    """The highest loaded_at already applied, or None before the first run."""
    if not wh.exists(WATERMARK):
        return None
    return wh.read(WATERMARK).collect()[0]["watermark"]


def _base(name: str) -> str:
    return f"incremental/{name}"


def _touched(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The lines whose order or product is among the given ids."""
    o = orders.select("order_id", F.lit(True).alias("_o"))
    p = products.select("product_id", F.lit(True).alias("_p"))
    return (lines.join(o, "order_id", "left").join(p, "product_id", "left")
            .where(F.col("_o") | F.col("_p")).drop("_o", "_p"))


def _lines_to_build(arrived: dict[str, DataFrame], lines: DataFrame, products: DataFrame
                    ) -> DataFrame:
    """The stored lines whose fact rows the arrived rows can change."""
    orders = (arrived["shop_orders"].select("order_id")
              .unionByName(arrived["order_lines"].select("order_id")).distinct())
    changed = arrived["products"].select("product_id")
    for name, key in (("aisles", "aisle_id"), ("departments", "department_id")):
        changed = changed.unionByName(
            products.join(arrived[name].select(key), key, "left_semi").select("product_id"))
    changed = changed.distinct()
    # Product ids are a subset of the catalogue, whose size is checked here.
    if conform.within_bounds({"products": products})["products"]:
        changed = F.broadcast(changed)
    return _touched(lines, orders, changed)


def apply_delta(wh: Warehouse, delta: dict[str, DataFrame]) -> None:
    """Append newly landed rows of the five raw tables, and the fact rows they change.

    Replaying the same delta changes nothing for readers, so a micro-batch or a run that
    is repeated after a stop leaves the same fact.
    """
    first = not wh.exists(FACT)

    def append(name: str) -> DataFrame:
        if not first and delta[name].isEmpty():
            return delta[name]
        rows = dedupe.dedupe_table(delta[name], name)
        return wh.read(_base(name), wh.write(rows, _base(name), appended=True))

    with ThreadPoolExecutor(len(RAW_TABLES)) as pool:
        arrived = dict(zip(RAW_TABLES, pool.map(append, RAW_TABLES)))
    stored = {name: wh.read_appended(_base(name)).drop(GENERATION) for name in RAW_TABLES}
    products, aisles, departments = (dedupe.dedupe_table(stored[name], name)
                                     for name in ("products", "aisles", "departments"))
    lines, orders = stored["order_lines"], stored["shop_orders"]
    if not first:
        # Filtering on key columns first leaves the latest row of each key as it was.
        lines = dedupe.dedupe_order_lines(_lines_to_build(arrived, lines, products))
        lines = wh.read(TOUCHED, wh.write(lines, TOUCHED))
        orders = orders.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    else:
        lines = dedupe.dedupe_order_lines(lines)
    orders = dedupe.dedupe_orders(orders)
    built = conform.order_line_fact(
        lines, conform.order_flags(orders), products_enriched=conform.bounded_broadcast(
            conform.enrich_products(products, aisles, departments)))
    rows = built.select(*FACT_COLUMNS, F.lit(False).alias("removed"))
    if not first:
        lost = unmatched_lines(lines, products, aisles, departments, orders)
        rows = rows.unionByName(lost.select("order_id", "product_id", F.lit(True).alias("removed")),
                                allowMissingColumns=True)
    wh.write(rows, FACT, appended=True)


def maintained_fact(wh: Warehouse) -> DataFrame:
    """The fact as maintained so far: the latest version of each order and product."""
    latest = Window.partitionBy("order_id", "product_id").orderBy(F.desc(GENERATION))
    return (wh.read_appended(FACT).withColumn("_nth", F.row_number().over(latest))
            .where((F.col("_nth") == 1) & ~F.col("removed")).select(*FACT_COLUMNS))


def compact(wh: Warehouse) -> None:
    """Replace the appended versions of the fact and its base tables by the latest rows."""
    for name in RAW_TABLES:
        stored = wh.read_appended(_base(name)).drop(GENERATION)
        wh.write(dedupe.dedupe_table(stored, name), _base(name))
    wh.write(maintained_fact(wh).withColumn("removed", F.lit(False)), FACT)


def apply_increment(spark: SparkSession, wh: Warehouse, raw: dict[str, DataFrame], cutoff) -> None:
    """Apply the raw rows landed in (stored watermark, cutoff] and store the new watermark."""
    w = stored_watermark(wh)
    t = F.lit(cutoff).cast("timestamp")

    def window(df: DataFrame) -> DataFrame:
        d = df.where(F.col("loaded_at") <= t)
        return d if w is None else d.where(F.col("loaded_at") > F.lit(w))

    apply_delta(wh, {name: window(raw[name]) for name in RAW_TABLES})
    wh.write(spark.createDataFrame([(cutoff,)], "watermark TIMESTAMP"), WATERMARK)


def default_cutoffs(raw: dict[str, DataFrame], runs: int = 4) -> list:
    """``runs`` cutoffs spread over the distinct load times, the last one the latest load."""
    loads = [raw[name].select("loaded_at").distinct() for name in RAW_TABLES]
    times = sorted(r[0] for r in reduce(DataFrame.union, loads).distinct().collect())
    picks = [times[max(0, (len(times) * (i + 1)) // runs - 1)] for i in range(runs)]
    return sorted(set(picks))


def incremental_fact_load(spark: SparkSession, folder: str, wh: Warehouse,
                          cutoffs: Sequence | None = None) -> DataFrame:
    """Run the increments up to each cutoff in turn and return the maintained fact."""
    raw = read_raw_tables(spark, folder)
    for cutoff in cutoffs or default_cutoffs(raw):
        w = stored_watermark(wh)
        if w is not None and cutoff <= w:
            continue
        apply_increment(spark, wh, raw, cutoff)
    return maintained_fact(wh)
