"""Silver conformance: order flags, the product dimension, enriched lines and the fact.

Join strategy
-------------
* Departments and aisles are fixed-size dimensions, and the product catalogue is
  bounded too.  Each small side is broadcast only after its row count has been
  checked against ``max_broadcast_rows``; a larger side falls back to a shuffle
  join, where adaptive execution splits skewed partitions (the hot product).
* Lines meet orders in an equi-join on ``order_id``: a sort-merge join whose
  partitions adaptive execution splits if one order is hot, or a broadcast of the
  orders when Spark estimates them under its broadcast threshold.  Deduplicated
  orders are already hash-partitioned on ``order_id``.
* Names are attached after that join where both happen in one plan, so the lines travel
  with their ids alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.expr import flag

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Upper bound on the bytes of a side that is broadcast to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

FACT_COLUMNS = (
    "order_id", "product_id", "add_to_cart_order", "product_name", "aisle_id", "aisle",
    "department_id", "department", "user_id", "order_number", "order_dow",
    "order_hour_of_day", "days_since_prior_order", "is_first_order", "is_weekend",
    "is_reordered",
)


def bounded_broadcast(side: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """Broadcast hint for a join side whose size has been checked.

    ``bound_by`` is a frame whose size bounds ``side`` (for instance the raw table a
    deduplicated side comes from).  Over the row or byte bound the side is returned
    unhinted and Spark plans a shuffle join.
    """
    small = within_bounds({"side": bound_by if bound_by is not None else side}, max_rows)
    return F.broadcast(side) if small["side"] else side


def _size_estimate(df: DataFrame) -> Column:
    """Bytes of a frame's rows: string lengths plus 8 bytes per other value."""
    parts = [F.coalesce(F.length(F.col(f.name)), F.lit(0)) if f.dataType.simpleString() == "string"
             else F.lit(8) for f in df.schema.fields]
    return F.sum(sum(parts[1:], parts[0]) if parts else F.lit(0)).cast("long")


def within_bounds(frames: dict[str, DataFrame], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> dict[str, bool]:
    """Which frames are small enough to broadcast, measured together in one job.

    A frame qualifies when both its rows and its estimated bytes are within bounds.
    The frames are the raw inputs of the sides to broadcast, so the measure is an
    upper bound of the deduplicated sides.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n"), _size_estimate(df).alias("bytes"))
             .select(F.lit(name).alias("name"), "n", "bytes")
             for name, df in frames.items()]
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    return {r["name"]: r["n"] <= max_rows and (r["bytes"] or 0) <= max_bytes
            for r in sizes.collect()}


def order_flags(orders: DataFrame, weekend_days: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Add ``is_first_order``, ``is_weekend`` and ``is_reordered``; NULL inputs give false.

    ``is_reordered`` marks every order after a user's first one: it belongs to the
    order, not to the line.
    """
    n = F.col("order_number")
    return orders.withColumns({
        "is_first_order": flag(n == 1),
        "is_weekend": flag(F.col("order_dow").isin(*weekend_days)),
        "is_reordered": flag(n > 1),
    })


def enrich_products(products: DataFrame, aisles: DataFrame, departments: DataFrame,
                    broadcast_dims: bool | tuple[bool, bool] = True) -> DataFrame:
    """Products with their aisle and department names; unknown or NULL ids drop.

    ``broadcast_dims`` is True to check the dimensions' sizes here, or the result of
    that check for (aisles, departments) when the caller has made it.
    """
    a = aisles.select("aisle_id", "aisle")
    d = departments.select("department_id", "department")
    if broadcast_dims is True:
        a = bounded_broadcast(a, bound_by=aisles)
        d = bounded_broadcast(d, bound_by=departments)
    elif broadcast_dims:
        a = F.broadcast(a) if broadcast_dims[0] else a
        d = F.broadcast(d) if broadcast_dims[1] else d
    p = products.select("department_id", "aisle_id", "product_id", "product_name")
    return (p.join(a, "aisle_id").join(d, "department_id")
            .select("department_id", "aisle_id", "product_id", "product_name", "aisle", "department"))


def enrich_lines(lines: DataFrame, products_enriched: DataFrame,
                 broadcast_products: bool = True, bound_by: DataFrame | None = None) -> DataFrame:
    """Order lines with product, aisle and department names; lines of unknown products drop."""
    p = products_enriched.select("product_id", "product_name", "aisle_id", "aisle",
                                 "department_id", "department")
    if broadcast_products:
        p = bounded_broadcast(p, bound_by=bound_by)
    return (lines.select("product_id", "order_id", "add_to_cart_order", "reordered")
            .join(p, "product_id")
            .select("product_id", "order_id", "add_to_cart_order", "reordered", "product_name",
                    "aisle_id", "aisle", "department_id", "department"))


def order_line_fact(lines: DataFrame, orders_flagged: DataFrame,
                    source: str = "bronze", ingested_at: Column | None = None,
                    keep_line_reordered: bool = False,
                    products_enriched: DataFrame | None = None) -> DataFrame:
    """The wide order-line fact: every matched line with its order's attributes.

    ``lines`` are enriched lines, or plain ones if ``products_enriched`` gives the names.

    Inner join on ``order_id``: lines of missing orders and orders without lines
    drop.  The line's own ``reordered`` flag is dropped unless
    ``keep_line_reordered`` asks for it (as a trailing column).  ``_source`` and
    ``_ingested_at`` are audit columns.
    """
    o = orders_flagged.select(
        "order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
        F.col("days_since_prior_order").cast("double").alias("days_since_prior_order"),
        "is_first_order", "is_weekend", "is_reordered",
    )
    cols = [F.col(c) for c in FACT_COLUMNS]
    if keep_line_reordered:
        cols.append(F.col("reordered"))
    placed = lines.join(o, "order_id")
    if products_enriched is not None:
        placed = placed.join(products_enriched, "product_id")
    return (placed
            .select(*cols,
                    F.lit(source).alias("_source"),
                    (ingested_at if ingested_at is not None else F.current_timestamp())
                    .alias("_ingested_at")))
