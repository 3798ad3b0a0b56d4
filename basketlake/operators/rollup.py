"""Totals at every level of the catalogue, and distinct users over any span of loads.

Distinct counts don't add up: an order spans several aisles, and a user orders in several
weeks.  The rollup therefore deals out the fact once by user and adds up each user's part
first; the spans are answered from sketches, which can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.frames import dealt_by

#: Columns that name a group, by level.
LEVELS = {"all": (), "department": ("department_id",), "aisle": ("department_id", "aisle_id"),
          "product": ("department_id", "aisle_id", "product_id")}
GROUP = ("level", "department_id", "aisle_id", "product_id")
#: Two to this power is the number of registers, of one byte each, of a user sketch: a
#: standard error of 1.15 %.
SKETCH_BITS = 13


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Lines, orders and users of every level and group, over all days and for each weekday.

    The fact is shuffled once, by user.  All of a user's orders are then in one task, which
    counts each order and the user once in every group; only those sums travel on.
    """
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if c in keys else F.lit(None).cast("bigint")).alias(c) for c in LEVELS["product"]])
        for level, keys in LEVELS.items()])
    rows = (dealt_by(fact.select("user_id", "order_id", "order_dow", *LEVELS["product"]), "user_id")
            .select("user_id", "order_id", "order_dow", F.explode(levels).alias("_g"))
            .select("user_id", "order_id", "order_dow", "_g.*"))
    orders = rows.groupBy("user_id", "order_id", "order_dow", *GROUP).agg(F.count(F.lit(1)).alias("lines"))
    users = orders.groupBy("user_id", "order_dow", *GROUP).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"))
    days = F.array(F.struct(F.lit(True).alias("all_days"), F.lit(None).cast("int").alias("order_dow")),
                   F.struct(F.lit(False).alias("all_days"), F.col("order_dow").cast("int").alias("order_dow")))
    users = (users.select("user_id", *GROUP, "lines", "orders", F.explode(days).alias("_d"))
             .select("user_id", *GROUP, "_d.*", "lines", "orders")
             .groupBy("user_id", *GROUP, "all_days", "order_dow")
             .agg(F.sum("lines").alias("lines"), F.sum("orders").alias("orders")))
    return users.groupBy(*GROUP, "all_days", "order_dow").agg(
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("users"))


def load_reach(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """One sketch of the users of each department and load.

    ``lines`` are deduplicated and name their ``load_id``; ``products`` (one row each) give
    the department and ``orders`` the user.  Lines without either drop.  A sketch takes at
    most about 8 kB, however many users it stands for.
    """
    return (lines.select("order_id", "product_id", "load_id", "loaded_at")
            .join(products.select("product_id", "department_id"), "product_id")
            .join(orders.select("order_id", "user_id"), "order_id")
            .groupBy("department_id", "load_id")
            .agg(F.min("loaded_at").alias("loaded_at"),
                 F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")))


def reach_by_slice(summaries: DataFrame) -> DataFrame:
    """Estimated users of each department in every span of loads, from :func:`load_reach` alone.

    Loads are ordered by their time, then id.  For each first load, sketches are merged one
    load after another; an estimate holds until the department's next load with a row.
    """
    loads = summaries.groupBy("load_id").agg(F.min("loaded_at").alias("_at"))
    # One row per load ever run: few enough to be numbered in one task and sent to all.
    every = Window.orderBy("_at", "load_id")
    loads = loads.select("load_id", F.row_number().over(every).alias("_place"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    span = Window.partitionBy("department_id", "_first").orderBy("_place")
    merged = (summaries.join(F.broadcast(loads), "load_id")
              .withColumn("_first", F.explode(F.sequence(F.lit(1), "_place")))
              .select("department_id", "_first", "_place",
                      F.hll_sketch_estimate(F.hll_union_agg("users").over(span)).alias("users"),
                      F.lead("_place", 1).over(span).alias("_next"), "_n"))
    spans = merged.select("department_id", "_first", "users", F.explode(F.sequence(
        "_place", F.coalesce(F.col("_next") - 1, F.col("_n").cast("int")))).alias("_last"))
    for end in ("first", "last"):
        spans = spans.join(F.broadcast(loads.select(
            F.col("_place").alias(f"_{end}"), F.col("load_id").alias(f"{end}_load"))), f"_{end}")
    return spans.select("department_id", "first_load", "last_load", "users")
