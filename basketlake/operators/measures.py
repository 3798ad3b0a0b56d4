"""Gold aggregates of the order-line fact.

"Reordered" means "outside the user's first order" (``is_reordered`` of the order),
and every rate is the share of such lines.  Counts are ``bigint``; rates and means
are doubles rounded half up in exact integer arithmetic.

All aggregates are hash aggregates with map-side partial aggregation, so the hot
product adds one partial row per map task rather than a hot reduce partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.expr import rounded_mean, rounded_ratio


def product_popularity(fact: DataFrame, reorder_basis: str = "order") -> DataFrame:
    """Per product: lines, lines outside first orders, and their share.

    ``reorder_basis="line"`` counts the line's own ``reordered = 1`` flag instead;
    the fact must then carry the ``reordered`` column.
    """
    reordered = F.col("is_reordered") if reorder_basis == "order" else \
        F.coalesce(F.col("reordered") == 1, F.lit(False))
    return (fact.groupBy("product_id", "product_name", "department_id", "department")
            .agg(F.count(F.lit(1)).alias("times_ordered"),
                 F.count_if(reordered).alias("times_reordered"))
            .withColumn("reorder_rate", rounded_ratio("times_reordered", "times_ordered", 4)))


def department_summary(fact: DataFrame) -> DataFrame:
    """Per department: lines (named total_orders), distinct products, reorder share."""
    return (fact.groupBy("department", "department_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_distinct("product_id").alias("unique_products_ordered"),
                 F.count_if("is_reordered").alias("_reordered"))
            .select("department", "department_id", "total_orders", "unique_products_ordered",
                    rounded_ratio("_reordered", "total_orders", 4).alias("reorder_rate")))


def aisle_reorder(fact: DataFrame) -> DataFrame:
    """Per aisle and department: distinct orders, reordered lines, and their share of lines.

    The lines are first reduced to one row per (aisle, order), which is where the
    distinct count comes from; the second aggregate is over a much smaller set.
    """
    per_order = (fact.groupBy("aisle_id", "aisle", "department", "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"),
                      F.count_if("is_reordered").alias("_reordered")))
    return (per_order.groupBy("aisle_id", "aisle", "department")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("_reordered").alias("total_reorders"),
                 F.sum("_lines").alias("_lines"))
            .select("aisle_id", "aisle", "department", "total_orders",
                    F.col("total_reorders").cast("long").alias("total_reorders"),
                    rounded_ratio("total_reorders", "_lines", 4).alias("reorder_rate")))


def order_time(fact: DataFrame) -> DataFrame:
    """Per weekday and hour: distinct orders and mean lines per order."""
    per_order = (fact.groupBy("order_dow", "order_hour_of_day", "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines")))
    return (per_order.groupBy("order_dow", "order_hour_of_day")
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("_lines").alias("_lines"))
            .select("order_dow", "order_hour_of_day", "total_orders",
                    rounded_ratio("_lines", "total_orders", 2).alias("avg_basket_size")))


def user_behaviour(fact: DataFrame) -> DataFrame:
    """Per user: orders, lines, mean cart position, longest gap, distinct products,
    mean basket and mean days between orders (weighted by lines).

    Everything but the two distinct counts adds up line by line, so one aggregate
    over the fact serves all measures, reading it once.  Spark expands each line
    into one row per distinct count and partially aggregates before the first
    shuffle; lines of one order sit together, so the per-order rows collapse there.
    A user has a bounded number of orders, so no partition is hot.
    """
    f = fact.select("user_id", "order_id", "product_id", "add_to_cart_order",
                    "days_since_prior_order")
    gap = F.col("days_since_prior_order")
    per_user = f.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_products_ordered"),
        F.sum("add_to_cart_order").alias("_cart_sum"),
        F.count("add_to_cart_order").alias("_cart_n"),
        F.max(gap).alias("max_days_since_prior_order"),
        F.count_distinct("product_id").alias("unique_products_count"),
        F.sum(gap).alias("_gap_sum"),
        F.count(gap).alias("_gap_n"))
    return per_user.select(
        "user_id", "total_orders", "total_products_ordered",
        rounded_mean("_cart_sum", "_cart_n", 2).alias("avg_add_to_cart_position"),
        F.col("max_days_since_prior_order").cast("double").alias("max_days_since_prior_order"),
        "unique_products_count",
        rounded_ratio("total_products_ordered", "total_orders", 2).alias("avg_basket_size"),
        rounded_mean("_gap_sum", "_gap_n", 2).alias("avg_days_between_orders"))


def user_gap_order_weighted(fact: DataFrame) -> DataFrame:
    """Per user: orders with a gap, and the mean gap counting each order once."""
    per_order = (fact.groupBy("user_id", "order_id")
                 .agg(F.max("days_since_prior_order").alias("gap")))
    return (per_order.groupBy("user_id")
            .agg(F.count("gap").alias("orders_with_gap"), F.sum("gap").alias("_gap_sum"))
            .select("user_id", "orders_with_gap",
                    rounded_mean("_gap_sum", "orders_with_gap", 2).alias("avg_days_between_orders")))


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
               count_col: str = "rows") -> DataFrame:
    """Row count of each named table, all rows counted, as one small DataFrame."""
    parts: Sequence[DataFrame] = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
