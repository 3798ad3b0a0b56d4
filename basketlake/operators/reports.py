"""Report queries behind the dashboard pages: products, departments, times, aisles, users.

Each returns a small DataFrame for the caller to collect or display.  Top-k reads
are ``orderBy().limit()`` (a distributed top-k that keeps k rows per partition);
positions are numbered over those k rows only.  Means of already rounded values
are summed as scaled integers, so they do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.expr import percent_text, thousands_text
from basketlake.operators.frames import sample_n, top_k


def _numbered(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(product_mart: DataFrame, k: int = 50, department: str = "All") -> DataFrame:
    """The first k products by reorder rate, then an optional exact department filter.

    The filter applies after the limit, so a department outside the overall top k
    shows nothing.
    """
    order = [F.col("reorder_rate").desc_nulls_first(), F.col("product_id").asc_nulls_last()]
    out = top_k(product_mart, order, k).select(
        "product_id", "product_name", "department", "times_ordered", "times_reordered",
        "reorder_rate", "rank_in_department", "position")
    if department != "All":
        out = out.where(F.col("department") == F.lit(department))
    return out


def department_options(top: DataFrame) -> DataFrame:
    """'All' first, then the distinct non-NULL departments of the top list, ascending."""
    names = top.where(F.col("department").isNotNull()).select("department").distinct()
    numbered = names.select(
        F.col("department").alias("option"),
        (F.row_number().over(Window.orderBy("department")) + 1).cast("int").alias("position"))
    first = top.sparkSession.createDataFrame([("All", 1)], "option STRING, position INT")
    return first.unionByName(numbered)


def product_kpis(top: DataFrame) -> DataFrame:
    """Products shown, their unweighted mean reorder rate and summed orders, with text."""
    agg = top.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum(F.round(F.col("reorder_rate") * 10000).cast("long")).alias("_rate_sum"),
        F.count("reorder_rate").alias("_rate_n"),
        F.coalesce(F.sum("times_ordered"), F.lit(0)).cast("long").alias("total_orders"))
    avg = F.when(F.col("_rate_n") > 0,
                 F.col("_rate_sum").cast("double") / F.col("_rate_n") / F.lit(10000.0))
    return agg.select(
        "total_products", avg.alias("avg_reorder_rate"), "total_orders",
        percent_text(avg, 2).alias("avg_reorder_rate_text"),
        thousands_text("total_orders").alias("total_orders_text"))


def department_leaderboard(department_mart: DataFrame) -> DataFrame:
    """Every department row by reorder rate (NULL first), with a position."""
    order = [F.col("reorder_rate").desc_nulls_first(), F.col("department").asc_nulls_last(),
             F.col("department_id").asc_nulls_last()]
    return _numbered(department_mart, order)


def department_share(department_mart: DataFrame) -> DataFrame:
    """Each department's share of the summed department order volume."""
    total = department_mart.agg(F.sum("total_orders")).scalar()
    return department_mart.select(
        "department", "department_id", "total_orders",
        F.when(total != 0, F.col("total_orders") / total).alias("share"))


def order_heatmap(time_mart: DataFrame) -> DataFrame:
    """Summed orders per day name (rows) and hour 0..23 (columns h0..h23)."""
    hours = list(range(24))
    pivoted = (time_mart.groupBy("day_of_week")
               .pivot("hour_of_day", hours).agg(F.sum("total_orders")))
    return pivoted.select(
        "day_of_week",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h}") for h in hours])


def orders_by_traffic(time_mart: DataFrame) -> DataFrame:
    """Summed orders per traffic band present."""
    return (time_mart.groupBy("traffic_category")
            .agg(F.sum("total_orders").cast("long").alias("total_orders")))


def top_aisles(aisle_mart: DataFrame, k: int = 30) -> DataFrame:
    """The first k aisle rows by reorder rank, ties by aisle id then department."""
    order = [F.col("reorder_rank").asc_nulls_last(), F.col("aisle_id").asc_nulls_last(),
             F.col("department").asc_nulls_last()]
    return top_k(aisle_mart, order, k)


def user_kpis(user_mart: DataFrame) -> DataFrame:
    """Users, mean orders per user and the unweighted mean of rounded basket sizes."""
    agg = user_mart.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("total_orders").alias("_orders"),
        F.sum(F.round(F.col("avg_basket_size") * 100).cast("long")).alias("_basket_sum"),
        F.count("avg_basket_size").alias("_basket_n"))
    avg_orders = F.when(F.col("total_users") > 0, F.col("_orders") / F.col("total_users"))
    avg_basket = F.when(F.col("_basket_n") > 0,
                        F.col("_basket_sum").cast("double") / F.col("_basket_n") / F.lit(100.0))
    return agg.select(
        "total_users", avg_orders.alias("avg_orders_per_user"),
        avg_basket.alias("avg_basket_size"),
        thousands_text("total_users").alias("total_users_text"),
        thousands_text(avg_orders, 1).alias("avg_orders_text"),
        thousands_text(avg_basket, 1).alias("avg_basket_text"))


def segment_counts(user_mart: DataFrame) -> DataFrame:
    """Users per segment, largest first, with each segment's share of all users."""
    counts = user_mart.groupBy(F.col("user_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("users"))
    # The window holds one row per segment.
    total = F.sum("users").over(Window.partitionBy())
    order = [F.col("users").desc(), F.col("segment").asc_nulls_last()]
    return _numbered(counts.withColumn("share", F.col("users") / total), order)


def user_sample(user_mart: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of min(n, users) distinct users.

    Users are ordered by a seeded 64-bit hash of their id and the first n kept, a
    distributed top-n: the same seed gives the same users whatever the
    partitioning, and another seed gives another sample.
    """
    return (sample_n(user_mart, n, "user_id", seed)
            .select("user_id", "total_orders", "avg_basket_size", "user_segment"))

