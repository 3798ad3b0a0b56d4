"""Marts: gold tables with ranks, bands and display names.

Ranks use the already rounded rates, so products with equal displayed rates tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.expr import threshold_band, weekday_name
from basketlake.model import (
    DEPARTMENT_BAND_DEFAULT,
    DEPARTMENT_BANDS,
    TRAFFIC_LABELS,
    USER_SEGMENT_DEFAULT,
    USER_SEGMENTS,
)
from basketlake.operators.quantiles import QUARTILES, exact_quantiles, quantile_band
from basketlake.operators.ranking import rank_global, rank_within


def product_mart(product_gold: DataFrame) -> DataFrame:
    """Product popularity ranked by reorder rate within its department and overall.

    The department window holds one catalogue department, bounded by the catalogue
    size; the overall rank ranks at most 10,001 distinct rounded rates.
    """
    ranked = rank_within(product_gold, ["department"], "reorder_rate", "rank_in_department")
    return rank_global(ranked, "reorder_rate", "overall_rank")


def department_mart(department_gold: DataFrame,
                    bands: Sequence[tuple[float, str]] = DEPARTMENT_BANDS,
                    default: str = DEPARTMENT_BAND_DEFAULT) -> DataFrame:
    """Department summary with a performance band and its rank within the department name."""
    banded = department_gold.withColumn(
        "reorder_performance", threshold_band("reorder_rate", bands, default))
    return rank_within(banded, ["department"], "reorder_rate", "rank_in_department")


def department_global_rank(department_gold: DataFrame) -> DataFrame:
    """Departments ranked against each other by reorder rate."""
    slim = department_gold.select("department", "department_id", "reorder_rate")
    return rank_global(slim, "reorder_rate", "global_rank")


def aisle_mart(aisle_gold: DataFrame) -> DataFrame:
    """Aisle reorder figures ranked by reorder rate across all rows."""
    return rank_global(aisle_gold, "reorder_rate", "reorder_rank")


def slot_quantiles(time_gold: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles of orders per weekday-hour slot."""
    return exact_quantiles(time_gold, "total_orders", probs)


def time_mart(time_gold: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """Slots with day names, a traffic band from the slot quartiles, and volume rank."""
    if cuts is None:
        cuts = slot_quantiles(time_gold)
    banded = quantile_band(time_gold, "total_orders", cuts, TRAFFIC_LABELS, "traffic_category")
    named = banded.select(
        "order_dow", weekday_name("order_dow").alias("day_of_week"),
        F.col("order_hour_of_day").alias("hour_of_day"), "total_orders", "avg_basket_size",
        "traffic_category")
    return rank_global(named, "total_orders", "order_vol_rank")


def user_segments(user_gold: DataFrame,
                  segments: Sequence[tuple[float, str]] = USER_SEGMENTS,
                  default: str = USER_SEGMENT_DEFAULT) -> DataFrame:
    """User behaviour with a segment by order count."""
    return user_gold.withColumn("user_segment", threshold_band("total_orders", segments, default))


def user_mart(user_gold: DataFrame,
              segments: Sequence[tuple[float, str]] = USER_SEGMENTS,
              default: str = USER_SEGMENT_DEFAULT) -> DataFrame:
    """User behaviour with a segment by order count and global ranks.

    Both ranks are over counts, whose distinct values are few (fewer than the square
    root of twice their sum), so the per-value rank tables are broadcast.
    """
    seg = user_segments(user_gold, segments, default)
    by_orders = rank_global(seg, "total_orders", "order_freq_rank")
    return rank_global(by_orders, "unique_products_count", "product_diversity_rank")
