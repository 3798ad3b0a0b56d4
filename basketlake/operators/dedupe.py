"""Deduplication by the latest-row rule.

For each key the kept row is the one landed last (``loaded_at``), ties going to the
greater ``load_id`` and then to the smallest value of each non-key column in column
order, NULLs last.  A NULL key is one key value.  The rule is a total order over
distinct rows, so the result does not depend on row order or partitioning, and
running it on its own output returns the same rows.

The plan is one shuffle on the key followed by ``row_number() = 1``; Spark adds a
partial per-partition group limit before the shuffle, which drops most local
duplicates before they cross the network.  Order lines are dealt out by their order
alone, so that the join to orders finds them in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.expr import latest_first
from basketlake.model import RAW_SPECS


def dedupe_latest(df: DataFrame, key: Sequence[str], tie_breakers: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the newest load, then the smallest tie-breakers."""
    w = Window.partitionBy(*key).orderBy(*latest_first(tie_breakers))
    return df.withColumn("_keep", F.row_number().over(w)).where(F.col("_keep") == 1).drop("_keep")


def dedupe_table(df: DataFrame, name: str) -> DataFrame:
    """Deduplicate one of the five raw tables on its declared key.

    All lines of an order go to one task and leave it side by side, sorted by order: the
    largest table is shuffled once for this and for the join to orders, and stored tables
    made of it compress well.  The task sorts its lines on disk if they outgrow its memory.
    """
    spec = RAW_SPECS[name]
    if name == "order_lines":
        df = df.repartition("order_id")
    return dedupe_latest(df, spec.key, spec.tie_breakers)


def dedupe_orders(orders: DataFrame) -> DataFrame:
    return dedupe_table(orders, "shop_orders")


def dedupe_products(products: DataFrame) -> DataFrame:
    return dedupe_table(products, "products")


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One line per (order_id, product_id)."""
    return dedupe_table(lines, "order_lines")
