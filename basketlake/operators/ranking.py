"""Descending ranks with gaps (SQL ``RANK``), NULL ranked before every value.

A rank over a whole table written as ``rank() OVER (ORDER BY m)`` moves every row
into one partition.  :func:`rank_global` avoids that: it counts rows per distinct
measure value, ranks only those distinct values (1 plus the rows of all earlier
values), and joins the ranks back.  Only the distinct values pass through a
single partition, and their number is bounded for the measures ranked here:

* a rate rounded to 4 places has at most 10,001 values plus NULL;
* a count whose values sum to N has fewer than sqrt(2N) distinct values.

With ``values_bounded`` the value table is broadcast; otherwise the join back is a
shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, by: Sequence[str], measure: str, name: str) -> DataFrame:
    """Rank by ``measure`` descending inside each ``by`` group, NULL first, gaps after ties."""
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc_nulls_first())
    return df.withColumn(name, F.rank().over(w).cast("long"))


def rank_global(df: DataFrame, measure: str, name: str, values_bounded: bool = True) -> DataFrame:
    """Rank by ``measure`` descending over all rows, NULL first, gaps after ties."""
    counts = df.groupBy(F.col(measure).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.col("_v").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select("_v", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1)
                          .cast("long").alias(name))
    if values_bounded:
        ranks = F.broadcast(ranks)
    return (df.join(ranks, df[measure].eqNullSafe(ranks["_v"]), "left")
            .drop("_v"))
