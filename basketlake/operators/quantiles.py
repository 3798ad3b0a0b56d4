"""Quantiles of a column and the bands they cut.

Exact percentiles interpolate linearly between order statistics: with ``n`` values
sorted ascending, position ``h = (n - 1) * p`` counted from 0.  Spark's
``percentile`` aggregate keeps one count per distinct value, so it suits inputs
with a moderate number of distinct values (such as 168 weekday-hour slots);
:func:`approx_quantiles` uses the Greenwald-Khanna summary of
``percentile_approx`` for anything larger.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def _as_rows(agg: Column, probs: Sequence[float], df: DataFrame) -> DataFrame:
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return (df.agg(agg.alias("_cuts"))
            .select(F.posexplode(probs_col).alias("_i", "probability"), "_cuts")
            .select("probability", F.col("_cuts")[F.col("_i")].cast("double").alias("cut")))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """One row per probability: ``probability`` and the interpolated ``cut``."""
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return _as_rows(F.percentile(F.col(col).cast("double"), probs_col), probs, df)


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float] = QUARTILES,
                     rank_error: float = 0.01) -> DataFrame:
    """One row per probability: an input value whose rank is within ``rank_error`` of p.

    The summary is built with twice the accuracy the error asks for, which keeps the
    returned value inside the exact percentiles at ``p - e`` and ``p + e``.
    """
    accuracy = max(1, int(math.ceil(2.0 / rank_error)))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return _as_rows(F.percentile_approx(F.col(col), probs_col, accuracy), probs, df)


def quantile_band(df: DataFrame, col: str, cuts: DataFrame, labels: Sequence[str],
                  name: str) -> DataFrame:
    """Label each row by the highest cut its value reaches.

    ``cuts`` has ``probability`` and ``cut`` rows; ``labels`` name the bands from the
    highest cut down, with one more label for values below every cut.  Each cut is an
    uncorrelated scalar subquery, computed once and compared on every row; a NULL
    cut (empty input) is never reached.
    """
    ordered = cuts.agg(F.sort_array(F.collect_list(F.struct("probability", "cut")),
                                    asc=False).alias("_cuts"))
    v = F.col(col)
    expr = None
    for i, label in enumerate(labels[:-1]):
        cut = ordered.select(F.col("_cuts")[i]["cut"]).scalar()
        cond = v >= cut
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(name, expr.otherwise(labels[-1]))
