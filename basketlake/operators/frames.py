"""Generic frame operators: scalar attachment, ordered top-k and seeded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """All rows of a ``key`` in one task, over as many tasks as shuffles are set to have.

    For work that makes far more rows than it reads: Spark would otherwise merge tasks by
    what they read, until the rows made there outgrow memory and go to disk.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every column of a one-row frame attached to each row of ``df``.

    Each value is an uncorrelated scalar subquery, computed once and read as a
    constant, rather than a join that would pair every row with the small frame.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = "position"
          ) -> DataFrame:
    """The first ``k`` rows of an ordering, with their 1-based position.

    ``order`` should end with a unique tie-breaker so that the k rows are fixed.  The
    limit is a distributed top-k (each partition keeps k rows); only those k rows are
    numbered.
    """
    top = df.orderBy(*order).limit(k)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement, repeatably.

    Rows are ordered by a seeded 64-bit hash of ``key`` (ties by the key) and the
    first n kept, so the same seed and input give the same rows whatever the
    partitioning.  ``key`` must be unique.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)
