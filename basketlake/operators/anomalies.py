"""Monitoring values that depart from what their series' own history leads one to expect.

The next value is expected to be the last one plus the usual step between neighbours.  What
steps are usual is learned per series and hour: the band for an hour comes from the
step quantiles of the day before it, so a single spike never widens it.  Samples are
sorted within one hour, and only hourly summaries are sorted over a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.metrics import MICROS, SERIES, labels_text

BLOCK_US = 3_600 * MICROS
#: Blocks that a band remembers: one day.
MEMORY = 24
#: Steps rarer than this on either side count as unusual in their block.
TAIL = 0.005
#: Samples without a fall after which a series counts as one that only grows.
RISING_AFTER = 1_000


def metric_anomalies(samples: DataFrame) -> DataFrame:
    """Every sample but a series' first, with its expected value, band and verdict.

    Expected value and band use earlier samples only.  A series' first hour has no usual
    steps yet, so its band is open.  A series that never fell in 1,000 samples may not fall.
    NaN samples are ignored; of samples at one time the largest value counts.
    """
    seen = (samples.where(~F.isnan("value"))
            .select("metric", "job", "instance", F.array_sort("labels").alias("labels_sorted"),
                    F.unix_micros("ts").alias("at"), "value")
            .groupBy(*SERIES, "at").agg(F.max("value").alias("value"))
            .withColumn("block", F.floor(F.col("at") / F.lit(BLOCK_US))))
    blocks = Window.partitionBy(*SERIES).orderBy("block")
    carried = (seen.groupBy(*SERIES, "block").agg(F.max(F.struct("at", "value")).alias("last"))
               .withColumn("block", F.lead("block").over(blocks)).where(F.col("block").isNotNull())
               .select(*SERIES, "last.at", "last.value", "block", F.lit(True).alias("old")))
    within = Window.partitionBy(*SERIES, "block").orderBy("at")
    steps = (seen.withColumn("old", F.lit(False)).unionByName(carried)
             .withColumn("before", F.lag("value").over(within)).where(~F.col("old"))
             .withColumns({"step": F.col("value") - F.col("before"),
                           "fell": F.coalesce(F.col("value") < F.col("before"), F.lit(False)).cast("long")}))

    # Equal steps are counted first, so the quantiles' state is one entry per distinct step.
    usual = (steps.groupBy(*SERIES, "block", "step")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("fell").alias("falls"))
             .groupBy(*SERIES, "block")
             .agg(F.percentile("step", [TAIL, 0.5, 1 - TAIL], F.col("n")).alias("q"),
                  F.sum("n").alias("n"), F.sum("falls").alias("falls")))
    memory, always = blocks.rowsBetween(-MEMORY, -1), blocks.rowsBetween(Window.unboundedPreceding, -1)
    learned = usual.select(
        *SERIES, "block", F.min(F.col("q")[0]).over(memory).alias("least"),
        F.last(F.col("q")[1], ignorenulls=True).over(always).alias("middle"),
        F.max(F.col("q")[2]).over(memory).alias("most"),
        F.coalesce(F.sum("n").over(always), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("falls").over(always), F.lit(0)).alias("falls_before"))

    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    key = [F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")) for c in (*SERIES, "block")]
    rows = (steps.withColumns({"nth": F.row_number().over(within) - 1,
                               "falls_here": F.coalesce(F.sum("fell").over(earlier), F.lit(0))})
            .alias("s").join(learned.alias("l"), key)
            .where(F.col("before").isNotNull()))
    rising = ((F.col("n_before") + F.col("nth") >= RISING_AFTER)
              & (F.col("falls_before") + F.col("falls_here") == 0))
    low = F.col("before") + F.coalesce("least", F.lit(float("-inf")))
    low = F.when(rising, F.greatest(low, F.col("before"))).otherwise(low)
    high = F.col("before") + F.coalesce("most", F.lit(float("inf")))
    value = F.col("value")
    return rows.select(
        "s.metric", "s.job", "s.instance", labels_text(F.col("s.labels_sorted")).alias("labels_text"),
        F.timestamp_micros("at").alias("ts"), "value",
        (F.col("before") + F.coalesce("middle", F.lit(0.0))).alias("expected"),
        low.alias("low"), high.alias("high"), ((value < low) | (value > high)).alias("is_anomaly"))
