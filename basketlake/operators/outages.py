"""Spans in which a monitored series was silent or unhealthy.

A span needs each sample's neighbour, but a series may run for years.  Samples are therefore
sorted within one series and day, and every day also gets the last sample before it, so no
task holds more than a day of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.metrics import MICROS, SERIES, labels_text

DAY_US = 86_400 * MICROS
#: Metrics that report trouble with the value 0, and those that do with any above 0.
BAD_AT_ZERO = ("ready", "config_last_reload_successful", "dwh_exporter_last_reload_successful")
BAD_ABOVE_ZERO = ("objstore_drives_offline",)


def _unhealthy() -> Column:
    return ((F.col("metric").isin(*BAD_AT_ZERO) & (F.col("value") == 0))
            | (F.col("metric").isin(*BAD_ABOVE_ZERO) & (F.col("value") > 0)))


def metric_outages(samples: DataFrame, max_silence_s: int = 60) -> DataFrame:
    """Every silent or unhealthy span of each series, with its start and end.

    A series is silent between neighbouring samples more than ``max_silence_s`` apart, and
    after its last sample if the table goes on for longer than that.  It is unhealthy from
    the first bad sample to the next good one, whatever the silence between.  A span that
    hasn't ended has no end.  NaN samples are ignored; of samples at one time the largest
    value counts; the order of arrival doesn't matter.
    """
    seen = (samples.where(~F.isnan("value"))
            .select("metric", "job", "instance", F.array_sort("labels").alias("labels_sorted"),
                    F.unix_micros("ts").alias("at"), "value")
            .groupBy(*SERIES, "at").agg(F.max("value").alias("value"))
            .withColumns({"bad": _unhealthy(), "day": F.floor(F.col("at") / DAY_US)}))
    last = seen.groupBy(*SERIES, "day").agg(F.max(F.struct("at", "bad")).alias("last"))
    next_day = F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    last = last.withColumn("next", next_day)
    carried = (last.where(F.col("next").isNotNull())
               .select(*SERIES, F.col("next").alias("day"), "last.at", "last.bad", F.lit(True).alias("old")))
    rows = seen.select(*SERIES, "day", "at", "bad", F.lit(False).alias("old")).unionByName(carried)
    within = Window.partitionBy(*SERIES, "day").orderBy("at")
    rows = rows.withColumns({"before": F.lag("at").over(within), "was_bad": F.lag("bad").over(within)})
    rows = rows.where(~F.col("old"))

    limit = max_silence_s * MICROS
    silent = F.lit("silent").alias("reason")
    gaps = rows.where(F.col("at") - F.col("before") > limit).select(
        *SERIES, silent, F.col("before").alias("start"), F.col("at").alias("end"))
    table_end = samples.agg(F.max(F.unix_micros("ts"))).scalar()
    ended = last.where(F.col("next").isNull() & (table_end - F.col("last.at") > limit)).select(
        *SERIES, silent, F.col("last.at").alias("start"), F.lit(None).cast("bigint").alias("end"))
    # Only changes between good and bad are sorted by series.
    changes = rows.where(F.col("was_bad").isNull() | (F.col("was_bad") != F.col("bad")))
    runs = (changes.withColumn("end", F.lead("at").over(Window.partitionBy(*SERIES).orderBy("at")))
            .where("bad").select(*SERIES, F.lit("unhealthy").alias("reason"), F.col("at").alias("start"), "end"))
    return gaps.unionByName(ended).unionByName(runs).select(
        "metric", "job", "instance", labels_text(F.col("labels_sorted")).alias("labels_text"), "reason",
        F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"))
