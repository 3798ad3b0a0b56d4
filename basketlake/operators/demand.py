"""How many order lines each product will have next week.

Two simple forecasts are blended: the product's lines of last week, and its share of all lines
over recent weeks applied to last week's total.  How much the first one counts is learned over
all products from the weeks before, by least squares.  With two forecasts the best blend has
a closed form, so it comes from running sums over one row per week, inside Spark's own plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

RECENT_WEEKS = 8


def weekly_lines(fact: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Lines per product and week, without gaps from the first week to the one after the last.

    An order belongs to the Monday on or before its first landing.  ``place`` counts weeks
    from 0; the coming week has NULL lines.
    """
    landed = (raw_orders.groupBy("order_id")
              .agg(F.to_date(F.date_trunc("week", F.min("loaded_at"))).alias("week")))
    counted = (fact.select("order_id", "product_id").join(landed, "order_id")
               .groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("lines")))
    ends = counted.agg(F.min("week").alias("first"), F.max("week").alias("last"))
    grid = (counted.select("product_id").distinct().join(F.broadcast(ends))
            .select("product_id", "last", F.posexplode(F.sequence(
                F.col("first"), F.date_add("last", 7), F.expr("INTERVAL 7 DAYS"))).alias("place", "week")))
    return (grid.join(counted, ["product_id", "week"], "left")
            .select("product_id", "week", "place",
                    F.when(F.col("week") <= F.col("last"), F.coalesce("lines", F.lit(0))).alias("lines")))


def demand_forecast(weekly: DataFrame) -> DataFrame:
    """Each product's expected lines for the weeks from the ninth on and for the coming one.

    A forecast uses only lines of earlier weeks.  With fewer than nine weeks only the coming
    week gets one, from the weeks there are.
    """
    def last_and_recent(lines: str, by: WindowSpec) -> tuple[Column, Column]:
        return F.lag(lines).over(by), F.sum(lines).over(by.rowsBetween(-RECENT_WEEKS, -1))

    # Totals and blends have one row per week.
    weeks = Window.orderBy("place")
    last_total, recent_total = last_and_recent("total", weeks)
    totals = (weekly.groupBy("place").agg(F.sum("lines").alias("total"))
              .select("place", F.try_divide(last_total, recent_total).alias("pace")))
    last, recent = last_and_recent("lines", Window.partitionBy("product_id").orderBy("place"))
    seen = (weekly.withColumns({"last": last, "recent": recent})
            .where((F.col("place") >= RECENT_WEEKS) | F.col("lines").isNull())
            .join(F.broadcast(totals), "place")
            .withColumn("steady", F.col("recent") * F.coalesce("pace", F.lit(0.0))))
    lead = F.col("last") - F.col("steady")
    earlier = weeks.rowsBetween(Window.unboundedPreceding, -1)
    best = F.try_divide(F.sum("gain").over(earlier), F.sum("spread").over(earlier))
    blends = (seen.groupBy("place")
              .agg(F.sum(lead * (F.col("lines") - F.col("steady"))).alias("gain"),
                   F.sum(lead * lead).alias("spread"))
              .select("place", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(best, F.lit(0.0))))
                      .alias("blend")))
    return (seen.join(F.broadcast(blends), "place")
            .select("product_id", "week", "lines",
                    (F.col("steady") + F.col("blend") * lead).alias("forecast")))
