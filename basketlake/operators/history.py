"""Questions about what is bought again, what is bought together, and what went missing.

The order-line fact holds one row per order and product.  Every window here runs over one
user's orders, one product's versions, or rows that were counted first, so a product that
is in most baskets never fills one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.expr import flag, weekday_name
from basketlake.model import RAW_SPECS
from basketlake.operators.conform import bounded_broadcast
from basketlake.operators.dedupe import dedupe_latest
from basketlake.operators.frames import dealt_by

CHANCE_FEATURES = ["share_odds", "orders_since", "history"]


def department_share_by_day(fact: DataFrame) -> DataFrame:
    """Each department's share of the lines of each weekday; NULL is a weekday of its own."""
    lines = (fact.groupBy("order_dow", "department_id", "department")
             .agg(F.count(F.lit(1)).alias("lines")))
    day = Window.partitionBy("order_dow")
    return lines.select("order_dow", weekday_name("order_dow").alias("day_of_week"),
                        "department_id", "department", "lines",
                        (F.col("lines") / F.sum("lines").over(day)).alias("share"))


def unmatched_lines(lines: DataFrame, products: DataFrame, aisles: DataFrame,
                    departments: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicated lines that the fact's joins drop, with the first reason that applies.

    ``products`` has one row per product.  The dimensions meet on the catalogue, not on the
    lines, so the lines are joined twice only: to products and to orders.
    """
    def known(df: DataFrame, key: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).distinct()

    catalogue = (products.select("product_id", "aisle_id", "department_id")
                 .join(known(aisles, "aisle_id").withColumn("_aisle", F.lit(True)),
                       "aisle_id", "left")
                 .join(known(departments, "department_id").withColumn("_department", F.lit(True)),
                       "department_id", "left")
                 .select("product_id", F.lit(True).alias("_product"), "_aisle", "_department"))
    placed = known(orders, "order_id").withColumn("_order", F.lit(True))
    reason = (F.when(F.col("_product").isNull(), "unknown_product")
              .when(F.col("_aisle").isNull(), "unknown_aisle")
              .when(F.col("_department").isNull(), "unknown_department")
              .when(F.col("_order").isNull(), "unknown_order"))
    return (lines.join(catalogue, "product_id", "left").join(placed, "order_id", "left")
            .select(*[F.col(c) for c in RAW_SPECS["order_lines"].all_columns],
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def product_versions(products: DataFrame) -> DataFrame:
    """Every version of each product, with the span of load times in which it held.

    Of the rows that a load time brings for a product, the latest-row rule keeps one.  A
    version starts where the kept values differ from those before; NULL equals NULL.
    """
    spec = RAW_SPECS["products"]
    values = F.struct(*spec.tie_breakers)
    by_time = Window.partitionBy("product_id").orderBy("loaded_at")
    return (dedupe_latest(products, ("product_id", "loaded_at"), spec.tie_breakers)
            .withColumns({"_before": F.lag(values).over(by_time),
                          "_nth": F.row_number().over(by_time)})
            .where((F.col("_nth") == 1) | ~F.col("_before").eqNullSafe(values))
            .select(*spec.columns, F.col("loaded_at").alias("valid_from"),
                    F.lead("loaded_at").over(by_time).alias("valid_to")))


def rebuy_intervals(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: the days between neighbouring purchases by one user, mean and median.

    An order's day is the sum of its user's gaps up to it.  Equal intervals of a product are
    counted before the exact median is taken, so its state is one entry per number of days.
    """
    upto = Window.partitionBy("user_id").orderBy("order_number")
    days = (orders.where(F.col("order_number").isNotNull())
            .select("order_id", F.coalesce(
                F.sum(F.col("days_since_prior_order").cast("double")).over(upto),
                F.lit(0.0)).alias("day")))
    bought = Window.partitionBy("user_id", "product_id").orderBy("day")
    gaps = (fact.where(F.col("order_number").isNotNull())
            .select("order_id", "user_id", "product_id", "product_name")
            .join(days, "order_id")
            .withColumn("gap", F.col("day") - F.lag("day").over(bought))
            .where(F.col("gap").isNotNull()))
    counted = (gaps.groupBy("product_id", "product_name", "gap")
               .agg(F.count(F.lit(1)).alias("n")))
    return (counted.groupBy("product_id", "product_name")
            .agg(F.sum("n").alias("intervals"),
                 (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("mean_days"),
                 F.percentile("gap", 0.5, F.col("n")).alias("median_days")))


def frequent_sets(fact: DataFrame, least: int) -> DataFrame:
    """Every set of products that at least ``least`` baskets hold all of, with their number.

    Baskets are cut down to products that are frequent alone, which leaves many of them
    equal; equal ones are counted once.  Sets then grow by one product at a time, each
    followed through the baskets by the products it can still gain, rarest first.  Only
    counts are shuffled, so the work grows with the baskets and needs little memory.
    """
    lines = fact.select("order_id", "product_id").where(F.col("product_id").isNotNull())
    single = (lines.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("freq"))
              .where(F.col("freq") >= least).persist())
    by_rarity = F.array_sort(F.collect_set(F.struct("freq", "product_id")))
    baskets = (lines.join(bounded_broadcast(single), "product_id").groupBy("order_id")
               .agg(by_rarity["product_id"].alias("more"))
               .groupBy("more").agg(F.count(F.lit(1)).alias("n")))
    # Few bytes that many rows are made from, once for every size of set.
    baskets = dealt_by(baskets, "more").persist()
    sizes = [single.select(F.array("product_id").alias("items"), "freq")]
    held = baskets.withColumn("items", F.array().cast(sizes[0].schema["items"].dataType))
    while not sizes[-1].isEmpty():
        longer = held.select("items", "more", "n", F.posexplode("more").alias("at", "next"))
        held = (longer.select(F.array_append("items", F.col("next")).alias("items"), "n",
                              F.slice("more", F.col("at") + 2, F.size("more")).alias("more"))
                .join(bounded_broadcast(sizes[-1].select("items")), "items", "left_semi")
                .where(F.size("more") > 0))
        grown = held.select("n", F.explode("more").alias("next"), "items")
        sizes.append(grown.groupBy(F.array_append("items", F.col("next")).alias("items"))
                     .agg(F.sum("n").alias("freq")).where(F.col("freq") >= least).persist())
    baskets.unpersist()
    return reduce(DataFrame.unionByName, sizes)


def basket_rules(fact: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Rules "who buys the antecedent also buys the consequent" from every frequent product set.

    A set is frequent when at least ``min_support`` of the baskets hold all of it.  Each
    frequent set of two or more products gives one rule per product as the consequent.
    """
    n = fact.select("order_id").distinct().count()
    least = max(1, math.ceil(Decimal(str(min_support)) * n))
    sets = frequent_sets(fact, least).select(F.array_sort("items").alias("items"), "freq")
    rules = (sets.where(F.size("items") > 1)
             .select("items", F.col("freq").alias("orders"), F.explode("items").alias("consequent"))
             .withColumn("_rest", F.array_remove("items", F.col("consequent"))))
    rest = sets.select(F.col("items").alias("_rest"), F.col("freq").alias("_rest_orders"))
    single = (sets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_single_orders")))
    confidence = F.col("orders") / F.col("_rest_orders")
    return (rules.join(rest, "_rest").join(single, "consequent")
            .select(F.array_join(F.col("_rest").cast("array<string>"), ",").alias("antecedent"),
                    "consequent", "orders", (F.col("orders") / F.lit(n)).alias("support"),
                    confidence.alias("confidence"),
                    (confidence / (F.col("_single_orders") / F.lit(n))).alias("lift")))


# --- the next basket -------------------------------------------------------------------

def numbered_lines(fact: DataFrame) -> DataFrame:
    """Fact lines with their order's place counted from the user's last order, which is 1."""
    every = Window.partitionBy("user_id")
    newest = every.orderBy(F.desc("order_number"), F.desc("order_id"))
    return (fact.where(F.col("order_number").isNotNull() & F.col("order_id").isNotNull())
            .select("order_id", "product_id", "user_id", F.dense_rank().over(newest).alias("place"))
            .withColumns({"n_orders": F.max("place").over(every),
                          "last_order": F.max(F.when(F.col("place") == 1, F.col("order_id")))
                          .over(every)}))


def purchase_histories(lines: DataFrame, *targets: int) -> DataFrame:
    """One row per target, user and product bought before the user's order at place ``target``.

    Features use only orders before that one; ``bought`` tells whether it has the product.
    Place 0 is the order still to come.
    """
    def seen_from(target: int) -> Column:
        before = F.col("place") > target
        return F.struct(F.lit(target).alias("target"), F.count_if(before).alias("_times"),
                        F.min(F.when(before, F.col("place"))).alias("_latest"),
                        flag(F.max(F.col("place") == target)).alias("bought"))

    history = F.col("_n") - F.col("target")
    odds = F.log((F.col("_times") + 0.5) / (history - F.col("_times") + 0.5))
    return (lines.groupBy("user_id", "product_id")
            .agg(F.max("n_orders").alias("_n"), F.max("last_order").alias("order_id"),
                 F.array(*[seen_from(t) for t in targets]).alias("_seen"))
            .select("user_id", "product_id", "order_id", "_n", F.inline("_seen"))
            .where(F.col("_times") > 0)
            .select("target", "user_id", "product_id", "order_id", "bought",
                    (F.col("_times") / history).alias("share"), odds.alias("share_odds"),
                    F.log((F.col("_latest") - F.col("target")).cast("double")).alias("orders_since"),
                    F.log(history.cast("double")).alias("history")))


def forecast_next_basket(fact: DataFrame, stored: Callable[[DataFrame], DataFrame] = DataFrame.persist
                         ) -> tuple[DataFrame, DataFrame]:
    """Chances that a user's next order has each product the user bought before.

    Returns the forecast of every user's last order, which is held out, with the outcome in
    ``bought``; and the forecast of the order to come.  A logistic regression on how often,
    how lately and over how many orders the user bought the product learns from the order
    before the held-out one.  Without such orders the chance is the share of earlier orders.

    ``stored`` keeps the purchase histories, which are read several times.  Many are equal:
    the regression reads each distinct one once, weighted by their number.
    """
    histories = stored(purchase_histories(numbered_lines(fact), 0, 1, 2))
    past = (histories.where(F.col("target") == 2)
            .groupBy(*CHANCE_FEATURES, F.col("bought").cast("double").alias("label"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    features = VectorAssembler(inputCols=CHANCE_FEATURES, outputCol="features")
    model = None
    if not past.isEmpty():
        model = LogisticRegression(regParam=1e-4, weightCol="weight").fit(features.transform(past))

    def scored(target: int) -> DataFrame:
        rows = histories.where(F.col("target") == target)
        if model is None:
            return rows.withColumn("score", F.col("share"))
        chance: Column = vector_to_array("probability")[1]
        return model.transform(features.transform(rows)).withColumn("score", chance)

    return (scored(1).select("user_id", "product_id", "order_id", "score", "bought"),
            scored(0).select("user_id", "product_id", "score"))
