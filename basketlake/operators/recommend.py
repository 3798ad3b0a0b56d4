"""Recommending products that a user has never bought, by matrix factorisation.

Alternating least squares gives every user and product a vector; their product says how
well the two go together.  That is combined with how often a product is bought at all, and
how much it counts is learned: each user's latest known order is predicted from those before
it with several weights, and the weight with the most hits is taken.

Users are scored in tasks against all products at once.  What goes to every task, the
products' vectors and counts, is bounded by the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.history import numbered_lines

RANK = 8
ITERATIONS = 5
#: How much the vectors may count beside a product's popularity.
WEIGHTS = (0.0, 0.1, 0.3, 1.0)
#: Numbers of users are dealt out in so many groups side by side.
GROUPS = 1_024
#: Scores that one numpy step holds at a time.
STEP_SCORES = 8_000_000


def _int_ids(ids: DataFrame, key: str, name: str) -> DataFrame:
    """A different small whole number for each distinct ``key``, without sorting all of them."""
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    return (ids.select(key).distinct().withColumn("_group", group)
            .select(key, (place * GROUPS + F.col("_group")).cast("int").alias(name)))


@dataclass
class Catalogue:
    """Every product's id, lines and vector, in the order of their ids."""

    products: np.ndarray
    popularity: np.ndarray
    vectors: np.ndarray

    def top(self, user: np.ndarray, owned: list[np.ndarray], weight: float, k: int
            ) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of each user's ``k`` best products that are not ``owned``.

        Products with equal scores come in the order of their ids.  A user with fewer
        products left gets places with a score of minus infinity.
        """
        fit = np.maximum(user @ self.vectors.T, 1e-3)
        score = self.popularity + weight * np.log(fit)
        for row, places in enumerate(owned):
            score[row, places] = -np.inf
        k = min(k, len(self.products))
        least = np.partition(score, -k, axis=1)[:, -k, None]
        found = np.empty((len(score), k), int)
        for row, near in enumerate(score >= least):
            places = np.flatnonzero(near)
            found[row] = places[np.argsort(-score[row, places], kind="stable")][:k]
        return found, np.take_along_axis(score, found, axis=1)


def purchases(fact: DataFrame) -> DataFrame:
    """How often each user bought each product: in the last order, the one before it, and earlier.

    ``several`` tells whether the user has more than one order.
    """
    return (numbered_lines(fact).groupBy("user_id", "product_id")
            .agg(F.count_if(F.col("place") == 1).alias("last"),
                 F.count_if(F.col("place") == 2).alias("second"),
                 F.count_if(F.col("place") > 2).alias("earlier"),
                 F.max(F.col("n_orders") > 1).alias("several")))


def _times(bought: DataFrame, times: Column) -> DataFrame:
    return bought.select("user_id", "product_id", times.cast("float").alias("times")).where("times > 0")


def learn(counts: DataFrame) -> tuple[Catalogue, DataFrame]:
    """The catalogue, and each user's vector with the places of the products bought.

    ``counts`` has a row for each user's product: ``user_id``, ``product_id`` and ``times``.
    """
    users, products = _int_ids(counts, "user_id", "_u"), _int_ids(counts, "product_id", "_p")
    known = counts.join(users, "user_id").join(products, "product_id")
    model = ALS(rank=RANK, maxIter=ITERATIONS, implicitPrefs=True, seed=1, userCol="_u", itemCol="_p",
                ratingCol="times").fit(known)
    factors = model.itemFactors.withColumnRenamed("id", "_p").join(products, "_p")
    rows = (counts.groupBy("product_id").agg(F.sum("times").alias("lines"))
            .join(factors, "product_id").orderBy("product_id").select("product_id", "lines", "features")
            .collect())
    popularity = np.log(np.array([r.lines for r in rows]))
    catalogue = Catalogue(np.array([r.product_id for r in rows]), popularity.astype(np.float32),
                          np.array([r.features for r in rows], np.float32))
    vectors = model.userFactors.withColumnRenamed("id", "_u").join(users, "_u")
    owned = counts.groupBy("user_id").agg(F.collect_list("product_id").alias("owned"))
    return catalogue, vectors.join(owned, "user_id").select("user_id", "features", "owned")


def _steps(batches: Iterator[pa.RecordBatch], catalogue: Catalogue
           ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
    """Slices of users with their vectors and the places of their products."""
    size = max(1, STEP_SCORES // len(catalogue.products))
    for whole in batches:
        for start in range(0, whole.num_rows, size):
            batch = whole.slice(start, size)
            user = np.array(batch["features"].to_pylist(), np.float32)
            owned = [np.searchsorted(catalogue.products, x) for x in batch["owned"].to_pylist()]
            yield batch, user, owned


def best_weight(catalogue: Catalogue, users: DataFrame, following: DataFrame, k: int) -> float:
    """The weight whose recommendations hold most products of the ``following`` orders."""
    next_order = following.groupBy("user_id").agg(F.collect_set("product_id").alias("next"))
    shared = users.sparkSession.sparkContext.broadcast(catalogue)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(len(WEIGHTS), int)
        for batch, user, owned in _steps(batches, shared.value):
            wanted = batch["next"].to_pylist()
            for i, weight in enumerate(WEIGHTS):
                found, score = shared.value.top(user, owned, weight, k)
                products = shared.value.products[found]
                hits[i] += sum(int((np.isin(own, want) & (s > -np.inf)).sum())
                               for own, want, s in zip(products, wanted, score))
        yield pa.RecordBatch.from_pydict({"weight": list(WEIGHTS), "hits": hits})

    hits = (users.join(next_order, "user_id").mapInArrow(run, "weight double, hits bigint")
            .groupBy("weight").agg(F.sum("hits").alias("hits")).collect())
    return min(hits, key=lambda r: (-r.hits, r.weight)).weight if hits else WEIGHTS[0]


def recommend(counts: DataFrame, users: DataFrame, weight: float, k: int) -> DataFrame:
    """The ``k`` best new products of each user in ``users``, learned from ``counts``."""
    schema = "user_id bigint, rank int, product_id bigint, score double"
    if counts.isEmpty():
        return counts.sparkSession.createDataFrame([], schema)
    catalogue, vectors = learn(counts)
    shared = counts.sparkSession.sparkContext.broadcast(catalogue)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, user, owned in _steps(batches, shared.value):
            found, score = shared.value.top(user, owned, weight, k)
            left = (score > -np.inf).ravel()
            n = found.shape[1]
            yield pa.RecordBatch.from_pydict({
                "user_id": np.repeat(batch["user_id"].to_numpy(), n)[left],
                "rank": np.tile(np.arange(1, n + 1, dtype=np.int32), len(found))[left],
                "product_id": shared.value.products[found].ravel()[left],
                "score": score.ravel()[left].astype(float)})

    return vectors.join(users, "user_id", "left_semi").mapInArrow(run, schema)


def recommend_new_products(fact: DataFrame, k: int = 10,
                           store: Callable[[DataFrame], DataFrame] = lambda df: df
                           ) -> tuple[DataFrame, DataFrame]:
    """Products each user is most likely to buy next among those never bought before.

    Returns recommendations for every held-out last order of the users with several, learned
    from all other orders, with the outcome in ``bought``; and those for all users' coming
    orders, learned from everything.  ``store`` writes the users' purchases and returns them
    as stored: they are read many times, while the fact is then read once.
    """
    bought = store(purchases(fact))
    last, second, earlier = F.col("last"), F.col("second"), F.col("earlier")
    before, held_out = _times(bought, earlier), bought.where("several AND last > 0")
    weight = WEIGHTS[0]
    if not before.isEmpty():
        weight = best_weight(*learn(before), bought.where("second > 0"), k)
    outcome = held_out.select("user_id", "product_id", F.lit(True).alias("_bought"))
    known = _times(bought, second + earlier + F.when(F.col("several"), 0).otherwise(last))
    tested = recommend(known, held_out, weight, k).join(outcome, ["user_id", "product_id"], "left")
    return (tested.select("user_id", "rank", "product_id", "score",
                          F.coalesce("_bought", F.lit(False)).alias("bought")),
            recommend(_times(bought, last + second + earlier), bought, weight, k))
