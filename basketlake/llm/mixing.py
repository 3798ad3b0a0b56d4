"""Mixing sources to target weights by capped water-filling.

The words of a corpus are shared out among its sources by weight.  A source that would be
read more than ``MOST_EPOCHS`` times is clamped there, and what it can't take is shared among
the others, again by weight, until no source is above its limit.

A source's documents are then repeated: each as many whole times as the target allows, and
a sample of them once more.  The sample takes documents in the order of a seeded hash until
the target is reached.  Where it ends is found by summing words over ranges of hashes, first
coarse and then fine ones, so that not even the largest source is sorted or held in one
task.  The documents of the last fine range, hardly ever more than one, give the missing
share of their words.

Everything is built from Spark's own functions, and texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.llm.batches import documents, numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeating.
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
SEED = 17
#: Coarse ranges of hashes, and fine ranges in each.
RANGES = 4_096


def sized(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words) and the document's ``coarse`` and ``fine`` range."""
    spot = F.xxhash64("doc_id", F.lit(seed))
    return stored(docs.select(
        docs["doc_id"], docs["source"],
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.pmod(spot, F.lit(RANGES)).alias("coarse"),
        F.pmod(F.shiftright(spot, 32), F.lit(RANGES)).alias("fine")), "document-sizes")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
            most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words to take) for each source.

    Sources are ordered by code point, a null one last.  Each round shares what clamped
    sources leave among the open ones; only three totals per round reach the driver.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = numbered(sources, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limit = most_epochs * F.col("source_size")
    level, clamped = 0.0, -1
    while True:
        full = limit < level * weight
        now, taken, open_weight, total = sources.agg(
            F.count_if(full), F.sum(F.when(full, limit).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(weight)), F.sum("source_size")).first()
        if now == clamped or not open_weight:
            return sources.select("source", "source_size", F.least(
                limit.cast("double"), level * weight).alias("target"))
        clamped, level = now, (total - taken) / open_weight


def _crossing(words: DataFrame, spot: str) -> DataFrame:
    """The range of each source in which its running sum of words passes ``extra``.

    ``extra`` then holds what is missing before that range, and ``words`` what is in it.
    """
    before = F.sum("words").over(Window.partitionBy("of").orderBy(spot)) - F.col("words")
    return words.withColumn("before", before).where(
        (F.col("before") <= F.col("extra")) & (F.col("before") + F.col("words") > F.col("extra"))
    ).withColumn("extra", F.col("extra") - F.col("before")).drop("before")


def _of_source(sizes: DataFrame, facts: DataFrame) -> DataFrame:
    """Documents with the facts on their source, whose name is in ``of`` there."""
    return sizes.join(facts, sizes["source"].eqNullSafe(facts["of"]))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source) and ``taken``,
    in which repeated words count each time.  A null or text without words has size 0 and
    gives nothing; a null source is one of its own.  Rows with equal ids are taken alike.
    Runs with the same ``seed`` agree.  Other columns are neither read nor kept.
    """
    sizes = sized(docs, seed)
    goals = targets(sizes, weights, most_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = stored(goals.withColumn("whole", whole).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")
    extra = goals.select(F.col("source").alias("of"), "extra")
    words = F.sum("size").alias("words")
    coarse = _crossing(_of_source(sizes.groupBy("source", "coarse").agg(words), extra), "coarse")
    coarse = stored(coarse.select("of", "extra", F.col("coarse").alias("last")), "coarse-ranges")
    inside = _of_source(sizes, coarse).where("coarse = last")
    fine = _crossing(inside.groupBy("of", "last", "extra", "fine").agg(words), "fine")
    ends = fine.select("of", "last", F.col("fine").alias("last_fine"),
                       (F.col("extra") / F.col("words")).alias("share"))
    facts = goals.join(ends, goals["source"].eqNullSafe(ends["of"]), "left").drop("of")
    facts = stored(facts.withColumnRenamed("source", "of"), "source-shares")
    return _of_source(sizes, facts).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("whole") + _once_more()).cast("bigint").alias("taken"))


def _once_more() -> Column:
    """The words of a document that the sample takes."""
    spot = F.col("coarse") * RANGES + F.col("fine")
    last = F.col("last") * RANGES + F.col("last_fine")
    return F.when(spot < last, F.col("size")).when(
        spot == last, F.floor(F.col("size") * F.col("share"))).otherwise(0)


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of a folder."""
    return mix(documents(spark, folder))
