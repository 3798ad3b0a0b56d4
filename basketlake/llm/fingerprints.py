"""Document fingerprints by consistent weighted sampling.

A text is a set of words, weighted by how often each occurs.  Every sample of a
fingerprint draws two gamma variables and a uniform one for each word, all from the word's
hash, and picks the word with the smallest value.  A word's value depends on its weight in
steps, chosen so that two texts pick the same word and step with a probability of exactly
their generalised Jaccard similarity: the sum of the smaller weights over that of the
larger.  The share of equal samples therefore estimates it.

Everything is built from Spark's own functions.  Texts are shuffled once by ``doc_id``;
counting words and taking minima need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.llm.batches import documents, stored

#: Samples of a fingerprint: ``GROUPS`` rows of ``EACH`` samples for each word.
GROUPS = 3
EACH = 8
SAMPLES = GROUPS * EACH


def words(text: Column) -> Column:
    """Words between single spaces or line feeds; a text without any is one word."""
    return F.split(_spaced(text), " ")


def _spaced(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(" "))


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number in (0, 1) from some bits of a hash."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def _samples(weights: list[str]) -> list[Column]:
    """For each weight column and sample, a long to minimise over words.

    Its upper half orders by the word's value, its lower half names the word and the step.
    """
    found = []
    for i in range(EACH):
        first = F.xxhash64("term", F.col("part") * EACH + i)
        second = F.xxhash64(first)
        scale = -F.log(_uniform(first, 0, 32) * _uniform(first, 32, 32))
        chance = F.log(-F.log(_uniform(second, 0, 24) * _uniform(second, 24, 24)))
        shift = _uniform(second, 48, 16)
        for weight in weights:
            step = F.floor(F.col(weight) / scale + shift)
            value = chance - scale * (step - shift + 1)
            # Values lie between -100 and 4, whatever the hashes; null without the word.
            order = ((value + 128) * float(1 << 23)).cast("long")
            name = F.xxhash64("term", step).bitwiseAND(F.lit(0xFFFFFFFF))
            found.append(F.min(F.shiftleft(order, 32).bitwiseOR(name)).alias(f"{weight}_{i}"))
    return found


def signatures(counts: DataFrame, weights: list[str], facts: int = 0) -> DataFrame:
    """Fingerprints (arrays of longs) of texts given as weighted words.

    ``counts`` has ``doc_id``, ``term`` (a hash) and counts in the columns ``weights``; a
    count of 0 means that the text lacks the word.  One row per ``doc_id``, with a column for
    each of ``weights``.

    ``counts`` may also carry ``facts`` longs about each text, as rows without any weight:
    ``term`` is then the value and the column ``fact`` its number from 1, which is 0 for
    words.  They come back in the columns ``fact_1``, ``fact_2`` and so on.
    """
    names = [f"fact_{k + 1}" for k in range(facts)]
    logs = [F.when(F.col(w) > 0, F.log(w)).alias(w) for w in weights]
    rows = counts.select("doc_id", "term", *logs, *["fact"] * bool(facts), F.explode(
        F.array(*map(F.lit, range(GROUPS)))).alias("part"))
    rows = rows.groupBy("doc_id", "part").agg(*_samples(weights), *[
        F.max(F.when(F.col("fact") == k + 1, F.col("term"))).alias(name)
        for k, name in enumerate(names)])
    low = [F.array(*[F.col(f"{w}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(EACH)])
           for w in weights]
    return rows.groupBy("doc_id").agg(*[
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", x.alias("s")))),
                              lambda row: row["s"])).alias(w) for w, x in zip(weights, low)],
        *[F.max(name).alias(name) for name in names])


def likeness(a: str, b: str) -> Column:
    """The share of equal samples of two fingerprint columns."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / SAMPLES


def as_text(signature: str) -> Column:
    """A fingerprint as hexadecimal digits, eight per sample."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def followers(docs: DataFrame) -> DataFrame:
    """Which document comes next by descending ``doc_id``; after the last, the first.

    ``doc_id``, ``half`` (of its characters) and ``next_id``.  Only ids and lengths are
    sorted, in ranges; a table with one row per range links the ranges.
    """
    ids = docs.groupBy("doc_id").agg(F.floor(F.max(F.length("text")) / 2).alias("half"))
    ids = stored(ids.repartitionByRange(F.col("doc_id").desc()).select(
        "*", F.spark_partition_id().alias("range")), "document-ids")
    ranges = ids.groupBy("range").agg(F.max("doc_id").alias("top"))
    every = Window.orderBy("range")
    ranges = ranges.select("range", F.coalesce(
        F.lead("top").over(every), F.first("top").over(every)).alias("after"))
    within = Window.partitionBy("range").orderBy(F.col("doc_id").desc())
    # One row per range of a shuffle is few by that shuffle's number of tasks.
    return ids.withColumn("next_id", F.lead("doc_id").over(within)).join(
        F.broadcast(ranges), "range").select(
        "doc_id", "half", F.coalesce("next_id", "after").alias("next_id"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edit replaces the second half of the characters (rounded down) by as many of the
    next document's first ones, or all it has.  ``near_edited`` and ``near_next`` say how
    alike the document's fingerprint is to that of its edit and of the next document.  Equal
    texts have equal fingerprints; a null text is empty.  Other columns are not kept.  Rows
    without a ``doc_id`` are left out.  Of rows that share one, the longest text counts, and
    of equally long ones the last in order.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = followers(docs)
    docs = docs.groupBy("doc_id").agg(
        F.max(F.struct(F.length("text").alias("size"), "text")).alias("row")).select(
        "doc_id", "row.text")
    heads = docs.join(order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("of"),
                                   "half"), "doc_id")
    heads = heads.select(F.col("of").alias("doc_id"), F.expr("left(text, half)").alias("head"))
    size = F.length("text")
    both = docs.join(heads, "doc_id").select(
        "doc_id", "text", "head", size.alias("n_chars"),
        F.expr("left(text, length(text) - floor(length(text) / 2))").alias("stays"))
    # Text and edit share the words before the last space of what stays.
    both = both.withColumn("open", F.length(F.substring_index(
        _spaced(F.col("stays")), " ", -1)))
    cut = F.length("stays") - F.col("open")
    digest = F.sha2(F.concat("stays", "head"), 256)
    both = both.select(
        "doc_id",
        F.when(cut > 0, words(F.substring("text", F.lit(1), cut - 1))).otherwise(
            F.array().cast("array<string>")).alias("shared"),
        words(F.substring("text", cut + 1, size)).alias("own"),
        words(F.concat(F.substring("stays", cut + 1, size), "head")).alias("changed"),
        # The length and the digest, as five longs in hexadecimal.
        F.transform(F.sequence(F.lit(0), F.lit(4)), lambda k: F.substring(
            F.concat(F.lpad(F.hex("n_chars"), 16, "0"), digest), k * 16 + 1, F.lit(16))
                    ).alias("facts"))
    # A text's facts travel as rows beside its words: the text is read only once, and no
    # row of a word carries them.
    terms = both.select(
        "doc_id", F.size("shared").alias("a"),
        (F.size("shared") + F.size("own")).alias("b"),
        (F.size("shared") + F.size("own") + F.size("changed")).alias("c"),
        F.posexplode(F.concat("shared", "own", "changed", "facts")).alias("i", "word"))
    i, is_word = F.col("i"), F.col("i") < F.col("c")
    counts = terms.groupBy(
        "doc_id", F.when(is_word, F.xxhash64("word")).otherwise(
            F.conv("word", 16, -10).cast("bigint")).alias("term"),
        F.when(is_word, 0).otherwise(i - F.col("c") + 1).alias("fact")).agg(
        F.count_if(i < F.col("b")).alias("text"),
        F.count_if(is_word & ((i < F.col("a")) | (i >= F.col("b")))).alias("edited"))
    prints = stored(signatures(counts, ["text", "edited"], facts=5), "fingerprints")
    nearby = prints.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next"))
    edited = [F.lpad(F.hex(f"fact_{k}"), 16, "0") for k in range(2, 6)]
    return prints.join(order.select("doc_id", "next_id"), "doc_id").join(
        nearby, "next_id").select(
        "doc_id", F.col("fact_1").alias("n_chars"),
        F.lower(F.concat(*edited)).alias("edited_sha256"),
        as_text("text").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"), likeness("text", "next").alias("near_next"))


def edited_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of a folder, and of their edited texts."""
    return edited_fingerprints(documents(spark, folder))
