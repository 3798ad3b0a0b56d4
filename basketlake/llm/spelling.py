"""Grouping spelling variants: words that differ by one letter.

A forward trie of all words has a node for each beginning, a reversed trie one for each
ending.  Nodes are numbered by a 64-bit hash of their letters, so tasks agree on the numbers
without exchanging the tries.  A word is then a set of pairs of integers: for every position
the node before it with the node that starts there, and with the node that starts one letter
later.  Two words that differ in one letter share a pair that skips it in both; a word that
lacks a letter of another one has a pair without a skip that equals the other's pair with
one.  These joins give all neighbours and no other words.

Words with the same pair differ in at most one letter, so there are no more of them than
letters in the alphabet, and neighbours are counted without listing any pairs of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.batches import numbered, stored

#: Latin letters, of which only A to Z are lower-cased.
LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is a variant of a neighbour that occurs at least this many times as often.
MORE_OFTEN = 10


def occurrences(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every whole run of so many letters; a null text has none."""
    runs = docs.select(docs["doc_id"], F.explode(F.regexp_extract_all(
        "text", F.lit(f"{LETTER}{{{least_length},}}"), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(plain, F.lower("word")).otherwise(
        F.translate("word", UPPER, LOWER)))


def node_pairs(words: DataFrame) -> DataFrame:
    """All pairs of trie nodes of numbered words (``place``, ``word``).

    ``skips`` says that a letter between the nodes is left out, ``first`` also that it
    differs from the one before it, so that words with a double letter meet only once.
    """
    i, skips = F.floor(F.col("step") / 2).cast("int"), F.col("step") % 2
    rows = words.select("place", "word", F.explode(
        F.sequence(F.lit(0), 2 * F.length("word"))).alias("step"))
    letter = F.substring("word", i + 1, F.lit(1))
    before = F.when(i > 0, F.substring("word", i, F.lit(1))).otherwise("")
    return rows.select(
        "place", F.xxhash64(F.substring("word", F.lit(1), i)).alias("head"),
        F.xxhash64(F.substring("word", i + skips + 1, F.length("word"))).alias("tail"),
        (skips == 1).alias("skips"), ((skips == 1) & (letter != before)).alias("first"))


def neighbours(words: DataFrame) -> DataFrame:
    """``place``, ``n_near`` and the first neighbour (``up``) of each word that has any.

    ``up`` may be missing where no neighbour comes before the word.
    """
    pair = Window.partitionBy("head", "tail")
    place, skips, first = F.col("place"), F.col("skips"), F.col("first")
    met = node_pairs(words).select(
        "place", "skips", "first", F.count_if(skips).over(pair).alias("changed"),
        F.count_if(first).over(pair).alias("longer"),
        F.min(F.when(skips, place)).over(pair).alias("top_changed"),
        F.min(F.when(first, place)).over(pair).alias("top_longer"),
        F.min(F.when(~skips, place)).over(pair).alias("shorter"))
    shorter = F.when(first, F.col("shorter"))
    near = F.when(skips, F.col("changed") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("longer"))
    # A word that is the first of its own pair has no neighbour before it there.
    changed = F.when(F.col("top_changed") < place, F.col("top_changed"))
    up = F.when(skips, F.least(changed, shorter)).otherwise(F.col("top_longer"))
    return met.select("place", near.alias("near"), up.alias("up")).where("near > 0").groupBy(
        "place").agg(F.sum("near").alias("n_near"), F.min("up").alias("up"))


def roots(links: DataFrame) -> DataFrame:
    """Follow links (``place``, ``up``) to their ends.

    Counts grow at each link, so chains are short; each round doubles the links it spans.
    """
    while True:
        after = links.select(F.col("place").alias("up"), F.col("up").alias("next"))
        links = stored(links.join(after, "up", "left").select(
            "place", F.coalesce("next", "up").alias("up"), F.col("next").isNotNull().alias("moved")),
            "roots")
        if links.where("moved").isEmpty():
            return links.select("place", F.col("up").alias("end"))
        links = links.drop("moved")


def group_variants(found: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                   more_often: int = MORE_OFTEN) -> DataFrame:
    """Which words are variants of more frequent ones.

    ``found`` has one row for each occurrence of a ``word``; nulls and other columns are
    ignored.  Words have at least ``least_length`` code points and ``least_count``
    occurrences.  Returns ``word``; its ``form``, the most frequent word that differs by one
    inserted, deleted or replaced code point, if that occurs at least ``more_often`` times as
    often (ties go to the first in code-point order); ``root``, where following forms ends;
    ``n``, ``n_near`` (how many words are that near) and ``form_n``.  No words give no rows.
    The work for a word grows with the square of its length.
    """
    words = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    # Frequent words come first, so the best of several is the one with the smallest number.
    words = numbered(words.where(F.col("n") >= least_count), F.struct(-F.col("n"), "word"))
    forms = words.select(F.col("place").alias("up"), F.col("word").alias("form"),
                         F.col("n").alias("form_n"))
    near = neighbours(words).join(forms, "up", "left")
    links = stored(words.join(near, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= more_often * F.col("n"), F.col(x)).alias(x)
          for x in ("up", "form", "form_n")]), "near-words")
    ends = roots(links.where("up IS NOT NULL").select("place", "up")).join(
        words.select(F.col("place").alias("end"), F.col("word").alias("root")), "end")
    return links.join(ends, "place", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
