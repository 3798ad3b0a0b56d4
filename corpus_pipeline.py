"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the documents its predecessor kept and
returns those it keeps, with the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import language_id, packing, quality, simhash
from basketlake.llm.batches import documents, stored

#: Languages to train on.
LANGUAGES = ("de", "en", "es", "fr")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be of the best grade: junk and abuse."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality.keep_good(docs, labels)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in other languages than ``LANGUAGES``, and those that mix languages."""
    return language_id.keep_languages(docs, LANGUAGES)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    return _only(docs, groups.where(F.col("doc_id") == F.col("component_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into full training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_languages),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stage's rows stored before the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
