"""Helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.sources.storage import shared_root

#: Characters of text that one numpy step holds at a time, unless a single row has more.
STEP_CHARS = 2_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    This cuts the lineage, and a lost executor costs no recomputation.
    """
    path = f"{shared_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_steps(batches: Iterator[pa.RecordBatch], place: int = 1,
               step_chars: int = STEP_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of Arrow batches with the texts of their column ``place``.

    A slice has at most ``step_chars`` bytes of text, or one row.
    """
    for batch in batches:
        values = batch.column(place)
        sizes = pc.binary_length(values).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > step_chars:
                yield batch.slice(start, i - start), values.slice(start, i - start).to_pylist()
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start), values.slice(start).to_pylist()


def where_text(docs: DataFrame, kept: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose texts ``kept`` accepts, with all their columns."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_steps(batches, place):
            yield batch.filter(pa.array(kept(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def numbered(df: DataFrame, order: Column) -> DataFrame:
    """Number the rows of ``df`` by ``order`` from 0, in the new column ``place``.

    Rows are sorted in ranges, each in a task of its own; a table with one row per range
    holds how many rows lie before it.  The result is stored.
    """
    ranges = stored(df.repartitionByRange(order).withColumn("range", F.spark_partition_id()), "ranges")
    before = ranges.groupBy("range").agg(F.count("*").alias("n_range")).select(
        "range", (F.sum("n_range").over(Window.orderBy("range")) - F.col("n_range")).alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(order))
    # One row per range of a shuffle is few by that shuffle's number of tasks.
    return stored(ranges.withColumn("within", within).join(F.broadcast(before), "range").select(
        *df.columns, (F.col("before") + F.col("within") - 1).alias("place")), "numbered")
