"""Reading the landed tables of a lakehouse folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.  Readers
return lazy DataFrames with the declared column order, so that column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.model import RAW_SPECS, RAW_TABLES, raw_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the five raw business tables, in its declared column order and types."""
    df = read_table(spark, folder, name)
    schema = raw_schema(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five raw business tables by name."""
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}


def raw_key(name: str) -> tuple[str, ...]:
    return RAW_SPECS[name].key
