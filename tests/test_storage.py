"""Stored tables: exact values, commits of other writers, and missing files."""

from __future__ import annotations

import os

import pytest

from basketlake.sources.storage import Warehouse


def test_partition_values_come_back_exactly(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [(1, ""), (2, None), (3, "a=b/c"), (4, "=")]
    wh.write(spark.createDataFrame(rows, "k INT, part STRING"), "t", ["part"])
    assert sorted(tuple(r) for r in wh.read("t").collect()) == rows


def test_commits_of_other_writers_are_seen(spark, scratch):
    first, second = Warehouse(spark, scratch), Warehouse(spark, scratch)
    old = first.write(spark.createDataFrame([(1,)], "k INT"), "t")
    second.write(spark.createDataFrame([("x",)], "v STRING"), "t")
    assert [tuple(r) for r in first.read("t").collect()] == [("x",)]
    assert [tuple(r) for r in second.read("t", old).collect()] == [(1,)]


def test_files_are_compressed_with_zstandard(spark, scratch):
    gen = Warehouse(spark, scratch).write(spark.createDataFrame([(1,)], "k INT"), "t")
    files = os.listdir(f"{scratch}/t/generation={gen}")
    assert [f for f in files if f.endswith(".zstd.parquet") or f.endswith(".zst.parquet")]


def test_missing_files_raise(spark, scratch):
    wh = Warehouse(spark, scratch)
    gen = wh.write(spark.createDataFrame([(1,)], "k INT"), "t")
    os.rename(f"{scratch}/t/generation={gen}", f"{scratch}/elsewhere")
    with pytest.raises(FileNotFoundError, match="missing"):
        wh.read("t")
