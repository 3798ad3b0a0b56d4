"""Rules and dashboard panels on given tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from basketlake.operators import quality
from basketlake.plans import layers
from tests.helpers import rows_of
from tests import test_worked_example


example = test_worked_example.example


def test_one_fault_per_rule_kind(example):
    """Faults are put into correct tables for the test."""
    _, gold, marts = example
    tables = {**gold.tables(), **marts.tables()}
    assert quality.run_rules(tables).where("not passed").count() == 0
    assert quality.run_rules(tables).count() == 43
    users = tables["user_mart"]
    products = tables["product_mart"]
    tables["user_mart"] = users.withColumn(
        "user_segment", F.when(F.col("user_id") == 1, "Frequent").otherwise(F.col("user_segment")))
    tables["product_mart"] = products.unionByName(products.where("product_id = 100")).withColumns({
        "product_name": F.when(F.col("product_id") != 101, F.col("product_name")),
        "reorder_rate": F.when(F.col("product_id") == 300, 1.5).otherwise(F.col("reorder_rate"))})
    failed = quality.run_rules(tables).where("not passed").drop("passed")
    assert rows_of(failed) == sorted([
        ("product_mart", None, "assertion", 1), ("product_mart", "product_id", "unique", 1),
        ("product_mart", "product_name", "not_null", 1),
        ("user_mart", None, "assertion", 1),
        ("user_mart", "user_segment", "accepted_values", 1)], key=repr)
