"""A small hand-made basket history and the marts it must produce.

The rows are made up for the test.  Every row comes from one load, so the
latest-row rule falls through to the tie-breakers.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlake.model import RAW_SPECS
from basketlake.plans import layers
from tests.helpers import rows_of

LOADED = dt.datetime(2026, 1, 4, 3, 0, 0)

DEPARTMENTS = [(1, "fresh"), (2, "pantry"), (3, "home")]
AISLES = [(10, "fruit"), (11, "greens"), (20, "pasta"), (30, "cookware")]
# Product 900 names an aisle that does not exist.
PRODUCTS = [(100, "Apple", 10, 1), (101, "Pear", 10, 1), (102, "Kale", 11, 1),
            (200, "Penne", 20, 2), (300, 'Pan 9", round', 30, 3), (900, "Stray", 99, 1)]
# Order 4 has no lines; order 7 is landed twice.
ORDERS = [(1, 1, "prior", 1, 0, 9, None), (2, 1, "prior", 2, 2, 10, 9.0),
          (3, 1, "prior", 3, 0, 9, 26.0), (4, 1, "train", 4, 3, 12, 3.0),
          (5, 2, "prior", 1, 1, 18, None), (6, 3, "prior", 1, 2, 10, None),
          (7, 3, "prior", 2, 0, 9, 5.0), (7, 3, "prior", 2, 0, 9, 5.0)]
# Order 8 does not exist; one line of order 7 is landed twice.
LINES = [(1, 100, 1, 0), (1, 200, 2, 0), (2, 100, 1, 1), (2, 101, 2, 0), (2, 102, 3, 0),
         (3, 200, 1, 1), (5, 300, 1, 0), (6, 101, 1, 0), (6, 900, 2, 0), (7, 100, 1, 0),
         (7, 100, 1, 0), (8, 100, 1, 0)]


def _raw(spark, name, rows):
    spec = RAW_SPECS[name]
    cols = ", ".join(spec.ddl.split(", ")[: len(spec.columns)])
    df = spark.createDataFrame(rows, cols)
    return df.withColumns({"load_id": F.lit("L1"), "loaded_at": F.lit(LOADED)})


@pytest.fixture(scope="module")
def example(spark):
    raw = {"departments": _raw(spark, "departments", DEPARTMENTS),
           "aisles": _raw(spark, "aisles", AISLES),
           "products": _raw(spark, "products", PRODUCTS),
           "shop_orders": _raw(spark, "shop_orders", ORDERS),
           "order_lines": _raw(spark, "order_lines", LINES)}
    s = layers.silver(raw)
    g = layers.gold(s.fact)
    return s, g, layers.mart_layer(g)


def test_line_counts(example):
    s, _, _ = example
    assert s.order_lines.count() == 11
    assert s.lines_enriched.count() == 10
    assert s.fact.count() == 9


def test_product_mart(example):
    _, _, m = example
    assert rows_of(m.product_mart) == sorted([
        (100, "Apple", 1, "fresh", 3, 2, 0.6667, 2, 2),
        (101, "Pear", 1, "fresh", 2, 1, 0.5, 3, 3),
        (102, "Kale", 1, "fresh", 1, 1, 1.0, 1, 1),
        (200, "Penne", 2, "pantry", 2, 1, 0.5, 1, 3),
        (300, 'Pan 9", round', 3, "home", 1, 0, 0.0, 1, 5)], key=repr)


def test_department_mart(example):
    _, _, m = example
    assert rows_of(m.department_mart) == sorted([
        ("fresh", 1, 6, 3, 0.6667, "High", 1),
        ("pantry", 2, 2, 1, 0.5, "Medium", 1),
        ("home", 3, 1, 1, 0.0, "Low", 1)], key=repr)


def test_aisle_mart(example):
    _, _, m = example
    assert rows_of(m.aisle_mart) == sorted([
        (10, "fruit", "fresh", 4, 3, 0.6, 2),
        (11, "greens", "fresh", 1, 1, 1.0, 1),
        (20, "pasta", "pantry", 2, 1, 0.5, 3),
        (30, "cookware", "home", 1, 0, 0.0, 4)], key=repr)


def test_time_mart(example):
    _, _, m = example
    assert rows_of(m.time_mart) == sorted([
        (0, "Saturday", 9, 3, 1.33, "Peak", 1),
        (1, "Sunday", 18, 1, 1.0, "Low", 3),
        (2, "Monday", 10, 2, 2.0, "High", 2)], key=repr)


def test_user_mart(example):
    _, _, m = example
    assert rows_of(m.user_mart) == sorted([
        (1, 3, 6, 1.67, 26.0, 4, 2.0, 13.25, "Occasional", 1, 1),
        (2, 1, 1, 1.0, None, 1, 1.0, None, "Occasional", 3, 3),
        (3, 2, 2, 1.0, 5.0, 2, 1.0, 5.0, "Occasional", 2, 2)], key=repr)
