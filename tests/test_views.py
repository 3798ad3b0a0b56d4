"""Mart views over gold tables without rows, and the values of the stored layers."""

from __future__ import annotations

import os

import pytest

from basketlake.model import GOLD_SPECS
from basketlake.plans import basket_jobs as bj
from basketlake.plans import basket_sql as bs
from basketlake.plans import layers, refresh, views
from basketlake.sources.storage import Warehouse
from basketlake.sources.tables import read_raw_tables
from tests.helpers import duck, rows_of, sql_rows
from tests.test_sql_agreement import RAW


def test_views_can_be_read_over_empty_gold_tables_and_follow_them(spark, data_dir, scratch):
    raw = read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, scratch)

    def write(tables):
        for name, df in layers.gold(layers.silver(tables).fact).tables().items():
            wh.write(df, f"gold/{name}", GOLD_SPECS[name].partition_by)

    write(raw | {"order_lines": raw["order_lines"].where("false")})
    assert {r.view_name: r.rows for r in views.register_mart_views(spark, wh).collect()} == dict.fromkeys(
        refresh.MART_NAMES, 0)
    write(raw)
    assert rows_of(spark.table("time_mart")) == rows_of(
        bj.time_mart_job(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("name, sql", [
    ("gold_tables_write", bs.GOLD_TABLES_WRITE_SQL), ("stage_gold_copies", bs.STAGE_GOLD_COPIES_SQL),
    ("build_silver", bs.BUILD_SILVER_SQL), ("silver_base_tables", bs.SILVER_BASE_TABLES_SQL)])
def test_stored_layers_match_their_sql(spark, data_dir, scratch, name, sql):
    folder = os.path.join(data_dir, "sf0.001")
    df = getattr(refresh, name)(spark, folder, Warehouse(spark, scratch))
    assert rows_of(df) == sql_rows(duck(folder, RAW), sql)[1]


def test_product_upserts_and_aisle_spread_match_their_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duck(folder, RAW)
    assert rows_of(refresh.upsert_products(spark, folder)) == sql_rows(con, bs.UPSERT_PRODUCTS_SQL)[1]
    assert rows_of(bj.aisle_department_spread_job(spark, folder)) == sql_rows(
        con, bs.AISLE_DEPARTMENT_SPREAD_SQL)[1]
