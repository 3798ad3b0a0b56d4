"""Writing pipelines: reruns, restarts, views over rewritten tables, incremental loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlake.plans import basket_jobs as bj
from basketlake.plans import layers, refresh
from basketlake.sources.storage import Warehouse
from basketlake.sources.tables import read_raw_tables
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_store_replaces_and_ignores_uncommitted(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.createDataFrame([(1, "a")], "k INT, v STRING"), "t")
    wh.write(spark.createDataFrame([(2, 3.5, "p")], "k INT, x DOUBLE, part STRING"), "t", ["part"])
    assert wh.read("t").columns == ["k", "x", "part"]
    assert [tuple(r) for r in wh.read("t").collect()] == [(2, 3.5, "p")]
    # Files of a generation that never committed stay invisible.
    (spark.createDataFrame([(9, 9.0, "p", "99999999999999999999-dead")],
                           "k INT, x DOUBLE, part STRING, generation STRING")
     .write.mode("append").partitionBy("generation", "part").parquet(wh.path("t")))
    assert [tuple(r) for r in wh.read("t").collect()] == [(2, 3.5, "p")]


def test_full_refresh_reruns_and_restarts_to_the_same_tables(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    first = rows_of(refresh.full_refresh(spark, folder, wh))
    assert first == rows_of(refresh.full_refresh(spark, folder, wh))
    with pytest.raises(refresh.RefreshStopped):
        refresh.full_refresh(spark, folder, wh, run_id="r1", stop_after=10)
    assert rows_of(refresh.full_refresh(spark, folder, wh, run_id="r1")) == first
    fact = wh.read("silver/order_line_fact").drop("_ingested_at")
    assert rows_of(fact) == rows_of(bj.order_line_fact_job(spark, folder).drop("_ingested_at"))
    for name in ("product_popularity", "order_time"):
        assert rows_of(wh.read(f"gold/{name}")) == rows_of(getattr(bj, f"{name}_job")(spark, folder))


def test_views_follow_rewritten_gold(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    counts = {r.view_name: r.rows for r in refresh.register_mart_views(spark, folder, wh).collect()}
    raw = read_raw_tables(spark, folder)
    marts = layers.mart_layer(layers.gold(layers.silver(raw).fact))
    for name, df in marts.tables().items():
        assert rows_of(spark.table(name)) == rows_of(df), name
        assert counts[name] == df.count()
    # Rewrite one gold table; the registered view shows it without registering again.
    smaller = wh.read("gold/product_popularity").where(F.col("times_ordered") > 5)
    wh.write(smaller, "gold/product_popularity", ["department"])
    assert spark.table("product_mart").count() == smaller.count()


def test_incremental_load_matches_full_rebuild(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    got = refresh.incremental_fact_load(spark, folder, wh)
    expected = bj.order_line_fact_job(spark, folder).drop("_source", "_ingested_at")
    assert rows_of(got) == rows_of(expected)
    # Running again from the stored watermark changes nothing.
    assert rows_of(refresh.incremental_fact_load(spark, folder, wh)) == rows_of(expected)


def test_empty_tables_round_trip(spark, scratch):
    wh = Warehouse(spark, scratch)
    empty = spark.createDataFrame([], "a INT, b STRING")
    wh.write(empty, "plain")
    wh.write(empty, "parted", ["b"])
    for name in ("plain", "parted"):
        back = wh.read(name)
        assert back.count() == 0 and back.columns == ["a", "b"]
