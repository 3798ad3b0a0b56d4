"""Run history, pruning of old generations, and a refresh from landed files."""

from __future__ import annotations

import os

import pytest

from basketlake.plans import refresh
from basketlake.sources.storage import Warehouse
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stopped_run_restart_and_pruning(spark, folder, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(refresh.RefreshStopped):
        refresh.full_refresh(spark, folder, wh, run_id="a", stop_after=7)
    report = rows_of(refresh.full_refresh(spark, folder, wh, run_id="a"))
    assert rows_of(refresh.full_refresh(spark, folder, wh, keep=1)) == report

    stopped, restart, again = sorted(refresh.refresh_runs(wh).collect(), key=lambda r: r.started_at)
    assert stopped.ended_at is None and stopped.failed_rules is None
    assert stopped.tables_written == sorted(
        ["departments", "aisles", "products", "shop_orders", "order_lines",
         "enrich_products", "enrich_lines"])
    assert not set(stopped.tables_written) & set(restart.tables_written)
    assert len(again.tables_written) == 18
    assert restart.started_at <= restart.ended_at <= again.started_at <= again.ended_at
    failed = next(n for layer, _, n in report if layer == "checks")
    assert len(again.failed_rules) == failed and again.failed_rules == restart.failed_rules

    kept = refresh.generations(wh).collect()
    assert len(kept) == 36
    expected = {(layer, name): n for layer, name, n in report}
    for r in kept:
        assert r.stored == (r.generation == 2)
        assert r.rows == (expected[r.layer, r.table_name] if r.stored else None)
    wh.prune(1)
    assert rows_of(refresh.generations(wh)) == rows_of(spark.createDataFrame(kept))


def test_pruning_leaves_data_of_other_writers(spark, scratch):
    row = spark.createDataFrame([(1,)], "k INT")
    old = Warehouse(spark, scratch).write(row, "silver/t")
    wh = Warehouse(spark, scratch)
    mine = [wh.write(row, "silver/t") for _ in range(3)]
    wh.prune(2)
    assert wh.read("silver/t", old).count() == wh.read("silver/t", mine[1]).count() == 1
    assert [r.generation for r in wh.pruned().collect()] == [mine[0]]


def test_refresh_from_landed_lines(spark, scratch):
    """A small set of landed lines, made up for the test."""
    files = {
        "staging/departments.csv": ["department_id,department", "1,fresh", "x,lost"],
        "staging/aisles.csv": ["aisle_id,aisle", "10,fruit"],
        "staging/products.p001.csv": ["product_id,product_name,aisle_id,department_id",
                                      '5,"Apple, red",10,1'],
        "staging/products.p002.csv": ["aisle_id,department_id,product_id,product_name",
                                      "10,1,6, Pear "],
        "raw/landing/shop_orders/1.jsonl": [
            '{"order_id": 1, "user_id": 3, "eval_set": "prior", "order_number": 1, '
            '"order_dow": 0, "order_hour_of_day": 9, "days_since_prior_order": null}', "{bad"],
        "raw/landing/order_lines/1.jsonl": [
            '{"order_id": 1, "product_id": 5, "add_to_cart_order": 1, "reordered": 0}',
            '{"order_id": 1, "product_id": 5, "add_to_cart_order": 1, "reordered": 0}',
            '{"order_id": 1, "product_id": 6, "add_to_cart_order": 2, "reordered": 0}'],
    }
    lines = [(f, n, body) for f, bodies in files.items() for n, body in enumerate(bodies, 1)]
    (spark.createDataFrame(lines, "file_path STRING, line_no BIGINT, body STRING")
     .write.parquet(f"{scratch}/in/landed_records.parquet"))
    wh = Warehouse(spark, f"{scratch}/out")
    report = {(r.layer, r.table_name): r.rows
              for r in refresh.refresh_from_files(spark, f"{scratch}/in", wh).collect()}
    bronze = {name: n for (layer, name), n in report.items() if layer == "bronze"}
    assert bronze == {"departments": 2, "aisles": 1, "products": 2, "shop_orders": 2,
                      "order_lines": 3}
    assert report["silver", "order_lines"] == report["silver", "order_line_fact"] == 2
    names = wh.read("gold/product_popularity").select("product_name")
    assert rows_of(names) == [(" Pear ",), ("Apple, red",)]
