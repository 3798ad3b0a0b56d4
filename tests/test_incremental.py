"""Increments of the fact write only what they change, and removed lines disappear."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlake.model import RAW_SPECS, RAW_TABLES
from basketlake.plans import incremental as inc
from basketlake.plans import layers
from basketlake.sources.storage import Warehouse
from tests.helpers import rows_of

FIRST, SECOND = dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 11)


def _landed(spark, at, **tables):
    """The five raw tables with the given rows, landed at one time."""
    out = {}
    for name in RAW_TABLES:
        spec = RAW_SPECS[name]
        ddl = ", ".join(spec.ddl.split(", ")[:len(spec.columns)])
        out[name] = spark.createDataFrame(tables.get(name, []), ddl).withColumns(
            {"load_id": F.lit(str(at)), "loaded_at": F.lit(at)})
    return out


def test_small_increment_writes_few_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = _landed(
        spark, FIRST, departments=[(1, "fresh")], aisles=[(10, "fruit")],
        products=[(p, f"Product {p}", 10, 1) for p in range(5)],
        shop_orders=[(o, o % 7, "prior", 1, 0, 9, None) for o in range(40)],
        order_lines=[(o, p, p + 1, 0) for o in range(40) for p in range(4)])
    # Order 3 gets another line, order 90 is new, and product 2 moves to an unknown aisle.
    second = _landed(
        spark, SECOND, products=[(2, "Product 2", 99, 1)],
        shop_orders=[(90, 1, "prior", 2, 1, 9, 7.0)], order_lines=[(3, 4, 5, 0), (90, 0, 1, 0)])
    both = {name: first[name].unionByName(second[name]) for name in RAW_TABLES}
    expected = rows_of(layers.silver(both).fact.select(*inc.FACT_COLUMNS))

    inc.apply_delta(wh, first)
    assert inc.maintained_fact(wh).count() == 160
    for _ in range(2):  # applied again after a stop, it changes nothing
        inc.apply_delta(wh, second)
        changed = wh.read(inc.FACT)
        # 5 lines of order 3 and one of order 90, of which one is lost, and 39 more lost lines.
        assert changed.where("removed").count() == 40 and changed.where("not removed").count() == 5
        assert rows_of(inc.maintained_fact(wh)) == expected
    inc.compact(wh)
    assert rows_of(inc.maintained_fact(wh)) == expected
    assert wh.read_appended(inc.FACT).count() == len(expected)
    inc.apply_delta(wh, second)
    assert rows_of(inc.maintained_fact(wh)) == expected
