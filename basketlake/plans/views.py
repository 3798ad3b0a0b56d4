"""Mart views over the stored gold tables, evaluated whenever they are read.

The views are SQL text views, so Spark analyzes them again on every read: each read
lists the gold table's folder and picks its latest committed generation, and a
rewritten gold table shows through without registering the views again.  The mart
definitions match :mod:`basketlake.operators.marts`, including the global ranks
computed from per-value counts rather than one all-rows window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.model import GOLD_SPECS, TRAFFIC_LABELS, WEEKDAY_NAMES
from basketlake.operators.marts import QUARTILES
from basketlake.sources.storage import Warehouse


def _strings(values: tuple[str, ...]) -> str:
    """SQL of an array of strings."""
    return f"array({', '.join(map(repr, values))})"


def _global_rank(source: str, measure: str, name: str) -> str:
    """SQL of a (value, rank) table for a descending rank with NULL first."""
    return (f"(SELECT v AS _v, CAST(1 + coalesce(sum(n) OVER (ORDER BY v DESC NULLS FIRST "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS {name} "
            f"FROM (SELECT {measure} AS v, count(*) AS n FROM {source} GROUP BY {measure}))")


MART_VIEW_SQL = {
    "product_mart": f"""
SELECT g.*, CAST(rank() OVER (PARTITION BY g.department ORDER BY g.reorder_rate DESC NULLS FIRST)
                 AS BIGINT) AS rank_in_department, r.overall_rank
FROM gold_product_popularity g
LEFT JOIN {_global_rank('gold_product_popularity', 'reorder_rate', 'overall_rank')} r
  ON g.reorder_rate <=> r._v""",
    "department_mart": """
SELECT g.*, CASE WHEN g.reorder_rate >= 0.6 THEN 'High' WHEN g.reorder_rate >= 0.4 THEN 'Medium'
                 ELSE 'Low' END AS reorder_performance,
       CAST(rank() OVER (PARTITION BY g.department ORDER BY g.reorder_rate DESC NULLS FIRST)
            AS BIGINT) AS rank_in_department
FROM gold_department_summary g""",
    "aisle_mart": f"""
SELECT g.*, r.reorder_rank
FROM gold_aisle_reorder g
LEFT JOIN {_global_rank('gold_aisle_reorder', 'reorder_rate', 'reorder_rank')} r
  ON g.reorder_rate <=> r._v""",
    "time_mart": f"""
SELECT g.order_dow, get({_strings(WEEKDAY_NAMES)}, g.order_dow) AS day_of_week,
       g.order_hour_of_day AS hour_of_day, g.total_orders, g.avg_basket_size,
       -- The more of the quartiles a slot reaches, the busier its band.
       get({_strings(TRAFFIC_LABELS[::-1])}, size(filter(
           g.cuts, cut -> coalesce(g.total_orders >= cut, false)))) AS traffic_category,
       r.order_vol_rank
FROM (SELECT *, percentile(total_orders, array({', '.join(map(str, QUARTILES))})) OVER () AS cuts
      FROM gold_order_time) g
LEFT JOIN {_global_rank('gold_order_time', 'total_orders', 'order_vol_rank')} r
  ON g.total_orders <=> r._v""",
    "user_mart": f"""
SELECT g.*, CASE WHEN g.total_orders >= 10 THEN 'High Value' WHEN g.total_orders >= 5 THEN 'Regular'
                 ELSE 'Occasional' END AS user_segment,
       r1.order_freq_rank, r2.product_diversity_rank
FROM gold_user_behaviour g
LEFT JOIN {_global_rank('gold_user_behaviour', 'total_orders', 'order_freq_rank')} r1
  ON g.total_orders <=> r1._v
LEFT JOIN {_global_rank('gold_user_behaviour', 'unique_products_count', 'product_diversity_rank')} r2
  ON g.unique_products_count <=> r2._v""",
}


def register_mart_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register ``gold_<name>`` and the five mart views; one row per mart view with its rows."""
    for name in GOLD_SPECS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW gold_{name} AS "
                  f"SELECT * FROM {wh.sql_source(f'gold/{name}')}")
    for name, sql in MART_VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("view_name"), "rows") for name in MART_VIEW_SQL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
