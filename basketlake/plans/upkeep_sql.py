"""Load drift, changes of a refresh and name matches restated in plain SQL, as brute force."""

from __future__ import annotations

from basketlake.model import GOLD_SPECS
from basketlake.plans.basket_sql import GOLD_CTES


def _drift(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, l.load_id, any_value(l.rows) AS rows,
       any_value(l.nulls) / any_value(l.rows) AS null_share,
       count(*) FILTER (WHERE v.value IS NOT NULL AND v.here > 0 AND v.earlier = 0) AS new_values,
       CASE WHEN any_value(l.earlier) > 0
            THEN sum(abs(v.here / l.rows - v.earlier / l.earlier)) / 2 END AS distance
FROM (SELECT a.load_id, a.place, count(*) FILTER (WHERE b.place = a.place) AS rows,
             count(*) FILTER (WHERE b.place = a.place AND t.{column} IS NULL) AS nulls,
             count(*) FILTER (WHERE b.place < a.place) AS earlier
      FROM {table}_loads a JOIN {table}_loads b ON b.place <= a.place
      JOIN {table} t ON t.load_id = b.load_id GROUP BY ALL) l
JOIN (SELECT a.place, t.{column} AS value, count(*) FILTER (WHERE b.place = a.place) AS here,
             count(*) FILTER (WHERE b.place < a.place) AS earlier
      FROM {table}_loads a JOIN {table}_loads b ON b.place <= a.place
      JOIN {table} t ON t.load_id = b.load_id GROUP BY ALL) v ON v.place = l.place
GROUP BY l.load_id"""


def _loads(table: str) -> str:
    return (f"{table}_loads AS (SELECT load_id, row_number() OVER (ORDER BY min(loaded_at), load_id) "
            f"AS place FROM {table} GROUP BY load_id)")


LOAD_DRIFT_SQL = f"WITH {_loads('shop_orders')}, {_loads('order_lines')}" + " UNION ALL ".join(
    _drift(table, column) for table, column in (
        ("shop_orders", "eval_set"), ("shop_orders", "order_dow"), ("shop_orders", "order_hour_of_day"),
        ("shop_orders", "days_since_prior_order"), ("order_lines", "add_to_cart_order"),
        ("order_lines", "reordered")))

GOLD_CTE_NAMES = {"product_popularity": "pp", "department_summary": "ds", "aisle_reorder": "ar",
                  "order_time": "ot", "user_behaviour": "ub"}
RAW_TABLES = ("departments", "aisles", "products", "shop_orders", "order_lines")


def _gold_until(table: str) -> str:
    """A gold table over the rows landed up to the last landing of orders but one."""
    until = "(SELECT DISTINCT loaded_at FROM main.shop_orders ORDER BY 1 DESC LIMIT 1 OFFSET 1)"
    earlier = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE loaded_at <= {until})" for t in RAW_TABLES)
    return (f"(WITH {earlier}, {GOLD_CTES.strip().removeprefix('WITH ')} "
            f"SELECT * FROM {GOLD_CTE_NAMES[table]})")


def _changes(table: str) -> str:
    spec = GOLD_SPECS[table]
    columns = [c.split()[0] for c in spec.ddl.split(", ")]
    values = sorted(set(columns) - set(spec.key))
    same_key = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in spec.key)
    keys = ", ".join(f"CAST(CASE WHEN a.there THEN a.{k} ELSE b.{k} END AS VARCHAR)" for k in spec.key)
    differing = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in values)
    return f"""
SELECT * FROM (
  SELECT '{table}' AS table_name, [{keys}] AS row_key,
         CASE WHEN a.there IS NULL THEN 'added' WHEN b.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN a.there AND b.there THEN list_filter([{differing}], lambda c: c IS NOT NULL)
              ELSE [] END AS changed_columns
  FROM (SELECT *, true AS there FROM {_gold_until(table)}) a
  FULL JOIN (SELECT *, true AS there FROM {GOLD_CTE_NAMES[table]}) b ON {same_key})
WHERE change <> 'changed' OR len(changed_columns) > 0"""


REFRESH_CHANGES_SQL = GOLD_CTES + " UNION ALL ".join(_changes(table) for table in GOLD_CTE_NAMES)
