"""Catalogue versions, rollups, outages and sequences restated in plain SQL, as brute force."""

from __future__ import annotations

from basketlake.plans.basket_sql import PRODUCT_HISTORY_SQL, SILVER_CTES

FACT_AS_OF_LOAD_SQL = SILVER_CTES + f""",
versions AS ({PRODUCT_HISTORY_SQL}),
landed AS (SELECT order_id, product_id, min(loaded_at) AS landed_at FROM order_lines
           GROUP BY order_id, product_id),
first AS (SELECT product_id, min(valid_from) AS valid_from FROM versions GROUP BY product_id)
SELECT f.order_id, f.product_id, l.landed_at, v.product_name, v.aisle_id, v.department_id,
       v.valid_to IS NULL AS is_current
FROM fact f JOIN landed l USING (order_id, product_id) JOIN first s USING (product_id)
JOIN versions v ON v.product_id = f.product_id
 AND v.valid_from <= greatest(l.landed_at, s.valid_from)
 AND (v.valid_to IS NULL OR v.valid_to > greatest(l.landed_at, s.valid_from))"""


def _level(level: str, keys: tuple[str, ...], all_days: bool) -> str:
    columns = [c if c in keys else f"CAST(NULL AS BIGINT) AS {c}"
               for c in ("department_id", "aisle_id", "product_id")]
    day = "CAST(NULL AS INTEGER) AS order_dow" if all_days else "order_dow"
    by = ", ".join([*keys, *([] if all_days else ["order_dow"])])
    return (f"SELECT '{level}' AS level, {', '.join(columns)}, {all_days} AS all_days, {day}, "
            "count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users "
            f"FROM fact {f'GROUP BY {by}' if by else 'HAVING count(*) > 0'}")


SALES_ROLLUP_SQL = SILVER_CTES + " UNION ALL ".join(
    _level(level, keys, all_days) for all_days in (True, False) for level, keys in (
        ("all", ()), ("department", ("department_id",)), ("aisle", ("department_id", "aisle_id")),
        ("product", ("department_id", "aisle_id", "product_id"))))

METRIC_OUTAGES_SQL = """
WITH x AS (SELECT metric, job, instance,
                  array_to_string(list_transform(list_sort(labels), lambda p: p.name || '=' || p.value), ',')
                      AS labels_text, ts, max(value) AS value
           FROM metric_samples WHERE isfinite(value) GROUP BY ALL),
y AS (SELECT *, lead(ts) OVER w AS next_ts,
             coalesce((value = 0 AND metric IN ('ready', 'config_last_reload_successful',
                                                'dwh_exporter_last_reload_successful'))
                      OR (value > 0 AND metric = 'objstore_drives_offline'), false) AS bad
      FROM x WINDOW w AS (PARTITION BY metric, job, instance, labels_text ORDER BY ts)),
z AS (SELECT *, lag(bad) OVER w AS was_bad, min(CASE WHEN NOT bad THEN ts END) OVER (
                   PARTITION BY metric, job, instance, labels_text ORDER BY ts
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS good_again
      FROM y WINDOW w AS (PARTITION BY metric, job, instance, labels_text ORDER BY ts))
SELECT metric, job, instance, labels_text, 'silent' AS reason, ts AS started_at, next_ts AS ended_at
FROM y WHERE coalesce(next_ts, (SELECT max(ts) FROM metric_samples)) - ts > INTERVAL 60 SECOND
UNION ALL
SELECT metric, job, instance, labels_text, 'unhealthy', ts, good_again
FROM z WHERE bad AND NOT coalesce(was_bad, false)"""
