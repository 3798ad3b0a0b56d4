"""The basket jobs restated in plain SQL, for checking them with an independent engine.

Each constant is one standalone query in portable SQL (run by DuckDB in the tests)
over the raw tables registered as views under their own names.  They restate the
jobs' definitions directly -- window ranks, distinct counts, plain joins -- without
the plan shapes the Spark jobs use for scale, so agreement checks the semantics.
Rates round half up in integer arithmetic, as the jobs do.
"""

from __future__ import annotations


def _latest(table: str, key: str, ties: str) -> str:
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY loaded_at DESC, load_id DESC, {ties}) AS _rn FROM {table}) WHERE _rn = 1")


def _r(num: str, den: str, places: int) -> str:
    p = 10 ** places
    return (f"CASE WHEN ({den}) > 0 THEN CAST((2 * ({num}) * {p} + ({den})) // (2 * ({den})) "
            f"AS DOUBLE) / {p} END")


SILVER_CTES = f"""
WITH dep AS ({_latest('departments', 'department_id', 'department ASC NULLS LAST')}),
ais AS ({_latest('aisles', 'aisle_id', 'aisle ASC NULLS LAST')}),
prod AS ({_latest('products', 'product_id',
                  'product_name ASC NULLS LAST, aisle_id ASC NULLS LAST, '
                  'department_id ASC NULLS LAST')}),
ord AS ({_latest('shop_orders', 'order_id',
                 'user_id ASC NULLS LAST, eval_set ASC NULLS LAST, order_number ASC NULLS LAST, '
                 'order_dow ASC NULLS LAST, order_hour_of_day ASC NULLS LAST, '
                 'days_since_prior_order ASC NULLS LAST')}),
lin AS ({_latest('order_lines', 'order_id, product_id',
                 'add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST')}),
flagged AS (SELECT *, coalesce(order_number = 1, false) AS is_first_order,
                   coalesce(order_dow IN (0, 1), false) AS is_weekend,
                   coalesce(order_number > 1, false) AS is_reordered FROM ord),
pe AS (SELECT p.department_id, p.aisle_id, p.product_id, p.product_name, a.aisle, d.department
       FROM prod p JOIN ais a ON p.aisle_id = a.aisle_id
       JOIN dep d ON p.department_id = d.department_id),
le AS (SELECT l.product_id, l.order_id, l.add_to_cart_order, l.reordered, pe.product_name,
              pe.aisle_id, pe.aisle, pe.department_id, pe.department
       FROM lin l JOIN pe ON l.product_id = pe.product_id),
fact AS (SELECT le.order_id, le.product_id, le.add_to_cart_order, le.product_name, le.aisle_id,
                le.aisle, le.department_id, le.department, o.user_id, o.order_number,
                o.order_dow, o.order_hour_of_day,
                CAST(o.days_since_prior_order AS DOUBLE) AS days_since_prior_order,
                o.is_first_order, o.is_weekend, o.is_reordered, le.reordered
         FROM le JOIN flagged o ON le.order_id = o.order_id)
"""

GOLD_CTES = SILVER_CTES + f""",
pp AS (SELECT product_id, product_name, department_id, department,
              count(*) AS times_ordered, count(*) FILTER (WHERE is_reordered) AS times_reordered,
              {_r('count(*) FILTER (WHERE is_reordered)', 'count(*)', 4)} AS reorder_rate
       FROM fact GROUP BY ALL),
ds AS (SELECT department, department_id, count(*) AS total_orders,
              count(DISTINCT product_id) AS unique_products_ordered,
              {_r('count(*) FILTER (WHERE is_reordered)', 'count(*)', 4)} AS reorder_rate
       FROM fact GROUP BY ALL),
ar AS (SELECT aisle_id, aisle, department, count(DISTINCT order_id) AS total_orders,
              count(*) FILTER (WHERE is_reordered) AS total_reorders,
              {_r('count(*) FILTER (WHERE is_reordered)', 'count(*)', 4)} AS reorder_rate
       FROM fact GROUP BY ALL),
ot AS (SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS total_orders,
              {_r('count(*)', 'count(DISTINCT order_id)', 2)} AS avg_basket_size
       FROM fact GROUP BY ALL),
ub AS (SELECT user_id, count(DISTINCT order_id) AS total_orders,
              count(*) AS total_products_ordered,
              {_r('sum(add_to_cart_order)', 'count(add_to_cart_order)', 2)}
                  AS avg_add_to_cart_position,
              max(days_since_prior_order) AS max_days_since_prior_order,
              count(DISTINCT product_id) AS unique_products_count,
              {_r('count(*)', 'count(DISTINCT order_id)', 2)} AS avg_basket_size,
              {_r('CAST(sum(days_since_prior_order) AS BIGINT)', 'count(days_since_prior_order)', 2)}
                  AS avg_days_between_orders
       FROM fact GROUP BY user_id),
q AS (SELECT quantile_cont(total_orders, 0.25) AS p25, quantile_cont(total_orders, 0.5) AS p50,
             quantile_cont(total_orders, 0.75) AS p75 FROM ot),
pm AS (SELECT *, rank() OVER (PARTITION BY department ORDER BY reorder_rate DESC NULLS FIRST)
                     AS rank_in_department,
              rank() OVER (ORDER BY reorder_rate DESC NULLS FIRST) AS overall_rank FROM pp),
dm AS (SELECT *, CASE WHEN reorder_rate >= 0.6 THEN 'High' WHEN reorder_rate >= 0.4 THEN 'Medium'
                      ELSE 'Low' END AS reorder_performance,
              rank() OVER (PARTITION BY department ORDER BY reorder_rate DESC NULLS FIRST)
                  AS rank_in_department FROM ds),
am AS (SELECT *, rank() OVER (ORDER BY reorder_rate DESC NULLS FIRST) AS reorder_rank FROM ar),
tm AS (SELECT ot.order_dow,
              CASE ot.order_dow WHEN 0 THEN 'Saturday' WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday'
                   WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday'
                   WHEN 6 THEN 'Friday' END AS day_of_week,
              ot.order_hour_of_day AS hour_of_day, ot.total_orders, ot.avg_basket_size,
              CASE WHEN ot.total_orders >= q.p75 THEN 'Peak' WHEN ot.total_orders >= q.p50 THEN 'High'
                   WHEN ot.total_orders >= q.p25 THEN 'Moderate' ELSE 'Low' END AS traffic_category,
              rank() OVER (ORDER BY ot.total_orders DESC NULLS FIRST) AS order_vol_rank
       FROM ot, q),
um AS (SELECT *, CASE WHEN total_orders >= 10 THEN 'High Value' WHEN total_orders >= 5 THEN 'Regular'
                      ELSE 'Occasional' END AS user_segment,
              rank() OVER (ORDER BY total_orders DESC NULLS FIRST) AS order_freq_rank,
              rank() OVER (ORDER BY unique_products_count DESC NULLS FIRST) AS product_diversity_rank
       FROM ub),
tp AS (SELECT product_id, product_name, department, times_ordered, times_reordered, reorder_rate,
              rank_in_department,
              CAST(row_number() OVER (ORDER BY reorder_rate DESC NULLS FIRST, product_id) AS INT)
                  AS position
       FROM pm ORDER BY reorder_rate DESC NULLS FIRST, product_id LIMIT 50)
"""

DEDUPE_ORDERS_SQL = SILVER_CTES + "SELECT * FROM ord"
DEDUPE_ORDER_LINES_SQL = SILVER_CTES + "SELECT * FROM lin"
DEDUPE_PRODUCTS_SQL = SILVER_CTES + "SELECT * FROM prod"
ORDER_FLAGS_SQL = """
SELECT *, coalesce(order_number = 1, false) AS is_first_order,
       coalesce(order_dow IN (0, 1), false) AS is_weekend,
       coalesce(order_number > 1, false) AS is_reordered
FROM shop_orders"""
ENRICH_PRODUCTS_SQL = SILVER_CTES + "SELECT * FROM pe"
ENRICH_LINES_SQL = SILVER_CTES + "SELECT * FROM le"

PRODUCT_POPULARITY_SQL = GOLD_CTES + "SELECT * FROM pp"
DEPARTMENT_SUMMARY_SQL = GOLD_CTES + "SELECT * FROM ds"
AISLE_REORDER_SQL = GOLD_CTES + "SELECT * FROM ar"
ORDER_TIME_SQL = GOLD_CTES + "SELECT * FROM ot"
USER_BEHAVIOUR_SQL = GOLD_CTES + "SELECT * FROM ub"
PRODUCT_REORDER_LINE_BASIS_SQL = SILVER_CTES + f"""
SELECT product_id, product_name, department_id, department, count(*) AS times_ordered,
       count(*) FILTER (WHERE reordered = 1) AS times_reordered,
       {_r('count(*) FILTER (WHERE reordered = 1)', 'count(*)', 4)} AS reorder_rate
FROM fact GROUP BY ALL"""
USER_GAP_ORDER_WEIGHTED_SQL = SILVER_CTES + f"""
, per_order AS (SELECT DISTINCT user_id, order_id, days_since_prior_order AS gap FROM fact)
SELECT user_id, count(gap) AS orders_with_gap,
       {_r('CAST(sum(gap) AS BIGINT)', 'count(gap)', 2)} AS avg_days_between_orders
FROM per_order GROUP BY user_id"""
SLOT_QUANTILES_SQL = GOLD_CTES + """
SELECT CAST(0.25 AS DOUBLE) AS probability, CAST(p25 AS DOUBLE) AS cut FROM q UNION ALL
SELECT 0.5, p50 FROM q UNION ALL SELECT 0.75, p75 FROM q"""

PRODUCT_MART_SQL = GOLD_CTES + "SELECT * FROM pm"
DEPARTMENT_MART_SQL = GOLD_CTES + "SELECT * FROM dm"
AISLE_MART_SQL = GOLD_CTES + "SELECT * FROM am"
TIME_MART_SQL = GOLD_CTES + "SELECT * FROM tm"
USER_MART_SQL = GOLD_CTES + "SELECT * FROM um"
DEPARTMENT_GLOBAL_RANK_SQL = GOLD_CTES + """
SELECT department, department_id, reorder_rate,
       rank() OVER (ORDER BY reorder_rate DESC NULLS FIRST) AS global_rank FROM ds"""

TOP_PRODUCTS_SQL = GOLD_CTES + "SELECT * FROM tp"
DEPARTMENT_OPTIONS_SQL = GOLD_CTES + """
SELECT 'All' AS option, CAST(1 AS INT) AS position
UNION ALL
SELECT department, CAST(1 + row_number() OVER (ORDER BY department) AS INT)
FROM (SELECT DISTINCT department FROM tp WHERE department IS NOT NULL)"""
PRODUCT_KPIS_SQL = GOLD_CTES + """
SELECT count(*) AS total_products,
       CAST(sum(CAST(round(reorder_rate * 10000) AS BIGINT)) AS DOUBLE) / count(reorder_rate) / 10000
           AS avg_reorder_rate,
       coalesce(sum(times_ordered), 0) AS total_orders,
       printf('%.2f%%', CAST(sum(CAST(round(reorder_rate * 10000) AS BIGINT)) AS DOUBLE)
              / count(reorder_rate) / 100) AS avg_reorder_rate_text,
       format('{:,}', coalesce(sum(times_ordered), 0)) AS total_orders_text
FROM tp"""
DEPARTMENT_LEADERBOARD_SQL = GOLD_CTES + """
SELECT *, CAST(row_number() OVER (ORDER BY reorder_rate DESC NULLS FIRST, department, department_id)
               AS INT) AS position FROM dm"""
DEPARTMENT_SHARE_SQL = GOLD_CTES + """
SELECT department, department_id, total_orders,
       total_orders / nullif(sum(total_orders) OVER (), 0) AS share FROM dm"""
ORDER_HEATMAP_SQL = GOLD_CTES + "SELECT day_of_week, " + ", ".join(
    f"coalesce(sum(total_orders) FILTER (WHERE hour_of_day = {h}), 0) AS h{h}" for h in range(24)
) + " FROM tm GROUP BY day_of_week"
ORDERS_BY_TRAFFIC_SQL = GOLD_CTES + """
SELECT traffic_category, sum(total_orders) AS total_orders FROM tm GROUP BY traffic_category"""
TOP_AISLES_SQL = GOLD_CTES + """
SELECT *, CAST(row_number() OVER (ORDER BY reorder_rank, aisle_id, department) AS INT) AS position
FROM am ORDER BY reorder_rank, aisle_id, department LIMIT 30"""
USER_KPIS_SQL = GOLD_CTES + """
SELECT count(*) AS total_users, avg(total_orders) AS avg_orders_per_user,
       CAST(sum(CAST(round(avg_basket_size * 100) AS BIGINT)) AS DOUBLE) / count(avg_basket_size) / 100
           AS avg_basket_size,
       format('{:,}', count(*)) AS total_users_text,
       printf('%.1f', avg(total_orders)) AS avg_orders_text,
       printf('%.1f', CAST(sum(CAST(round(avg_basket_size * 100) AS BIGINT)) AS DOUBLE)
              / count(avg_basket_size) / 100) AS avg_basket_text
FROM um"""
SEGMENT_COUNTS_SQL = GOLD_CTES + """
SELECT user_segment AS segment, count(*) AS users, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_segment) AS INT) AS position
FROM um GROUP BY user_segment"""

AISLE_DEPARTMENT_SPREAD_SQL = SILVER_CTES + """
, per_dept AS (SELECT aisle_id, department, count(*) AS lines FROM fact GROUP BY ALL)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY aisle_id) AS departments FROM per_dept)
WHERE departments > 1"""
CHECK_NOT_NULL_SQL = GOLD_CTES + "SELECT product_id, product_name FROM pm WHERE product_name IS NULL"
CHECK_UNIQUE_SQL = GOLD_CTES + """
SELECT aisle_id AS value, count(*) AS occurrences FROM ar WHERE aisle_id IS NOT NULL
GROUP BY aisle_id HAVING count(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = SILVER_CTES + """
SELECT order_id, eval_set FROM ord
WHERE eval_set IS NOT NULL AND eval_set NOT IN ('prior', 'train', 'test')"""
CHECK_WEEKDAY_RANGE_SQL = GOLD_CTES + """
SELECT order_dow, hour_of_day, total_orders FROM tm WHERE order_dow < 0 OR order_dow > 6"""
CHECK_RATE_RANGE_SQL = GOLD_CTES + """
SELECT product_id, reorder_rate FROM pm WHERE reorder_rate < 0 OR reorder_rate > 1"""
CHECK_ORDERS_POSITIVE_SQL = GOLD_CTES + """
SELECT department, total_orders FROM dm WHERE total_orders <= 0"""
CHECK_SEGMENT_COVERAGE_SQL = GOLD_CTES + """
SELECT user_id, user_segment FROM um
WHERE user_segment IS NULL OR user_segment NOT IN ('High Value', 'Regular', 'Occasional')"""

SILVER_KEY_PROFILE_SQL = """
WITH d AS (SELECT count(*) AS n FROM (SELECT department_id FROM departments GROUP BY ALL HAVING count(*) > 1)),
a AS (SELECT count(*) AS n FROM (SELECT aisle_id FROM aisles GROUP BY ALL HAVING count(*) > 1)),
p AS (SELECT count(*) AS n FROM (SELECT product_id FROM products GROUP BY ALL HAVING count(*) > 1)),
o AS (SELECT count(*) AS n FROM (SELECT order_id FROM shop_orders GROUP BY ALL HAVING count(*) > 1)),
l AS (SELECT count(*) AS n FROM (SELECT order_id, product_id FROM order_lines GROUP BY ALL
                                 HAVING count(*) > 1))
SELECT 'departments' AS table_name, 'department_id' AS key_column,
       (SELECT count(*) FROM departments WHERE department_id IS NULL) AS null_count,
       (SELECT n FROM d) AS duplicate_keys
UNION ALL SELECT 'aisles', 'aisle_id', (SELECT count(*) FROM aisles WHERE aisle_id IS NULL), (SELECT n FROM a)
UNION ALL SELECT 'products', 'product_id', (SELECT count(*) FROM products WHERE product_id IS NULL),
                 (SELECT n FROM p)
UNION ALL SELECT 'shop_orders', 'order_id', (SELECT count(*) FROM shop_orders WHERE order_id IS NULL),
                 (SELECT n FROM o)
UNION ALL SELECT 'order_lines', 'order_id', (SELECT count(*) FROM order_lines WHERE order_id IS NULL),
                 (SELECT n FROM l)
UNION ALL SELECT 'order_lines', 'product_id',
                 (SELECT count(*) FROM order_lines WHERE product_id IS NULL), (SELECT n FROM l)"""

LOAD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, load_id, min(loaded_at) AS loaded_at, count(*) AS rows "
    f"FROM {t} GROUP BY load_id"
    for t in ("departments", "aisles", "products", "shop_orders", "order_lines"))
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("departments", "aisles", "products", "shop_orders", "order_lines",
              "landed_records", "metric_samples"))
ROWS_AFTER_WATERMARK_SQL = """
SELECT * FROM order_lines WHERE loaded_at > (SELECT min(loaded_at) FROM order_lines)"""
AMEND_ORDERS_SQL = SILVER_CTES + """
SELECT order_id, user_id,
       CASE WHEN coalesce(eval_set <> lower(trim(eval_set)), false) THEN lower(trim(eval_set))
            ELSE eval_set END AS eval_set,
       order_number, order_dow, order_hour_of_day, days_since_prior_order, load_id, loaded_at
FROM ord WHERE NOT coalesce(NOT (order_dow BETWEEN 0 AND 6), false)"""

# Written tables, stated as the rows or counts their jobs report.
INCREMENTAL_FACT_LOAD_SQL = SILVER_CTES + """
SELECT order_id, product_id, add_to_cart_order, product_name, aisle_id, aisle, department_id,
       department, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       is_first_order, is_weekend, is_reordered FROM fact"""
UPSERT_ORDERS_SQL = DEDUPE_ORDERS_SQL
UPSERT_PRODUCTS_SQL = DEDUPE_PRODUCTS_SQL
SILVER_BASE_TABLES_SQL = SILVER_CTES + """
SELECT 'departments' AS table_name, count(*) AS rows FROM dep UNION ALL
SELECT 'aisles', count(*) FROM ais UNION ALL SELECT 'products', count(*) FROM prod UNION ALL
SELECT 'shop_orders', count(*) FROM ord UNION ALL SELECT 'order_lines', count(*) FROM lin"""
BUILD_SILVER_SQL = SILVER_BASE_TABLES_SQL + """ UNION ALL
SELECT 'enrich_products', count(*) FROM pe UNION ALL SELECT 'enrich_lines', count(*) FROM le
UNION ALL SELECT 'order_line_fact', count(*) FROM fact"""
GOLD_TABLES_WRITE_SQL = GOLD_CTES + """
SELECT 'product_popularity' AS table_name, department AS partition_value, count(*) AS rows
FROM pp GROUP BY department UNION ALL
SELECT 'department_summary', department, count(*) FROM ds GROUP BY department UNION ALL
SELECT 'aisle_reorder', department, count(*) FROM ar GROUP BY department UNION ALL
SELECT 'order_time', CAST(order_dow AS VARCHAR), count(*) FROM ot GROUP BY order_dow UNION ALL
SELECT 'user_behaviour', NULL, count(*) FROM ub"""
STAGE_GOLD_COPIES_SQL = GOLD_CTES + """
SELECT 'product_popularity' AS table_name, count(*) AS rows, true AS identical FROM pp UNION ALL
SELECT 'department_summary', count(*), true FROM ds UNION ALL
SELECT 'aisle_reorder', count(*), true FROM ar UNION ALL
SELECT 'order_time', count(*), true FROM ot UNION ALL
SELECT 'user_behaviour', count(*), true FROM ub"""
REGISTER_MART_VIEWS_SQL = GOLD_CTES + """
SELECT 'product_mart' AS view_name, count(*) AS rows FROM pm UNION ALL
SELECT 'department_mart', count(*) FROM dm UNION ALL SELECT 'aisle_mart', count(*) FROM am
UNION ALL SELECT 'time_mart', count(*) FROM tm UNION ALL SELECT 'user_mart', count(*) FROM um"""

# --- repeat purchases, versions and lost lines -------------------------------------------
DEPARTMENT_SHARE_BY_DAY_SQL = SILVER_CTES + """
SELECT order_dow,
       CASE order_dow WHEN 0 THEN 'Saturday' WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday'
                      WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday'
                      WHEN 6 THEN 'Friday' END AS day_of_week,
       department_id, department, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY order_dow) AS share
FROM fact GROUP BY order_dow, department_id, department"""
UNMATCHED_ORDER_LINES_SQL = SILVER_CTES + """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.load_id, l.loaded_at,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN NOT EXISTS (SELECT 1 FROM aisles a WHERE a.aisle_id = p.aisle_id)
            THEN 'unknown_aisle'
            WHEN NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = p.department_id)
            THEN 'unknown_department'
            ELSE 'unknown_order' END AS reason
FROM lin l LEFT JOIN prod p ON p.product_id = l.product_id
WHERE NOT EXISTS (SELECT 1 FROM fact f
                  WHERE f.order_id = l.order_id AND f.product_id = l.product_id)"""
PRODUCT_HISTORY_SQL = """
WITH kept AS (SELECT * FROM products QUALIFY row_number() OVER (
       PARTITION BY product_id, loaded_at ORDER BY load_id DESC, product_name ASC NULLS LAST,
       aisle_id ASC NULLS LAST, department_id ASC NULLS LAST) = 1),
starts AS (SELECT * FROM kept WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at)
     QUALIFY row_number() OVER w = 1
       OR product_name IS DISTINCT FROM lag(product_name) OVER w
       OR aisle_id IS DISTINCT FROM lag(aisle_id) OVER w
       OR department_id IS DISTINCT FROM lag(department_id) OVER w)
SELECT product_id, product_name, aisle_id, department_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY product_id ORDER BY loaded_at) AS valid_to
FROM starts"""
REBUY_INTERVALS_SQL = SILVER_CTES + """,
days AS (SELECT o.order_id, coalesce(sum(e.days_since_prior_order::DOUBLE), 0) AS day
         FROM ord o JOIN ord e ON e.user_id = o.user_id AND e.order_number <= o.order_number
         GROUP BY o.order_id),
gaps AS (SELECT product_id, product_name, day - lag(day) OVER (
                PARTITION BY user_id, product_id ORDER BY day) AS gap
         FROM fact JOIN days USING (order_id))
SELECT product_id, product_name, count(*) AS intervals, avg(gap) AS mean_days,
       median(gap) AS median_days
FROM gaps WHERE gap IS NOT NULL GROUP BY product_id, product_name"""
