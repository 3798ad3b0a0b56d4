"""The monitoring panels restated in plain SQL, written as brute force.

Each query builds the step grid, joins every sample to every step whose window
holds it (a plain range join), and evaluates the window with ``lag``.  That is the
definition read literally, with none of the plan shapes of the Spark jobs.
"""

from __future__ import annotations

_BASE = """
WITH bounds AS (SELECT date_trunc('minute', min(ts)) AS s, max(ts) AS e FROM metric_samples),
steps AS (SELECT unnest(generate_series(s, e, INTERVAL 1 MINUTE)) AS t FROM bounds),
x AS (SELECT metric, job, instance,
             array_to_string(list_transform(list_sort(labels), lambda p: p.name || '=' || p.value), ',')
                 AS labels_text,
             list_sort(labels) AS labels_sorted, ts, max(value) AS value
      FROM metric_samples WHERE metric IN ({metrics}) AND isfinite(value) GROUP BY ALL)
"""


def _metrics(names) -> str:
    return ", ".join(f"'{m}'" for m in names)


def gauge_sql(metrics, select: str) -> str:
    return _BASE.format(metrics=_metrics(metrics)) + f"""
, g AS (SELECT metric, job, instance, labels_text, labels_sorted, t AS step_ts,
               arg_max(value, ts) AS value
        FROM x JOIN steps ON x.ts > t - INTERVAL 5 MINUTE AND x.ts <= t GROUP BY ALL)
SELECT {select} FROM g"""


def rate_sql(metrics, window_s: int, select: str) -> str:
    return _BASE.format(metrics=_metrics(metrics)) + f"""
, w AS (SELECT x.*, t FROM x JOIN steps
        ON x.ts > t - INTERVAL {window_s} SECOND AND x.ts <= t),
d AS (SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, labels_text, t ORDER BY ts)
                    AS pv FROM w),
r AS (SELECT metric, job, instance, labels_text, labels_sorted, t AS step_ts,
             sum(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END)
             / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
      FROM d GROUP BY ALL HAVING count(*) >= 2)
SELECT {select} FROM r"""


GAUGE_SERIES_SQL = gauge_sql(["tsdb_head_series"],
                             "metric, job, instance, labels_text, step_ts, value")
COUNTER_RATE_SQL = rate_sql(["http_requests_total"], 300,
                            "metric, job, instance, labels_text, step_ts, rate")
RATE_RATIO_SQL = rate_sql(
    ["engine_query_duration_seconds_sum", "engine_query_duration_seconds_count"], 300, "*"
).replace("SELECT * FROM r", """
SELECT n.job, n.instance, n.labels_text, n.step_ts,
       CASE WHEN d.rate <> 0 THEN n.rate / d.rate END AS ratio
FROM (SELECT * FROM r WHERE metric = 'engine_query_duration_seconds_sum') n
JOIN (SELECT * FROM r WHERE metric = 'engine_query_duration_seconds_count') d
USING (job, instance, labels_text, step_ts)""")
SUM_SERIES_SQL = gauge_sql(["sd_discovered_targets"],
                           "metric, step_ts, sum(value) AS value, count(*) AS series") + \
    " GROUP BY metric, step_ts"
HTTP_REQUEST_RATE_SQL = rate_sql(
    ["http_requests_total"], 300,
    "instance, list_filter(labels_sorted, lambda p: p.name = 'handler')[1].value AS handler, "
    "list_filter(labels_sorted, lambda p: p.name = 'code')[1].value AS code, step_ts, rate")
OBJSTORE_TRAFFIC_RATES_SQL = rate_sql(
    ["objstore_requests_incoming_total", "objstore_traffic_received_bytes",
     "objstore_traffic_sent_bytes"], 60, "metric, instance, step_ts, rate")
OBJSTORE_CPU_USAGE_SQL = rate_sql(["objstore_process_cpu_seconds_total"], 60,
                                  "instance, step_ts, rate AS cpu_cores")
HEALTH_STATUS_SQL = gauge_sql(
    ["ready", "config_last_reload_successful", "dwh_exporter_last_reload_successful",
     "objstore_drives_online", "objstore_drives_offline"], "metric, instance, step_ts, value")
STORAGE_GAUGES_SQL = gauge_sql(
    ["tsdb_storage_blocks_bytes", "tsdb_wal_storage_size_bytes", "objstore_usage_total_bytes",
     "objstore_object_total", "objstore_resident_memory_bytes"], "metric, instance, step_ts, value")
