"""Run-log jobs over ``run_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replisync.plans import runlog
from replisync.session import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def latest_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every request item."""
    return runlog.latest_item_status(_events(spark, data_dir))


LATEST_ITEM_STATUS_SQL = """
SELECT request_id, item_no, dataset, action, status, rows_written, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY request_id, item_no ORDER BY event_time DESC, event_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM run_events))
WHERE rn = 1
"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-request summary of the run."""
    return runlog.request_outcomes(_events(spark, data_dir))


REQUEST_OUTCOMES_SQL = f"""
WITH items AS ({LATEST_ITEM_STATUS_SQL}),
times AS (SELECT request_id, min(event_time) AS started_at, max(event_time) AS ended_at FROM run_events GROUP BY request_id),
agg AS (SELECT request_id, count(*) AS items,
               count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
               count(*) FILTER (WHERE status = 'failed') AS failed,
               count(*) FILTER (WHERE status = 'started') AS unfinished,
               CAST(coalesce(sum(rows_written) FILTER (WHERE status = 'succeeded'), 0) AS BIGINT) AS rows_written
        FROM items GROUP BY request_id)
SELECT agg.*, started_at, ended_at,
       CASE WHEN unfinished > 0 THEN 'stopped' WHEN failed > 0 THEN 'failed' ELSE 'ok' END AS state
FROM agg JOIN times USING (request_id)
"""


def dataset_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dataset replication history."""
    return runlog.dataset_run_history(_events(spark, data_dir))


DATASET_RUN_HISTORY_SQL = """
SELECT source_type, dataset,
       count(*) FILTER (WHERE status = 'succeeded' AND action = 'full_load') AS full_loads,
       count(*) FILTER (WHERE status = 'succeeded' AND action = 'merge') AS merges,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'succeeded' AND action IN ('source_missing', 'unsupported')) AS skipped,
       CAST(coalesce(sum(coalesce(rows_written, 0)) FILTER (WHERE status = 'succeeded'), 0) AS BIGINT) AS rows_written,
       max(event_time) FILTER (WHERE status = 'succeeded') AS last_success
FROM (SELECT DISTINCT * FROM run_events) WHERE status IN ('succeeded', 'failed')
GROUP BY source_type, dataset
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag of run-log events per day logged."""
    return runlog.late_event_report(_events(spark, data_dir))


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT CAST(logged_at AS DATE) AS log_date,
                  CAST(floor((epoch_us(logged_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag
           FROM (SELECT DISTINCT * FROM run_events))
SELECT log_date, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late_events, max(lag) AS max_lag_seconds
FROM e GROUP BY log_date
"""


def failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures grouped by the first line of their message."""
    return runlog.failure_messages(_events(spark, data_dir))


FAILURE_MESSAGES_SQL = r"""
WITH e AS (SELECT *, regexp_replace(regexp_extract(message, '^[^\r\n]*'), '^\s+|\s+$', '', 'g') AS first_line
           FROM (SELECT DISTINCT * FROM run_events) WHERE status = 'failed')
SELECT first_line, count(*) AS failures, list_sort(list(DISTINCT dataset) FILTER (WHERE dataset IS NOT NULL)) AS datasets,
       max(event_time) AS last_seen
FROM e GROUP BY first_line
"""


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than once."""
    return runlog.duplicate_events(_events(spark, data_dir))


DUPLICATE_EVENTS_SQL = "SELECT event_id, count(*) AS copies FROM run_events GROUP BY event_id HAVING count(*) >= 2"


def row_count_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads and merges whose rows written are abnormal for their dataset."""
    return runlog.row_count_anomaly(_events(spark, data_dir))


def replication_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset with its replica and the clients that received it."""
    return runlog.replication_lineage(_events(spark, data_dir), read_table(spark, data_dir, "sync_requests"))


REPLICATION_LINEAGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events WHERE status = 'succeeded' AND action IN ('full_load', 'merge'))
SELECT e.source_type, e.dataset, r.client,
       CASE e.source_type WHEN 'dbfs_delta' THEN 'delta/' WHEN 'sql_server' THEN 'sql_server/' WHEN 'csv' THEN 'csv_files/' END || e.dataset AS replica,
       count(DISTINCT e.request_id) AS requests, count(*) AS deliveries, CAST(sum(coalesce(rows_written, 0)) AS BIGINT) AS rows_written,
       min(event_time) AS first_delivery, max(event_time) AS last_delivery
FROM e LEFT JOIN sync_requests r ON e.request_id = r.request_id GROUP BY e.source_type, e.dataset, r.client
"""
