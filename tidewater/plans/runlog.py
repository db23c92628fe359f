"""Jobs over the pipeline run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import tables
from tidewater.functions import utc_date_of_ts
from tidewater.operators import runlog
from tidewater.session import new_work_dir


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "pipeline_events")


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and start time of the newest update of each pipeline."""
    return runlog.latest_updates(_log(spark, data_dir))


LATEST_RUN_SQL = """
SELECT origin.pipeline_name AS pipeline_name,
       arg_max(origin.update_id, (timestamp, origin.update_id)) AS latest_update_id,
       max(timestamp) AS started_at
FROM pipeline_events WHERE event_type = 'create_update' GROUP BY 1
"""

_LATEST = """(SELECT origin.pipeline_name AS pipeline_name,
       arg_max(origin.update_id, (timestamp, origin.update_id)) AS update_id
     FROM pipeline_events WHERE event_type = 'create_update' GROUP BY 1)"""


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who started or stopped pipeline updates, and when."""
    return runlog.audit(_log(spark, data_dir))


AUDIT_SQL = """
SELECT id, timestamp, origin.pipeline_name AS pipeline_name,
       json_extract_string(details, '$.user_action.action') AS action,
       json_extract_string(details, '$.user_action.user_name') AS user_name
FROM pipeline_events WHERE event_type = 'user_action'
"""


def lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each output dataset and its inputs for the newest update of each pipeline."""
    return runlog.lineage(_log(spark, data_dir))


LINEAGE_SQL = f"""
SELECT e.origin.pipeline_name AS pipeline_name, e.origin.update_id AS update_id,
       json_extract_string(e.details, '$.flow_definition.output_dataset') AS output_dataset,
       CAST(json_extract(e.details, '$.flow_definition.input_datasets') AS VARCHAR[])
         AS input_datasets
FROM pipeline_events e JOIN {_LATEST} l
  ON e.origin.pipeline_name = l.pipeline_name AND e.origin.update_id = l.update_id
WHERE e.event_type = 'flow_definition'
"""


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed record counts per dataset and rule, newest update per pipeline."""
    return runlog.quality(_log(spark, data_dir))


_EXPECTATIONS = """(SELECT *, unnest(CAST(json_extract(details,
       '$.flow_progress.data_quality.expectations') AS
       STRUCT(name VARCHAR, dataset VARCHAR, passed_records BIGINT, failed_records BIGINT)[])) AS e
     FROM pipeline_events WHERE event_type = 'flow_progress')"""

QUALITY_SQL = f"""
SELECT x.origin.pipeline_name AS pipeline_name, x.e.dataset AS dataset, x.e.name AS name,
       sum(x.e.passed_records) AS passing_records, sum(x.e.failed_records) AS failing_records
FROM {_EXPECTATIONS} x JOIN {_LATEST} l
  ON x.origin.pipeline_name = l.pipeline_name AND x.origin.update_id = l.update_id
GROUP BY 1, 2, 3
"""


def rule_failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed records per pipeline, dataset and rule for each UTC day, over all updates."""
    return runlog.failures_by_day(_log(spark, data_dir), utc_date_of_ts("timestamp"))


RULE_FAILURES_DAILY_SQL = f"""
SELECT CAST(x.timestamp AS DATE) AS day, x.origin.pipeline_name AS pipeline_name,
       x.e.dataset AS dataset, x.e.name AS name, sum(x.e.passed_records) AS passed_records,
       sum(x.e.failed_records) AS failed_records, count(DISTINCT x.origin.update_id) AS updates
FROM {_EXPECTATIONS} x GROUP BY 1, 2, 3, 4
"""


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that ended with a failed flow, with the flow and the update's start."""
    return runlog.failed_flows(_log(spark, data_dir))


FAILED_RUNS_SQL = """
SELECT f.origin.pipeline_name AS pipeline_name, f.origin.update_id AS update_id,
       f.origin.flow_name AS flow_name, f.timestamp AS failed_at, s.started_at
FROM pipeline_events f LEFT JOIN (
  SELECT origin.update_id AS update_id, min(timestamp) AS started_at FROM pipeline_events
  WHERE event_type = 'create_update' GROUP BY 1) s ON s.update_id = f.origin.update_id
WHERE f.event_type = 'flow_progress'
  AND json_extract_string(f.details, '$.flow_progress.status') = 'FAILED'
"""


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset that a failed flow left stale, directly or through others, and its next refresh."""
    return runlog.stale_after_failures(_log(spark, data_dir), new_work_dir(spark, "stale-datasets"))


STALE_DATASETS_SQL = """
WITH RECURSIVE f AS (SELECT origin.pipeline_name AS p, origin.update_id AS u, origin.flow_name AS d, max(timestamp) AS t FROM pipeline_events
  WHERE event_type = 'flow_progress' AND details->>'$.flow_progress.status' = 'FAILED' GROUP BY 1, 2, 3),
e AS (SELECT DISTINCT origin.pipeline_name AS p, details->>'$.flow_definition.output_dataset' AS reader,
        unnest(from_json(details->'$.flow_definition.input_datasets', '["VARCHAR"]')) AS d
      FROM pipeline_events WHERE event_type = 'flow_definition'),
r AS (SELECT DISTINCT p, d AS start, d, 0 AS n FROM f UNION SELECT r.p, r.start, e.reader, n + 1 FROM r JOIN e ON e.p = r.p AND e.d = r.d WHERE n < 40),
s AS (SELECT p, start, d, min(n)::INT AS n FROM r GROUP BY 1, 2, 3)
SELECT f.p AS pipeline_name, f.u AS update_id, f.d AS failed_dataset, f.t AS failed_at, s.d AS stale_dataset, s.n AS distance,
       (SELECT min(timestamp) FROM pipeline_events x WHERE x.event_type = 'flow_progress' AND x.details->>'$.flow_progress.status' = 'COMPLETED'
          AND x.origin.pipeline_name = f.p AND x.origin.flow_name = s.d AND x.timestamp > f.t) AS refreshed_at
FROM f JOIN s ON s.p = f.p AND s.start = f.d
"""
