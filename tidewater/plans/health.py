"""Heart-rate device jobs: summaries, windows, restricted views and table rules."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidewater import tables
from tidewater.functions import utc_date_of_ts, window_end_seconds
from tidewater.operators import masking, mutate
from tidewater.session import new_work_dir
from tidewater.streaming import incremental as inc
from tidewater.streaming.incremental import Paths
from tidewater.streaming.quality import DROP, Expectation

ALERT_THRESHOLD = 15

# Named table rules on device readings; a null result is a violation.
READING_CONSTRAINTS_SQL = {
    "positive_heartrate": "heartrate > 0",
    "heartrate_present": "heartrate IS NOT NULL",
    "known_time": "time BETWEEN 1780272000 AND 1782864000",
    "mrn_present": "mrn IS NOT NULL",
}


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "heart_readings")


def heartrate_windows(spark: SparkSession, data_dir: str, minutes: int = 3) -> DataFrame:
    """Mean heart rate per device in epoch-aligned tumbling windows, by window end.

    The window end is computed arithmetically from the epoch seconds, one
    window per row, so no row is expanded and the aggregate combines
    partially per task.
    """
    return (_readings(spark, data_dir)
            .groupBy("device_id", window_end_seconds("time", minutes * 60).alias("end_time"))
            .agg(F.avg("heartrate").alias("avg_heartrate")))


HEARTRATE_WINDOWS_SQL = """
SELECT device_id, to_timestamp((floor(time / 180) + 1) * 180) AS end_time,
       avg(heartrate) AS avg_heartrate
FROM heart_readings GROUP BY 1, 2
"""


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first and last reading (to the millisecond), readings and mean rate."""
    per_device = (_readings(spark, data_dir).groupBy("device_id")
                  .agg(F.min("time").alias("t0"), F.max("time").alias("t1"),
                       F.count(F.lit(1)).alias("total_records"),
                       F.avg("heartrate").alias("avg_heartrate")))
    def to_ms(c):
        return F.timestamp_millis(F.round(F.col(c) * 1000).cast("long"))

    return per_device.select("device_id", to_ms("t0").alias("first_seen"),
                             to_ms("t1").alias("last_seen"), "total_records", "avg_heartrate")


ACTIVITY_SUMMARY_SQL = """
SELECT device_id, epoch_ms(CAST(round(min(time) * 1000) AS BIGINT)) AS first_seen,
       epoch_ms(CAST(round(max(time) * 1000) AS BIGINT)) AS last_seen,
       count(*) AS total_records, avg(heartrate) AS avg_heartrate
FROM heart_readings GROUP BY device_id
"""


def threshold_alert(spark: SparkSession, data_dir: str,
                    threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Devices whose reading count is above ``threshold``."""
    return activity_summary(spark, data_dir).where(F.col("total_records") > threshold)


THRESHOLD_ALERT_SQL = f"SELECT * FROM ({ACTIVITY_SUMMARY_SQL}) WHERE total_records > 15"


def delete_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without the non-positive heart rates (null rates stay)."""
    return mutate.delete_where(_readings(spark, data_dir), F.col("heartrate") <= 0)


DELETE_BAD_READINGS_SQL = "SELECT * FROM heart_readings WHERE NOT coalesce(heartrate <= 0, false)"


def reading_constraints() -> dict:
    return {name: F.expr(sql) for name, sql in READING_CONSTRAINTS_SQL.items()}


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per named reading constraint and whether it could be added.

    A constraint is added only when no stored row violates it; afterwards a
    write holding any row that breaks an added constraint is refused whole
    (see ``tidewater.sources.tables.ConstrainedTable``).
    """
    counts = mutate.violation_counts(_readings(spark, data_dir), reading_constraints())
    return counts.withColumn("added", F.col("violations") == 0)


CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS name, count_if(NOT coalesce({sql}, false)) AS violations, "
    f"count_if(NOT coalesce({sql}, false)) = 0 AS added FROM heart_readings"
    for n, sql in READING_CONSTRAINTS_SQL.items())


# ---------------------------------------------------------------- pipelines

HEARTRATE_RULES = [Expectation("positive_heartrate", "heartrate > 0", DROP)]

# Default principal and membership for the restricted views: the principal is
# a member of the analysts group.
DEFAULT_PRINCIPAL = "analyst@tidewater.test"
DEFAULT_MEMBERSHIP = [(DEFAULT_PRINCIPAL, "analysts")]
RESTRICTED_GROUP = "analysts"
LOW_DEVICE_LIMIT = 30


def run_readings_pipeline(spark: SparkSession, data_dir: str, paths: Paths,
                          max_files_per_trigger: int | None = None, salt_buckets: int = 8) -> None:
    """Drop and count non-positive rates, then join the readings stream to the patients stream.

    The rule runs on the readings themselves, so its counts are of readings
    and dropped ones never enter the join's state.

    The join is stream to stream: every pair is emitted once, whichever side
    arrives first, so the result equals the batch join.  As a patient may
    arrive any time after the readings, both sides stay in state.

    Streaming joins get no adaptive skew handling, so the join key is
    salted: each reading gets a salt from a hash of its device and time, and
    each patient row is copied once per salt value.  A patient with a large
    share of the readings is then spread over ``salt_buckets`` partitions of
    join state, and each reading still meets each of its patient rows once.
    """
    inc.run_stage(tables.read_stream(spark, data_dir, "heart_readings", max_files_per_trigger),
                  paths.table("readings_valid"), paths.checkpoint("readings_valid"),
                  rules=HEARTRATE_RULES, metrics=paths.metrics("readings_valid"))
    readings = inc.stream_table(spark, paths.table("readings_valid"),
                                StructType.fromDDL(tables.SCHEMAS["heart_readings"]), max_files_per_trigger)
    people = tables.read_stream(spark, data_dir, "patients", max_files_per_trigger)
    salt = "__salt"
    readings = readings.withColumn(
        salt, F.pmod(F.xxhash64("device_id", "time"), F.lit(salt_buckets)).cast("int"))
    people = people.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    typed = readings.join(people, ["mrn", salt]).select(
        F.col("device_id").cast("int").alias("device_id"), "mrn", "heartrate",
        F.timestamp_seconds(F.floor("time")).alias("time"), "name")
    inc.run_stage(typed, paths.table("recordings_enriched"), paths.checkpoint("recordings_enriched"))


def recordings_enriched(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Device readings joined to patient names, typed, non-positive rates dropped."""
    paths = Paths(work_dir or new_work_dir(spark, "recordings"))
    run_readings_pipeline(spark, data_dir, paths)
    return inc.read_table(spark, paths.table("recordings_enriched"))


RECORDINGS_ENRICHED_SQL = """
SELECT CAST(r.device_id AS INTEGER) AS device_id, r.mrn, r.heartrate,
       to_timestamp(floor(r.time)) AS time, p.name
FROM heart_readings r JOIN patients p ON r.mrn = p.mrn WHERE r.heartrate > 0
"""


def run_daily_average(spark: SparkSession, paths: Paths) -> DataFrame:
    """Running daily mean per patient over the enriched readings, revised by late rows."""
    schema = spark.read.parquet(paths.table("recordings_enriched")).drop(inc.BATCH_COL).schema
    enriched = inc.stream_table(spark, paths.table("recordings_enriched"), schema)
    daily = (enriched.groupBy("mrn", "name", utc_date_of_ts("time").alias("date"))
             .agg(F.avg("heartrate").alias("avg_heartrate")))
    inc.run_aggregate_stage(daily, paths.table("daily_patient_avg"),
                            paths.checkpoint("daily_patient_avg"))
    return (inc.latest_groups(spark, paths.table("daily_patient_avg"), ["mrn", "name", "date"])
            .select("mrn", "name", "avg_heartrate", "date"))


def daily_patient_avg(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily mean heart rate per patient, kept current as late readings arrive."""
    paths = Paths(work_dir or new_work_dir(spark, "daily-avg"))
    run_readings_pipeline(spark, data_dir, paths)
    return run_daily_average(spark, paths)


DAILY_PATIENT_AVG_SQL = f"""
SELECT mrn, name, avg(heartrate) AS avg_heartrate, CAST(time AS DATE) AS date
FROM ({RECORDINGS_ENRICHED_SQL}) GROUP BY mrn, name, CAST(time AS DATE)
"""


def _member(spark: SparkSession, principal: str, membership) -> bool:
    table = membership if membership is not None else masking.membership_table(
        spark, DEFAULT_MEMBERSHIP)
    return masking.is_member(table, principal, RESTRICTED_GROUP)


def redacted_daily_avg(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL,
                       membership: DataFrame | None = None) -> DataFrame:
    """Daily patient means with patient identity redacted for members of the analysts group.

    Groups are formed on the real identity first; only the output is redacted.
    """
    member = _member(spark, principal, membership)
    return masking.redact(daily_patient_avg(spark, data_dir), ["mrn", "name"], member)


REDACTED_DAILY_AVG_SQL = f"""
SELECT 'REDACTED' AS mrn, 'REDACTED' AS name, avg_heartrate, date FROM ({DAILY_PATIENT_AVG_SQL})
"""


def readings_for_group(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL,
                       membership: DataFrame | None = None) -> DataFrame:
    """Enriched readings; members of the analysts group see only low-numbered devices."""
    member = _member(spark, principal, membership)
    return masking.filter_rows(recordings_enriched(spark, data_dir), member,
                               F.col("device_id") < LOW_DEVICE_LIMIT)


READINGS_FOR_GROUP_SQL = f"SELECT * FROM ({RECORDINGS_ENRICHED_SQL}) WHERE device_id < 30"


def masked_readings(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL,
                    membership: DataFrame | None = None) -> DataFrame:
    """The group-filtered readings with patient ids shown only by their last two digits."""
    member = _member(spark, principal, membership)
    rows = masking.filter_rows(recordings_enriched(spark, data_dir), member,
                               F.col("device_id") < LOW_DEVICE_LIMIT)
    return masking.mask_column(rows, "mrn", member, keep=2)


MASKED_READINGS_SQL = f"""
SELECT device_id, repeat('*', greatest(length(CAST(mrn AS VARCHAR)) - 2, 0))
         || right(CAST(mrn AS VARCHAR), 2) AS mrn, heartrate, time, name
FROM ({READINGS_FOR_GROUP_SQL})
"""


def research_readings(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Readings for outside researchers: linked per patient, without patient id, device or calendar time.

    Patients are named by tokens that depend on ``secret`` (see
    ``masking.keyed_token``).  Pass the same secret to get the same tokens
    again; without one, a fresh secret is drawn and forgotten.
    """
    millis = F.round(F.col("time") * 1000).cast("long")
    kept = tables.read(spark, data_dir, "heart_readings").where("heartrate > 0").select("mrn", millis.alias("ms"), "heartrate")
    first = kept.groupBy("mrn").agg(F.min("ms").alias("first"))
    token = masking.keyed_token(F.col("mrn").cast("string"), secret or secrets.token_bytes(32))
    return kept.join(first.withColumn("patient_token", token), "mrn").select(
        "patient_token", (F.col("ms") - F.col("first")).alias("ms_since_first"), "heartrate")
