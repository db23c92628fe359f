"""Pipeline run-log analytics: newest updates, audit, lineage and rule results.

The run log holds one row per event with an ``origin`` struct and JSON text
``details``.  JSON is read with path extraction and typed parsing, both
built-in expressions evaluated inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.operators.asof import SPAN, join_latest

EXPECTATIONS_SCHEMA = ("array<struct<name:string,dataset:string,"
                       "passed_records:bigint,failed_records:bigint>>")


def detail(path: str) -> Column:
    """Value at a JSON path of ``details``, as text (null when missing)."""
    return F.get_json_object(F.col("details"), f"$.{path}")


def latest_updates(log: DataFrame) -> DataFrame:
    """Newest update per pipeline: (pipeline_name, latest_update_id, started_at).

    Newest is the greatest create_update timestamp, ties to the greatest
    update id.  ``max(struct)`` combines partially per task.
    """
    best = (log.where(F.col("event_type") == "create_update")
            .groupBy(F.col("origin.pipeline_name").alias("pipeline_name"))
            .agg(F.max(F.struct(F.col("timestamp").alias("t"),
                                F.col("origin.update_id").alias("u"))).alias("b")))
    return best.select("pipeline_name", F.col("b.u").alias("latest_update_id"),
                       F.col("b.t").alias("started_at"))


def of_latest_updates(log: DataFrame) -> DataFrame:
    """Run-log rows that belong to the newest update of their pipeline (semi join)."""
    latest = latest_updates(log).select(
        "pipeline_name", F.col("latest_update_id").alias("update_id"))
    tagged = log.withColumn("pipeline_name", F.col("origin.pipeline_name")) \
                .withColumn("update_id", F.col("origin.update_id"))
    return tagged.join(latest, ["pipeline_name", "update_id"], "left_semi")


def audit(log: DataFrame) -> DataFrame:
    """Who started or stopped updates, and when."""
    return (log.where(F.col("event_type") == "user_action")
            .select("id", "timestamp",
                    F.col("origin.pipeline_name").alias("pipeline_name"),
                    detail("user_action.action").alias("action"),
                    detail("user_action.user_name").alias("user_name")))


def lineage(log: DataFrame) -> DataFrame:
    """Output dataset and its inputs for each flow definition of the newest updates."""
    return (of_latest_updates(log)
            .where(F.col("event_type") == "flow_definition")
            .select("pipeline_name", "update_id",
                    detail("flow_definition.output_dataset").alias("output_dataset"),
                    F.from_json(detail("flow_definition.input_datasets"), "array<string>")
                    .alias("input_datasets")))


def _expectations(rows: DataFrame) -> DataFrame:
    exp = F.from_json(detail("flow_progress.data_quality.expectations"), EXPECTATIONS_SCHEMA)
    return (rows.where(F.col("event_type") == "flow_progress")
            .select("*", F.explode(exp).alias("e")))


def quality(log: DataFrame) -> DataFrame:
    """Passed and failed records per dataset and rule for the newest updates."""
    return (_expectations(of_latest_updates(log))
            .groupBy("pipeline_name", F.col("e.dataset").alias("dataset"),
                     F.col("e.name").alias("name"))
            .agg(F.sum("e.passed_records").alias("passing_records"),
                 F.sum("e.failed_records").alias("failing_records")))


def failures_by_day(log: DataFrame, day: Column) -> DataFrame:
    """Failed and passed records per day, pipeline, dataset and rule over all updates."""
    return (_expectations(log)
            .groupBy(day.alias("day"), F.col("origin.pipeline_name").alias("pipeline_name"),
                     F.col("e.dataset").alias("dataset"), F.col("e.name").alias("name"))
            .agg(F.sum("e.passed_records").alias("passed_records"),
                 F.sum("e.failed_records").alias("failed_records"),
                 F.count_distinct("origin.update_id").alias("updates")))


def failed_flows(log: DataFrame) -> DataFrame:
    """Flows that ended FAILED, with the start time of their update."""
    failed = (log.where((F.col("event_type") == "flow_progress")
                        & (detail("flow_progress.status") == "FAILED"))
              .select(F.col("origin.pipeline_name").alias("pipeline_name"),
                      F.col("origin.update_id").alias("update_id"),
                      F.col("origin.flow_name").alias("flow_name"),
                      F.col("timestamp").alias("failed_at")))
    starts = (log.where(F.col("event_type") == "create_update")
              .groupBy(F.col("origin.update_id").alias("update_id"))
              .agg(F.min("timestamp").alias("started_at")))
    return failed.join(starts, "update_id", "left").select(
        "pipeline_name", "update_id", "flow_name", "failed_at", "started_at")


def readers(log: DataFrame) -> DataFrame:
    """Which dataset (``reader``) reads which (``dataset``), by any flow definition of a pipeline."""
    inputs = F.from_json(detail("flow_definition.input_datasets"), "array<string>")
    return log.where(F.col("event_type") == "flow_definition").select(
        F.col("origin.pipeline_name").alias("pipeline_name"), F.explode(inputs).alias("dataset"),
        detail("flow_definition.output_dataset").alias("reader")).distinct()


def downstream(edges: DataFrame, starts: DataFrame, work_dir: str) -> DataFrame:
    """All datasets that depend on each start, with the fewest steps to them (``distance``, 0 for itself).

    ``starts`` has ``pipeline_name`` and ``start``.  One join per step; every
    step is stored below ``work_dir`` and only datasets not met before go on,
    so circles end.
    """
    spark, found, step = starts.sparkSession, None, 0
    level = starts.distinct().withColumn("dataset", F.col("start"))
    while True:
        path = f"{work_dir}/distance={step}"
        level.write.parquet(path)
        level = spark.read.schema(level.schema).parquet(path)
        if level.isEmpty():
            break
        reached = level.withColumn("distance", F.lit(step))
        found, step = reached if found is None else found.union(reached), step + 1
        following = level.join(edges, ["pipeline_name", "dataset"]).select("pipeline_name", "start", F.col("reader").alias("dataset"))
        level = following.distinct().join(found, level.columns, "left_anti")
    return level.withColumn("distance", F.lit(0)) if found is None else found


def stale_after_failures(log: DataFrame, work_dir: str) -> DataFrame:
    """Each failed flow with every dataset it left stale, and when each was next refreshed."""
    failures = failed_flows(log).groupBy("pipeline_name", "update_id", F.col("flow_name").alias("failed_dataset")).agg(
        F.max("failed_at").alias("failed_at"))
    starts = failures.select("pipeline_name", F.col("failed_dataset").alias("start"))
    stale = downstream(readers(log), starts, work_dir).select(
        "pipeline_name", F.col("start").alias("failed_dataset"), F.col("dataset").alias("stale_dataset"), "distance")
    # Counting time backwards, the next refresh is the latest one before the failure.
    left = failures.join(stale, ["pipeline_name", "failed_dataset"]).withColumn("back", -F.unix_micros("failed_at") - 1)
    refreshed = log.where((F.col("event_type") == "flow_progress") & (detail("flow_progress.status") == "COMPLETED")).select(
        F.col("origin.pipeline_name").alias("pipeline_name"), F.col("origin.flow_name").alias("stale_dataset"),
        (-F.unix_micros("timestamp")).alias("back"), F.col("timestamp").alias("refreshed_at"))
    return join_latest(left, refreshed, ["pipeline_name", "stale_dataset"], "back", name="next", span=SPAN * 1_000_000).select(
        "pipeline_name", "update_id", "failed_dataset", "failed_at", "stale_dataset", "distance", "next.refreshed_at")
