"""Checkpointed, replay-safe streaming stages that write Parquet tables."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidewater import fs
from tidewater.operators.cleaning import dedup_latest
from tidewater.streaming.quality import (
    FAIL, Expectation, check_fail_rules, counts_rows, keep_passing, rule_aggregates, rule_counts,
)

BATCH_COL = "batch_id"


class Paths:
    """Folders of one pipeline run below a work folder: tables, checkpoints, rule counts."""

    def __init__(self, root: str):
        self.root = root

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def metrics(self, name: str) -> str:
        return f"{self.root}/_metrics/{name}"


def with_provenance(df: DataFrame, load_time: datetime.datetime | None = None,
                    file_col: str = "source_file", time_col: str | None = "processing_time") -> DataFrame:
    """Add the source file of each row and the load time of the run.

    The file comes from the reader's hidden ``_metadata`` column.  Pass
    ``load_time`` to make a rerun reproduce it; the default is now.
    """
    out = df.withColumn(file_col, F.col("_metadata.file_path"))
    if time_col:
        stamp = load_time or datetime.datetime.now(datetime.timezone.utc)
        out = out.withColumn(time_col, F.lit(stamp).cast("timestamp"))
    return out


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition; a replay overwrites it."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by streaming stages, without the batch column."""
    if not fs.has_files(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COL)


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stage's output table as a stream of its new files."""
    reader = spark.readStream.schema(schema).options(**fs.stream_options(max_files_per_trigger))
    return reader.parquet(path).drop(BATCH_COL)


def run_stage(stream: DataFrame, sink: str, checkpoint: str,
              rules: Sequence[Expectation] = (), metrics: str | None = None,
              transform: Callable[[DataFrame, int], DataFrame] | None = None,
              trigger: dict | None = None, query_name: str | None = None,
              wait: bool = True, on_written: Callable[[int], None] | None = None):
    """Run one incremental stage from ``stream`` into the Parquet table at ``sink``.

    Per micro-batch: count every rule on the batch (one aggregate, stored
    under ``metrics`` keyed by batch), fail before writing anything when a
    'fail' rule is broken, drop rows failing 'drop' rules, apply
    ``transform``, and write the batch into its own partition.  ``trigger`` defaults to
    ``availableNow``: process what is there, then stop.  ``on_written`` is
    called with the batch id after its output is written and before Spark
    commits the batch (for example to publish a notification).
    """
    metrics_schema = "rule string, action string, passed_records long, failed_records long"
    must_check_first = any(r.action == FAIL for r in rules)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        observed = None
        if rules and must_check_first:
            # A 'fail' rule must be checked before anything is written, so
            # the batch is read once for the counts and again for the write.
            counts = rule_counts(batch, rules).collect()
            check_fail_rules(counts, rules)
            rows = [tuple(r) for r in counts]
            out = keep_passing(batch, rules)
        elif rules:
            # Without a 'fail' rule the counts are observed while the batch is
            # written: one pass, no cache.
            observed = Observation(f"rules_{batch_id}")
            out = keep_passing(batch.observe(observed, *rule_aggregates(rules)), rules)
        else:
            out = batch
        if transform is not None:
            out = transform(out, batch_id)
        write_batch(out, sink, batch_id)
        if observed is not None:
            rows = counts_rows(observed.get, rules)
        if rules and metrics:
            write_batch(spark.createDataFrame(rows, metrics_schema), metrics, batch_id)
        if on_written is not None:
            on_written(batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Rule counts summed over all batches a stage has processed."""
    return (read_table(spark, path, StructType.fromDDL(
        "rule string, action string, passed_records long, failed_records long"))
            .groupBy("rule", "action")
            .agg(F.sum("passed_records").alias("passed_records"),
                 F.sum("failed_records").alias("failed_records")))


def run_aggregate_stage(aggregated: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None, wait: bool = True):
    """Run a streaming aggregate in update mode, storing each batch's revised groups.

    Spark's state store keeps the running aggregate per group; every batch
    writes only the groups it changed, into its own partition (a replay
    overwrites it).  ``latest_groups`` reads the current value of each group.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    query = (aggregated.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if wait:
        query.awaitTermination()
    return query


def _through(spark: SparkSession, sink: str) -> int | None:
    """The last batch that the stored fold of a stage's table covers."""
    text = fs.read_text(spark, f"{sink}-folded/_through")
    return None if text is None else int(text)


def unfolded_rows(spark: SparkSession, sink: str) -> DataFrame:
    """What is still to combine of a stage's table: its last fold plus the batches written after it."""
    rows, through = spark.read.parquet(sink), _through(spark, sink)
    if through is None:
        return rows
    folded = spark.read.parquet(f"{sink}-folded/through={through}")
    return folded.unionByName(rows.where(F.col(BATCH_COL) > through))


def fold(spark: SparkSession, sink: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Store what ``combine`` leaves of a stage's table, so that readers need no older batch again.

    ``combine`` must give the same result when it is applied again to its own
    rows and later ones.  The previous fold is left for the table's owner.
    """
    last, through = spark.read.parquet(sink).agg(F.max(BATCH_COL)).first()[0], _through(spark, sink)
    if last is not None and (through is None or last > through):
        combine(unfolded_rows(spark, sink)).write.mode("overwrite").parquet(f"{sink}-folded/through={last}")
        fs.write_text(spark, f"{sink}-folded/_through", str(last))


def latest_groups(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """Current value of each group of an update-mode aggregate: its row from the latest batch.

    The result is stored, so the next run reads one row per group and the new batches.
    """
    fold(spark, sink, lambda rows: dedup_latest(rows, keys, [BATCH_COL]))
    return dedup_latest(unfolded_rows(spark, sink), keys, [BATCH_COL]).drop(BATCH_COL)
