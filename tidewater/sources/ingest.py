"""Incremental file ingest: load each landed file once, into a Parquet table.

The file source's checkpoint records which files were processed, so rerunning
after more files land processes only the new ones, and a rerun with nothing
new adds nothing.  Batches are written replay-safe (see
``tidewater.streaming.incremental``).
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater import fs
from tidewater.sources.files import hinted_schema, infer_json_schema, rescue_fields
from tidewater.streaming import incremental as inc


def file_stream(spark: SparkSession, folder: str, fmt: str, schema: StructType,
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """The files of ``folder`` as a stream; each landed file is read once."""
    options = fs.stream_options(max_files_per_trigger) | options
    return spark.readStream.format(fmt).schema(schema).options(**options).load(folder)


def load_new_files(spark: SparkSession, folder: str, fmt: str, schema: StructType,
                   target: str, checkpoint: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Load the files of ``folder`` not loaded before into ``target``, then return the table.

    Rows are not deduplicated: a file's repeated rows stay repeated, and
    every file is loaded once.
    """
    stream = file_stream(spark, folder, fmt, schema, max_files_per_trigger, **options)
    inc.run_stage(stream, target, checkpoint, trigger=trigger)
    return inc.read_table(spark, target, schema)


def pinned_schema(spark: SparkSession, folder: str, schema_file: str,
                  hints: dict[str, str] | None = None) -> StructType:
    """The ingest schema: inferred once as all-text from the landed files, then pinned.

    The first run writes the schema (as JSON) to ``schema_file``; later runs
    read it, so new files never change the table's columns silently.
    ``hints`` give some columns other types.
    """
    text = fs.read_text(spark, schema_file)
    if text is None:
        schema = infer_json_schema(spark, folder, as_text=True)
        if hints:
            schema = hinted_schema(schema, hints)
        fs.write_text(spark, schema_file, schema.json())
        return schema
    return StructType.fromJson(json.loads(text))


def ingest_with_provenance(spark: SparkSession, folder: str, target: str, checkpoint: str,
                           schema: StructType, load_time: datetime.datetime | None = None,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None,
                           rescue_col: str = "unexpected_fields") -> DataFrame:
    """Stream JSON files into ``target`` with the source file of each row.

    Fields that ``schema`` does not name, such as those that a producer adds
    after the schema was pinned, are kept as a JSON object in ``rescue_col``.
    """
    lines = file_stream(spark, folder, "text", StructType().add("value", "string"), max_files_per_trigger)
    stream = inc.with_provenance(rescue_fields(lines, schema, rescue_col), load_time, time_col=None)
    inc.run_stage(stream, target, checkpoint, trigger=trigger)
    return inc.read_table(spark, target)


def run_continuous(stream: DataFrame, target: str, checkpoint: str, interval: str = "1 second"):
    """Start a stage that keeps processing on a fixed interval until stopped."""
    return inc.run_stage(stream, target, checkpoint, trigger={"processingTime": interval},
                         wait=False)
