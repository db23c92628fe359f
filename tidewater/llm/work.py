"""Shared helpers: staged tables, row identity and Arrow text batches."""

from __future__ import annotations

import atexit
import contextlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import fs
from tidewater.session import new_work_dir

BATCH_BYTES = 32 * 1024 * 1024


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts lineage with files that every executor can read again, so a
    lost executor costs no recomputation.  The folder is removed when the
    Python process ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)

    def drop() -> None:
        with contextlib.suppress(Exception):  # the session may have ended first
            fs.delete(spark, path)

    atexit.register(drop)
    return spark.read.schema(df.schema).parquet(path)


def per_key(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Aggregate by ``keys`` for a join back onto rows with hot keys.

    The key columns are rebuilt as aggregates, so the result does not count as
    partitioned by them and a join shuffles both of its sides afresh; adaptive
    execution splits skewed partitions of such joins only.
    """
    grouped = df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys])
    return grouped.agg(*[F.max(k).alias(k) for k in keys], *aggregates).drop(*[f"__{k}" for k in keys])


def text_key(text: Column) -> Column:
    """64-bit key of a text; with the document id it names a row."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def same_row(a: DataFrame, b: DataFrame, key: str = "text_key") -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a[key] == b["text_key"])


def free_name(name: str, taken: list[str]) -> str:
    """``name`` with as many underscores before it as it takes to differ from all ``taken`` names, in any case."""
    while name.lower() in {t.lower() for t in taken}:
        name = f"_{name}"
    return name


def keep_one(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group described by ``members``.

    ``members`` (doc_id, text_key, repeats, keeper) names rows that belong to
    groups; rows it does not name stay.  A keeper that was delivered several
    times stays once.
    """
    key = free_name("text_key", docs.columns)
    keyed = docs.withColumn(key, text_key(docs["text"]))
    losers = members.where(~F.col("keeper"))
    left = keyed.join(losers, same_row(keyed, losers, key), "left_anti")
    repeated = members.where("keeper and repeats > 1")
    if not repeated.isEmpty():
        match = same_row(left, repeated, key)
        once = left.join(repeated, match, "left_semi").dropDuplicates(["doc_id", key])
        left = left.join(repeated, match, "left_anti").unionByName(once)
    return left.select(*[left[c] for c in docs.columns])


def overlap_test(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a range (start, end) overlaps any of ``spans``, which are sorted by start.

    Of the spans that start before the range's end, only the furthest end
    matters, so each test is one binary search.
    """
    starts, reach = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by size, so that very long texts fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_rows(df: DataFrame, each: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``each`` to column lists, batch by batch, in Python workers."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    bound_batches(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = each(batch.to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
