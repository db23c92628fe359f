"""File layout jobs: compaction and clustering for data skipping."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import fs
from tidewater.sources import tables


FILE_BYTES = 512 * 1024 * 1024


def file_count(spark: SparkSession, folder: str, file_bytes: int = FILE_BYTES, at_least: int = 1) -> int:
    """How many files of about ``file_bytes`` hold the table stored in ``folder``."""
    return max(at_least, math.ceil(fs.folder_bytes(spark, folder) / file_bytes))


def compact(spark: SparkSession, name: str, folder: str, target: str,
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite table ``name``, published over ``folder``, into files of about ``file_bytes``.

    ``coalesce`` merges input partitions without a shuffle.  The name moves to
    the new folder ``target`` once that is complete; queries that already read
    the old files can finish, as the old folder is left to the table's owner.
    """
    packed = spark.table(name).coalesce(file_count(spark, folder, file_bytes))
    return tables.replace_table(spark, name, packed, target)


def cluster_by(df: DataFrame, target: str, columns: Sequence[str], num_files: int) -> None:
    """Write ``df`` so rows with close values of ``columns`` share files.

    Range partitioning on the columns (bounds sampled by Spark) gives every
    file a disjoint key range, and sorting within each file orders its row
    groups, so Parquet min/max statistics let readers skip files and row
    groups on filters over the leading column.
    """
    cols = list(columns)
    (df.repartitionByRange(num_files, *cols).sortWithinPartitions(*cols)
     .write.mode("overwrite").parquet(target))


def file_ranges(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per data file: its path, row count and min and max of ``column``."""
    return (spark.read.parquet(path)
            .groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("min_value"),
                 F.max(column).alias("max_value")))


def _rank_sql(column: str, cuts: list[float], lo: int, hi: int) -> str:
    """SQL for the number of sorted ``cuts`` below the column's value.

    A balanced tree of comparisons, log2(len(cuts)) levels deep, built as
    one SQL expression (one call into the JVM); a null value falls into
    bucket 0.
    """
    if lo >= hi:
        return str(lo)
    mid = (lo + hi) // 2
    return (f"CASE WHEN `{column}` > {cuts[mid]!r}D THEN {_rank_sql(column, cuts, mid + 1, hi)} "
            f"ELSE {_rank_sql(column, cuts, lo, mid)} END")


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 8,
               relative_error: float | None = None) -> DataFrame:
    """Add ``_zorder``: the bits of each column's quantile bucket, interleaved.

    Each numeric column is mapped to a bucket 0 .. 2**bits - 1 by its
    approximate quantiles (one pass; the driver receives at most 2**bits
    boundaries per column, whatever the data size), then bit i of column j
    lands at position i * len(columns) + j.  Rows close in every column get
    close keys, so a range split on the key keeps files compact in all of
    them at once.
    """
    cols = list(columns)
    probs = [i / (2 ** bits) for i in range(1, 2 ** bits)]
    # Half a bucket of rank error is enough for clustering and keeps the
    # quantile sketch small.
    error = relative_error if relative_error is not None else 0.5 / (2 ** bits)
    bounds = df.approxQuantile(cols, probs, error)
    buckets = {f"__zb{j}": F.expr(_rank_sql(c, sorted(set(float(x) for x in cuts)), 0,
                                            len(set(cuts)))).cast("long")
               for j, (c, cuts) in enumerate(zip(cols, bounds))}
    parts = [f"shiftleft(shiftright(__zb{j}, {i}) & 1, {i * len(cols) + j})"
             for i in range(bits) for j in range(len(cols))]
    return (df.withColumns(buckets)
            .withColumn("_zorder", F.expr(" | ".join(parts)))
            .drop(*buckets))


def zorder_by(df: DataFrame, target: str, columns: Sequence[str], num_files: int,
              bits: int = 8) -> None:
    """Write ``df`` Z-ordered on several numeric columns into about ``num_files`` files."""
    keyed = zorder_key(df, columns, bits)
    (keyed.repartitionByRange(num_files, "_zorder").sortWithinPartitions("_zorder")
     .drop("_zorder").write.mode("overwrite").parquet(target))
