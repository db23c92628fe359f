"""Tables that keep every version of a row with the time it was valid (SCD type 2).

Each change is stored as one row with the time of the key's next change.  Keys
are spread over a fixed number of partitions by hash.  A run reads and replaces
only the partitions that hold a changed key, so a late change takes its place
between existing versions, and runs give the same table in any order.  Deletes
are stored too: they close the version before them even if it arrives later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater import fs
from tidewater.functions import epoch_seconds_to_ts
from tidewater.operators.cdc import DELETED, SEQ
from tidewater.operators.cleaning import dedup_latest
from tidewater.sources import tables as store

PART, NEXT = "_part", "_next"
DAY = 86_400


def with_next_change(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the sequence (epoch seconds) of the same key's next change as ``_next``.

    Changes are ordered within a key's day, and days by their first change, so
    a key with very many changes is spread over its days.
    """
    keys = list(keys)
    day = F.coalesce(F.floor(F.col(SEQ) / DAY), F.lit(-(1 << 40)))
    dated = changes.withColumn("_day", day)
    days = dated.groupBy(*keys, "_day").agg(F.min(SEQ).alias("_first")).withColumn(
        "_later", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day"))).drop("_first")
    within = F.lead(SEQ).over(Window.partitionBy(*keys, "_day").orderBy(SEQ))
    return dated.withColumn("_within", within).join(days, [*keys, "_day"]).withColumn(
        NEXT, F.coalesce("_within", "_later")).select(*changes.columns, NEXT)


class IntervalTable:
    """A stored table of row versions and their validity; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], parts: int = 64):
        self.spark, self.path, self.keys, self.parts = spark, path, list(keys), parts

    def apply(self, changes: DataFrame) -> None:
        """Add marked changes (see ``cdc.mark``); all of one key and time are one change, and a delete wins."""
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        changes = dedup_latest(changes.withColumn(PART, part), [*self.keys, PART, SEQ], [DELETED])
        if fs.exists(self.spark, self.path):
            touched = [r[0] for r in changes.select(PART).distinct().collect()]  # at most ``parts`` numbers
            stored = self.spark.read.parquet(self.path).where(F.col(PART).isin(touched)).drop(NEXT)
            changes = dedup_latest(stored.unionByName(changes), [*self.keys, PART, SEQ], [DELETED])
        store.overwrite_partitions(with_next_change(changes, self.keys), self.path, [PART])

    def versions(self) -> DataFrame:
        """Every version with ``valid_from`` and ``valid_to`` (null while it is in force)."""
        return self.spark.read.parquet(self.path).where(~F.col(DELETED)).withColumns({
            "valid_from": epoch_seconds_to_ts(SEQ), "valid_to": epoch_seconds_to_ts(NEXT)}).drop(SEQ, DELETED, NEXT, PART)
