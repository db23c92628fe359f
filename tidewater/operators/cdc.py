"""Change-data-capture: apply an insert/update/delete feed as current rows (SCD type 1).

A change wins over another of the same key when its sequence is greater; on
an equal sequence a delete wins.  Winners keep their sequence and delete
marker, so changes arriving later in any order can be merged with earlier
winners and an older change never revives a deleted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.operators.cleaning import dedup_latest

SEQ = "_seq"
DELETED = "_deleted"


def mark(df: DataFrame, sequence: Column, delete_when: Column) -> DataFrame:
    """Add the numeric sequence and the delete marker used to rank changes."""
    return (df.withColumn(SEQ, sequence)
            .withColumn(DELETED, F.coalesce(delete_when, F.lit(False))))


def winners(marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The winning change per key, marker columns kept (tombstones included).

    ``max`` of a struct led by (sequence, delete marker) per key: a partial
    aggregate in every task, so a key holding a large share of the feed is
    reduced before the shuffle.
    """
    return dedup_latest(marked, keys, [SEQ, DELETED])


def current(winning: DataFrame, except_cols: Sequence[str] = ()) -> DataFrame:
    """Live rows: winners that are not deletes, without marker and excluded columns."""
    drop = [SEQ, DELETED, *except_cols]
    return winning.where(~F.col(DELETED)).drop(*[c for c in drop if c in winning.columns])


def apply_changes(df: DataFrame, keys: Sequence[str], sequence: Column, delete_when: Column,
                  except_cols: Sequence[str] = ()) -> DataFrame:
    """Current row per key after applying a whole change feed in batch."""
    return current(winners(mark(df, sequence, delete_when), keys), except_cols)
