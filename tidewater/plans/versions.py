"""The customer table with history: time travel, history, restore, purge and clones.

Version v of the customer table applies the change-feed rows (with an
operation) whose time falls on UTC day v counted from the feed's first day,
as a merge: per customer the day's latest change upserts or deletes its row.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import fs, tables
from tidewater.operators import cdc, history as h
from tidewater.session import new_work_dir
from tidewater.sources import tables as store
from tidewater.sources.versioned import VersionedTable

# 2026-06-01 00:00:00 UTC: the start of version 0's day.
FIRST_DAY = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
# The two moments between which customers are compared.
CHANGES_BEFORE = datetime.datetime(2026, 6, 10, 12, tzinfo=datetime.timezone.utc)
CHANGES_AFTER = datetime.datetime(2026, 6, 20, 12, tzinfo=datetime.timezone.utc)
KEYS = ["customer_id"]
COLUMNS = ["customer_id", "name", "email", "address", "city", "state", "zip_code", "timestamp"]


def _day_start(v: int) -> datetime.datetime:
    return FIRST_DAY + datetime.timedelta(days=v)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "customer_cdc").where(F.col("operation").isNotNull())


def _day():
    seq = F.col("timestamp").try_cast("double")
    return F.floor((seq - F.lit(FIRST_DAY.timestamp())) / 86400)


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of the customer table derived from the feed, numbered by day."""
    feed = _feed(spark, data_dir)
    seq = F.col("timestamp").try_cast("double")
    day = _day()
    # A version is committed at the end of its day.
    committed = F.timestamp_seconds((day + 1) * 86400 + F.lit(int(FIRST_DAY.timestamp())))
    return h.changes_from_feed(feed, KEYS, day, seq, F.col("operation") == "DELETE", committed,
                               "MERGE", drop=["operation", "_rescued_data"])


def build_customer_table(spark: SparkSession, data_dir: str, root: str,
                         upto: int | None = None, start: int = 0) -> VersionedTable:
    """Write versions ``start``..``upto`` (default: all days with changes) of the table."""
    table = VersionedTable(spark, root, KEYS)
    changes = feed_changes(spark, data_dir)
    # The last day with a change, from one cheap aggregate over the feed.
    last = _feed(spark, data_dir).agg(F.max(_day())).first()[0]
    last = -1 if last is None else int(last)
    upto = last if upto is None else min(upto, last)
    part = changes.where((F.col(h.VERSION) >= start) & (F.col(h.VERSION) <= upto))
    table.commit_feed(part, upto, {v: _day_start(v + 1) for v in range(start, upto + 1)}, author="feed")
    return table


def _table(spark: SparkSession, data_dir: str, label: str, upto: int | None = None):
    return build_customer_table(spark, data_dir, new_work_dir(spark, label), upto)


def snapshot_as_of(spark: SparkSession, data_dir: str, version: int = 9) -> DataFrame:
    """The customer table as it stood at an earlier version."""
    return _table(spark, data_dir, "versions").as_of(version).select(*COLUMNS)


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version with its operation and inserted, updated and deleted rows."""
    return _table(spark, data_dir, "history").history().drop("author")


def table_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who made each version and how: the feed, a delete of all rows made twice, and its undoing made twice."""
    table = _table(spark, data_dir, "audit")
    last = table.last_version
    moments = map(_day_start, range(last + 2, last + 6))
    for _ in range(2):
        table.delete_where(F.lit(True), next(moments), "analyst")
    for _ in range(2):
        table.restore(last, next(moments), "admin")
    return table.history().select("version", "operation", "author", "inserted", "updated", "deleted")


def customer_changes_between(spark: SparkSession, data_dir: str, before: datetime.datetime = CHANGES_BEFORE,
                             after: datetime.datetime = CHANGES_AFTER) -> DataFrame:
    """Customers added, removed or changed between two moments, with their email and change time at each."""
    return _table(spark, data_dir, "between").changes_between(before, after).select(
        "customer_id", "change", *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("timestamp", "email") for side in ("before", "after")])


def departed_customers(feed: DataFrame) -> DataFrame:
    """Ids of the customers whose latest change is a delete."""
    known = feed.where(F.col("operation").isNotNull()).select("customer_id", "operation", "timestamp")
    latest = cdc.winners(cdc.mark(known, F.col("timestamp").try_cast("double"), F.col("operation") == "DELETE"), KEYS)
    return latest.where(F.col(cdc.DELETED)).select("customer_id")


def erase_customers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Erase departed customers from the stored change feed and from every version of the customer table.

    The feed names who left, so it is rewritten last: a run that stops halfway
    can be repeated.  Superseded files are removed, so no file written here
    still holds an erased value.  Returns the feed that is left.
    """
    work = work_dir or new_work_dir(spark, "erasure")
    table = build_customer_table(spark, data_dir, f"{work}/customers")
    old, new = f"{work}/feed-received", f"{work}/feed"
    store.write(tables.read(spark, data_dir, "customer_cdc"), old, "errorifexists")
    feed = spark.read.parquet(old)
    departed = departed_customers(feed)
    table.erase(departed)
    store.write(feed.join(departed, "customer_id", "left_anti").select(*feed.columns), new, "errorifexists")
    fs.delete(spark, old)
    return spark.read.schema(feed.schema).parquet(new)


def restore_version(spark: SparkSession, data_dir: str, version: int = 9) -> DataFrame:
    """Restore an old version by recording a new one; returns the table after the restore."""
    table = _table(spark, data_dir, "restore")
    new = table.restore(version, _day_start(table.last_version + 2))
    return table.as_of(new).select(*COLUMNS)


def purge_history(spark: SparkSession, data_dir: str, retain_from: int = 20) -> DataFrame:
    """Purge history older than a retention version, then read that version."""
    table = _table(spark, data_dir, "purge")
    table.purge(retain_from, dry_run=True).count()
    table.purge(retain_from)
    return table.as_of(retain_from).select(*COLUMNS)


def clone_deep(spark: SparkSession, data_dir: str, at_version: int = 14) -> DataFrame:
    """Copy the table at a version, let the source advance, then refresh the copy."""
    root = new_work_dir(spark, "clone-source")
    source = build_customer_table(spark, data_dir, root, upto=at_version)
    copy = VersionedTable.deep_clone(source, new_work_dir(spark, "clone-deep"))
    build_customer_table(spark, data_dir, root, start=at_version + 1)
    copy.refresh(source)
    return copy.as_of().select(*COLUMNS)


def clone_shallow(spark: SparkSession, data_dir: str, at_version: int = 14,
                  state: str = "TX") -> DataFrame:
    """Branch the table at a version, delete one state's customers on the branch only."""
    root = new_work_dir(spark, "branch-source")
    source = build_customer_table(spark, data_dir, root, upto=at_version)
    branch = VersionedTable.shallow_clone(source, new_work_dir(spark, "branch"), at_version)
    branch.delete_where(F.col("state") == state, _day_start(at_version + 1))
    build_customer_table(spark, data_dir, root, start=at_version + 1)
    return branch.as_of().select(*COLUMNS)


_WINNERS = """
WITH f AS (SELECT *, TRY_CAST(timestamp AS DOUBLE) AS seq,
                  floor((TRY_CAST(timestamp AS DOUBLE) - 1780272000) / 86400) AS v
           FROM customer_cdc WHERE operation IS NOT NULL),
w AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY customer_id, v ORDER BY
        seq DESC, (operation = 'DELETE') DESC, address DESC NULLS LAST, city DESC NULLS LAST,
        email DESC NULLS LAST, name DESC NULLS LAST, state DESC NULLS LAST,
        timestamp DESC NULLS LAST, zip_code DESC NULLS LAST) = 1)
"""


def _as_of_sql(version: str) -> str:
    return _WINNERS + f"""
SELECT customer_id, name, email, address, city, state, zip_code, timestamp FROM w
WHERE v <= {version}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY v DESC) = 1
   AND operation <> 'DELETE'
"""


SNAPSHOT_AT_9_SQL = _as_of_sql("9")
SNAPSHOT_AT_20_SQL = _as_of_sql("20")
LATEST_SNAPSHOT_SQL = _as_of_sql("1e9")
BRANCH_WITHOUT_TX_SQL = f"SELECT * FROM ({_as_of_sql('14')}) WHERE state IS DISTINCT FROM 'TX'"

CHANGE_HISTORY_SQL = _WINNERS + """,
s AS (SELECT v, operation = 'DELETE' AS del,
             coalesce(lag(operation <> 'DELETE') OVER (PARTITION BY customer_id ORDER BY v), false)
               AS before FROM w),
c AS (SELECT v, count_if(NOT del AND NOT before) AS inserted, count_if(NOT del AND before) AS updated,
             count_if(del AND before) AS deleted FROM s GROUP BY v)
SELECT r.version, 'MERGE' AS operation, coalesce(c.inserted, 0) AS inserted,
       coalesce(c.updated, 0) AS updated, coalesce(c.deleted, 0) AS deleted
FROM (SELECT range AS version FROM range(0, (SELECT max(v) FROM w)::BIGINT + 1)) r
LEFT JOIN c ON c.v = r.version
"""

TABLE_AUDIT_TRAIL_SQL = f"""
WITH h AS ({CHANGE_HISTORY_SQL}),
t AS (SELECT max(version) AS last, (sum(inserted) - sum(deleted))::BIGINT AS present FROM h)
SELECT version, operation, 'feed' AS author, inserted, updated, deleted FROM h
UNION ALL SELECT last + 1, 'DELETE', 'analyst', 0, 0, present FROM t
UNION ALL SELECT last + 2, 'DELETE', 'analyst', 0, 0, 0 FROM t
UNION ALL SELECT last + 3, 'RESTORE', 'admin', present, 0, 0 FROM t
UNION ALL SELECT last + 4, 'RESTORE', 'admin', 0, 0, 0 FROM t
"""

# Version v is committed at the end of day v, so noon of June 10 and 20 see versions 8 and 18.
CUSTOMER_CHANGES_BETWEEN_SQL = f"""
WITH b AS ({_as_of_sql('8')}), a AS ({_as_of_sql('18')})
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'added' WHEN a.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.timestamp AS timestamp_before, a.timestamp AS timestamp_after, b.email AS email_before, a.email AS email_after
FROM b FULL JOIN a ON a.customer_id = b.customer_id WHERE b IS DISTINCT FROM a
"""

FEED_WITHOUT_DEPARTED_SQL = """
SELECT * FROM customer_cdc WHERE customer_id NOT IN (
  SELECT customer_id FROM customer_cdc WHERE operation IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY TRY_CAST(timestamp AS DOUBLE) DESC NULLS LAST) = 1 AND operation = 'DELETE')
"""
