"""Table history as data: change rows, snapshots, history, restore and purge.

A versioned table is stored as an append-only *change table*: the user's
columns plus ``_version`` (commit number), ``_change`` ('insert', 'update',
'delete'), ``_operation`` and ``_committed_at``.  Every function here maps
change rows to change rows or to a table state; the stored form lives in
``tidewater.sources.versioned``.

Picking the row in force per key is a ``max(struct)`` aggregate, combined
partially in every task, so a frequently changed key never lands whole in
one task.  Classifying a key's changes as insert or update needs the key's
previous state: a window over that key's versions, which holds at most one
row per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.operators.cleaning import dedup_latest

VERSION, CHANGE, OPERATION, COMMITTED = "_version", "_change", "_operation", "_committed_at"
META = [VERSION, CHANGE, OPERATION, COMMITTED]


def user_columns(changes: DataFrame) -> list[str]:
    return [c for c in changes.columns if c not in META]


def changes_from_feed(feed: DataFrame, keys: Sequence[str], version: Column, sequence: Column,
                      delete_when: Column, committed_at: Column, operation: str = "MERGE",
                      drop: Sequence[str] = ()) -> DataFrame:
    """Change rows from a feed whose rows each name the version that applies them.

    Per key and version the latest change wins (greater ``sequence``, then a
    delete).  A winning upsert is an insert when the key was absent before
    that version and an update otherwise; a delete of an absent key changes
    nothing and yields no row.
    """
    keys = list(keys)
    marked = (feed.withColumn(VERSION, version.cast("long"))
              .withColumn("__seq", sequence)
              .withColumn("__del", F.coalesce(delete_when, F.lit(False)))
              .drop(*drop))
    best = dedup_latest(marked, keys + [VERSION], ["__seq", "__del"])
    w = Window.partitionBy(*keys).orderBy(VERSION)
    before = F.coalesce(F.lag(~F.col("__del")).over(w), F.lit(False))
    change = (F.when(F.col("__del") & before, F.lit("delete"))
              .when(~F.col("__del") & before, F.lit("update"))
              .when(~F.col("__del"), F.lit("insert")))
    cols = [c for c in best.columns if c not in ("__seq", "__del", VERSION)]
    return (best.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull())
            .select(*cols, VERSION, CHANGE, F.lit(operation).alias(OPERATION),
                    committed_at.alias(COMMITTED)))


def snapshot(changes: DataFrame, keys: Sequence[str], version: int | None = None) -> DataFrame:
    """Table state at ``version`` (latest when None): the last change per key, deletes hidden.

    Only change rows up to the version are read; with the change table
    partitioned by version the scan skips later partitions.
    """
    rows = changes if version is None else changes.where(F.col(VERSION) <= version)
    cols = user_columns(changes)
    latest = dedup_latest(rows, keys, [VERSION])
    return latest.where(F.col(CHANGE) != "delete").select(*cols)


def history(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per version: operation and the rows it inserted, updated and deleted.

    ``versions`` lists every version number (column ``version``), so versions
    that changed nothing still get a row with zero counts.
    """
    per = (changes.groupBy(F.col(VERSION).alias("version"))
           .agg(F.max(OPERATION).alias("operation"),
                F.count_if(F.col(CHANGE) == "insert").alias("inserted"),
                F.count_if(F.col(CHANGE) == "update").alias("updated"),
                F.count_if(F.col(CHANGE) == "delete").alias("deleted")))
    return (versions.join(per, "version", "left")
            .select("version", F.coalesce("operation", F.lit("MERGE")).alias("operation"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("inserted", "updated", "deleted")]))


def compare(changes: DataFrame, keys: Sequence[str], before: int, after: int) -> DataFrame:
    """Keys whose rows differ between two versions, in one aggregate over the change rows.

    Returns the keys, ``change`` ('added', 'removed' or 'changed') and the two
    rows as structs ``before`` and ``after``, null where the key is absent.
    Exchanging the versions exchanges the results.
    """
    cols = user_columns(changes)
    row = F.struct(VERSION, F.struct(CHANGE, *cols).alias("row"))

    def state(version: int) -> Column:
        return F.max(F.when(F.col(VERSION) <= version, row))["row"]

    both = changes.where(F.col(VERSION) <= max(before, after)).groupBy(*keys).agg(
        state(before).alias("__before"), state(after).alias("__after"))
    side = lambda name: F.when(F.col(name)[CHANGE] != "delete", F.struct(*[F.col(name)[c].alias(c) for c in cols]))
    both = both.select(*keys, side("__before").alias("before"), side("__after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(*keys, change.alias("change"), "before", "after")


def diff(current: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows (without version) that turn state ``current`` into state ``wanted``.

    A full outer join on the keys: keys only wanted are inserts, keys only
    current are deletes, keys in both whose values differ are updates.
    """
    keys = list(keys)
    cols = [c for c in wanted.columns]
    a = current.select(*[F.col(c).alias(f"__c_{c}") for c in cols], F.lit(True).alias("__cin"))
    b = wanted.select(*[F.col(c).alias(f"__w_{c}") for c in cols], F.lit(True).alias("__win"))
    cond = None
    for k in keys:
        eq = F.col(f"__c_{k}") == F.col(f"__w_{k}")
        cond = eq if cond is None else cond & eq
    j = a.join(b, cond, "full_outer")
    cin, win = F.col("__cin").isNotNull(), F.col("__win").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__c_{c}").eqNullSafe(F.col(f"__w_{c}"))
    change = (F.when(cin & ~win, F.lit("delete")).when(~cin & win, F.lit("insert"))
              .when(~same, F.lit("update")))
    values = [F.when(win, F.col(f"__w_{c}")).otherwise(F.col(f"__c_{c}")).alias(c) for c in cols]
    return j.withColumn(CHANGE, change).where(F.col(CHANGE).isNotNull()).select(*values, CHANGE)


def _outdated(retain_from: int, keep_markers: bool) -> Column:
    old = F.col(VERSION) < F.col("__keep_from")
    if not keep_markers:
        old = old | ((F.col(CHANGE) == "delete") & (F.col(VERSION) < retain_from))
    return F.coalesce(old, F.lit(False))


def _with_keep_from(changes: DataFrame, keys: Sequence[str], retain_from: int) -> DataFrame:
    keys = list(keys)
    inforce = (changes.where(F.col(VERSION) <= retain_from).groupBy(*keys)
               .agg(F.max(VERSION).alias("__keep_from")))
    return changes.join(inforce, keys, "left")


def removable(changes: DataFrame, keys: Sequence[str], retain_from: int,
              keep_markers: bool = False) -> DataFrame:
    """Change rows needed only by versions before ``retain_from``.

    For each key the row in force at ``retain_from`` and every later row are
    kept; older rows of the key can go, and so can an older delete marker
    with the values it holds.  ``keep_markers`` keeps those, for a branch
    whose deletes hide rows of its source.
    """
    return (_with_keep_from(changes, keys, retain_from)
            .where(_outdated(retain_from, keep_markers)).select(*changes.columns))


def kept_after_purge(changes: DataFrame, keys: Sequence[str], retain_from: int,
                     keep_markers: bool = False) -> DataFrame:
    """Change rows that remain after removing those only older versions need."""
    return (_with_keep_from(changes, keys, retain_from)
            .where(~_outdated(retain_from, keep_markers)).select(*changes.columns))
