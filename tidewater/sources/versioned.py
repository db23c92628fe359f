"""Versioned tables stored as change rows in Parquet, with time travel and clones.

Layout below the table folder:

* ``<generation>/_version=N/`` - change rows committed as version N;
* ``_state.json`` - the current generation, the oldest readable version,
  the last version, each version's commit time, operation and author, the
  columns and, for clones, their source.

Commits add one partition per version (rerunning a failed commit replaces
it); reads prune partitions above the requested version.  Purging and erasing
write the kept rows as a new generation, switch the state file to it and
remove the old generation folder if this run created it.  There is a single
writer per table and no multi-writer isolation; this is history kept as
ordinary data, not a transaction log.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidewater import fs
from tidewater.operators import history as h

MIN_RETENTION = datetime.timedelta(days=7)


class VersionError(ValueError):
    """A version that cannot be read (purged, or not yet written)."""


class RetentionTooShort(ValueError):
    """A purge whose retention is below the minimum without an override."""


def _iso(t: datetime.datetime) -> str:
    if t.tzinfo is None:
        t = t.replace(tzinfo=datetime.timezone.utc)
    return t.astimezone(datetime.timezone.utc).isoformat()


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self._made: set[str] = set()  # data folders that this object created

    # ------------------------------------------------------------ state

    @property
    def _state_path(self) -> str:
        return f"{self.root}/_state.json"

    def state(self) -> dict:
        text = fs.read_text(self.spark, self._state_path)
        if text is None:
            return {"generation": "g0", "min_version": 0, "last_version": -1, "commits": {},
                    "columns": None, "source": None, "pinned": None, "synced": None,
                    "operations": {}, "authors": {}}
        return json.loads(text)

    def _save(self, state: dict) -> None:
        fs.write_text(self.spark, self._state_path, json.dumps(state, sort_keys=True))

    def _data(self, state: dict | None = None) -> str:
        return f"{self.root}/{(state or self.state())['generation']}"

    @property
    def last_version(self) -> int:
        return int(self.state()["last_version"])

    # ------------------------------------------------------------ reads

    def own_changes(self, state: dict | None = None) -> DataFrame | None:
        state = state or self.state()
        path = self._data(state)
        if not fs.exists(self.spark, path):
            return None
        return self.spark.read.schema(StructType.fromJson(state["columns"])).option("basePath", path).parquet(path)

    def changes(self) -> DataFrame:
        """All change rows visible to this table (a shallow clone adds its pinned source)."""
        state = self.state()
        own = self.own_changes(state)
        if state.get("source"):
            src = VersionedTable(self.spark, state["source"], self.keys)
            if int(src.state()["min_version"]) > int(state["pinned"]):
                raise VersionError(f"version {state['pinned']} of {src.root}, which this branch reads, was purged")
            base = src.changes().where(F.col(h.VERSION) <= state["pinned"])
            return base if own is None else base.unionByName(own.select(*base.columns))
        if own is None:
            raise VersionError(f"table at {self.root} has no versions")
        return own

    def as_of(self, version: int | None = None) -> DataFrame:
        """The table's rows at ``version`` (default: the latest)."""
        state = self.state()
        last = int(state["last_version"])
        if version is None:
            version = last
        if version < int(state["min_version"]):
            raise VersionError(f"version {version} was purged; oldest readable is "
                               f"{state['min_version']}")
        if version > last:
            raise VersionError(f"version {version} does not exist; last is {last}")
        return h.snapshot(self.changes(), self.keys, version)

    def history(self) -> DataFrame:
        """One row per version: operation, author, and inserted, updated and deleted rows."""
        state = self.state()
        made_by = [(v, state["operations"].get(str(v), "MERGE"), state["authors"].get(str(v)))
                   for v in range(int(state["min_version"]), int(state["last_version"]) + 1)]
        versions = self.spark.createDataFrame(made_by, "version long, made_by string, author string")
        return h.history(self.changes(), versions.select("version")).join(versions, "version").select(
            "version", F.col("made_by").alias("operation"), "author", "inserted", "updated", "deleted")

    def changes_between(self, before: datetime.datetime, after: datetime.datetime) -> DataFrame:
        """Keys whose rows differ between two moments, with both rows (see ``history.compare``)."""
        return h.compare(self.changes(), self.keys, self.version_at(before), self.version_at(after))

    def version_at(self, moment: datetime.datetime) -> int:
        """The version in force at ``moment``, for reading the table as of a time."""
        past = [int(v) for v, t in self.state()["commits"].items() if t <= _iso(moment)]
        if not past:
            raise VersionError(f"the table has no version at {moment}")
        return max(past)

    # ------------------------------------------------------------ writes

    def _append(self, rows: DataFrame, state: dict) -> None:
        # Versions being committed are written with dynamic partition
        # overwrite: a commit rerun after a failure (before the state file
        # moved on) replaces its own partitions instead of adding rows twice.
        # Rebalancing on the version lets adaptive execution size each
        # version's files and split a version holding a large share of rows.
        if not fs.exists(self.spark, self._data(state)):
            self._made.add(self._data(state))
        state["columns"] = rows.select(*[c for c in rows.columns if c != h.VERSION], h.VERSION).schema.jsonValue()
        (rows.hint("rebalance", h.VERSION).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(h.VERSION)
         .parquet(self._data(state)))

    def commit_feed(self, changes: DataFrame, last_version: int,
                    commit_times: dict[int, datetime.datetime], author: str | None = None) -> None:
        """Append change rows already numbered by version (for example from a feed)."""
        state = self.state()
        self._append(changes, state)
        state["last_version"] = max(int(state["last_version"]), int(last_version))
        state["commits"].update({str(v): _iso(t) for v, t in commit_times.items()})
        state["authors"].update({str(v): author for v in commit_times})
        self._save(state)

    def commit(self, rows: DataFrame, operation: str, committed_at: datetime.datetime,
               author: str | None = None) -> int:
        """Append change rows (user columns and ``_change``) as the next version."""
        state = self.state()
        version = int(state["last_version"]) + 1
        out = rows.select(*[c for c in rows.columns if c not in h.META], h.CHANGE,
                          F.lit(operation).alias(h.OPERATION),
                          F.lit(committed_at).cast("timestamp").alias(h.COMMITTED),
                          F.lit(version).cast("long").alias(h.VERSION))
        self._append(out, state)
        state["last_version"] = version
        state["commits"][str(version)] = _iso(committed_at)
        state["operations"][str(version)] = operation
        state["authors"][str(version)] = author
        self._save(state)
        return version

    def restore(self, version: int, committed_at: datetime.datetime, author: str | None = None) -> int:
        """Record a new version whose contents equal those at ``version``."""
        wanted = self.as_of(version)
        current = self.as_of()
        return self.commit(h.diff(current, wanted, self.keys), "RESTORE", committed_at, author)

    def delete_where(self, cond: Column, committed_at: datetime.datetime, author: str | None = None) -> int:
        """Delete the current rows matching ``cond`` as a new version."""
        gone = self.as_of().where(F.coalesce(cond, F.lit(False))).withColumn(
            h.CHANGE, F.lit("delete"))
        return self.commit(gone, "DELETE", committed_at, author)

    def erase(self, gone: DataFrame) -> bool:
        """Remove the keys in ``gone`` from every version, as if they had never been there.

        All versions stay readable and keep everyone else's rows.  Returns
        whether anything had to go; if not, nothing is written.  The old files
        are removed as after a purge.
        """
        state = self.state()
        own = self.own_changes(state)
        gone = gone.select(*self.keys).distinct()
        if own is None or own.join(gone, self.keys, "left_semi").isEmpty():
            return False
        self._replace_history(own.join(gone, self.keys, "left_anti").select(*own.columns), state)
        return True

    def purge(self, retain_from: int, now: datetime.datetime | None = None,
              allow_short_retention: bool = False, dry_run: bool = False) -> DataFrame | None:
        """Discard history needed only by versions before ``retain_from``.

        ``dry_run`` returns the change rows that would go and removes
        nothing.  A retention point younger than seven days before ``now``
        (default: the last commit) needs ``allow_short_retention``.  After
        the purge, reading a version before ``retain_from`` fails.  The old
        files are removed if this object wrote them all; those of an earlier
        run stay, and ``retired_folders`` lists them for the table's owner.
        """
        state = self.state()
        if retain_from > int(state["last_version"]):
            raise VersionError(f"version {retain_from} does not exist; last is {state['last_version']}")
        commits = {int(k): datetime.datetime.fromisoformat(v) for k, v in state["commits"].items()}
        if now is None:
            now = commits[int(state["last_version"])]
        point = commits.get(retain_from)
        if point is not None and now - point < MIN_RETENTION and not allow_short_retention:
            raise RetentionTooShort(
                f"retention of {now - point} is below {MIN_RETENTION}; pass "
                "allow_short_retention=True to override")
        own = self.own_changes(state)
        if own is None:
            return None
        if dry_run:
            return h.removable(own, self.keys, retain_from, bool(state.get("source")))
        state["min_version"] = max(int(state["min_version"]), retain_from)
        self._replace_history(h.kept_after_purge(own, self.keys, retain_from, bool(state.get("source"))), state)
        return None

    def _replace_history(self, kept: DataFrame, state: dict) -> None:
        """Write ``kept`` as a new generation, move the table to it and remove the old one if it was made here."""
        old_path, state["generation"] = self._data(state), f"g{uuid.uuid4().hex[:8]}"
        self._append(kept, state)
        if old_path not in self._made:
            state.setdefault("retired", []).append(old_path)
        self._save(state)
        if old_path in self._made:
            fs.delete(self.spark, old_path)

    def retired_folders(self) -> list[str]:
        """Folders that earlier runs wrote and no version reads any more.

        They still hold purged or erased values until the table's owner removes them.
        """
        return self.state().get("retired", [])

    # ------------------------------------------------------------ clones

    @classmethod
    def deep_clone(cls, source: "VersionedTable", root: str,
                   version: int | None = None) -> "VersionedTable":
        """An independent copy of ``source`` up to ``version``; ``refresh`` brings it up to date."""
        clone = cls(source.spark, root, source.keys)
        src_state = source.state()
        upto = int(src_state["last_version"]) if version is None else version
        state = clone.state()
        rows = source.changes().where(F.col(h.VERSION) <= upto)
        clone._append(rows, state)
        state.update(last_version=upto, min_version=int(src_state["min_version"]), synced=upto,
                     commits={k: v for k, v in src_state["commits"].items() if int(k) <= upto},
                     operations=src_state["operations"], authors=src_state["authors"], copied_from=source.root)
        clone._save(state)
        return clone

    def refresh(self, source: "VersionedTable") -> None:
        """Append the source's change rows this deep copy lacks."""
        state = self.state()
        src_state = source.state()
        synced = int(state["synced"])
        last = int(src_state["last_version"])
        if last > synced:
            self._append(source.changes().where(F.col(h.VERSION) > synced), state)
            state["commits"].update({k: v for k, v in src_state["commits"].items()
                                     if int(k) > synced})
            state.update(last_version=last, synced=last, operations=src_state["operations"], authors=src_state["authors"])
            self._save(state)

    @classmethod
    def shallow_clone(cls, source: "VersionedTable", root: str, version: int) -> "VersionedTable":
        """A branch reading ``source`` up to ``version``; its own edits go to its own folder."""
        branch = cls(source.spark, root, source.keys)
        state = branch.state()
        state.update(source=source.root, pinned=version, last_version=version,
                     operations={k: v for k, v in source.state()["operations"].items() if int(k) <= version},
                     authors={k: v for k, v in source.state()["authors"].items() if int(k) <= version},
                     min_version=int(source.state()["min_version"]),
                     commits={k: v for k, v in source.state()["commits"].items()
                              if int(k) <= version})
        branch._save(state)
        return branch
