import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from tidewater.plans import versions
from tidewater.sources.versioned import RetentionTooShort, VersionedTable, VersionError

CASES = [
    (versions.snapshot_as_of, versions.SNAPSHOT_AT_9_SQL),
    (versions.change_history, versions.CHANGE_HISTORY_SQL),
    (versions.restore_version, versions.SNAPSHOT_AT_9_SQL),
    (versions.purge_history, versions.SNAPSHOT_AT_20_SQL),
    (versions.clone_deep, versions.LATEST_SNAPSHOT_SQL),
    (versions.clone_shallow, versions.BRANCH_WITHOUT_TX_SQL),
    (versions.table_audit_trail, versions.TABLE_AUDIT_TRAIL_SQL),
    (versions.customer_changes_between, versions.CUSTOMER_CHANGES_BETWEEN_SQL),
    (versions.erase_customers, versions.FEED_WITHOUT_DEPARTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def test_purge_keeps_later_versions_and_blocks_older(spark, sf_small):
    table = versions.build_customer_table(spark, sf_small, tempfile.mkdtemp(prefix="purge-"))
    before = {v: table.as_of(v).collect() for v in (20, 25, table.last_version)}
    dry = table.purge(20, dry_run=True).count()
    assert dry > 0
    assert table.as_of(5).count() >= 0  # the dry run removed nothing
    table.purge(20)
    for v, rows in before.items():
        assert sorted(map(str, table.as_of(v).collect())) == sorted(map(str, rows))
    with pytest.raises(VersionError):
        table.as_of(19)


def test_short_retention_needs_override(spark, sf_small):
    table = versions.build_customer_table(spark, sf_small, tempfile.mkdtemp(prefix="ret-"))
    late = table.last_version - 2
    with pytest.raises(RetentionTooShort):
        table.purge(late)
    table.purge(late, allow_short_retention=True)
    assert table.as_of(late).count() > 0


def test_small_mutation_script(spark):
    # A small made-up table: create, insert, update, delete, then restore.
    root = tempfile.mkdtemp(prefix="students-")
    t = VersionedTable(spark, root, ["id"])
    now = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    ins = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)],
                                "id int, name string, value double").withColumn("_change", F.lit("insert"))
    v0 = t.commit(ins, "WRITE", now)
    v1 = t.commit(t.as_of().where("id = 2").withColumn("value", F.lit(15.2))
                  .withColumn("_change", F.lit("update")), "UPDATE", now)
    v2 = t.delete_where(F.col("id") == 3, now)
    assert sorted((r.id, r.value) for r in t.as_of().collect()) == [(1, 1.0), (2, 15.2)]
    assert sorted((r.id, r.value) for r in t.as_of(v0).collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    v3 = t.restore(v0, now)
    assert sorted((r.id, r.value) for r in t.as_of(v3).collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    hist = {r.version: (r.operation, r.inserted, r.updated, r.deleted) for r in t.history().collect()}
    assert hist == {v0: ("WRITE", 3, 0, 0), v1: ("UPDATE", 0, 1, 0), v2: ("DELETE", 0, 0, 1),
                    v3: ("RESTORE", 1, 1, 0)}


def test_rerun_commit_does_not_duplicate(spark, sf_small):
    root = tempfile.mkdtemp(prefix="rerun-")
    table = versions.build_customer_table(spark, sf_small, root, upto=5)
    rows = spark.read.parquet(table._data()).count()
    # Commit the same versions again, as a rerun after a failure before the state moved on.
    versions.build_customer_table(spark, sf_small, root, upto=5)
    assert spark.read.parquet(table._data()).count() == rows


def test_exchanging_the_times_mirrors_the_comparison(spark, odd_dir):
    times = versions.CHANGES_BEFORE, versions.CHANGES_AFTER
    there = versions.customer_changes_between(spark, odd_dir, *times).collect()
    back = versions.customer_changes_between(spark, odd_dir, *times[::-1]).collect()
    mirrored = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there and sorted(map(str, (tuple(r) for r in there))) == sorted(str(
        (r.customer_id, mirrored[r.change], r.timestamp_after, r.timestamp_before, r.email_after, r.email_before)) for r in back)
    with pytest.raises(VersionError):
        versions.customer_changes_between(spark, odd_dir, versions.FIRST_DAY, times[1])


def test_erased_customers_are_in_no_file_and_all_versions_stay(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/customer_cdc.parquet")
    gone = {r.customer_id for r in versions.departed_customers(feed).collect()}
    before = versions.build_customer_table(spark, odd_dir, str(tmp_path / "before"))
    left = versions.erase_customers(spark, odd_dir, str(tmp_path / "work"))
    table = VersionedTable(spark, str(tmp_path / "work" / "customers"), versions.KEYS)
    assert gone and table.last_version == before.last_version
    for version in (0, 9, table.last_version):
        kept = [r for r in before.as_of(version).collect() if r.customer_id not in gone]
        assert sorted(map(str, table.as_of(version).collect())) == sorted(map(str, kept))
    files = [str(f) for f in (tmp_path / "work").rglob("*.parquet")]
    stored = {r.customer_id for f in files for r in spark.read.parquet(f).select("customer_id").distinct().collect()}
    assert files and not stored & gone
    assert not table.erase(versions.departed_customers(left))  # a second run finds nobody


def test_a_table_whose_every_key_is_erased_still_reads(spark, tmp_path):
    now = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(3).withColumn("_change", F.lit("insert")), "WRITE", now, "ann")
    assert table.erase(spark.range(9)) and table.as_of(0).count() == 0
    assert [tuple(r) for r in table.history().collect()] == [(0, "WRITE", "ann", 0, 0, 0)]
