"""Cases in which a table job must not lose, repeat or keep rows it should not."""
import datetime
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions import truncate_cents, utc_format
from tidewater.operators.mutate import WhenNotMatched, merge
from tidewater.plans import customers, shop
from tidewater.sources.ingest import load_new_files
from tidewater.sources.versioned import VersionedTable, VersionError
from tidewater.streaming.incremental import Paths

NOW = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
LATER = NOW + datetime.timedelta(days=30)


def test_a_file_that_lands_late_with_an_old_time_is_loaded_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = StructType.fromDDL("n long")

    def land_and_load(n, age_days):
        file = landing / f"{n}.json"
        file.write_text(f'{{"n": {n}}}')
        os.utime(file, (time.time() - age_days * 86_400,) * 2)
        out = load_new_files(spark, str(landing), "json", schema, str(tmp_path / "table"), str(tmp_path / "cp"))
        return sorted(r.n for r in out.collect())

    assert land_and_load(1, 0) == [1]
    assert land_and_load(2, 400) == [1, 2]
    assert land_and_load(3, 8) == [1, 2, 3]


def test_merge_that_only_inserts_keeps_target_rows_once(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y"), (2, "new"), (2, "new"), (None, "null key")], "k int, v string")
    rows = sorted((str(r.k), r.v) for r in merge(target, source, ["k"], not_matched=[WhenNotMatched()]).collect())
    assert rows == [("1", "a"), ("1", "a"), ("2", "new"), ("2", "new"), ("None", "b"), ("None", "null key")]


def versioned(spark, root):
    table = VersionedTable(spark, str(root), ["id"])
    rows = spark.createDataFrame([(1, "kept"), (2, "erased text")], "id int, v string")
    table.commit(rows.withColumn("_change", F.lit("insert")), "WRITE", NOW)
    table.delete_where(F.col("id") == 2, NOW + datetime.timedelta(days=1))
    table.restore(1, LATER)  # changes no row
    return table


def test_purge_removes_deleted_values_and_rejects_unknown_versions(spark, tmp_path):
    table = versioned(spark, tmp_path / "t")
    with pytest.raises(VersionError):
        table.purge(99, allow_short_retention=True)
    assert table.as_of(0).count() == 2
    table.purge(2, allow_short_retention=True)
    assert [r.v for r in table.changes().collect()] == ["kept"]
    assert [r.v for r in table.as_of().collect()] == ["kept"]


def test_history_names_operations_that_changed_nothing(spark, tmp_path):
    table = versioned(spark, tmp_path / "t")
    assert [r.operation for r in table.history().orderBy("version").collect()] == ["WRITE", "DELETE", "RESTORE"]
    assert table.version_at(NOW + datetime.timedelta(days=3)) == 1
    with pytest.raises(VersionError):
        table.version_at(NOW - datetime.timedelta(days=1))


def test_a_branch_of_a_purged_version_fails_instead_of_losing_rows(spark, tmp_path):
    table = versioned(spark, tmp_path / "t")
    branch = VersionedTable.shallow_clone(table, str(tmp_path / "b"), 0)
    assert branch.as_of().count() == 2
    table.purge(2, allow_short_retention=True)
    with pytest.raises(VersionError):
        branch.as_of()


def test_times_and_amounts_at_their_limits(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:  # 02:30 does not exist there on this day, and 00:30 UTC occurs in a repeated hour in October
        rows = spark.createDataFrame([(1774751400000000, 3e7), (1792888200000000, 19.99), (None, None)], "us long, usd double")
        out = rows.select(utc_format(F.timestamp_micros("us"), "yyyy-MM-dd HH:mm:ss"), truncate_cents("usd")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in out] == [("2026-03-29 02:30:00", None), ("2026-10-25 00:30:00", 1998), (None, None)]


def test_an_empty_order_feed_gives_no_days(spark, tmp_path):
    assert customers.orders_gold(spark, Paths(str(tmp_path))).count() == 0


def test_any_row_per_user_returns_whole_input_rows(spark, odd_dir):
    source = {tuple(r) for r in spark.read.parquet(f"{odd_dir}/shop_users.parquet").collect()}
    out = shop.any_row_per_user(spark, odd_dir).collect()
    assert out and {tuple(r) for r in out} <= source
