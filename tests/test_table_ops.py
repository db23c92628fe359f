import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from tidewater import fs, tables
from tidewater.plans import health, table_ops as ops
from tidewater.sources import layout
from tidewater.sources import tables as store

CASES = [
    (ops.merge_users_upsert, ops.MERGE_USERS_UPSERT_SQL),
    (ops.merge_customer_changes, ops.MERGE_CUSTOMER_CHANGES_SQL),
    (ops.merge_events_insert_only, ops.MERGE_EVENTS_INSERT_ONLY_SQL),
    (ops.insert_append_twice, ops.FIRST_DAY_TWICE_SQL),
    (ops.append_files_twice, ops.FIRST_DAY_TWICE_SQL),
    (ops.overwrite_order_dates, ops.OVERWRITE_ORDER_DATES_SQL),
    (ops.replace_customers_typed, ops.REPLACE_CUSTOMERS_TYPED_SQL),
    (ops.write_partitioned_orders, ops.WRITE_PARTITIONED_ORDERS_SQL),
    (ops.schema_enforce, ops.SCHEMA_ENFORCE_SQL),
    (ops.schema_evolve, ops.SCHEMA_EVOLVE_SQL),
    (ops.generated_order_date, ops.GENERATED_ORDER_DATE_SQL),
    (ops.constraint_check, health.CONSTRAINT_REPORT_SQL),
    (ops.cluster_by_device, "SELECT * FROM heart_readings"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def test_table_file_stats_match_disk(spark, sf_small):
    row = ops.table_file_stats(spark, sf_small).first()
    files = fs.list_files(spark, row.location)
    assert row.num_files == len(files) > 0
    assert row.size_in_bytes == sum(os.path.getsize(p.replace("file:", "")) for p, _ in files)
    assert row.num_rows == tables.read(spark, sf_small, "store_orders").count()


def test_cluster_ranges_do_not_overlap(spark, sf_small):
    out = ops.cluster_by_device(spark, sf_small)
    path = out.inputFiles()[0].rsplit("/", 1)[0]
    ranges = sorted((r.min_value, r.max_value) for r in
                    layout.file_ranges(spark, path, "device_id").collect())
    assert len(ranges) >= 8
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_managed_and_external(spark, sf_small):
    rows = {r.kind: r for r in ops.managed_external_tables(spark, sf_small).collect()}
    assert rows["managed"].rows_before_drop == rows["external"].rows_before_drop == 45
    assert rows["managed"].files_after_drop is False
    assert rows["external"].files_after_drop is True


def test_compaction_keeps_rows(spark, sf_small, tmp_path):
    src = str(tmp_path / "events")
    tables.read(spark, sf_small, "shop_events").repartition(200).write.parquet(src)
    name = store.temp_name("events")
    store.publish(spark, name, src)
    ops.compact_files(spark, name, src)
    out = spark.table(name)
    assert len(out.inputFiles()) <= 4
    before = spark.read.parquet(src)
    assert out.exceptAll(before).count() == 0 and before.exceptAll(out).count() == 0


def _mean_span(spark, path, col, full):
    rows = layout.file_ranges(spark, path, col).collect()
    return sum(r.max_value - r.min_value for r in rows) / len(rows) / (full[1] - full[0])


def test_zorder_keeps_rows_and_narrows_both_columns(spark, sf_small, tmp_path):
    out = ops.zorder_readings(spark, sf_small)
    src = tables.read(spark, sf_small, "heart_readings")
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    zpath = out.inputFiles()[0].rsplit("/", 1)[0]
    rpath = str(tmp_path / "random")
    src.repartition(16).write.parquet(rpath)
    for col in ("device_id", "time"):
        full = src.agg(F.min(col), F.max(col)).first()
        # Files of the Z-ordered layout cover clearly narrower ranges than a random layout.
        assert _mean_span(spark, zpath, col, full) < 0.8 * _mean_span(spark, rpath, col, full)
