import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from tidewater import tables
from tidewater.plans import customers as c
from tidewater.streaming import incremental as inc

CASES = [
    (c.customer_rule_counts, c.CUSTOMER_RULE_COUNTS_SQL),
    (c.orders_daily_counts, c.ORDERS_DAILY_COUNTS_SQL),
    (c.customers_silver, c.CUSTOMERS_SILVER_SQL),
    (c.customer_counts_by_state, c.CUSTOMER_COUNTS_BY_STATE_SQL),
    (c.subscribed_order_emails, c.SUBSCRIBED_ORDER_EMAILS_SQL),
    (c.status_email_updates, c.STATUS_EMAIL_UPDATES_SQL),
    (c.status_to_silver, c.STATUS_TO_SILVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_pipeline_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck_for(sf_small), sql)


@pytest.mark.parametrize("job,sql", CASES[2:4], ids=[x[0].__name__ for x in CASES[2:4]])
def test_pipeline_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def _split_copy(spark, src_dir, names, parts):
    """Copy tables into a new folder, each as a directory of ``parts`` files."""
    out = tempfile.mkdtemp(prefix="split-")
    for name in names:
        (tables.read(spark, src_dir, name).withColumn("__i", F.monotonically_increasing_id())
         .repartitionByRange(parts, "__i").drop("__i")
         .write.parquet(os.path.join(out, f"{name}.parquet")))
    return out


def test_cdc_any_batching_gives_batch_answer(spark, sf_small):
    split = _split_copy(spark, sf_small, ["customer_cdc"], 6)
    paths = c.Paths(tempfile.mkdtemp(prefix="cdc-"))
    c.run_customer_pipeline(spark, split, paths, max_files_per_trigger=1)
    streamed = c.current_customers(spark, paths)
    batch = c.customers_current_batch(spark, sf_small)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    # A rerun with nothing new changes nothing.
    c.run_customer_pipeline(spark, split, paths, max_files_per_trigger=1)
    assert c.current_customers(spark, paths).exceptAll(batch).count() == 0


def test_invalid_order_date_fails_before_any_write(spark):
    # Made-up order rows for the test; one carries a date before 2021.
    src = tempfile.mkdtemp(prefix="orders-")
    rows = [("1", "Y", 1, "2026-06-01 10:00:00"), ("2", "N", 2, "2019-05-05 00:00:00")]
    spark.createDataFrame(rows, tables.SCHEMAS["store_orders"]).write.parquet(
        os.path.join(src, "store_orders.parquet"))
    paths = c.Paths(tempfile.mkdtemp(prefix="orders-run-"))
    with pytest.raises(Exception) as err:
        c.run_order_pipeline(spark, src, paths)
    assert "valid_date" in str(err.value)
    assert not os.path.exists(paths.table("orders_bronze"))


def test_order_restart_adds_nothing_twice(spark, sf_small):
    split = _split_copy(spark, sf_small, ["store_orders"], 4)
    paths = c.Paths(tempfile.mkdtemp(prefix="orders-restart-"))
    c.run_order_pipeline(spark, split, paths, max_files_per_trigger=1)
    c.run_order_pipeline(spark, split, paths, max_files_per_trigger=1)
    assert spark.read.parquet(paths.table("orders_silver")).count() == \
        tables.read(spark, sf_small, "store_orders").count()


def test_folding_changes_keeps_the_answer(spark, sf_small):
    split = _split_copy(spark, sf_small, ["customer_cdc"], 6)
    partial = tempfile.mkdtemp(prefix="cdc-part-")
    # Land the first three files, fold, then land the rest and fold again.
    files = sorted(f for f in os.listdir(os.path.join(split, "customer_cdc.parquet"))
                   if f.endswith(".parquet"))
    os.makedirs(os.path.join(partial, "customer_cdc.parquet"))
    paths = c.Paths(tempfile.mkdtemp(prefix="cdc-fold-"))
    batch = c.customers_current_batch(spark, sf_small)
    for group in (files[:3], files[3:]):
        for f in group:
            os.rename(os.path.join(split, "customer_cdc.parquet", f),
                      os.path.join(partial, "customer_cdc.parquet", f))
        c.run_customer_pipeline(spark, partial, paths, max_files_per_trigger=1)
        c.fold_customer_changes(spark, paths)
    current = c.current_customers(spark, paths)
    assert current.exceptAll(batch).count() == 0 and batch.exceptAll(current).count() == 0
    # The view reads the newest fold alone: one row per customer, no batch after it.
    newest = inc.unfolded_rows(spark, paths.table("customers_changes"))
    assert newest.count() == newest.select("customer_id").distinct().count()


def test_observed_rule_counts_match_the_feed(spark, sf_small):
    paths = c.Paths(tempfile.mkdtemp(prefix="status-metrics-"))
    c.run_status_pipeline(spark, sf_small, paths)
    got = inc.read_metrics(spark, paths.metrics("status_silver")).first()
    status = tables.read(spark, sf_small, "order_status")
    ok = F.coalesce(F.col("status_timestamp").try_cast("decimal(38,18)") > 1640995200, F.lit(False))
    assert got.rule == "valid_timestamp"
    assert got.passed_records == status.where(ok).count()
    assert got.failed_records == status.where(~ok).count()


def test_later_runs_read_one_row_a_group_and_the_new_batches(spark, tmp_path):
    sink = str(tmp_path / "groups")
    for batch, rows in enumerate([[(1, 5), (2, 6)], [(1, 7)], [(3, 8)]]):
        inc.write_batch(spark.createDataFrame(rows, "k int, v int"), sink, batch)
        if batch != 1:
            inc.latest_groups(spark, sink, ["k"])
    assert sorted(map(tuple, inc.latest_groups(spark, sink, ["k"]).collect())) == [(1, 7), (2, 6), (3, 8)]
    assert inc.unfolded_rows(spark, sink).count() == 3
    inc.write_batch(spark.createDataFrame([(2, 99)], "k int, v int"), sink, 0)  # an old batch is not looked at again
    assert sorted(map(tuple, inc.latest_groups(spark, sink, ["k"]).collect())) == [(1, 7), (2, 6), (3, 8)]
