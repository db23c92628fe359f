import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from tidewater import tables
from tidewater.operators import masking
from tidewater.plans import health
from tidewater.streaming.incremental import Paths


def test_non_member_sees_everything_unmasked(spark, sf_tiny):
    # Made-up principal names for the test.
    members = masking.membership_table(spark, [("someone.else", "analysts")])
    rows = health.masked_readings(spark, sf_tiny, "not.a.member", members)
    full = health.recordings_enriched(spark, sf_tiny)
    assert rows.count() == full.count()
    assert rows.where(F.col("mrn").contains("*")).count() == 0


def test_readings_any_batching_gives_batch_answer(spark, sf_small):
    split = tempfile.mkdtemp(prefix="split-")
    for name, parts in [("heart_readings", 5), ("patients", 3)]:
        (tables.read(spark, sf_small, name).repartition(parts)
         .write.parquet(os.path.join(split, f"{name}.parquet")))
    paths = Paths(tempfile.mkdtemp(prefix="readings-"))
    health.run_readings_pipeline(spark, split, paths, max_files_per_trigger=1)
    daily = health.run_daily_average(spark, paths)
    assert_same(daily, duck_for(sf_small), health.DAILY_PATIENT_AVG_SQL)
