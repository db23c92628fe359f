import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    email_domain, epoch_seconds_to_ts, great_circle_km, mask_keep_last, search_words, truncate_cents, utc_date_from_micros,
    utc_date_of_seconds, utc_date_of_ts, utc_format, utc_timestamp_text, window_end_seconds,
)

UTC = datetime.timezone.utc


@pytest.fixture()
def pacific(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_utc_helpers_ignore_session_zone(pacific):
    # 2026-06-01 23:30:00.25 UTC is still May 31 in Los Angeles.
    moment = datetime.datetime(2026, 6, 1, 23, 30, 0, 250000, tzinfo=UTC)
    micros = int(moment.timestamp()) * 1_000_000 + 250000
    seconds = moment.timestamp()
    df = pacific.createDataFrame([(micros, seconds, "2026-06-01 23:30:00")],
                                 "us long, s double, txt string")
    row = df.select(
        utc_date_from_micros("us").alias("d1"),
        utc_date_of_seconds("s").alias("d2"),
        utc_date_of_ts(F.timestamp_micros("us")).alias("d3"),
        utc_format(F.timestamp_micros("us"), "MMM d, yyyy HH:mm:ss").alias("text"),
        F.unix_timestamp(utc_timestamp_text("txt")).alias("parsed"),
        F.unix_micros(epoch_seconds_to_ts("s")).alias("exact"),
        F.unix_seconds(epoch_seconds_to_ts("s", truncate=True)).alias("whole"),
        F.unix_seconds(window_end_seconds("s", 180)).alias("window_end"),
    ).first()
    day = datetime.date(2026, 6, 1)
    assert row.d1 == row.d2 == row.d3 == day
    assert row.text == "Jun 1, 2026 23:30:00"
    assert row.parsed == int(moment.timestamp())
    assert row.exact == micros
    assert row.whole == int(moment.timestamp())
    assert row.window_end == (int(moment.timestamp()) // 180 + 1) * 180


def test_unreadable_text_is_null(spark):
    df = spark.createDataFrame([("not a time",), (None,)], "txt string")
    assert [r.t for r in df.select(utc_timestamp_text("txt").alias("t")).collect()] == [None, None]


def test_text_helpers(spark):
    # Made-up addresses for the test.
    rows = [("a@b.test",), ("no-at-sign",), (None,), ("x@y@z",)]
    got = [r.d for r in spark.createDataFrame(rows, "e string")
           .select(email_domain("e").alias("d")).collect()]
    assert got == ["b.test", "", None, "y@z"]
    masked = spark.createDataFrame([(12345678,), (7,)], "m long").select(
        mask_keep_last("m").alias("m")).collect()
    assert [r.m for r in masked] == ["******78", "7"]


def test_truncated_cents(spark):
    df = spark.createDataFrame([(19.99,), (0.29,), (-1.005,), (None,)], "v double")
    got = [r.c for r in df.select(truncate_cents("v").alias("c")).collect()]
    assert got == [int(19.99 * 100), int(0.29 * 100), int(-1.005 * 100), None]


def test_search_words_part_at_joining_marks_only(spark):
    rows = spark.createDataFrame([("O'Neil-Smith  & Söhne",), ("  ",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(search_words("t")).collect()] == [["oneil", "smith", "söhne"], [], [], None]


def test_great_circle_distance_of_known_places(spark):
    places = spark.sql("select radians(a) a, radians(b) b, radians(c) c, radians(d) d from values "
                       "(0D, 0D, 0D, 180D), (90D, 10D, 0D, 50D), (48.1D, 11.5D, 48.1D, 11.5D), (0D, 179.5D, 0D, -179.5D) t(a, b, c, d)")
    km = [r[0] for r in places.select(great_circle_km(*map(F.col, "abcd"))).collect()]
    assert km == pytest.approx([20015.087, 10007.543, 0, 111.195], abs=0.001)
