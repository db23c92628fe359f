"""Tables that jobs keep up to date: row validity, merged partitions, nightly loads; and as-of joins."""
import datetime
import hashlib
import hmac
import itertools
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from tidewater.operators import cdc, cleaning, masking, mutate
from tidewater.operators.asof import join_latest
from tidewater.operators.runlog import downstream
from tidewater.plans import health, orders, shop
from tidewater.sources import tables as store
from tidewater.sources.intervals import IntervalTable


def test_row_validity_is_the_same_in_any_order_of_runs(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.randrange(4), rng.randrange(12) * 50_000.0, rng.random() < 0.3, rng.randrange(3)) for _ in range(40)]
    runs = [spark.createDataFrame(rows[i::3], f"id int, {cdc.SEQ} double, {cdc.DELETED} boolean, value int") for i in range(3)]
    found = []
    for order in ((0, 1, 2), (2, 0, 1), (1, 1, 2, 0)):
        table = IntervalTable(spark, str(tmp_path / "".join(map(str, order))), ["id"], parts=2)
        for i in order:
            table.apply(runs[i])
        found.append(sorted(map(tuple, table.versions().collect())))
    assert found[0] == found[1] == found[2]
    moment = lambda s: datetime.datetime.fromtimestamp(s, datetime.timezone.utc).replace(tzinfo=None)
    times = {k: sorted({r[1] for r in rows if r[0] == k}) for k in range(4)}
    expected = [(k, moment(a), moment(b) if b is not None else None) for k, ts in times.items() for a, b in itertools.zip_longest(ts, ts[1:])
                if not any(r[:3] == (k, a, True) for r in rows)]
    assert sorted((k, a, b) for k, _, a, b in found[0]) == sorted(expected)


def modified(folder):
    return {f: os.stat(f).st_mtime_ns for f in map(str, folder.rglob("*.parquet")) if os.path.isfile(f)}


def test_a_merge_rewrites_only_the_partitions_it_changes(spark, tmp_path):
    store.write(spark.createDataFrame([(n, n % 4, "old") for n in range(20)] + [(None, 3, "old")], "id int, part int, value string"),
                str(tmp_path / "t"), partition_by=["part"])
    before = modified(tmp_path)
    source = spark.createDataFrame([(1, 1, "new"), (2, 1, "moved"), (50, 5, "new"), (None, 5, "new")], "id int, part int, value string")
    touched = store.merge_partitions(spark, str(tmp_path / "t"), source, ["id"], "part", [mutate.WhenMatched()], [mutate.WhenNotMatched()])
    assert touched == [1, 2, 5]
    kept = [f for f in before if "part=0" in f or "part=3" in f]
    assert kept and {f: modified(tmp_path)[f] for f in kept} == {f: before[f] for f in kept}
    rows = {(r.id, r.part, r.value) for r in store.read_merged(spark, str(tmp_path / "t"), "part").collect()}
    assert rows == {(n, n % 4, "old") for n in range(20) if n not in (1, 2)} | {
        (None, 3, "old"), (1, 1, "new"), (2, 1, "moved"), (50, 5, "new"), (None, 5, "new")}


def test_the_last_row_may_leave_a_partition(spark, tmp_path):
    store.write(spark.createDataFrame([(1, 1), (2, 2)], "id int, part int"), str(tmp_path / "t"), partition_by=["part"])
    store.merge_partitions(spark, str(tmp_path / "t"), spark.createDataFrame([(1, 2)], "id int, part int"), ["id"], "part", [mutate.WhenMatched()])
    assert sorted(map(tuple, store.read_merged(spark, str(tmp_path / "t"), "part").collect())) == [(1, 2), (2, 2)]


def test_nights_may_be_loaded_again_and_orders_move_between_dates(spark, tmp_path):
    at = lambda day, hour=0: datetime.datetime(2026, 6, day, hour)
    nights = {  # made-up deliveries of three orders
        1: [(1, "2026-06-01 08:00:00", at(1, 9)), (2, "2026-06-01 10:00:00", at(1, 11)), (2, "2026-06-01 10:00:00", at(1, 11))],
        2: [(1, "2026-05-31 08:00:00", at(2, 9)), (3, "2026-06-02 01:00:00", at(2, 2)), (3, "2026-06-02 03:00:00", at(2, 2))]}
    for night in (1, 2, 1, 2):
        batch = spark.createDataFrame(nights[night], "order_id long, order_timestamp string, received_at timestamp")
        orders.load_deliveries(spark, str(tmp_path / "orders"), datetime.date(2026, 6, night), batch)
    assert sorted(map(tuple, orders.delivered_orders(spark, str(tmp_path / "orders")).collect())) == [
        (1, datetime.datetime(2026, 5, 31, 8), datetime.date(2026, 5, 31), at(1, 9), at(2, 9), 2),
        (2, at(1, 10), datetime.date(2026, 6, 1), at(1, 11), at(1, 11), 2),
        (3, at(2, 3), datetime.date(2026, 6, 2), at(2, 2), at(2, 2), 2)]


def test_nightly_orders_match_sql(spark, odd_dir):
    assert_same(orders.nightly_orders(spark, odd_dir), duck_for(odd_dir), orders.NIGHTLY_ORDERS_SQL)


def test_as_of_join_equals_looking_at_every_pair(spark):
    rng = random.Random(2)
    key = lambda: rng.choice([1, 2, None])
    left = [(i, key(), rng.choice([None, rng.randrange(60)])) for i in range(80)]
    right = [(key(), rng.choice([None, rng.randrange(60)]), rng.randrange(2), rng.randrange(9)) for _ in range(40)]
    found = join_latest(spark.createDataFrame(left, "id int, k int, at int"), spark.createDataFrame(right, "k int, at int, p int, v int"),
                        ["k"], "at", ["p"], span=10)
    for r in found.collect():
        usable = [row[1:] for row in right if None not in (r.k, r["at"], row[0], row[1]) and row[0] == r.k and row[1] <= r["at"]]
        assert (r.latest and tuple(r.latest)) == max(usable, default=None)
    assert found.count() == len(left)


def test_the_daily_report_is_replaced_on_each_run(spark, sf_tiny, odd_dir):
    name = store.temp_name("daily_report")
    first = shop.revenue_by_source_daily(spark, sf_tiny, name).count()
    second = shop.revenue_by_source_daily(spark, odd_dir, name).count()
    assert first != second == spark.table(name).count()


def test_patient_tokens_need_the_secret(spark, odd_dir):
    token = spark.range(1).select(masking.keyed_token(F.lit("12"), b"made-up secret")).first()[0]
    assert token == hmac.new(b"made-up secret", b"12", hashlib.sha256).hexdigest()
    rows = [health.research_readings(spark, odd_dir, secret).collect() for secret in (b"a", b"a", b"b")]
    tokens = [{r.patient_token for r in found} for found in rows]
    assert tokens[0] == tokens[1] and not tokens[0] & tokens[2]
    assert {r.patient_token for r in rows[0] if r.ms_since_first == 0} == tokens[0] and min(r.ms_since_first for r in rows[0]) == 0


def test_close_texts_equal_trying_every_edit(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choice("abé") for _ in range(rng.randrange(5))) for _ in range(60)} | {None}  # made up for the test
    found = {(r.a, r.b): r.edits for r in cleaning.close_texts(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()}

    def edited(t):
        cuts = [(t[:i], t[i:]) for i in range(len(t) + 1)]
        return {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in "abé" for k in (0, 1) if k <= len(b)}

    assert found == {(a, b): int(a != b) for a in texts for b in texts if a and b and (a == b or b in edited(a))}


def test_dependent_datasets_in_a_circle_are_listed_once(spark, tmp_path):
    edges = [("p", "a", "b"), ("p", "b", "c"), ("p", "c", "a"), ("p", "a", "c"), ("q", "c", "z")]
    found = downstream(spark.createDataFrame(edges, "pipeline_name string, dataset string, reader string"),
                       spark.createDataFrame([("p", "a"), ("q", "x")], "pipeline_name string, start string"), str(tmp_path / "w"))
    assert sorted(map(tuple, found.collect())) == [("p", "a", "a", 0), ("p", "a", "b", 1), ("p", "a", "c", 1), ("q", "x", "x", 0)]
