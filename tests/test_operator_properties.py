"""Operators against brute-force Python versions on small generated rows with nulls and ties."""

import datetime

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tidewater.operators import cdc, cleaning, history, mutate

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(0, 5))
vals = st.one_of(st.none(), st.integers(-3, 3))


def _none_low(x):
    return (x is not None, x if x is not None else 0)


@SETTINGS
@given(target=st.dictionaries(st.integers(0, 6), vals, max_size=6),
       source=st.dictionaries(st.integers(0, 8), st.tuples(vals, st.booleans()), max_size=6))
def test_merge_matches_brute_force(spark, target, source):
    t = spark.createDataFrame(list(target.items()), "k int, v int")
    s = spark.createDataFrame([(k, v, d) for k, (v, d) in source.items()], "k int, v int, d boolean")
    out = mutate.merge(
        t, s, ["k"],
        matched=[mutate.WhenMatched("delete", condition=lambda t_, s_: s_("d")),
                 mutate.WhenMatched("update", condition=lambda t_, s_: s_("v") > t_("v"),
                                    set={"v": lambda t_, s_: s_("v")})],
        not_matched=[mutate.WhenNotMatched(condition=lambda t_, s_: s_("v").isNotNull())])
    want = {}
    for k, v in target.items():
        if k in source:
            sv, d = source[k]
            if d:
                continue
            if sv is not None and v is not None and sv > v:
                v = sv
        want[k] = v
    for k, (sv, d) in source.items():
        if k not in target and sv is not None:
            want[k] = sv
    assert sorted((r.k, r.v) for r in out.collect()) == sorted(want.items(), key=lambda x: x[0])


def test_merge_refuses_several_source_rows_for_one_target(spark):
    t = spark.createDataFrame([(1, 1)], "k int, v int")
    s = spark.createDataFrame([(1, 2), (1, 3)], "k int, v int")
    try:
        mutate.merge(t, s, ["k"], matched=[mutate.WhenMatched("update")]).collect()
        raise AssertionError("conflict not detected")
    except mutate.MergeConflict:
        pass


changes = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4),
                             st.sampled_from(["I", "U", "D"]), vals), max_size=14)


def _cdc_brute(rows):
    best = {}
    for k, seq, op, v in rows:
        rank = (seq, op == "D")
        if k not in best or rank > best[k][0]:
            best[k] = (rank, [(op, v)])
        elif rank == best[k][0]:
            best[k][1].append((op, v))
    return best


@SETTINGS
@given(rows=changes, cut=st.integers(0, 14))
def test_cdc_any_batching_matches_brute_force(spark, rows, cut):
    schema = "k int, seq int, op string, v int"
    seq, delete = F.col("seq"), F.col("op") == "D"
    whole = cdc.apply_changes(spark.createDataFrame(rows, schema), ["k"], seq, delete)
    parts = [spark.createDataFrame(rows[:cut], schema), spark.createDataFrame(rows[cut:], schema)]
    winners = [cdc.winners(cdc.mark(p, seq, delete), ["k"]) for p in parts]
    batched = cdc.current(cdc.winners(winners[0].unionByName(winners[1]), ["k"]))
    got_whole = {r.k: (r.op, r.v) for r in whole.collect()}
    got_batched = {r.k: (r.op, r.v) for r in batched.collect()}
    assert got_whole == got_batched
    best = _cdc_brute(rows)
    live = {k for k, (rank, cands) in best.items() if not rank[1]}
    assert set(got_whole) == live
    for k in live:
        assert got_whole[k] in best[k][1]


@SETTINGS
@given(rows=st.lists(st.tuples(keys, vals, st.integers(0, 2)), max_size=12))
def test_latest_ties_and_latest_row(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, x int")
    ties = sorted(tuple(r) for r in cleaning.keep_latest_ties(df, "k", "t").collect())
    latest = {}
    for k, t, _ in rows:
        if k is not None and t is not None:
            latest[k] = max(latest.get(k, t), t)
    want = sorted(r for r in rows if r[0] is not None and r[1] is not None and r[1] == latest[r[0]])
    assert ties == want
    best = {r.k: (r.t, r.x) for r in cleaning.dedup_latest(df, ["k"], ["t"]).collect()}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        top = max(group, key=lambda r: (_none_low(r[1]), _none_low(r[2])))
        assert best[k] == (top[1], top[2])


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4), st.booleans(), vals),
                     max_size=12), at=st.integers(0, 4))
def test_snapshot_replays_the_feed(spark, rows, at):
    feed = spark.createDataFrame(rows, "k int, day int, d boolean, v int") \
                .withColumn("seq", F.col("day"))
    when = F.lit(datetime.datetime(2026, 1, 1)).cast("timestamp")
    changes = history.changes_from_feed(feed, ["k"], F.col("day"), F.col("seq"), F.col("d"), when,
                                        drop=["day", "seq"])
    snap = {r.k: (r.d, r.v) for r in history.snapshot(changes, ["k"], at).collect()}
    state = {}
    for day in range(at + 1):
        todays = _cdc_brute([(k, 0, "D" if d else "U", (d, v)) for k, dd, d, v in rows if dd == day])
        for k, (rank, cands) in todays.items():
            if rank[1]:
                state.pop(k, None)
            else:
                state[k] = [c[1] for c in cands]
    assert set(snap) == set(state)
    for k, options in state.items():
        assert snap[k] in options
