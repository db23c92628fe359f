"""Jobs whose result is not one fixed table: estimates, samples and columns found in the data."""
from collections import Counter, defaultdict

import pytest

from tidewater import tables
from tidewater.functions import utc_date_from_micros
from tidewater.plans import shop


@pytest.fixture(scope="module")
def events(spark, sf_small):
    return tables.read(spark, sf_small, "shop_events").select(
        "user_id", "event_name", "event_timestamp", "traffic_source",
        utc_date_from_micros("event_timestamp").alias("day")).collect()


def test_estimated_users_stay_near_the_exact_count(spark, sf_small, events):
    exact = defaultdict(set)
    for e in events:
        exact[e.event_name, e.day].add(e.user_id)
    found = {(r.event_name, r.event_date): r.approx_users for r in shop.approx_distinct_users(spark, sf_small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - len(users - {None})) <= max(1, 0.15 * len(users)) for k, users in exact.items())


def test_sample_holds_input_rows_in_the_expected_number(spark, sf_small, events):
    rows = Counter(tuple(r) for r in shop.sample_events(spark, sf_small).collect())
    source, n = Counter(tuple(e)[:4] for e in events), len(events)
    assert not rows - source
    assert abs(rows.total() - 0.1 * n) <= 4 * (0.09 * n) ** 0.5


def test_event_pivot_matches_counting(spark, sf_small, events):
    counts = defaultdict(Counter)
    for e in events:
        counts[e.user_id][e.event_name] += 1
    out = shop.pivot_event_counts(spark, sf_small)
    assert set(out.columns) == {"user_id"} | {e.event_name for e in events}
    found = {r.user_id: {c: n for c, n in r.asDict().items() if c != "user_id" and n is not None} for r in out.collect()}
    assert found == counts
