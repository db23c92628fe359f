import random
from collections import Counter
from itertools import combinations

import pytest

from compare import assert_same, duck_for
from tidewater.plans import journeys as j

CASES = [(j.visits, j.VISITS_SQL), (j.buyer_value, j.BUYER_VALUE_SQL), (j.order_tracking, j.ORDER_TRACKING_SQL),
         (j.late_orders, j.LATE_ORDERS_SQL), (j.purchase_funnel, j.PURCHASE_FUNNEL_SQL),
         (j.items_bought_together, j.ITEMS_BOUGHT_TOGETHER_SQL), (j.weekly_retention, j.WEEKLY_RETENTION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def clicks(spark, folder, rows):
    """A made-up clickstream of (user, time, event, source) in the raw table's form."""
    events = spark.createDataFrame(rows, "user_id string, event_timestamp long, event_name string, traffic_source string")
    events.selectExpr("*", "named_struct('purchase_revenue_in_usd', 1.5D) as ecommerce").write.parquet(f"{folder}/shop_events.parquet")
    return str(folder)


@pytest.mark.parametrize("pause,visits", [(1_799_999_999, 1), (1_800_000_000, 1), (1_800_000_001, 2)])
def test_a_visit_ends_after_more_than_thirty_minutes(spark, tmp_path, pause, visits):
    midnight = 1_780_358_400_000_000
    for start in (midnight + 5, midnight - 7):  # within a day, and across its end
        folder = clicks(spark, tmp_path / str(start), [("u", start, "main", None), ("u", start + pause, "finalize", "email")])
        found = j.visits(spark, folder).orderBy("session_start").collect()
        assert [r.events for r in found] == [2 // visits] * visits and found[0].entry_source is None
        assert sum(r.revenue for r in found) == 3.0 and found[-1].purchases == 1


def test_the_funnel_equals_a_walk_through_each_users_events(spark, tmp_path):
    rng = random.Random(3)
    rows = [(f"u{rng.randrange(40)}", rng.randrange(6) * j.HOUR_MICROS + rng.randrange(4), rng.choice([*j.FUNNEL, "main"]), "web")
            for _ in range(400)]
    found = {r.step: (r.users, r.share) for r in j.purchase_funnel(spark, clicks(spark, tmp_path, rows)).collect()}
    reached = Counter()
    for user in {r[0] for r in rows}:
        since, step = -1, 0
        for at in sorted({r[1] for r in rows if r[0] == user}):
            if step < 4 and at > since and (user, at, j.FUNNEL[step], "web") in rows:
                since, step = at, step + 1
        reached.update(range(1, step + 1))
    assert found == {n: (reached[n], reached[n] / reached[1]) for n in range(1, 5)}


def test_baskets_with_repeated_missing_and_no_products(spark):
    baskets = {1: ["b", "a", "a"], 2: ["a", None, "b", "c"], 3: [], 4: None, 5: ["a"]}  # made up for the test
    orders = spark.createDataFrame([(k, v and [(i,) for i in v]) for k, v in [*baskets.items(), (1, baskets[1])]],
                                   "order_id long, items array<struct<item_id:string>>")
    found = {(r.item_a, r.item_b): (r.orders, r.confidence_ab, r.confidence_ba, r.lift) for r in j.bought_together(orders).collect()}
    sets = [set(v or ()) - {None} for v in baskets.values()]
    holding = Counter(i for s in sets for i in s)
    both = Counter(p for s in sets for p in combinations(sorted(s), 2))
    assert found == {(a, b): (n, n / holding[a], n / holding[b], n * 5 / (holding[a] * holding[b])) for (a, b), n in both.items()}


def test_an_order_number_with_a_zero_fraction_is_the_same_order(spark, tmp_path):
    spark.createDataFrame([(12, "c", "2026-06-01 00:00:00")], "order_id long, customer_id string, order_timestamp string") \
        .write.parquet(str(tmp_path / "store_orders.parquet"))
    spark.createDataFrame([("12.0", "placed", "1780000000.25"), ("12.5", "lost", "1780000001"), ("x", "lost", "1780000001")],
                          "order_id string, order_status string, status_timestamp string").write.parquet(str(tmp_path / "order_status.parquet"))
    assert [(r.current_status, len(r.history)) for r in j.order_tracking(spark, str(tmp_path)).collect()] == [("placed", 1)]
