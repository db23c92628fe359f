"""Shoppers and orders followed over time: visits, funnel, lifetime value, baskets, order tracking, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater import tables
from tidewater.functions import micros_to_ts, utc_timestamp_text
from tidewater.session import new_work_dir

# A pause of exactly 30 minutes stays within a visit: Spark joins session windows that touch.
VISIT_GAP_SECONDS = 1800
# What a user does on the way to a purchase, in order.
FUNNEL = ["product_view", "add_item", "checkout", "finalize"]
HOUR_MICROS = 3_600_000_000
# Status times must be later than this: 2022-01-01 00:00:00 UTC in epoch seconds.
VALID_STATUS_AFTER = 1640995200


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events cut into visits at pauses of over 30 minutes: length, entry source, revenue.

    Visits are first built within each user's day, then those that touch are
    joined, so that a very busy user is spread over their days.
    """
    events = (tables.read(spark, data_dir, "shop_events")
              .select("user_id", "event_timestamp", "event_name", "traffic_source",
                      F.col("ecommerce.purchase_revenue_in_usd").alias("usd"))
              .dropDuplicates(["user_id", "event_timestamp"]).withColumn("at", micros_to_ts("event_timestamp")))
    day = F.floor(F.col("event_timestamp") / (24 * HOUR_MICROS)).alias("day")
    parts = events.groupBy("user_id", day, F.session_window("at", f"{VISIT_GAP_SECONDS} seconds")).agg(
        F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("end"), F.count("*").alias("events"),
        F.min_by("traffic_source", "at").alias("source"),
        F.count_if(F.col("event_name") == "finalize").alias("purchases"), F.sum("usd").alias("usd"))
    own = Window.partitionBy("user_id").orderBy("start")
    apart = F.col("start") - F.lag("end").over(own) > VISIT_GAP_SECONDS * 1_000_000
    numbered = parts.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("visit", F.sum("opens").over(own))
    return numbered.groupBy("user_id", "visit").agg(
        micros_to_ts(F.min("start")).alias("session_start"), micros_to_ts(F.max("end")).alias("session_end"),
        F.sum("events").alias("events"), F.min_by("source", "start").alias("entry_source"),
        F.sum("purchases").alias("purchases"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("revenue")).drop("visit")


VISITS_SQL = """
WITH e AS (SELECT DISTINCT ON (user_id, event_timestamp) user_id, event_timestamp AS t, event_name, traffic_source,
                  ecommerce.purchase_revenue_in_usd AS usd FROM shop_events),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 1800000000 THEN 0 ELSE 1 END AS opens FROM e
           WINDOW w AS (PARTITION BY user_id ORDER BY t)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end, count(*) AS events,
       first(traffic_source ORDER BY t) AS entry_source, count_if(event_name = 'finalize') AS purchases,
       coalesce(sum(usd), 0) AS revenue
FROM numbered GROUP BY user_id, visit
"""


def _first_after(events: DataFrame, reached: DataFrame) -> DataFrame:
    """Per user, the earliest of ``events`` strictly after the time ``at`` in ``reached``.

    Later hours are compared by their first event only; single events are
    joined only within the hour of ``at``, so a busy user is spread over hours.
    """
    hour = lambda t: F.floor(F.col(t) / HOUR_MICROS)
    events = events.withColumn("hour", hour("at"))
    since = reached.select("user_id", F.col("at").alias("since"), hour("at").alias("hour"))
    hours = events.groupBy("user_id", "hour").agg(F.min("at").alias("at"))
    later = hours.join(since.withColumnRenamed("hour", "since_hour"), "user_id").where("hour > since_hour")
    same = events.join(since, ["user_id", "hour"]).where("at > since")
    return later.select("user_id", "at").union(same.select("user_id", "at")).groupBy("user_id").agg(F.min("at").alias("at"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users get from viewing a product to buying, step by step, for each source that first brought them.

    Taking the earliest possible event for every step reaches the most steps,
    so one time per user and step is enough.  These are stored between steps.
    """
    work = new_work_dir(spark, "funnel")
    events = tables.read(spark, data_dir, "shop_events").select(
        "user_id", "event_name", "traffic_source", F.col("event_timestamp").alias("at"))
    reached = None
    for step, name in enumerate(FUNNEL, 1):
        named = events.where(F.col("event_name") == name).select("user_id", "at")
        found = named.groupBy("user_id").agg(F.min("at").alias("at")) if reached is None else _first_after(named, reached)
        found.write.parquet(f"{work}/step={step}")
        reached = spark.read.schema("user_id string, at long").parquet(f"{work}/step={step}")
    steps = spark.read.schema("user_id string, at long, step int").parquet(work).groupBy("user_id").agg(F.max("step").alias("steps"))
    first = events.groupBy("user_id").agg(F.min_by("traffic_source", "at").alias("traffic_source"))
    counts = first.join(steps, "user_id", "left").groupBy("traffic_source").agg(
        *[F.count_if(F.col("steps") >= n).alias(f"users_{n}") for n in range(1, len(FUNNEL) + 1)])
    row = F.explode(F.array(*[F.struct(F.lit(n).alias("step"), F.lit(name).alias("event_name"), F.col(f"users_{n}").alias("users"))
                              for n, name in enumerate(FUNNEL, 1)])).alias("row")
    return counts.select("traffic_source", "users_1", row).select(
        "traffic_source", "row.*", F.try_divide("row.users", "users_1").alias("share"))


PURCHASE_FUNNEL_SQL = """
WITH f AS (SELECT user_id, arg_min(coalesce(traffic_source, chr(0)), event_timestamp) AS source FROM shop_events GROUP BY 1),
a AS (SELECT user_id, min(event_timestamp) AS t FROM shop_events WHERE event_name = 'product_view' GROUP BY 1),
b AS (SELECT user_id, min(event_timestamp) AS t FROM shop_events JOIN a USING (user_id)
      WHERE event_name = 'add_item' AND event_timestamp > t GROUP BY 1),
c AS (SELECT user_id, min(event_timestamp) AS t FROM shop_events JOIN b USING (user_id)
      WHERE event_name = 'checkout' AND event_timestamp > t GROUP BY 1),
d AS (SELECT user_id, min(event_timestamp) AS t FROM shop_events JOIN c USING (user_id)
      WHERE event_name = 'finalize' AND event_timestamp > t GROUP BY 1),
n AS (SELECT nullif(source, chr(0)) AS traffic_source, count(a.t) AS n1, count(b.t) AS n2, count(c.t) AS n3, count(d.t) AS n4
      FROM f LEFT JOIN a USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN d USING (user_id) GROUP BY 1)
SELECT traffic_source, s.step, s.event_name, s.users, s.users / nullif(n1, 0) AS share FROM (SELECT traffic_source, n1, unnest([
  {'step': 1, 'event_name': 'product_view', 'users': n1}, {'step': 2, 'event_name': 'add_item', 'users': n2},
  {'step': 3, 'event_name': 'checkout', 'users': n3}, {'step': 4, 'event_name': 'finalize', 'users': n4}]) AS s FROM n)
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who first came in a given week are active in each later week.

    A user's first time is the earliest of their events and of their recorded
    first touches.  Weeks start on Monday, UTC.
    """
    monday = lambda t: F.date_from_unix_date((F.floor((F.floor(t / (24 * HOUR_MICROS)) + 3) / 7) * 7 - 3).cast("int"))
    at = F.col("event_timestamp")
    weeks = tables.read(spark, data_dir, "shop_events").groupBy("user_id", monday(at).alias("week")).agg(
        F.min(F.least(at, "user_first_touch_timestamp")).alias("first"))
    users = weeks.groupBy("user_id").agg(monday(F.min("first")).alias("cohort_week"))
    active = weeks.join(users, "user_id").groupBy("cohort_week", "week").agg(F.count("*").alias("users"))
    span = weeks.agg(F.min("week").alias("start"), F.max("week").alias("end"))
    every = F.sequence(F.greatest("cohort_week", span.select("start").scalar()), span.select("end").scalar(), F.expr("INTERVAL 7 DAYS"))
    cohorts = users.groupBy("cohort_week").agg(F.count("*").alias("cohort_users")).withColumn("week", F.explode(every))
    return cohorts.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_users",
        F.coalesce("users", F.lit(0)).alias("users"), (F.coalesce("users", F.lit(0)) / F.col("cohort_users")).alias("share"))


WEEKLY_RETENTION_SQL = """
WITH e AS (SELECT user_id, date_trunc('week', make_timestamp(event_timestamp))::DATE AS week,
                  least(event_timestamp, user_first_touch_timestamp) AS first FROM shop_events),
u AS (SELECT user_id, date_trunc('week', make_timestamp(min(first)))::DATE AS cohort_week FROM e GROUP BY 1),
w AS (SELECT DISTINCT unnest(generate_series((SELECT min(week) FROM e), (SELECT max(week) FROM e), INTERVAL 7 DAY))::DATE AS week),
c AS (SELECT cohort_week, count(*) AS cohort_users FROM u GROUP BY 1),
a AS (SELECT cohort_week, week, count(DISTINCT user_id) AS users FROM e JOIN u USING (user_id) GROUP BY 1, 2)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INT) AS weeks_later, cohort_users, coalesce(users, 0) AS users,
       coalesce(users, 0) / cohort_users AS share
FROM c JOIN w ON w.week >= c.cohort_week LEFT JOIN a ON a.cohort_week = c.cohort_week AND a.week = w.week
"""


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance.

    Pairs are made within each order's row from its distinct products.
    """
    baskets = orders.dropDuplicates(["order_id"]).select(
        F.sort_array(F.array_distinct(F.filter("items.item_id", lambda i: i.isNotNull()))).alias("products"))
    # Every order also counts once under a null product, which gives the number of all orders.
    holding = baskets.select(F.explode(F.array_append(F.coalesce("products", F.array().cast("array<string>")), F.lit(None))).alias("item")) \
        .groupBy("item").agg(F.count("*").alias("n"))
    total = holding.where("item is null").select("n").scalar()
    pairs = baskets.select("products", F.posexplode("products").alias("at", "item_a")).select(
        "item_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("item_b")) \
        .groupBy("item_a", "item_b").agg(F.count("*").alias("orders"))
    count = lambda side: holding.where("item is not null").select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}"))
    return pairs.join(count("a"), "item_a").join(count("b"), "item_b").select(
        "item_a", "item_b", "orders", (F.col("orders") / F.col("n_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("n_b")).alias("confidence_ba"),
        (F.col("orders") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    return bought_together(tables.read(spark, data_dir, "shop_orders"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, items FROM shop_orders),
i AS (SELECT DISTINCT order_id, item FROM (SELECT order_id, unnest(items).item_id AS item FROM o) WHERE item IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders FROM i a JOIN i b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, orders, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
       orders * (SELECT count(*) FROM o) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.item = item_a JOIN n b ON b.item = item_b
"""


def buyer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, time span and items of each buyer, spellings of an email taken together."""
    buyer = F.lower(F.trim("email")).alias("buyer_email")
    orders = (tables.read(spark, data_dir, "shop_orders").dropDuplicates(["order_id"]).where("email is not null")
              .select(buyer, "order_id", "purchase_revenue_in_usd", "transaction_timestamp", "items"))
    value = orders.groupBy("buyer_email").agg(
        F.count("*").alias("orders"), F.sum("purchase_revenue_in_usd").alias("revenue"),
        micros_to_ts(F.min("transaction_timestamp")).alias("first_order"),
        micros_to_ts(F.max("transaction_timestamp")).alias("last_order"))
    items = (orders.select("buyer_email", F.explode("items.item_id").alias("item_id"))
             .groupBy("buyer_email").agg(F.sort_array(F.collect_set("item_id")).alias("items")))  # a catalogue at most
    users = (tables.read(spark, data_dir, "shop_users").select(buyer, "user_id").where("user_id is not null").distinct()
             .groupBy("buyer_email").agg(F.count("*").alias("user_ids")))
    return value.join(items, "buyer_email", "left").join(users, "buyer_email", "left").select(
        *value.columns, F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("user_ids", F.lit(0)).alias("user_ids"))


BUYER_VALUE_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) *, lower(trim(email, ' ')) AS buyer FROM shop_orders WHERE email IS NOT NULL),
i AS (SELECT buyer, list(DISTINCT item_id ORDER BY item_id) AS items
      FROM (SELECT buyer, unnest(items).item_id AS item_id FROM o) WHERE item_id IS NOT NULL GROUP BY 1),
u AS (SELECT lower(trim(email, ' ')) AS buyer, count(DISTINCT user_id) AS n FROM shop_users GROUP BY 1)
SELECT o.buyer AS buyer_email, count(*) AS orders, sum(purchase_revenue_in_usd) AS revenue,
       make_timestamp(min(transaction_timestamp)) AS first_order, make_timestamp(max(transaction_timestamp)) AS last_order,
       coalesce(any_value(i.items), []) AS items, coalesce(any_value(u.n), 0) AS user_ids
FROM o LEFT JOIN i ON i.buyer = o.buyer LEFT JOIN u ON u.buyer = o.buyer GROUP BY o.buyer
"""


def order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its present status and all valid statuses it went through, in time order."""
    orders = tables.read(spark, data_dir, "store_orders").where("order_id is not null").dropDuplicates(["order_id"])
    seconds = F.col("status_timestamp").try_cast("decimal(38,18)")
    whole = F.col("order_id").try_cast("decimal(38,9)")  # "12.0" is order 12
    steps = (tables.read(spark, data_dir, "order_status").where((seconds > VALID_STATUS_AFTER) & (whole == F.floor(whole)))
             .select(whole.cast("bigint").alias("order_id"),
                     F.struct(F.timestamp_micros((seconds * 1_000_000).cast("long")).alias("at"),
                              F.col("order_status").alias("status")).alias("step"))
             .groupBy("order_id").agg(F.sort_array(F.collect_set("step")).alias("steps")))
    history = F.transform("steps", lambda s: F.struct(s["status"].alias("status"), s["at"].alias("at")))
    none = F.array().cast("array<struct<status:string,at:timestamp>>")
    return orders.join(steps, "order_id", "left").select(
        "order_id", "customer_id", utc_timestamp_text("order_timestamp").alias("ordered_at"),
        F.try_element_at("steps", F.lit(-1))["status"].alias("current_status"),
        F.try_element_at("steps", F.lit(-1))["at"].alias("current_since"), F.coalesce(history, none).alias("history"))


ORDER_TRACKING_SQL = """
WITH s AS (SELECT DISTINCT TRY_CAST(order_id AS BIGINT) AS order_id, order_status AS status,
                  make_timestamp(CAST(TRY_CAST(status_timestamp AS DECIMAL(28, 6)) * 1000000 AS BIGINT)) AS t
           FROM order_status WHERE TRY_CAST(status_timestamp AS DECIMAL(28, 6)) > 1640995200),
h AS (SELECT order_id, list({'status': status, 'at': t} ORDER BY t, status NULLS FIRST) AS history FROM s GROUP BY 1)
SELECT o.order_id, o.customer_id, CAST(o.order_timestamp AS TIMESTAMP) AS ordered_at, h.history[-1].status AS current_status,
       h.history[-1].at AS current_since, coalesce(h.history, []) AS history
FROM (SELECT DISTINCT ON (order_id) * FROM store_orders WHERE order_id IS NOT NULL) o LEFT JOIN h ON h.order_id = o.order_id
"""


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: how many orders arrived after later-dated ones, and how late.

    The latest order time seen before each arrival is a running maximum over
    the whole feed.  It is built from one maximum per arrival hour, so that
    only the hours, not the deliveries, pass through one ordered window.
    """
    feed = tables.read(spark, data_dir, "order_arrivals")
    arrivals = (feed.select("order_id", F.unix_seconds(utc_timestamp_text("order_timestamp")).alias("dated"), "received_at")
                .where("dated is not null and received_at is not null")
                .withColumn("hour", F.floor(F.unix_seconds("received_at") / 3600)))
    moments = arrivals.groupBy("hour", "received_at").agg(F.max("dated").alias("latest"))
    before = lambda w: F.max("latest").over(w.rowsBetween(Window.unboundedPreceding, -1))
    hours = moments.groupBy("hour").agg(F.max("latest").alias("latest")).select(
        "hour", before(Window.orderBy("hour")).alias("earlier_hours"))
    seen = moments.select("hour", "received_at", before(Window.partitionBy("hour").orderBy("received_at")).alias("same_hour"))
    seen = seen.join(hours, "hour").select("received_at", F.greatest("same_hour", "earlier_hours").alias("seen"))
    first = arrivals.groupBy("order_id", "dated").agg(F.min("received_at").alias("received_at"))
    lateness = first.join(seen, "received_at").select(
        F.date_from_unix_date(F.floor(F.col("dated") / 86_400).cast("int")).alias("order_date"),
        F.greatest(F.lit(0), F.coalesce(F.col("seen") - F.col("dated"), F.lit(0))).cast("long").alias("late"))
    # Counts per lateness, so that the percentile window holds distinct values only.
    counts = lateness.groupBy("order_date", "late").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("order_date").orderBy("late")
    shares = counts.select("order_date", "late", "n", F.sum("n").over(upto).alias("upto"),
                           F.sum("n").over(Window.partitionBy("order_date")).alias("orders"))
    return shares.groupBy("order_date").agg(
        F.max("orders").alias("orders"), F.coalesce(F.sum(F.when(F.col("late") > 0, F.col("n"))), F.lit(0)).alias("late_orders"),
        F.max("late").alias("max_late_seconds"),
        F.min(F.when(F.col("upto") * 100 >= F.col("orders") * 99, F.col("late"))).alias("p99_late_seconds"))


LATE_ORDERS_SQL = """
WITH a AS (SELECT order_id, epoch(CAST(order_timestamp AS TIMESTAMP))::BIGINT AS dated, received_at FROM order_arrivals
           WHERE order_timestamp IS NOT NULL AND received_at IS NOT NULL),
m AS (SELECT received_at, max(max(dated)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM a GROUP BY received_at),
f AS (SELECT order_id, dated, min(received_at) AS received_at FROM a GROUP BY 1, 2),
l AS (SELECT CAST(make_timestamp(dated * 1000000) AS DATE) AS order_date, greatest(0, coalesce(seen - dated, 0)) AS late
      FROM f JOIN m USING (received_at))
SELECT order_date, count(*) AS orders, count_if(late > 0) AS late_orders, max(late) AS max_late_seconds,
       quantile_disc(late, 0.99) AS p99_late_seconds
FROM l GROUP BY order_date
"""
