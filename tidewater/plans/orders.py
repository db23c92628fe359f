"""Store order-feed jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater import fs, tables
from tidewater.functions import epoch_seconds_to_ts, utc_date_of_ts, utc_timestamp_text
from tidewater.operators import cdc, cleaning, mutate
from tidewater.operators.asof import join_latest
from tidewater.plans.customers import customer_changes
from tidewater.session import new_work_dir
from tidewater.sources import tables as store


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "store_orders")


def latest_orders_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders at each customer's latest order time, ties and repeats kept."""
    return cleaning.keep_latest_ties(_orders(spark, data_dir), "customer_id",
                                     utc_timestamp_text("order_timestamp"))


LATEST_ORDERS_WITH_TIES_SQL = """
WITH o AS (SELECT *, TRY_CAST(strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
           FROM store_orders WHERE customer_id IS NOT NULL)
SELECT customer_id, notifications, order_id, order_timestamp FROM o
WHERE ts = (SELECT max(ts) FROM o o2 WHERE o2.customer_id = o.customer_id)
"""


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by more than one row of the feed, with their row counts."""
    return cleaning.repeated_keys(_orders(spark, data_dir), ["order_id"])


REPEATED_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS row_count FROM store_orders GROUP BY order_id HAVING count(*) > 1
"""


def _latest_delivery(nights: Column) -> Column:
    return F.array_max(F.map_values(nights))


def load_deliveries(spark: SparkSession, path: str, night: datetime.date, deliveries: DataFrame) -> None:
    """Load one night's deliveries (order_id, order_timestamp, received_at) into the order table at ``path``.

    The table keeps one row per order in the folder of its date, with what
    each night delivered.  Loading a night again replaces that night's part.
    """
    entry = F.struct(F.max(F.struct("received_at", utc_timestamp_text("order_timestamp").alias("order_timestamp"))).alias("latest"),
                     F.min("received_at").alias("first"), F.count("*").alias("deliveries"))
    rows = deliveries.groupBy("order_id").agg(F.create_map(F.lit(night), entry).alias("nights")).select(
        "order_id", "nights", utc_date_of_ts(_latest_delivery(F.col("nights"))["latest"]["order_timestamp"]).alias("order_date"))
    if not fs.exists(spark, path):
        store.write(rows, path, partition_by=["order_date"])
        return
    nights = lambda t, s: F.map_concat(F.map_filter(t("nights"), lambda known, _: known != night), s("nights"))
    store.merge_partitions(spark, path, rows, ["order_id"], "order_date", [mutate.WhenMatched(set={
        "nights": nights,
        "order_date": lambda t, s: utc_date_of_ts(_latest_delivery(nights(t, s))["latest"]["order_timestamp"])})],
        [mutate.WhenNotMatched()])


def delivered_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order table: each order's latest delivered time, and when and how often it was delivered."""
    nights = F.map_values("nights")
    return store.read_merged(spark, path, "order_date").select(
        "order_id", _latest_delivery(F.col("nights"))["latest"]["order_timestamp"].alias("order_timestamp"), "order_date",
        F.array_min(F.transform(nights, lambda n: n["first"])).alias("first_received"),
        _latest_delivery(F.col("nights"))["latest"]["received_at"].alias("last_received"),
        F.aggregate(nights, F.lit(0).cast("long"), lambda total, n: total + n["deliveries"]).alias("deliveries"))


def nightly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order deliveries night by night into a table kept by date."""
    path = f"{new_work_dir(spark, 'nightly-orders')}/orders"
    arrivals = tables.read(spark, data_dir, "order_arrivals").withColumn("night", utc_date_of_ts("received_at"))
    for night in sorted(r.night for r in arrivals.select("night").distinct().collect()):
        load_deliveries(spark, path, night, arrivals.where(F.col("night") == night).drop("night"))
    return delivered_orders(spark, path)


NIGHTLY_ORDERS_SQL = """
SELECT order_id, arg_max(CAST(order_timestamp AS TIMESTAMP), (received_at, order_timestamp)) AS order_timestamp,
       CAST(arg_max(CAST(order_timestamp AS TIMESTAMP), (received_at, order_timestamp)) AS DATE) AS order_date,
       min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS deliveries
FROM order_arrivals GROUP BY order_id
"""


ADDRESS = ["name", "address", "city", "state", "zip_code"]


def ship_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each order had to be sent: its customer's name and address when it was placed."""
    orders = _orders(spark, data_dir).dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", utc_timestamp_text("order_timestamp").alias("ordered_at"))
    orders = orders.withColumn(cdc.SEQ, F.unix_micros("ordered_at") / 1_000_000)
    changes = customer_changes(spark, data_dir).select("customer_id", cdc.SEQ, cdc.DELETED, *ADDRESS)
    change = F.col("change")
    status = F.when(change.isNull(), "unknown").when(change[cdc.DELETED], "deleted").otherwise("active")
    return join_latest(orders, changes, ["customer_id"], cdc.SEQ, [cdc.DELETED], "change").select(
        "order_id", "customer_id", "ordered_at", epoch_seconds_to_ts(change[cdc.SEQ]).alias("changed_at"),
        status.alias("customer_status"), *[F.when(~change[cdc.DELETED], change[c]).alias(c) for c in ADDRESS])


SHIP_TO_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, customer_id, CAST(order_timestamp AS TIMESTAMP) AS t FROM store_orders),
c AS (SELECT *, make_timestamp((TRY_CAST(timestamp AS DOUBLE) * 1000000)::BIGINT) AS changed, operation = 'DELETE' AS gone
      FROM customer_cdc WHERE operation = 'DELETE' OR (operation IS NOT NULL
        AND regexp_matches(email, '^([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})$'))),
j AS (SELECT o.order_id, o.customer_id, o.t, c.* EXCLUDE (customer_id) FROM o LEFT JOIN c ON c.customer_id = o.customer_id AND c.changed <= o.t
      QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY changed DESC NULLS LAST, gone DESC, name DESC NULLS LAST,
        address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST) = 1)
SELECT order_id, customer_id, t AS ordered_at, changed AS changed_at,
       CASE WHEN changed IS NULL THEN 'unknown' WHEN gone THEN 'deleted' ELSE 'active' END AS customer_status,
       CASE WHEN NOT gone THEN name END AS name, CASE WHEN NOT gone THEN address END AS address,
       CASE WHEN NOT gone THEN city END AS city, CASE WHEN NOT gone THEN state END AS state,
       CASE WHEN NOT gone THEN zip_code END AS zip_code
FROM j
"""
