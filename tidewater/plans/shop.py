"""Online-shop jobs: clickstream, user export, orders and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater import tables
from tidewater.functions import (
    email_domain, micros_to_ts, truncate_cents, utc_date_from_micros, utc_format,
)
from tidewater.operators import cleaning, mutate
from tidewater.session import new_work_dir
from tidewater.sources import tables as store

# Event names of the clickstream, in the column order of the per-user event pivot.
EVENT_NAMES = [
    "home", "browse", "search", "product_view", "add_item", "cart", "remove_item",
    "checkout", "shipping_info", "payment_info", "finalize", "register", "login",
    "logout", "coupon_apply", "wishlist", "review", "email_coupon", "faq",
    "delivery", "warranty", "careers",
]

# Item ids of the fixed product catalogue, in catalogue order; one pivot column each.
CATALOGUE_ITEM_IDS = [
    "M_CLAS_T", "M_CLAS_F", "M_CLAS_Q", "M_CLAS_K", "M_PREM_T", "M_PREM_F", "M_PREM_Q",
    "M_PREM_K", "M_BASI_T", "M_BASI_F", "M_BASI_Q", "M_BASI_K", "M_DELU_T", "M_DELU_F",
    "M_DELU_Q", "M_DELU_K", "P_CLAS_S", "P_PREM_L", "P_BASI_S", "P_BASI_L", "P_DELU_S",
    "L_CLAS_M", "L_CLAS_L", "L_PREM_S", "L_PREM_M", "L_BASI_S", "L_BASI_L", "L_DELU_M",
    "L_DELU_L", "D_CLAS_S", "D_CLAS_L", "D_PREM_S", "D_BASI_L", "D_DELU_S", "D_DELU_L",
    "R_CLAS_S", "R_CLAS_L", "R_PREM_M", "R_PREM_L", "R_BASI_S", "R_BASI_M", "R_DELU_S",
    "R_DELU_L", "C_PREM_M", "C_BASI_M",
]

CART_EVENTS = ["add_item", "cart", "checkout", "remove_item"]

def _revenue():
    return F.col("ecommerce.purchase_revenue_in_usd")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "shop_events")


def _distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with re-delivered copies removed (rows equal in order_id are copies)."""
    return tables.read(spark, data_dir, "shop_orders").dropDuplicates(["order_id"])


# ---------------------------------------------------------------- profiling

def profile_user_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, non-null and null counts for every column of the user export."""
    return cleaning.profile_nulls(tables.read(spark, data_dir, "shop_users"))


USER_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count({c}) AS non_null, "
    f"count(*) - count({c}) AS nulls FROM shop_users"
    for c in ["user_id", "user_first_touch_timestamp", "email", "updated"])


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream with exact repeated rows removed, nested fields compared too."""
    return _events(spark, data_dir).distinct()


DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"


def any_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One arbitrary whole row per user id of the user export."""
    return cleaning.dedup_any(tables.read(spark, data_dir, "shop_users"), ["user_id"])


def latest_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest whole row per user by update time (null times rank lowest)."""
    return cleaning.dedup_latest(tables.read(spark, data_dir, "shop_users"),
                                 ["user_id"], ["updated"])


LATEST_ROW_PER_USER_SQL = """
SELECT user_id, user_first_touch_timestamp, email, updated FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated DESC NULLS LAST,
         user_first_touch_timestamp DESC NULLS LAST, email DESC NULLS LAST) AS rn
  FROM shop_users) WHERE rn = 1
"""


# ---------------------------------------------------------------- revenue

def purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events with revenue in truncated whole cents and per item."""
    return (_events(spark, data_dir)
            .where(_revenue().isNotNull())
            .select("user_id", "event_timestamp", "traffic_source",
                    _revenue().alias("revenue"),
                    truncate_cents(_revenue()).alias("purchase_revenue"),
                    F.try_divide(_revenue(), F.col("ecommerce.total_item_quantity"))
                    .alias("avg_purchase_revenue")))


PURCHASE_REVENUE_SQL = """
SELECT user_id, event_timestamp, traffic_source,
       ecommerce.purchase_revenue_in_usd AS revenue,
       CAST(trunc(ecommerce.purchase_revenue_in_usd * 100.0) AS INTEGER) AS purchase_revenue,
       CASE WHEN ecommerce.total_item_quantity IS NULL OR ecommerce.total_item_quantity = 0 THEN NULL
            ELSE ecommerce.purchase_revenue_in_usd / ecommerce.total_item_quantity END
         AS avg_purchase_revenue
FROM shop_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
"""


def revenue_by_source(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Total and mean purchase revenue per traffic source, top sources by total.

    Partial sums run in every task; only one row per source and task is
    shuffled, and the top-k is taken without a global sort.  Rounding to
    cents happens after the cut so ties are decided on exact totals.
    """
    per_source = (_events(spark, data_dir)
                  .where(_revenue().isNotNull())
                  .groupBy("traffic_source")
                  .agg(F.sum(_revenue()).alias("total_rev"), F.avg(_revenue()).alias("avg_rev")))
    top_rows = per_source.orderBy(F.col("total_rev").desc(),
                                  F.col("traffic_source").asc_nulls_last()).limit(top)
    return top_rows.select("traffic_source",
                           F.round("total_rev", 2).alias("total_rev"),
                           F.round("avg_rev", 2).alias("avg_rev"))


REVENUE_BY_SOURCE_SQL = """
SELECT traffic_source, round(total_rev, 2) AS total_rev, round(avg_rev, 2) AS avg_rev FROM (
  SELECT traffic_source, sum(ecommerce.purchase_revenue_in_usd) AS total_rev,
         avg(ecommerce.purchase_revenue_in_usd) AS avg_rev
  FROM shop_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
  GROUP BY traffic_source ORDER BY total_rev DESC, traffic_source ASC NULLS LAST LIMIT 3)
"""


def revenue_by_source_daily(spark: SparkSession, data_dir: str, table: str = "revenue_by_source_daily") -> DataFrame:
    """Daily purchase report per traffic source: revenue, purchases, distinct buyers.

    Each run writes the whole report anew and moves the name ``table`` to it.

    Re-delivered copies are removed first: rows equal in (user_id,
    event_timestamp) are copies, so deduplicating the four needed columns
    equals deduplicating whole rows while shuffling far less.
    """
    purchases = (_events(spark, data_dir)
                 .where(_revenue().isNotNull())
                 .select("user_id", "event_timestamp", "traffic_source",
                         _revenue().alias("revenue"))
                 .distinct())
    # Stacked aggregates instead of a distinct count beside sums (which Spark
    # plans with an Expand that doubles the shuffled rows): per buyer first,
    # then per day and source; each level combines partially in every task.
    per_buyer = (purchases
                 .groupBy(utc_date_from_micros("event_timestamp").alias("purchase_date"),
                          "traffic_source", "user_id")
                 .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n")))
    report = (per_buyer.groupBy("purchase_date", "traffic_source")
              .agg(F.sum("revenue").alias("total_revenue"), F.sum("n").alias("purchases"),
                   F.count("user_id").alias("buyers"))
              .withColumn("avg_revenue", F.col("total_revenue") / F.col("purchases")))
    return store.replace_table(spark, table, report, new_work_dir(spark, "revenue-by-source"))


REVENUE_BY_SOURCE_DAILY_SQL = """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS purchase_date, traffic_source,
       sum(revenue) AS total_revenue, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(revenue) / count(*) AS avg_revenue
FROM (SELECT DISTINCT user_id, event_timestamp, traffic_source,
             ecommerce.purchase_revenue_in_usd AS revenue
      FROM shop_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL)
GROUP BY 1, 2
"""


def revenue_stats_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation, population variance and revenue-quantity correlation per source.

    The correlation is taken over rows where both values are present and is
    null when fewer than two such rows exist or one side is constant.
    """
    qty = F.col("ecommerce.total_item_quantity").cast("double")
    both = _revenue().isNotNull() & qty.isNotNull()
    x = F.when(both, _revenue())
    y = F.when(both, qty)
    stats = (_events(spark, data_dir)
             .where(_revenue().isNotNull())
             .groupBy("traffic_source")
             .agg(F.stddev_samp(_revenue()).alias("stddev_revenue"),
                  F.var_pop(_revenue()).alias("var_revenue"),
                  F.count(x).alias("__n"), F.var_pop(x).alias("__vx"),
                  F.var_pop(y).alias("__vy"), F.covar_pop(x, y).alias("__cxy")))
    corr = F.when((F.col("__n") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0),
                  F.col("__cxy") / F.sqrt(F.col("__vx") * F.col("__vy")))
    return stats.select("traffic_source", "stddev_revenue", "var_revenue",
                        corr.alias("corr_revenue_quantity"))


REVENUE_STATS_BY_SOURCE_SQL = """
SELECT traffic_source, stddev_samp(r) AS stddev_revenue, var_pop(r) AS var_revenue,
       CASE WHEN count(CASE WHEN q IS NOT NULL THEN 1 END) >= 2
             AND var_pop(CASE WHEN q IS NOT NULL THEN r END) > 0
             AND var_pop(q) > 0 THEN corr(r, q) END AS corr_revenue_quantity
FROM (SELECT traffic_source, ecommerce.purchase_revenue_in_usd AS r,
             CAST(ecommerce.total_item_quantity AS DOUBLE) AS q
      FROM shop_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL)
GROUP BY traffic_source
"""


def daily_event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: all events, purchases, cart events and email-traffic events."""
    return (_events(spark, data_dir)
            .groupBy(utc_date_from_micros("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_name") == "finalize").alias("purchases"),
                 F.count_if(F.col("event_name").isin(*CART_EVENTS)).alias("cart_events"),
                 F.count_if(F.col("traffic_source") == "email").alias("email_events")))


DAILY_EVENT_FLAGS_SQL = """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_date, count(*) AS events,
       count_if(event_name = 'finalize') AS purchases,
       count_if(event_name IN ('add_item', 'cart', 'checkout', 'remove_item')) AS cart_events,
       count_if(traffic_source = 'email') AS email_events
FROM shop_events GROUP BY 1
"""


# ---------------------------------------------------------------- distinct counts

def distinct_users_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and distinct (user, device) pairs per event name.

    Three stacked aggregates, each combining partially before its shuffle,
    instead of two distinct aggregates over the raw rows: distinct
    (event, user, device) triples, then devices per (event, user), then per
    event.  A pair holding a null device still counts once.
    """
    triples = _events(spark, data_dir).select("event_name", "user_id", "device").distinct()
    per_user = triples.groupBy("event_name", "user_id").agg(F.count(F.lit(1)).alias("pairs"))
    return per_user.groupBy("event_name").agg(F.count("user_id").alias("users"),
                                               F.sum("pairs").alias("user_devices"))


DISTINCT_USERS_PER_EVENT_SQL = """
SELECT event_name, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, device)) AS user_devices
FROM shop_events GROUP BY event_name
"""


def approx_distinct_users(spark: SparkSession, data_dir: str, sketch_bits: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct users per event name and UTC day.

    Sketches count small groups exactly; with 2^12 registers the standard
    error of large ones is below 2%.
    """
    return (_events(spark, data_dir)
            .groupBy("event_name", utc_date_from_micros("event_timestamp").alias("event_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias("approx_users")))


# ---------------------------------------------------------------- nested data

def king_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders holding king-size items, with those items and their revenue in cents."""
    kings = F.filter("items", lambda x: x["item_id"].endswith("K"))
    return (tables.read(spark, data_dir, "shop_orders")
            .select("order_id", kings.alias("king_items"))
            .where(F.size("king_items") > 0)
            .withColumn("king_cents", F.transform(
                "king_items", lambda x: truncate_cents(x["item_revenue_in_usd"]))))


KING_ITEMS_SQL = """
SELECT order_id, king_items,
       list_transform(king_items, lambda x: CAST(trunc(x.item_revenue_in_usd * 100.0) AS INTEGER))
         AS king_cents
FROM (SELECT order_id, list_filter(items, lambda x: suffix(x.item_id, 'K')) AS king_items
      FROM shop_orders)
WHERE len(king_items) > 0
"""


def order_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: does it hold a mattress, does it hold a pillow."""
    def has(suffix):
        return F.coalesce(F.exists(
            "items", lambda x: F.coalesce(x["item_name"].endswith(suffix), F.lit(False))),
            F.lit(False))
    return tables.read(spark, data_dir, "shop_orders").select(
        "order_id", has("Mattress").alias("mattress"), has("Pillow").alias("pillow"))


ORDER_CATEGORY_FLAGS_SQL = """
SELECT order_id,
       coalesce(len(list_filter(items, lambda x: x.item_name LIKE '%Mattress')) > 0, false) AS mattress,
       coalesce(len(list_filter(items, lambda x: x.item_name LIKE '%Pillow')) > 0, false) AS pillow
FROM shop_orders
"""


def order_items_with_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items exploded and joined to the catalogue's name and list price.

    The join is planned by size: the catalogue's scan statistics let Spark
    broadcast it while it stays small and fall back to a shuffle join if it
    grows.
    """
    items = (tables.read(spark, data_dir, "shop_orders")
             .select("order_id", "email", F.explode("items").alias("i"))
             .select("order_id", "email", F.col("i.item_id").alias("item_id"),
                     F.col("i.quantity").alias("quantity"),
                     F.col("i.price_in_usd").alias("price_in_usd")))
    products = tables.read(spark, data_dir, "shop_products").select("item_id", "name", "price")
    return items.join(products, "item_id").select(
        "order_id", "email", "item_id", "quantity", "price_in_usd", "name", "price")


ORDER_ITEMS_WITH_CATALOGUE_SQL = """
SELECT o.order_id, o.email, o.i.item_id AS item_id, o.i.quantity AS quantity,
       o.i.price_in_usd AS price_in_usd, p.name, p.price
FROM (SELECT order_id, email, unnest(items) AS i FROM shop_orders) o
JOIN shop_products p ON p.item_id = o.i.item_id
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The products with the largest total item revenue over distinct orders."""
    per_item = (_distinct_orders(spark, data_dir)
                .select(F.explode("items").alias("i"))
                .groupBy(F.col("i.item_id").alias("item_id"))
                .agg(F.sum("i.item_revenue_in_usd").alias("revenue"),
                     F.sum("i.quantity").alias("units")))
    order = [F.col("revenue").desc_nulls_last(), F.col("item_id").asc_nulls_last()]
    best = per_item.orderBy(*order).limit(top)
    # The ranking window sees at most ``top`` rows.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "item_id", "revenue", "units")


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, item_id ASC NULLS LAST) AS INTEGER)
         AS rank, item_id, revenue, units FROM (
  SELECT i.item_id AS item_id, sum(i.item_revenue_in_usd) AS revenue, sum(i.quantity) AS units
  FROM (SELECT unnest(items) AS i FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders))
  GROUP BY 1 ORDER BY revenue DESC NULLS LAST, item_id ASC NULLS LAST LIMIT 10)
"""


def pivot_item_quantities(spark: SparkSession, data_dir: str,
                          item_ids: list[str] | None = None) -> DataFrame:
    """One row per distinct order with the quantity of each catalogue item as a column.

    Deduplication shuffles on order_id; the pivot's grouping keys start with
    order_id, so the pivot aggregate reuses that partitioning without a
    second shuffle.
    """
    ids = item_ids or CATALOGUE_ITEM_IDS
    keys = ["order_id", "email", "transaction_timestamp", "total_item_quantity",
            "purchase_revenue_in_usd", "unique_items"]
    exploded = (_distinct_orders(spark, data_dir)
                .select(*keys, F.explode_outer("items").alias("i"))
                .select(*keys, F.col("i.item_id").alias("item_id"),
                        F.col("i.quantity").alias("quantity")))
    return exploded.groupBy(*keys).pivot("item_id", ids).agg(F.sum("quantity"))


PIVOT_ITEM_QUANTITIES_SQL = """
SELECT order_id, email, transaction_timestamp, total_item_quantity, purchase_revenue_in_usd,
       unique_items, {cols}
FROM (SELECT o.*, unnest(CASE WHEN len(items) = 0 OR items IS NULL THEN [NULL] ELSE items END) AS i
      FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) o)
GROUP BY order_id, email, transaction_timestamp, total_item_quantity, purchase_revenue_in_usd,
         unique_items
""".format(cols=", ".join(f"sum(CASE WHEN i.item_id = '{i}' THEN i.quantity END) AS {i}"
                          for i in CATALOGUE_ITEM_IDS))


def pivot_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, one count column per event name found in the data (null when zero).

    The column set is discovered with one extra aggregate over the event
    names; Spark bounds it by ``spark.sql.pivotMaxValues``.
    """
    return _events(spark, data_dir).groupBy("user_id").pivot("event_name").count()


# ---------------------------------------------------------------- carts

def _user_email_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tables.read(spark, data_dir, "shop_users")
            .where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
            .select("user_id", "email").distinct())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with an email and a non-empty cart whose email never appears on a sale.

    The cart is the set of item ids over all of the user's events.  Item ids
    are deduplicated per user inside each task before the shuffle, so a user
    with a huge share of events sends at most one row per distinct item.
    """
    sold_emails = tables.read(spark, data_dir, "shop_orders").select("email").distinct()
    carts = (_events(spark, data_dir)
             .select("user_id", F.explode("items.item_id").alias("item_id"))
             .where(F.col("item_id").isNotNull())
             .distinct()
             .groupBy("user_id")
             .agg(F.sort_array(F.collect_list("item_id")).alias("cart")))
    unconverted = _user_email_pairs(spark, data_dir).join(sold_emails, "email", "left_anti")
    return unconverted.join(carts, "user_id").select("user_id", "email", "cart")


ABANDONED_CARTS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, email FROM shop_users
               WHERE user_id IS NOT NULL AND email IS NOT NULL),
carts AS (SELECT user_id, list_sort(list(DISTINCT item_id)) AS cart FROM (
            SELECT user_id, unnest(items).item_id AS item_id FROM shop_events)
          WHERE item_id IS NOT NULL GROUP BY user_id)
SELECT p.user_id, p.email, c.cart FROM pairs p JOIN carts c ON p.user_id = c.user_id
WHERE p.email NOT IN (SELECT email FROM shop_orders WHERE email IS NOT NULL)
"""


def abandoned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many abandoned carts hold each item id."""
    return (abandoned_carts(spark, data_dir)
            .select(F.explode("cart").alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("count")))


ABANDONED_ITEMS_SQL = f"""
SELECT item AS items, count(*) AS count FROM (
  SELECT unnest(cart) AS item FROM ({ABANDONED_CARTS_SQL})) GROUP BY item
"""


def mattress_size_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer email, the distinct mattress sizes named in their order items."""
    words = F.split(F.col("i.item_name"), " ")
    return (tables.read(spark, data_dir, "shop_orders")
            .select("email", F.explode("items").alias("i"))
            .where(F.col("i.item_name").isNotNull())
            .select("email", words.alias("w"))
            .where(F.array_contains("w", "Mattress"))
            .groupBy("email")
            .agg(F.sort_array(F.collect_set(F.try_element_at("w", F.lit(2))))
                 .alias("size_options")))


MATTRESS_SIZE_OPTIONS_SQL = """
SELECT email, list_sort(list(DISTINCT w[2]) FILTER (WHERE w[2] IS NOT NULL)) AS size_options
FROM (SELECT email, string_split(i.item_name, ' ') AS w FROM (
        SELECT email, unnest(items) AS i FROM shop_orders) WHERE i.item_name IS NOT NULL)
WHERE list_contains(w, 'Mattress') GROUP BY email
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, distinct event names and distinct item ids ever carried, sorted.

    One aggregate with set buffers that combine inside each task, so a hot
    user contributes at most one bounded set per task to the shuffle.  Users
    whose events carry no item keep an empty cart history.
    """
    return (_events(spark, data_dir)
            .select("user_id", "event_name", F.explode_outer("items.item_id").alias("item_id"))
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_set("event_name")).alias("event_history"),
                 F.sort_array(F.collect_set("item_id")).alias("cart_history")))


USER_HISTORY_SQL = """
SELECT user_id,
       coalesce(list_sort(list(DISTINCT event_name) FILTER (WHERE event_name IS NOT NULL)), [])
         AS event_history,
       coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE item_id IS NOT NULL)), [])
         AS cart_history
FROM (SELECT user_id, event_name, unnest(CASE WHEN items IS NULL OR len(items) = 0
                                              THEN [NULL] ELSE items END).item_id AS item_id
      FROM shop_events)
GROUP BY user_id
"""


def clickpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's per-event-name counts beside each of their orders.

    Orders link to users through distinct (user_id, email) pairs of the
    user export.
    """
    counts = _events(spark, data_dir).groupBy("user_id").pivot("event_name", EVENT_NAMES).count()
    orders = _distinct_orders(spark, data_dir).select(
        "order_id", "email", "transaction_timestamp", "purchase_revenue_in_usd")
    # The orders join last: their side is a plain scan, so a buyer with many orders is split over tasks.
    buyers = _user_email_pairs(spark, data_dir).join(counts, "user_id")
    return (orders.join(buyers, "email")
            .select("user_id", "order_id", "transaction_timestamp",
                    "purchase_revenue_in_usd", *EVENT_NAMES))


CLICKPATHS_SQL = """
WITH counts AS (SELECT user_id, {cols} FROM shop_events GROUP BY user_id),
pairs AS (SELECT DISTINCT user_id, email FROM shop_users
          WHERE user_id IS NOT NULL AND email IS NOT NULL),
orders AS (SELECT DISTINCT ON (order_id) order_id, email, transaction_timestamp,
                  purchase_revenue_in_usd FROM shop_orders)
SELECT p.user_id, o.order_id, o.transaction_timestamp, o.purchase_revenue_in_usd, {names}
FROM pairs p JOIN orders o ON o.email = p.email JOIN counts c ON c.user_id = p.user_id
""".format(
    cols=", ".join(f"nullif(count_if(event_name = '{n}'), 0) AS {n}" for n in EVENT_NAMES),
    names=", ".join(f"c.{n}" for n in EVENT_NAMES))


# ---------------------------------------------------------------- users

def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users deduplicated per (user_id, first touch) with readable time parts and email domain."""
    per_user = (tables.read(spark, data_dir, "shop_users")
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id", "user_first_touch_timestamp")
                .agg(F.max("email").alias("email"), F.max("updated").alias("updated")))
    first_touch = micros_to_ts("user_first_touch_timestamp")
    return per_user.select(
        "user_id", "user_first_touch_timestamp", "email", "updated",
        first_touch.alias("first_touch"),
        utc_format(first_touch, "MMM d, yyyy").alias("first_touch_date"),
        utc_format(first_touch, "HH:mm:ss").alias("first_touch_time"),
        email_domain("email").alias("email_domain"))


CLEAN_USERS_SQL = """
SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated,
       make_timestamp(user_first_touch_timestamp) AS first_touch,
       strftime(make_timestamp(user_first_touch_timestamp), '%b %-d, %Y') AS first_touch_date,
       strftime(make_timestamp(user_first_touch_timestamp), '%H:%M:%S') AS first_touch_time,
       CASE WHEN max(email) IS NULL THEN NULL
            WHEN instr(max(email), '@') > 0 THEN substr(max(email), instr(max(email), '@') + 1)
            ELSE '' END AS email_domain
FROM shop_users WHERE user_id IS NOT NULL
GROUP BY user_id, user_first_touch_timestamp
"""


def normalize_user_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows whose email needs trimming or lower-casing; bump their update time by 1 s."""
    users = tables.read(spark, data_dir, "shop_users")
    clean = F.lower(F.trim(F.col("email")))
    return mutate.update_where(
        users, F.col("email") != clean,
        {"email": clean, "updated": F.col("updated") + F.expr("INTERVAL 1 SECOND")})


NORMALIZE_USER_EMAILS_SQL = """
SELECT user_id, user_first_touch_timestamp,
       CASE WHEN email <> lower(trim(email, ' ')) THEN lower(trim(email, ' ')) ELSE email END AS email,
       CASE WHEN email <> lower(trim(email, ' ')) THEN updated + INTERVAL 1 SECOND ELSE updated END
         AS updated
FROM shop_users
"""


def sample_events(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                  seed: int = 42) -> DataFrame:
    """Bernoulli sample of the clickstream, repeatable for a seed and input layout."""
    return (_events(spark, data_dir)
            .select("user_id", "event_name", "event_timestamp", "traffic_source")
            .sample(withReplacement=False, fraction=fraction, seed=seed))
