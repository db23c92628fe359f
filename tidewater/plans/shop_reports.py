"""More shop reports: SQL and Python functions, time parts, email parts, catalogue
coverage, JSON parsed by example, and SQL tables, views and CTEs.

User-defined functions are the slow path and are used here only where the
job is about them: SQL functions are inlined by Catalyst like any built-in
expression; Python functions run Arrow-batched (pandas UDF, or an Arrow
Python UDF), never row by row over pickled rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import tables
from tidewater.functions import micros_to_ts, utc_format
from tidewater.session import new_work_dir
from tidewater.sources import tables as store

# SQL functions for shipping: what one order line weighs in money, and the parcel service it needs.
SHIPPING_FUNCTIONS_SQL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION insured_value(unit_price DOUBLE, pieces BIGINT)
       RETURNS DOUBLE
       RETURN coalesce(unit_price, 0) * greatest(coalesce(pieces, 0), 0)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION parcel_service(category STRING, pieces BIGINT)
       RETURNS STRING
       RETURN CASE WHEN category IN ('Mattress', 'Desk') THEN 'freight'
                   WHEN pieces >= 3 THEN 'pallet'
                   WHEN pieces IS NULL THEN 'unknown'
                   ELSE 'parcel' END""",
]


def order_line_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered item: the value to insure and the parcel service, from two SQL functions."""
    for statement in SHIPPING_FUNCTIONS_SQL:
        spark.sql(statement)
    lines = tables.read(spark, data_dir, "shop_orders").select("order_id", F.explode("items").alias("i"))
    return spark.sql(
        """SELECT order_id, i.item_id, i.quantity, insured_value(i.price_in_usd, i.quantity) AS insured,
                  parcel_service(substring_index(i.item_name, ' ', -1), i.quantity) AS service
           FROM {lines}""", lines=lines)


ORDER_LINE_SHIPPING_SQL = """
SELECT order_id, i.item_id AS item_id, i.quantity AS quantity,
       coalesce(i.price_in_usd, 0) * greatest(coalesce(i.quantity, 0), 0) AS insured,
       CASE WHEN string_split(i.item_name, ' ')[-1] IN ('Mattress', 'Desk') THEN 'freight'
            WHEN i.quantity >= 3 THEN 'pallet' WHEN i.quantity IS NULL THEN 'unknown' ELSE 'parcel' END AS service
FROM (SELECT order_id, unnest(items) AS i FROM shop_orders)
"""


def _first_letter(email: str | None) -> str | None:
    return None if email is None else email[:1]


def _first_letters(emails: pd.Series) -> pd.Series:
    return emails.str[:1]


def email_first_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """First letter of each order's email, three ways that must agree: an Arrow Python
    function, a pandas function, and the pandas function called from SQL."""
    row_fn = F.udf(_first_letter, "string", useArrow=True)
    vec_fn = F.pandas_udf(_first_letters, "string")
    spark.udf.register("first_letter", vec_fn)
    orders = tables.read(spark, data_dir, "shop_orders").select("order_id", "email")
    return orders.select("order_id", "email", row_fn("email").alias("first_letter"),
                         vec_fn("email").alias("first_letter_vectorized"),
                         F.expr("first_letter(email)").alias("first_letter_sql"))


EMAIL_FIRST_LETTERS_SQL = """
SELECT order_id, email, substr(email, 1, 1) AS first_letter,
       substr(email, 1, 1) AS first_letter_vectorized, substr(email, 1, 1) AS first_letter_sql
FROM shop_orders
"""


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: its UTC time, readable date and clock text, calendar parts and a date two days on."""
    events = tables.read(spark, data_dir, "shop_events").select("user_id", "event_timestamp")
    ts = micros_to_ts("event_timestamp")
    start = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    wall = start + F.make_dt_interval(secs=(F.col("event_timestamp").cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return events.select(
        "user_id", "event_timestamp", ts.alias("event_time"),
        utc_format(ts, "MMMM d, yyyy").alias("event_day"),
        utc_format(ts, "HH:mm:ss.SSSSSS").alias("event_clock"),
        F.year(wall).alias("year"), F.month(wall).alias("month"),
        F.dayofweek(wall).alias("day_of_week"), F.hour(wall).alias("hour"),
        F.minute(wall).alias("minute"), F.second(wall).alias("second"),
        F.date_add(F.to_date(wall), 2).alias("reply_by"))


EVENT_TIME_PARTS_SQL = """
SELECT user_id, event_timestamp, make_timestamp(event_timestamp) AS event_time,
       strftime(make_timestamp(event_timestamp), '%B %-d, %Y') AS event_day,
       strftime(make_timestamp(event_timestamp), '%H:%M:%S.%f') AS event_clock,
       year(make_timestamp(event_timestamp)) AS year, month(make_timestamp(event_timestamp)) AS month,
       dayofweek(make_timestamp(event_timestamp)) + 1 AS day_of_week,
       hour(make_timestamp(event_timestamp)) AS hour, minute(make_timestamp(event_timestamp)) AS minute,
       second(make_timestamp(event_timestamp)) AS second,
       CAST(make_timestamp(event_timestamp) AS DATE) + 2 AS reply_by
FROM shop_events
"""


def email_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user row: the email's domain (by a look-behind pattern) and the mail host between
    '@' and the next '.'."""
    users = tables.read(spark, data_dir, "shop_users").select("user_id", "email")
    domain = F.regexp_extract("email", r"(?<=@).+", 0)
    dot = F.instr(domain, ".")
    host = F.when(dot > 0, F.substr(domain, F.lit(1), dot - 1)).otherwise(domain)
    return users.select("user_id", "email", domain.alias("domain"), host.alias("host"))


EMAIL_PARTS_SQL = """
SELECT user_id, email, regexp_extract(email, '@(.+)', 1) AS domain,
       CASE WHEN instr(regexp_extract(email, '@(.+)', 1), '.') > 0
            THEN substr(regexp_extract(email, '@(.+)', 1), 1,
                        instr(regexp_extract(email, '@(.+)', 1), '.') - 1)
            ELSE regexp_extract(email, '@(.+)', 1) END AS host
FROM shop_users
"""


def catalogue_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue product with units sold and orders over distinct orders (0 when
    unsold) and a sales band; a right join keeps the unsold products."""
    sold = (tables.read(spark, data_dir, "shop_orders").dropDuplicates(["order_id"])
            .select("order_id", F.explode("items").alias("i"))
            .groupBy(F.col("i.item_id").alias("item_id"))
            .agg(F.sum("i.quantity").alias("units"),
                 F.count_distinct("order_id").alias("orders")))
    products = tables.read(spark, data_dir, "shop_products")
    joined = sold.join(products, "item_id", "right").na.fill(0, ["units", "orders"])
    band = (F.when(F.col("units") == 0, "unsold").when(F.col("units") < 10, "slow")
            .otherwise("selling"))
    return joined.select("item_id", "name", "price", "units", "orders", band.alias("band"))


CATALOGUE_SALES_SQL = """
WITH sold AS (SELECT i.item_id AS item_id, sum(i.quantity) AS units,
                     count(DISTINCT order_id) AS orders
              FROM (SELECT order_id, unnest(items) AS i
                    FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders)) GROUP BY 1)
SELECT p.item_id, p.name, p.price, coalesce(s.units, 0) AS units, coalesce(s.orders, 0) AS orders,
       CASE WHEN coalesce(s.units, 0) = 0 THEN 'unsold' WHEN coalesce(s.units, 0) < 10 THEN 'slow'
            ELSE 'selling' END AS band
FROM sold s RIGHT JOIN shop_products p ON s.item_id = p.item_id
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products that no order holds (a correlated NOT EXISTS, planned as an anti join)."""
    return spark.sql(
        """SELECT p.item_id, p.name, p.price FROM {products} p
           WHERE NOT EXISTS (SELECT 1 FROM (SELECT explode(items.item_id) AS item_id FROM {orders}) o
                             WHERE o.item_id = p.item_id)""",
        products=tables.read(spark, data_dir, "shop_products"),
        orders=tables.read(spark, data_dir, "shop_orders"))


UNSOLD_PRODUCTS_SQL = """
SELECT p.item_id, p.name, p.price FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(items).item_id AS item_id FROM shop_orders) o
                  WHERE o.item_id = p.item_id)
"""


# A document with every field that the report reads; its types become the parse schema.
UPDATE_DETAILS = '{"create_update": {"cause": "RETRY", "full_refresh": false, "runtime_version": "1.0"}}'


def update_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause, refresh mode and runtime of each pipeline update, parsing the update details
    with the schema of one fixed example document."""
    log = tables.read(spark, data_dir, "pipeline_events").where(
        F.col("event_type") == "create_update")
    parsed = F.from_json("details", F.schema_of_json(F.lit(UPDATE_DETAILS)))
    return log.select("id", F.col("origin.pipeline_name").alias("pipeline_name"),
                      F.col("origin.update_id").alias("update_id"), parsed.alias("d")).select(
        "id", "pipeline_name", "update_id", F.col("d.create_update.cause").alias("cause"),
        F.col("d.create_update.full_refresh").alias("full_refresh"),
        F.col("d.create_update.runtime_version").alias("runtime_version"))


UPDATE_CAUSES_SQL = """
SELECT id, origin.pipeline_name AS pipeline_name, origin.update_id AS update_id,
       json_extract_string(details, '$.create_update.cause') AS cause,
       CAST(json_extract(details, '$.create_update.full_refresh') AS BOOLEAN) AS full_refresh,
       json_extract_string(details, '$.create_update.runtime_version') AS runtime_version
FROM pipeline_events WHERE event_type = 'create_update'
"""


def purchases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases stored with CREATE TABLE AS SELECT from a session view of the events,
    exposed by a persistent view, summed per state in a common table expression."""
    work = new_work_dir(spark, "purchase-tables")
    db = store.temp_name("shop")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}'")
    events = store.temp_name("events")
    tables.read(spark, data_dir, "shop_events").createOrReplaceTempView(events)
    spark.sql(
        f"""CREATE TABLE {db}.purchases USING parquet
            COMMENT 'Purchase events with revenue' AS
            SELECT * EXCEPT (items, ecommerce, geo), geo.state AS state,
                   ecommerce.purchase_revenue_in_usd AS revenue
            FROM {events} WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL""")
    spark.catalog.dropTempView(events)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.state_purchases AS "
              f"SELECT state, revenue FROM {db}.purchases")
    return spark.sql(f"""WITH per_state AS (
                           SELECT state, count(*) AS purchases, sum(revenue) AS revenue
                           FROM {db}.state_purchases GROUP BY state)
                         SELECT * FROM per_state""")


PURCHASES_BY_STATE_SQL = """
WITH per_state AS (SELECT geo.state AS state, count(*) AS purchases,
                          sum(ecommerce.purchase_revenue_in_usd) AS revenue
                   FROM shop_events WHERE ecommerce.purchase_revenue_in_usd IS NOT NULL
                   GROUP BY 1)
SELECT * FROM per_state
"""


def order_quantity_maps(spark: SparkSession, data_dir: str, item_id: str = "M_PREM_K") -> DataFrame:
    """Per order: a map from item id to total quantity, and one item's quantity looked up in it.

    The map is built inside each row from the order's own items (distinct
    ids, each with the sum of its non-null quantities), so no shuffle is
    needed; elements without an id are left out.  The lookup is null when
    the order does not hold the item.
    """
    ids = F.array_distinct(F.filter(F.col("items.item_id"), lambda x: x.isNotNull()))

    def total(i):
        return F.aggregate(F.filter("items", lambda x: x["item_id"] == i), F.lit(0).cast("long"),
                           lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("long")))

    quantities = F.map_from_entries(F.transform(ids, lambda i: F.struct(i, total(i))))
    return (tables.read(spark, data_dir, "shop_orders")
            .select("order_id", quantities.alias("quantities"))
            .withColumn("looked_up", F.element_at("quantities", F.lit(item_id))))
