"""Jobs that change stored tables: merges, appends, partition overwrite, replace,
schema rules, generated columns, constraints, file statistics and layout.

Each job writes below a fresh folder of the shared work area and returns the
table read back, so the result reflects what is actually stored.
"""

from __future__ import annotations

import contextlib
import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidewater import fs, tables
from tidewater.functions import (
    utc_date_from_micros, utc_date_of_ts, utc_timestamp_text,
)
from tidewater.operators import cdc, cleaning, mutate
from tidewater.plans import health
from tidewater.session import new_work_dir
from tidewater.sources import layout
from tidewater.sources import tables as store

# 2026-06-16 00:00:00 UTC: later user updates are merged into earlier state.
USER_UPDATES_FROM = datetime.datetime(2026, 6, 16, tzinfo=datetime.timezone.utc)
# Clickstream table before 2026-06-20 UTC; the new batch starts 2026-06-10 UTC (epoch µs).
EVENTS_TABLE_BEFORE = 1781913600000000
EVENTS_BATCH_FROM = 1781049600000000
# 2026-06-16 00:00:00 UTC in epoch seconds: the later change rows bring a new column.
LATER_CHANGES_FROM = 1781568000


def _ts_after(col, moment: datetime.datetime):
    return F.col(col) >= F.lit(moment)


# ---------------------------------------------------------------- merges

def merge_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a missing email from later user updates and insert unseen users."""
    users = (tables.read(spark, data_dir, "shop_users")
             .where(F.col("user_id").isNotNull() & F.col("updated").isNotNull()).distinct())
    late = _ts_after("updated", USER_UPDATES_FROM)
    target = cleaning.dedup_latest(users.where(~late), ["user_id"], ["updated"])
    source = cleaning.dedup_latest(users.where(late), ["user_id"], ["updated"])
    return mutate.merge(
        target, source, ["user_id"],
        matched=[mutate.WhenMatched(
            "update", condition=lambda t, s: t("email").isNull() & s("email").isNotNull(),
            set={"email": lambda t, s: s("email"), "updated": lambda t, s: s("updated")})],
        not_matched=[mutate.WhenNotMatched()], check_conflicts=False)  # one row per user


_USER_SIDE = """(SELECT * FROM u WHERE {cond} QUALIFY row_number() OVER (PARTITION BY user_id
   ORDER BY updated DESC, user_first_touch_timestamp DESC NULLS LAST, email DESC NULLS LAST) = 1)"""

MERGE_USERS_UPSERT_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM shop_users WHERE user_id IS NOT NULL AND updated IS NOT NULL),
t AS {_USER_SIDE.format(cond="updated < TIMESTAMPTZ '2026-06-16 00:00:00+00'")},
s AS {_USER_SIDE.format(cond="updated >= TIMESTAMPTZ '2026-06-16 00:00:00+00'")}
SELECT t.user_id, t.user_first_touch_timestamp,
       CASE WHEN s.user_id IS NOT NULL AND t.email IS NULL AND s.email IS NOT NULL
            THEN s.email ELSE t.email END AS email,
       CASE WHEN s.user_id IS NOT NULL AND t.email IS NULL AND s.email IS NOT NULL
            THEN s.updated ELSE t.updated END AS updated
FROM t LEFT JOIN s ON s.user_id = t.user_id
UNION ALL
SELECT s.* FROM s WHERE s.user_id NOT IN (SELECT user_id FROM t)
"""


def merge_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ordered update, delete and insert clauses from the change feed to a snapshot.

    Target: each customer's earliest INSERT.  Source: each customer's latest
    other change (a delete wins a tie).  First true clause wins.
    """
    feed = tables.read(spark, data_dir, "customer_cdc").where(F.col("operation").isNotNull())
    seq = F.col("timestamp").try_cast("double")
    inserts = feed.where(F.col("operation") == "INSERT").withColumn("__first", -seq)
    target = cleaning.dedup_latest(inserts, ["customer_id"], ["__first"]).drop("__first")
    others = feed.where(F.col("operation") != "INSERT")
    source = cdc.winners(cdc.mark(others, seq, F.col("operation") == "DELETE"), ["customer_id"])
    merged = mutate.merge(
        target, source, ["customer_id"],
        matched=[
            mutate.WhenMatched("update", condition=lambda t, s: s("operation") == "UPDATE"),
            mutate.WhenMatched("delete", condition=lambda t, s: s("operation") == "DELETE")],
        not_matched=[mutate.WhenNotMatched(condition=lambda t, s: s("operation") == "INSERT")],
        check_conflicts=False)  # one row per customer
    return merged.select("customer_id", "name", "email", "address", "city", "state",
                         "zip_code", "timestamp")


_CDC_ORDER = ("address DESC NULLS LAST, city DESC NULLS LAST, email DESC NULLS LAST, "
              "name DESC NULLS LAST, operation DESC NULLS LAST, state DESC NULLS LAST, "
              "timestamp DESC NULLS LAST, zip_code DESC NULLS LAST, _rescued_data DESC NULLS LAST")

MERGE_CUSTOMER_CHANGES_SQL = f"""
WITH f AS (SELECT *, TRY_CAST(timestamp AS DOUBLE) AS seq FROM customer_cdc
           WHERE operation IS NOT NULL),
t AS (SELECT * FROM f WHERE operation = 'INSERT' QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY seq ASC NULLS LAST, {_CDC_ORDER}) = 1),
s AS (SELECT * FROM f WHERE operation <> 'INSERT' QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY seq DESC NULLS LAST, (operation = 'DELETE') DESC,
        {_CDC_ORDER}) = 1)
SELECT t.customer_id,
       CASE WHEN s.operation = 'UPDATE' THEN s.name ELSE t.name END AS name,
       CASE WHEN s.operation = 'UPDATE' THEN s.email ELSE t.email END AS email,
       CASE WHEN s.operation = 'UPDATE' THEN s.address ELSE t.address END AS address,
       CASE WHEN s.operation = 'UPDATE' THEN s.city ELSE t.city END AS city,
       CASE WHEN s.operation = 'UPDATE' THEN s.state ELSE t.state END AS state,
       CASE WHEN s.operation = 'UPDATE' THEN s.zip_code ELSE t.zip_code END AS zip_code,
       CASE WHEN s.operation = 'UPDATE' THEN s.timestamp ELSE t.timestamp END AS timestamp
FROM t LEFT JOIN s ON s.customer_id = t.customer_id
WHERE s.operation IS DISTINCT FROM 'DELETE'
"""


def merge_events_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only new email-traffic events to the clickstream table; existing files stay."""
    work = new_work_dir(spark, "events-insert-only")
    events = tables.read(spark, data_dir, "shop_events")
    store.write(events.where(F.col("event_timestamp") < EVENTS_TABLE_BEFORE), work)
    current = spark.read.parquet(work)
    batch = events.where(F.col("event_timestamp") >= EVENTS_BATCH_FROM)
    new_rows = mutate.insert_only(current, batch, ["user_id", "event_timestamp"],
                                  F.col("traffic_source") == "email")
    # The target's files are listed when ``current`` is planned, so the
    # anti join never sees the rows being appended.
    store.append(new_rows.select(*events.columns), work)
    return spark.read.parquet(work)


MERGE_EVENTS_INSERT_ONLY_SQL = """
SELECT * FROM shop_events WHERE event_timestamp < 1781913600000000
UNION ALL
SELECT * FROM shop_events s WHERE s.event_timestamp >= 1781049600000000
  AND s.traffic_source = 'email'
  AND NOT EXISTS (SELECT 1 FROM shop_events t WHERE t.event_timestamp < 1781913600000000
                  AND t.user_id = s.user_id AND t.event_timestamp = s.event_timestamp)
"""


# ---------------------------------------------------------------- appends and overwrites

def _first_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "store_orders").where(
        F.col("order_timestamp").startswith("2026-06-01"))


def insert_append_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one day of orders to an empty table twice; the rerun duplicates rows."""
    work = new_work_dir(spark, "append-twice")
    schema = StructType.fromDDL(tables.SCHEMAS["store_orders"])
    store.write(spark.createDataFrame([], schema), work)
    for _ in range(2):
        store.append(_first_day_orders(spark, data_dir), work)
    return spark.read.schema(schema).parquet(work)


FIRST_DAY_TWICE_SQL = """
SELECT * FROM store_orders WHERE starts_with(order_timestamp, '2026-06-01')
UNION ALL
SELECT * FROM store_orders WHERE starts_with(order_timestamp, '2026-06-01')
"""


def _order_date():
    return utc_date_of_ts(utc_timestamp_text("order_timestamp"))


def overwrite_order_dates(spark: SparkSession, data_dir: str,
                          dates: tuple[str, ...] = ("2026-06-10", "2026-06-11")) -> DataFrame:
    """Replace only the date partitions a correction batch touches."""
    work = new_work_dir(spark, "order-dates")
    orders = tables.read(spark, data_dir, "store_orders").withColumn("order_date", _order_date())
    store.write(orders, work, partition_by=["order_date"])
    batch = (spark.read.parquet(work)
             .where(F.col("order_date").isin(*[datetime.date.fromisoformat(d) for d in dates]))
             .distinct().withColumn("notifications", F.lit("N")))
    # The batch reads the partitions it replaces, so it is first written as a
    # table of its own in the shared work folder, cutting it from those files.
    staged = f"{work}_batch"
    batch.select(*orders.columns).write.parquet(staged)
    store.overwrite_partitions(spark.read.parquet(staged), work, ["order_date"])
    return spark.read.parquet(work)


OVERWRITE_ORDER_DATES_SQL = """
WITH o AS (SELECT *, CAST(strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date
           FROM store_orders)
SELECT * FROM o WHERE order_date IS NULL OR order_date NOT IN (DATE '2026-06-10', DATE '2026-06-11')
UNION ALL
SELECT customer_id, 'N' AS notifications, order_id, order_timestamp, order_date FROM (
  SELECT DISTINCT * FROM o WHERE order_date IN (DATE '2026-06-10', DATE '2026-06-11'))
"""


def replace_customers_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the registered raw customer table, rows and schema, by a typed version of itself."""
    work = new_work_dir(spark, "replace-customers")
    db = store.temp_name("retail")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}/warehouse'")
    name = f"{db}.retail_customers"
    tables.read(spark, data_dir, "retail_customers").write.parquet(f"{work}/raw")
    raw = store.publish(spark, name, f"{work}/raw")
    typed = raw.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"), "customer_name", "state",
        "city", F.col("lon").try_cast("double").alias("lon"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("units_purchased").try_cast("double").try_cast("bigint").alias("units_purchased"),
        F.col("loyalty_segment").try_cast("int").alias("loyalty_segment"))
    return store.replace_table(spark, name, typed, f"{work}/typed")


REPLACE_CUSTOMERS_TYPED_SQL = """
SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id, customer_name, state, city,
       TRY_CAST(lon AS DOUBLE) AS lon, TRY_CAST(lat AS DOUBLE) AS lat,
       CAST(trunc(TRY_CAST(units_purchased AS DOUBLE)) AS BIGINT) AS units_purchased,
       TRY_CAST(loyalty_segment AS INTEGER) AS loyalty_segment
FROM retail_customers
"""


def write_partitioned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shop orders with one folder per UTC transaction date and read them back."""
    work = new_work_dir(spark, "orders-by-date")
    orders = tables.read(spark, data_dir, "shop_orders").withColumn(
        "transaction_date", utc_date_from_micros("transaction_timestamp"))
    store.write(orders, work, partition_by=["transaction_date"])
    return spark.read.parquet(work)


WRITE_PARTITIONED_ORDERS_SQL = """
SELECT *, CAST(make_timestamp(transaction_timestamp) AS DATE) AS transaction_date FROM shop_orders
"""


def append_files_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a day of orders to a CSV folder and a JSON-lines folder, twice."""
    work = new_work_dir(spark, "append-files")
    for _ in range(2):
        batch = _first_day_orders(spark, data_dir)
        store.append(batch, f"{work}/csv", fmt="csv", header="true")
        store.append(batch, f"{work}/json", fmt="json")
    return spark.read.schema(tables.SCHEMAS["store_orders"]).json(f"{work}/json")


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order feed as a table and describe its folder, files, bytes and rows."""
    work = new_work_dir(spark, "order-table")
    store.write(tables.read(spark, data_dir, "store_orders"), work)
    rows = spark.read.parquet(work).count()
    return store.file_stats(spark, work).withColumn("num_rows", F.lit(rows).cast("bigint"))


def compact_files(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Rewrite the table ``name``, stored in many small files in ``folder``, into few large ones."""
    return layout.compact(spark, name, folder, new_work_dir(spark, "compacted"))


def _readings_files(spark: SparkSession, data_dir: str, at_least: int) -> int:
    return layout.file_count(spark, tables.table_path(data_dir, "heart_readings"), at_least=at_least)


def cluster_by_device(spark: SparkSession, data_dir: str, min_files: int = 8) -> DataFrame:
    """Rewrite the readings range-clustered by device id, in files sized from the data.

    Time is the second key, so a device with many readings spans several files.
    """
    work = new_work_dir(spark, "readings-clustered")
    layout.cluster_by(tables.read(spark, data_dir, "heart_readings"), work, ["device_id", "time"],
                      _readings_files(spark, data_dir, min_files))
    return spark.read.parquet(work)


# ---------------------------------------------------------------- schema rules

def schema_enforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three batches to a table with a fixed schema; misfitting batches are refused."""
    work = new_work_dir(spark, "schema-enforce")
    orders = tables.read(spark, data_dir, "retail_orders")
    table = store.TableWithRules(spark, work, orders.schema)
    store.write(spark.createDataFrame([], orders.schema), work)
    early = F.col("order_datetime").try_cast("double") < LATER_CHANGES_FROM
    table.append(orders.where(early))
    rest = orders.where(~F.coalesce(early, F.lit(False)))
    refused = []
    for batch in (rest.withColumn("discount", F.lit(0.0)),
                  rest.withColumn("order_number", F.col("order_number").cast("string"))):
        try:
            table.append(batch)
        except mutate.SchemaMismatch as err:
            refused.append(str(err))
    if len(refused) != 2:
        raise AssertionError("a batch that does not fit the schema was accepted")
    return table.read()


SCHEMA_ENFORCE_SQL = """
SELECT * FROM retail_orders WHERE TRY_CAST(order_datetime AS DOUBLE) < 1781568000
"""


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append later change rows that bring a new column, widening the schema by opt-in."""
    work = new_work_dir(spark, "schema-evolve")
    feed = tables.read(spark, data_dir, "customer_cdc")
    early = F.coalesce(F.col("timestamp").try_cast("double") < LATER_CHANGES_FROM, F.lit(False))
    first = feed.where(early).drop("_rescued_data")
    table = store.TableWithRules(spark, work, first.schema)
    table.append(first)
    later = feed.where(~early)
    try:
        table.prepare(later)
        raise AssertionError("a new column was accepted without schema evolution")
    except mutate.SchemaMismatch:
        pass
    table.append(later, evolve=True)
    return table.read()


SCHEMA_EVOLVE_SQL = """
SELECT * EXCLUDE (_rescued_data),
       CASE WHEN coalesce(TRY_CAST(timestamp AS DOUBLE) < 1781568000, false) THEN NULL
            ELSE _rescued_data END AS _rescued_data
FROM customer_cdc
"""


def generated_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep order_date equal to the date of order_timestamp; reject writes that disagree."""
    work = new_work_dir(spark, "generated-date")
    orders = tables.read(spark, data_dir, "store_orders")
    schema = StructType(orders.schema.fields + [StructField("order_date", DateType())])
    table = store.TableWithRules(spark, work, schema, generated={"order_date": _order_date()})
    table.append(orders)
    first_ten = orders.orderBy("order_id").limit(10)
    try:
        table.append(first_ten.withColumn("order_date", F.date_add(_order_date(), 1)))
        raise AssertionError("a conflicting order_date was accepted")
    except mutate.ConstraintViolation:
        pass
    table.append(first_ten.withColumn("order_date", _order_date()))
    return table.read()


GENERATED_ORDER_DATE_SQL = """
SELECT *, CAST(strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date FROM store_orders
UNION ALL
SELECT *, CAST(strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date FROM (
  SELECT * FROM store_orders ORDER BY order_id LIMIT 10)
"""


# A value that breaks each reading constraint, used to try a refused write.
BREAKING_VALUES = {
    "positive_heartrate": ("heartrate", -1.0),
    "heartrate_present": ("heartrate", None),
    "known_time": ("time", 0.0),
    "mrn_present": ("mrn", None),
}


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per reading constraint, add those with none, and refuse a bad write."""
    work = new_work_dir(spark, "constraints")
    readings = tables.read(spark, data_dir, "heart_readings")
    table = store.TableWithRules(spark, work, readings.schema)
    table.append(readings)
    violations = table.add_constraints(health.reading_constraints())
    added = list(table.constraints)
    if added:
        # Break the first added rule on a few stored rows; the write must be refused whole.
        column, value = BREAKING_VALUES[added[0]]
        bad_batch = readings.limit(5).withColumn(column, F.lit(value).cast(
            readings.schema[column].dataType))
        before = spark.read.parquet(work).count()
        try:
            table.append(bad_batch)
            raise AssertionError("a write breaking an added constraint was accepted")
        except mutate.ConstraintViolation:
            if spark.read.parquet(work).count() != before:
                raise AssertionError("a refused write left rows behind")
    return spark.createDataFrame([(name, count, name in added) for name, count in violations.items()],
                                 "name string, violations bigint, added boolean")


def contacts_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a contact table from new customers by column position; a batch with too few columns is refused."""
    path = f"{new_work_dir(spark, 'contacts')}/contacts"
    contacts = store.TableWithRules(spark, path, StructType.fromDDL("name string, address string, contact string"))
    new = tables.read(spark, data_dir, "customer_cdc").where("operation = 'INSERT'")
    contacts.append(mutate.by_position(new.select("name", "address", "email"), contacts.schema))
    with contextlib.suppress(mutate.SchemaMismatch):
        contacts.append(mutate.by_position(new.select("name", "address"), contacts.schema))
    return contacts.read()


CONTACTS_BY_POSITION_SQL = "SELECT name, address, email AS contact FROM customer_cdc WHERE operation = 'INSERT'"


# ---------------------------------------------------------------- managed and external tables

def managed_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, fill and drop a managed and an external table; only external files survive."""
    work = new_work_dir(spark, "managed-external")
    db = store.temp_name("catalogue")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}/warehouse'")
    products = tables.read(spark, data_dir, "shop_products")
    products.write.saveAsTable(f"{db}.products_managed")
    products.write.option("path", f"{work}/external").saveAsTable(f"{db}.products_external")
    rows = []
    for kind, name in (("managed", "products_managed"), ("external", "products_external")):
        location = (spark.sql(f"DESCRIBE TABLE EXTENDED {db}.{name}")
                    .where(F.col("col_name") == "Location").first()["data_type"])
        count = spark.table(f"{db}.{name}").count()
        spark.sql(f"DROP TABLE {db}.{name}")
        rows.append((kind, count, fs.has_files(spark, location)))
    spark.sql(f"DROP DATABASE {db}")
    return spark.createDataFrame(rows, "kind string, rows_before_drop bigint, files_after_drop boolean")


def zorder_readings(spark: SparkSession, data_dir: str, min_files: int = 16) -> DataFrame:
    """Rewrite the readings Z-ordered on device id and time, so filters on either skip files."""
    work = new_work_dir(spark, "readings-zorder")
    layout.zorder_by(tables.read(spark, data_dir, "heart_readings"), work,
                     ["device_id", "time"], _readings_files(spark, data_dir, min_files))
    return spark.read.parquet(work)
