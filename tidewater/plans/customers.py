"""Customer change-feed pipeline and the order and status feeds that use it.

Bronze tables keep raw rows with their source file and load time; silver
tables hold validated, typed rows; gold tables are recomputed in full from
silver on each run.  Every stage is incremental and checkpointed (see
``tidewater.streaming.incremental``), so a stopped run resumes without
losing or repeating rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidewater import fs, tables
from tidewater.functions import (
    EMAIL_PATTERN, epoch_seconds_to_ts, utc_date_of_ts, utc_timestamp_text,
)
from tidewater.operators import cdc
from tidewater.session import new_work_dir
from tidewater.sources.intervals import IntervalTable
from tidewater.streaming import incremental as inc
from tidewater.streaming.incremental import Paths
from tidewater.streaming.quality import DROP, FAIL, WARN, Expectation, rule_counts

# 2021-01-01 00:00:00 UTC: order times must be later than this.
VALID_ORDER_AFTER = datetime.datetime(2021, 1, 1, tzinfo=datetime.timezone.utc)
# 2022-01-01 00:00:00 UTC in epoch seconds: status updates must be later than this.
VALID_STATUS_AFTER = 1640995200

IS_DELETE = "operation = 'DELETE'"

# Quality rules on the customer change feed, in evaluation order.
CUSTOMER_RULES = [
    Expectation("valid_id", "customer_id IS NOT NULL", FAIL),
    Expectation("valid_operation", "operation IS NOT NULL", DROP),
    Expectation("valid_name", f"name IS NOT NULL OR {IS_DELETE}", WARN),
    Expectation("valid_address",
                "(address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL "
                f"AND zip_code IS NOT NULL) OR {IS_DELETE}", WARN),
    Expectation("valid_email",
                lambda: F.col("email").rlike(EMAIL_PATTERN) | (F.col("operation") == "DELETE"), DROP),
]

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "address", "city", "state", "zip_code",
                    "timestamp"]


def _paths(spark: SparkSession, work_dir: str | None, label: str) -> Paths:
    return Paths(work_dir or new_work_dir(spark, label))


# ---------------------------------------------------------------- customers

def customer_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per quality rule of the change feed, before any drop."""
    return rule_counts(tables.read(spark, data_dir, "customer_cdc"), CUSTOMER_RULES)


CUSTOMER_RULE_COUNTS_SQL = """
SELECT * FROM (VALUES ('valid_id', 'fail'), ('valid_operation', 'drop'), ('valid_name', 'warn'),
                      ('valid_address', 'warn'), ('valid_email', 'drop')) r(rule, action)
JOIN (SELECT
  count_if(customer_id IS NOT NULL) AS p1, count_if(customer_id IS NULL) AS f1,
  count_if(operation IS NOT NULL) AS p2, count_if(operation IS NULL) AS f2,
  count_if(coalesce(name IS NOT NULL OR operation = 'DELETE', false)) AS p3,
  count_if(NOT coalesce(name IS NOT NULL OR operation = 'DELETE', false)) AS f3,
  count_if(coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
           AND zip_code IS NOT NULL) OR operation = 'DELETE', false)) AS p4,
  count_if(NOT coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
           AND zip_code IS NOT NULL) OR operation = 'DELETE', false)) AS f4,
  count_if(coalesce(regexp_matches(email, '^([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})$')
           OR operation = 'DELETE', false)) AS p5,
  count_if(NOT coalesce(regexp_matches(email, '^([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})$')
           OR operation = 'DELETE', false)) AS f5
  FROM customer_cdc) c ON true
""".replace("SELECT * FROM", "SELECT rule, action, CASE rule WHEN 'valid_id' THEN p1 WHEN "
            "'valid_operation' THEN p2 WHEN 'valid_name' THEN p3 WHEN 'valid_address' THEN p4 "
            "ELSE p5 END AS passed_records, CASE rule WHEN 'valid_id' THEN f1 WHEN "
            "'valid_operation' THEN f2 WHEN 'valid_name' THEN f3 WHEN 'valid_address' THEN f4 "
            "ELSE f5 END AS failed_records FROM", 1)


def _customer_sequence():
    return F.col("timestamp").try_cast("double")


def run_customer_pipeline(spark: SparkSession, data_dir: str, paths: Paths,
                          load_time: datetime.datetime | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Bronze and silver stages of the customer feed (incremental, checkpointed).

    Bronze keeps raw rows with provenance and fails the update before any
    write when a row has no customer id.  Silver counts every rule, drops
    rows failing the drop rules and appends each batch's winning change per
    key, with its numeric sequence and delete marker, to a change table,
    which each run folds into one row per key.
    """
    raw = tables.read_stream(spark, data_dir, "customer_cdc", max_files_per_trigger)
    bronze = inc.with_provenance(raw, load_time)
    inc.run_stage(bronze, paths.table("customers_bronze"), paths.checkpoint("customers_bronze"),
                  rules=[CUSTOMER_RULES[0]], metrics=paths.metrics("customers_bronze"))

    bronze_schema = bronze.schema

    def winners(batch: DataFrame, _batch_id: int) -> DataFrame:
        marked = cdc.mark(batch, _customer_sequence(), F.col("operation") == "DELETE")
        return cdc.winners(marked, ["customer_id"])

    inc.run_stage(inc.stream_table(spark, paths.table("customers_bronze"), bronze_schema),
                  paths.table("customers_changes"), paths.checkpoint("customers_changes"),
                  rules=CUSTOMER_RULES, metrics=paths.metrics("customers_silver"),
                  transform=winners)
    fold_customer_changes(spark, paths)


def _winning(rows: DataFrame) -> DataFrame:
    return cdc.winners(rows, ["customer_id"])


def fold_customer_changes(spark: SparkSession, paths: Paths) -> None:
    """Fold the stored changes into one winning row per key, delete markers kept.

    Afterwards the current view reads one row per customer plus the batches
    written since, instead of every change ever stored; late changes still
    resolve against the kept sequence numbers and delete markers.
    """
    inc.fold(spark, paths.table("customers_changes"), _winning)


def current_customers(spark: SparkSession, paths: Paths) -> DataFrame:
    """The current customer table: winners over all batches, deletes hidden."""
    return cdc.current(_winning(inc.unfolded_rows(spark, paths.table("customers_changes")))).select(*CUSTOMER_COLUMNS)


def customers_silver(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     load_time: datetime.datetime | None = None) -> DataFrame:
    """Apply the customer change feed, after its quality rules, as a current-state table."""
    paths = _paths(spark, work_dir, "customers")
    run_customer_pipeline(spark, data_dir, paths, load_time)
    return current_customers(spark, paths)


def _valid_customer_feed(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for r in CUSTOMER_RULES:
        if r.action in (DROP, FAIL):
            cond = cond & r.column()
    return df.where(cond)


def customers_current_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same current-state table computed in one batch (used to check the stream)."""
    feed = _valid_customer_feed(tables.read(spark, data_dir, "customer_cdc"))
    return cdc.apply_changes(feed, ["customer_id"], _customer_sequence(),
                             F.col("operation") == "DELETE").select(*CUSTOMER_COLUMNS)


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes of the feed that pass its drop rules, with their numeric sequence and delete marker."""
    feed = _valid_customer_feed(tables.read(spark, data_dir, "customer_cdc"))
    return cdc.mark(feed, _customer_sequence(), F.col("operation") == "DELETE")


def customer_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every version of each customer's row with the times from and to which it was valid."""
    table = IntervalTable(spark, f"{work_dir or new_work_dir(spark, 'customer-history')}/versions", ["customer_id"])
    table.apply(customer_changes(spark, data_dir).select(*CUSTOMER_COLUMNS[:-1], cdc.SEQ, cdc.DELETED))
    return table.versions().select(*CUSTOMER_COLUMNS[:-1], "valid_from", "valid_to")


CUSTOMER_HISTORY_SQL = """
WITH c AS (SELECT *, TRY_CAST(timestamp AS DOUBLE) AS seq FROM customer_cdc WHERE operation = 'DELETE' OR (operation IS NOT NULL
             AND regexp_matches(email, '^([a-zA-Z0-9_\\-\\.]+)@([a-zA-Z0-9_\\-\\.]+)\\.([a-zA-Z]{2,5})$'))),
one AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_id, seq ORDER BY (operation = 'DELETE') DESC,
          name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
          state DESC NULLS LAST, zip_code DESC NULLS LAST) = 1),
v AS (SELECT *, lead(seq) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST) AS following FROM one)
SELECT customer_id, name, email, address, city, state, zip_code, make_timestamp((seq * 1000000)::BIGINT) AS valid_from,
       make_timestamp((following * 1000000)::BIGINT) AS valid_to
FROM v WHERE operation <> 'DELETE'
"""


def customer_counts_by_state(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Active customers per state, recomputed in full from the current customer table."""
    paths = _paths(spark, work_dir, "customer-states")
    run_customer_pipeline(spark, data_dir, paths)
    gold = current_customers(spark, paths).groupBy("state").agg(
        F.count(F.lit(1)).alias("customer_count"))
    gold.write.mode("overwrite").parquet(paths.table("customer_counts_by_state"))
    return spark.read.parquet(paths.table("customer_counts_by_state"))


# ---------------------------------------------------------------- orders

ORDER_RULES = [Expectation("valid_date", lambda: F.col("order_ts") > F.lit(VALID_ORDER_AFTER), FAIL)]


def run_order_pipeline(spark: SparkSession, data_dir: str, paths: Paths,
                       load_time: datetime.datetime | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Bronze and silver stages of the order feed.

    The valid_date rule is checked on each bronze batch before it is
    written, so a violating row fails the update with nothing written.
    """
    raw = tables.read_stream(spark, data_dir, "store_orders", max_files_per_trigger)
    bronze = inc.with_provenance(raw, load_time).withColumn(
        "order_ts", utc_timestamp_text("order_timestamp"))
    inc.run_stage(bronze, paths.table("orders_bronze"), paths.checkpoint("orders_bronze"),
                  rules=ORDER_RULES, metrics=paths.metrics("orders_bronze"),
                  transform=lambda b, _i: b.drop("order_ts"))
    bronze_schema = bronze.drop("order_ts").schema
    silver = (inc.stream_table(spark, paths.table("orders_bronze"), bronze_schema)
              .select("customer_id", "notifications", "order_id",
                      utc_timestamp_text("order_timestamp").alias("order_timestamp"),
                      "source_file", "processing_time"))
    inc.run_stage(silver, paths.table("orders_silver"), paths.checkpoint("orders_silver"))


def orders_daily_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        load_time: datetime.datetime | None = None) -> DataFrame:
    """Ingest the order feed, require a valid order time, count orders per UTC day."""
    paths = _paths(spark, work_dir, "orders")
    run_order_pipeline(spark, data_dir, paths, load_time)
    return orders_gold(spark, paths)


def orders_gold(spark: SparkSession, paths: Paths) -> DataFrame:
    """Recompute the daily order counts from the silver table and replace the gold table."""
    silver = inc.read_table(spark, paths.table("orders_silver"), StructType.fromDDL("order_timestamp timestamp"))
    gold = silver.groupBy(utc_date_of_ts("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_daily_orders"))
    gold.write.mode("overwrite").parquet(paths.table("orders_by_date"))
    return spark.read.parquet(paths.table("orders_by_date"))


ORDERS_DAILY_COUNTS_SQL = """
SELECT CAST(strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date,
       count(*) AS total_daily_orders
FROM store_orders GROUP BY 1
"""


def subscribed_order_emails(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Opted-in orders with their buyer's current email."""
    paths = _paths(spark, work_dir, "subscribed")
    run_order_pipeline(spark, data_dir, paths)
    run_customer_pipeline(spark, data_dir, paths)
    return _subscribed(spark, paths)


def _subscribed(spark: SparkSession, paths: Paths) -> DataFrame:
    orders = (spark.read.parquet(paths.table("orders_silver"))
              .where(F.col("notifications") == "Y").select("customer_id", "order_id"))
    # A stored table is a plain scan, so a join splits the orders of a customer who has many.
    current = paths.table("customers_current")
    current_customers(spark, paths).select("customer_id", "email").write.mode("overwrite").parquet(current)
    customers = spark.read.parquet(current)
    return orders.join(customers, "customer_id").select("customer_id", "order_id", "email")


STATUS_RULES = [Expectation(
    "valid_timestamp",
    lambda: F.col("status_timestamp").try_cast("decimal(38,18)") > VALID_STATUS_AFTER, DROP)]


def run_status_pipeline(spark: SparkSession, data_dir: str, paths: Paths,
                        load_time: datetime.datetime | None = None,
                        max_files_per_trigger: int | None = None) -> None:
    """Bronze status table with provenance, then silver rows passing valid_timestamp."""
    raw = tables.read_stream(spark, data_dir, "order_status", max_files_per_trigger)
    bronze = inc.with_provenance(raw, load_time)
    inc.run_stage(bronze, paths.table("status_bronze"), paths.checkpoint("status_bronze"))
    inc.run_stage(inc.stream_table(spark, paths.table("status_bronze"), bronze.schema),
                  paths.table("status_silver"), paths.checkpoint("status_silver"),
                  rules=STATUS_RULES, metrics=paths.metrics("status_silver"))


def status_email_updates(spark: SparkSession, data_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Valid status updates joined to the current email of opted-in orders."""
    paths = _paths(spark, work_dir, "status")
    run_order_pipeline(spark, data_dir, paths)
    run_customer_pipeline(spark, data_dir, paths)
    run_status_pipeline(spark, data_dir, paths)
    status = spark.read.parquet(paths.table("status_silver")).select(
        "order_id", "order_status", "status_timestamp")
    subs = _subscribed(spark, paths).select(F.col("order_id").alias("__oid"), "email")
    joined = status.join(subs, F.col("order_id").try_cast("decimal(38,18)") == F.col("__oid"))
    return joined.select("order_id", "order_status", "status_timestamp", "email")


def status_to_silver(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new status row with a valid time to silver, typed, exactly once."""
    paths = _paths(spark, work_dir, "status-silver")
    raw = tables.read_stream(spark, data_dir, "order_status", max_files_per_trigger)
    typed = raw.select(
        "order_id", "order_status",
        F.col("status_timestamp").try_cast("decimal(38,18)").alias("__t"))
    silver = typed.where(F.col("__t") > VALID_STATUS_AFTER).select(
        "order_id", "order_status", epoch_seconds_to_ts(F.col("__t"), truncate=True)
        .alias("status_time"))
    inc.run_stage(silver, paths.table("status_silver"), paths.checkpoint("status_silver"))
    return spark.read.parquet(paths.table("status_silver")).drop(inc.BATCH_COL)


STATUS_TO_SILVER_SQL = """
SELECT order_id, order_status, to_timestamp(floor(TRY_CAST(status_timestamp AS DECIMAL(38,18))))
         AS status_time
FROM order_status WHERE TRY_CAST(status_timestamp AS DECIMAL(38,18)) > 1640995200
"""


_CUSTOMER_WINNERS = r"""
(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      TRY_CAST(timestamp AS DOUBLE) DESC NULLS LAST, (operation = 'DELETE') DESC,
      address DESC NULLS LAST, city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST,
      operation DESC NULLS LAST, state DESC NULLS LAST, timestamp DESC NULLS LAST,
      zip_code DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
  FROM customer_cdc
  WHERE customer_id IS NOT NULL AND operation IS NOT NULL
    AND (regexp_full_match(email, '([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})')
         OR operation = 'DELETE'))
 WHERE rn = 1 AND operation <> 'DELETE')
"""

CUSTOMERS_SILVER_SQL = f"""
SELECT customer_id, name, email, address, city, state, zip_code, timestamp FROM {_CUSTOMER_WINNERS}
"""

CUSTOMER_COUNTS_BY_STATE_SQL = f"""
SELECT state, count(*) AS customer_count FROM {_CUSTOMER_WINNERS} GROUP BY state
"""

SUBSCRIBED_ORDER_EMAILS_SQL = f"""
SELECT o.customer_id, o.order_id, c.email FROM store_orders o JOIN {_CUSTOMER_WINNERS} c
  ON o.customer_id = c.customer_id WHERE o.notifications = 'Y'
"""

STATUS_EMAIL_UPDATES_SQL = f"""
SELECT s.order_id, s.order_status, s.status_timestamp, x.email
FROM order_status s JOIN ({SUBSCRIBED_ORDER_EMAILS_SQL}) x
  ON TRY_CAST(s.order_id AS DECIMAL(38,18)) = x.order_id
WHERE TRY_CAST(s.status_timestamp AS DECIMAL(38,18)) > 1640995200
"""
