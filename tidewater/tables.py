"""Loading the raw tables and their schemas.

Each raw table is one Parquet file (or folder) named ``<name>.parquet`` below a
data folder passed in by the caller.  Schemas are declared here so that
readers of JSON and CSV copies of the same data skip inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ITEM = ("struct<coupon:string,item_id:string,item_name:string,"
        "item_revenue_in_usd:double,price_in_usd:double,quantity:bigint>")
PRODUCT = "struct<curr:string,id:string,name:string,price:bigint,qty:bigint,unit:string>"

# Declared schemas of the raw tables, as DDL text.
SCHEMAS = {
    "shop_events": (
        "device string, "
        "ecommerce struct<purchase_revenue_in_usd:double,total_item_quantity:bigint,unique_items:bigint>, "
        "event_name string, event_previous_timestamp bigint, event_timestamp bigint, "
        "geo struct<city:string,state:string>, "
        f"items array<{ITEM}>, "
        "traffic_source string, user_first_touch_timestamp bigint, user_id string"),
    "shop_users": "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp",
    "shop_products": "item_id string, name string, price double",
    "shop_orders": (
        "order_id bigint, email string, transaction_timestamp bigint, total_item_quantity int, "
        f"purchase_revenue_in_usd double, unique_items int, items array<{ITEM}>"),
    "customer_cdc": (
        "address string, city string, customer_id string, email string, name string, "
        "operation string, state string, timestamp string, zip_code string, _rescued_data string"),
    "store_orders": "customer_id string, notifications string, order_id bigint, order_timestamp string",
    "order_status": "order_id string, order_status string, status_timestamp string",
    "retail_customers": (
        "customer_id string, customer_name string, state string, city string, lon string, "
        "lat string, units_purchased string, loyalty_segment string"),
    "retail_orders": (
        "customer_id bigint, customer_name string, number_of_line_items string, "
        f"order_datetime string, order_number bigint, ordered_products array<{PRODUCT}>"),
    "heart_readings": "device_id bigint, heartrate double, mrn bigint, time double",
    "patients": "mrn bigint, name string",
    "pipeline_events": (
        "id string, origin struct<pipeline_id:string,pipeline_name:string,update_id:string,"
        "flow_id:string,flow_name:string>, timestamp timestamp, message string, level string, "
        "details string, event_type string"),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``; Spark prunes unused columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as an append-only stream of its files.

    The table may be one file beside others, so the folder is listed with a
    glob filter for that name; new files of the same name pattern are picked
    up by later triggers.
    """
    from tidewater import fs

    reader = spark.readStream.schema(SCHEMAS[name]).options(**fs.stream_options(max_files_per_trigger))
    path = table_path(data_dir, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
