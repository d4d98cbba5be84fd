"""Parquet input tables kept as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the project's input tables, as exported into a tables folder.
SALES_MESSAGES = "sales_messages"
SALES_CSV_LINES = "sales_csv_lines"
SHOP_CUSTOMERS = "shop_customers"
SHOP_PRODUCTS = "shop_products"
SHOP_ORDERS = "shop_orders"
ORDER_LINES = "order_lines"
LANDING_EVENTS = "landing_events"
LOAD_LOG_HISTORY = "load_log_history"
DOCUMENTS = "documents"

# Shop export tables, keyed by the loaded table they feed.
SHOP_TABLES = {
    "customers": SHOP_CUSTOMERS,
    "products": SHOP_PRODUCTS,
    "orders": SHOP_ORDERS,
    "order_items": ORDER_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table. Projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(folder, name))
