"""Reports over the shop tables, the audit log and landing notifications.

Each function takes a session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import audit, landing, shop
from landfall.session import configure
from landfall.sources import tables as T


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return T.read_table(spark, folder, name)


def shop_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four shop exports keyed by the table each one loads."""
    return {table: _read(spark, folder, source) for table, source in T.SHOP_TABLES.items()}


def table_row_reconciliation(spark, folder):
    """Row count of each of the four shop exports, stacked as one labelled table."""
    return shop.row_counts(shop_tables(spark, folder))


def null_profile(spark, folder):
    """Null values per column of the four shop exports, with each table's row count."""
    return shop.null_profile(shop_tables(spark, folder))


def duplicate_key_report(spark, folder):
    """Per shop export: rows, distinct rows, null keys and keys held by several distinct rows."""
    return shop.duplicate_key_report(shop_tables(spark, folder))


def daily_order_revenue(spark, folder):
    """Distinct orders and revenue per order date and normalised status."""
    return shop.daily_order_revenue(_read(spark, folder, T.SHOP_ORDERS))


def product_line_sales(spark, folder):
    """Lines, quantity and value per product id, named when the catalog agrees on one name."""
    return shop.product_line_sales(_read(spark, folder, T.ORDER_LINES), _read(spark, folder, T.SHOP_PRODUCTS))


def customer_order_counts(spark, folder):
    """Distinct orders and spend per customer, with a normalised region when unambiguous."""
    return shop.customer_order_counts(_read(spark, folder, T.SHOP_ORDERS), _read(spark, folder, T.SHOP_CUSTOMERS))


def premium_customer_revenue(spark, folder):
    """Orders, customers and revenue per premium, standard or unknown segment."""
    return shop.premium_customer_revenue(_read(spark, folder, T.SHOP_ORDERS),
                                         _read(spark, folder, T.SHOP_CUSTOMERS))


def order_total_reconciliation(spark, folder):
    """Orders whose stated total and summed line totals disagree or are missing."""
    return shop.order_total_reconciliation(_read(spark, folder, T.SHOP_ORDERS), _read(spark, folder, T.ORDER_LINES))


def line_total_check(spark, folder):
    """Order lines whose total is not quantity times unit price to the cent, or has nulls."""
    return shop.line_total_check(_read(spark, folder, T.ORDER_LINES))


def orphan_order_lines(spark, folder):
    """Distinct order lines whose order or product is missing from the exports."""
    return shop.orphan_order_lines(_read(spark, folder, T.ORDER_LINES), _read(spark, folder, T.SHOP_ORDERS),
                                   _read(spark, folder, T.SHOP_PRODUCTS))


def orders_without_customer(spark, folder):
    """Distinct orders with no customer id or one unknown to the customer export."""
    return shop.orders_without_customer(_read(spark, folder, T.SHOP_ORDERS),
                                        _read(spark, folder, T.SHOP_CUSTOMERS))


def customer_latest_view(spark, folder):
    """One cleaned row per customer id, picked deterministically among its rows."""
    return shop.customer_latest_view(_read(spark, folder, T.SHOP_CUSTOMERS))


def audit_log_preview(spark, folder):
    """Up to 100 audit rows for a quick look."""
    return audit.preview(_read(spark, folder, T.LOAD_LOG_HISTORY))


def failed_load_tables(spark, folder):
    """Failed tables per load run, with the error text."""
    return audit.failed_load_tables(_read(spark, folder, T.LOAD_LOG_HISTORY))


def run_verdict(spark, folder):
    """Per load run: files, success verdict, failed tables, rows and time span."""
    return audit.run_verdict(_read(spark, folder, T.LOAD_LOG_HISTORY))


def load_duration_by_table(spark, folder):
    """Load counts, failures, durations and throughput per target table."""
    return audit.load_duration_by_table(_read(spark, folder, T.LOAD_LOG_HISTORY))


def daily_load_summary(spark, folder):
    """Runs, failed runs and rows loaded per UTC day of the run start."""
    return audit.daily_load_summary(_read(spark, folder, T.LOAD_LOG_HISTORY))


def marker_events(spark, folder):
    """Notifications naming exactly the landing marker path."""
    return landing.marker_events(_read(spark, folder, T.LANDING_EVENTS))


def watcher_trigger_events(spark, folder):
    """Notifications whose file (or move destination) is named complete.txt."""
    return landing.watcher_trigger_events(_read(spark, folder, T.LANDING_EVENTS))


def duplicate_trigger_suppression(spark, folder):
    """One trigger per marker version: its earliest notification (batch form)."""
    return landing.suppress_duplicate_triggers(landing.marker_events(_read(spark, folder, T.LANDING_EVENTS)))


def landing_manifest(spark, folder):
    """Files directly in each landing folder with latest size and modification time."""
    return landing.landing_manifest(_read(spark, folder, T.LANDING_EVENTS))


def batch_completeness(spark, folder):
    """Per marker-sealed batch: which of the four data files arrived, missing ones, extras."""
    return landing.batch_completeness(_read(spark, folder, T.LANDING_EVENTS))


def archived_files_by_date(spark, folder):
    """Files moved into each dated archive folder, from move notifications."""
    return landing.archived_files_by_date(_read(spark, folder, T.LANDING_EVENTS))


def dated_archive_keep_both(spark, folder):
    """File versions the watcher archives at each trigger, with their keep-both archive names."""
    keep = landing.archive_keep_both(_read(spark, folder, T.LANDING_EVENTS))
    return keep.select("bucket", "archive_date", "name", "archived_as", "size_bytes")


def table_load_freshness(spark, folder):
    """Per target table: latest successful load and failures since."""
    return audit.table_load_freshness(_read(spark, folder, T.LOAD_LOG_HISTORY))
