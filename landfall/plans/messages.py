"""Batch jobs and reports over the sales message table.

Every function takes a session and the folder holding ``sales_messages``
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import message_reports as R
from landfall.operators import routing, windows
from landfall.session import configure
from landfall.sources.tables import SALES_MESSAGES, read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, SALES_MESSAGES)


def classified_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery with its validation outcome (good rows have a null error)."""
    return routing.classify_messages(_messages(spark, folder))


def _good(spark: SparkSession, folder: str) -> DataFrame:
    return routing.good_messages(classified_messages(spark, folder))


def dead_letter_classification(spark: SparkSession, folder: str) -> DataFrame:
    return classified_messages(spark, folder).select("msg_id", "product", "sales", "raw_message", "error")


def message_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    return routing.message_error_counts(classified_messages(spark, folder))


def required_field_check(spark: SparkSession, folder: str) -> DataFrame:
    return routing.required_field_flags(_messages(spark, folder)).select("msg_id", "has_product", "has_sales")


def payload_text_decode(spark: SparkSession, folder: str) -> DataFrame:
    return routing.decode_payloads(_messages(spark, folder)).select("msg_id", "valid_utf8", "text")


def message_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return R.drop_redeliveries(_messages(spark, folder).select("msg_id", "value", "ts"))


def windowed_sales_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per 60-second window over all good deliveries, in one batch run."""
    return windows.windowed_sales(_good(spark, folder))


def windowed_sales_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return windows.windowed_sales_per_product(_good(spark, folder))


def windowed_sales_stats(spark: SparkSession, folder: str) -> DataFrame:
    return windows.windowed_sales_stats(_good(spark, folder))


def hourly_message_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_message_accounting(classified_messages(spark, folder))


def product_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_sales_daily(_good(spark, folder))


def top_products_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products_daily(R.product_sales_daily(_good(spark, folder)))


def approx_distinct_products_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_products_hourly(_good(spark, folder))


def approx_sales_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_sales_quantiles_daily(_good(spark, folder))


def message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Re-serialise good rows as JSON messages, validate and parse them again."""
    good = _good(spark, folder).select("msg_id", "product", "sales")
    again = routing.classify_messages(good.select("msg_id", R.to_json_payload().alias("value")))
    return again.select("msg_id", "product", "sales", "error")


def custom_window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window average and spread of good sales, as a caller-chosen aggregate."""
    return windows.windowed(_good(spark, folder), [
        F.avg("sales").alias("mean_sales"),
        F.stddev_samp("sales").alias("stddev_sales"),
        F.count("sales").alias("n"),
    ])


def custom_routing_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Routing with extra rules: sales must be positive and product non-blank."""
    rules = [
        (lambda df: F.col("sales") <= 0, "Non-positive sales"),
        (lambda df: F.col("product").isNull() | (F.trim(F.col("product")) == ""), "Blank product"),
    ]
    routed = routing.route_with_rules(classified_messages(spark, folder), rules)
    return routed.select("msg_id", "product", "sales", "raw_message", "error")


def custom_row_transform(spark: SparkSession, folder: str) -> DataFrame:
    """A caller-style one-row function applied to parsed good messages."""
    from landfall.operators.transforms import apply_row_function, normalise_sale

    good = _good(spark, folder).select("msg_id", "product", "sales", "ts")
    return apply_row_function(good, normalise_sale)


def unknown_message_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys in good sales messages that the shop catalog does not know."""
    from landfall.sources.tables import SHOP_PRODUCTS
    return R.unknown_products(_good(spark, folder), read_table(spark, folder, SHOP_PRODUCTS))
