"""Checks and reports over the four loaded shop tables.

Lookups from a dimension (customer region, premium flag, product name) are
first reduced to one row per key, so every join is key-to-one and never
multiplies rows. Spark broadcasts such a side only when its measured size is
under the broadcast threshold and falls back to a shuffle join otherwise;
adaptive execution splits a hot key (one customer or product with a large
share of the rows) across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import strip_white


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked without deduplication."""
    counts = [df.agg(F.count(F.lit(1)).alias("Row_Count"))
              .select(F.lit(name).alias("Table_Name"), "Row_Count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, one scan per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("row_count")] + [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{i}") for i, c in enumerate(df.columns)]
        stacked = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"))
            for i, c in enumerate(df.columns)]))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "row_count", stacked)
                     .select("table_name", "column_name", "row_count", "nulls"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, null keys and keys held by two or more distinct rows.

    The key is the first column. Exact copies are merged map-side by the first
    aggregate, so a key's second aggregate sees one row per distinct variant.
    """
    key = df.columns[0]
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_variants") >= 2), 1)).alias("repeated_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_keys(n, df) for n, df in tables.items()])


def _single_value(col: str) -> list[Column]:
    return [F.min(col).alias("_min"), F.max(col).alias("_max"),
            F.count(F.when(F.col(col).isNull(), 1)).alias("_nulls")]


def unique_value_lookup(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Per key, the value of ``col`` when all rows hold the same one, else null."""
    agg = df.groupBy(key).agg(*_single_value(col))
    return agg.select(key, F.when((F.col("_min") == F.col("_max")) & (F.col("_nulls") == 0),
                                  F.col("_min")).alias(out))


def product_names(products: DataFrame) -> DataFrame:
    return unique_value_lookup(products.where(F.col("product_id").isNotNull()),
                               "product_id", "product_name", "product_name")


def normalise_status(status: Column) -> Column:
    return F.lower(strip_white(status))


def normalise_region(region: Column) -> Column:
    r = strip_white(region)
    return F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))


def daily_order_revenue(orders: DataFrame) -> DataFrame:
    distinct = orders.distinct().where(F.col("order_date").isNotNull())
    return (distinct.groupBy("order_date", normalise_status(F.col("status")).alias("status_key"))
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("total_amount").alias("revenue")))


def product_line_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("value"))
    named = per_product.join(product_names(products), "product_id", "left")
    return named.select("product_id", "product_name", "lines", "quantity", "value")


def customer_order_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    regions = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", normalise_region(F.col("region")).alias("_region"))
    region = regions.groupBy("customer_id").agg(F.min("_region").alias("_a"), F.max("_region").alias("_b"))
    region = region.select("customer_id", F.when(F.col("_a") == F.col("_b"), F.col("_a")).alias("region"))
    per_customer = (orders.distinct().where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("orders"), F.sum("total_amount").alias("spend")))
    return (per_customer.join(region, "customer_id", "left")
            .select("customer_id", "region", "orders", "spend"))


def premium_segments(customers: DataFrame) -> DataFrame:
    flags = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("is_premium").alias("_n"), F.bool_and("is_premium").alias("_all"),
        F.bool_or("is_premium").alias("_any"))
    return flags.select("customer_id", F.when((F.col("_n") > 0) & F.col("_all"), F.lit("premium"))
                        .when((F.col("_n") > 0) & ~F.col("_any"), F.lit("standard")).alias("_segment"))


def premium_customer_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    tagged = orders.distinct().join(premium_segments(customers), "customer_id", "left")
    return (tagged.groupBy(F.coalesce("_segment", F.lit("unknown")).alias("segment"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("total_amount").alias("revenue")))


def order_total_reconciliation(orders: DataFrame, lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    stated = unique_value_lookup(orders.distinct().where(F.col("order_id").isNotNull()),
                                 "order_id", "total_amount", "stated")
    summed = (lines.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.sum("line_total").alias("lines_total"), F.count(F.lit(1)).alias("lines")))
    both = stated.join(summed, "order_id", "full")
    agree = (F.col("stated").isNotNull() & F.col("lines_total").isNotNull()
             & (F.abs(F.col("stated") - F.col("lines_total")) <= tolerance))
    return (both.where(~agree)
            .select("order_id", "stated", "lines_total", F.coalesce("lines", F.lit(0)).alias("lines")))


def line_total_check(lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    product = F.col("quantity") * F.col("unit_price")
    any_null = F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("line_total").isNull()
    off = F.abs(F.col("line_total") - product) > tolerance
    return (lines.where(any_null | off)
            .select("item_id", "order_id", "quantity", "unit_price", "line_total",
                    F.when(~any_null, F.round(product, 2)).alias("expected")))


def _key_set(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def orphan_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    distinct = lines.distinct()
    joined = (distinct.join(_key_set(orders, "order_id", "_has_order"), "order_id", "left")
              .join(_key_set(products, "product_id", "_has_product"), "product_id", "left"))
    flagged = joined.select("item_id", "order_id", "product_id",
                            F.col("_has_order").isNull().alias("missing_order"),
                            F.col("_has_product").isNull().alias("missing_product"))
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (orders.distinct().join(known, "customer_id", "left_anti")
            .select("order_id", "customer_id", "order_date"))


def customer_latest_view(customers: DataFrame) -> DataFrame:
    """One cleaned row per customer id.

    Values are cleaned first (names and e-mails stripped, e-mails lower-cased
    and kept only when they hold an '@', regions title-cased). Among a
    customer's rows the most complete one wins, then the latest sign-up
    date, then the smallest e-mail and name, so the choice is deterministic.
    The pick is one aggregate per id, computed partially before the shuffle.
    """
    email = F.lower(strip_white(F.col("email")))
    cleaned = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        strip_white(F.col("name")).alias("name"),
        F.when(email.contains("@"), email).alias("email"),
        normalise_region(F.col("region")).alias("region"),
        "signup_date", "is_premium")
    filled = sum(F.col(c).isNotNull().cast("int") for c in ["name", "email", "region", "signup_date", "is_premium"])
    row = F.struct("name", "email", "region", "signup_date", "is_premium")
    # Remaining ties go by the row itself, so the order of the input never matters.
    rank = F.struct(filled.alias("_filled"), F.col("signup_date").alias("_date"),
                    F.negative(F.coalesce(F.length("email"), F.lit(0))).alias("_e"), row.alias("_row"))
    best = cleaned.groupBy("customer_id").agg(F.max_by(row, rank).alias("_r"),
                                              F.count(F.lit(1)).alias("source_rows"))
    return best.select("customer_id", "_r.*", "source_rows")


def json_messages(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines as sales messages: id, UTF-8 JSON payload with product and sales."""
    from landfall.operators.message_reports import to_json_payload
    named = lines.join(product_names(products.distinct()), "product_id", "left")
    return named.select(F.col("item_id").alias("msg_id"),
                        to_json_payload("product_name", "line_total").alias("value"))
