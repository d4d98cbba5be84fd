"""Tumbling event-time windows over good sales messages.

Windows are epoch-aligned ``[start, start + width)`` intervals of ``ts``. The
aggregation is planned as a partial aggregate in every task followed by a
final aggregate after the shuffle on the window, so a hot window or product
sends one partial row per task instead of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.timefmt import window_label

DEFAULT_WIDTH = "60 seconds"


def windowed(df: DataFrame, aggregates: Sequence[Column], keys: Sequence[str] = (),
             width: str = DEFAULT_WIDTH, ts: str = "ts") -> DataFrame:
    """Aggregate per window (and optional key columns), labelled by window end.

    ``aggregates`` is any list of aggregate columns, so callers choose the
    aggregate set (a sum by default in :func:`windowed_sales`).
    """
    grouped = df.groupBy(F.window(ts, width).alias("window"), *keys).agg(*aggregates)
    return grouped.select(window_label(F.col("window.end")).alias("window_end"), *keys,
                          *[c for c in grouped.columns if c not in ("window", *keys)])


def windowed_sales(good: DataFrame, width: str = DEFAULT_WIDTH) -> DataFrame:
    """Total sales per window; null when every sales value is null."""
    return windowed(good, [F.sum("sales").alias("total_sales")], width=width)


def windowed_sales_per_product(good: DataFrame, width: str = DEFAULT_WIDTH) -> DataFrame:
    return windowed(good, [F.count(F.lit(1)).alias("deliveries"),
                           F.sum("sales").alias("total_sales")], keys=["product"], width=width)


def windowed_sales_stats(good: DataFrame, width: str = DEFAULT_WIDTH) -> DataFrame:
    return windowed(good, [
        F.count(F.lit(1)).alias("deliveries"),
        F.count("sales").alias("n"),
        F.sum("sales").alias("total_sales"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
    ], width=width)
