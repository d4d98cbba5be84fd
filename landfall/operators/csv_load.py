"""Sales CSV files stored line by line, turned into typed sales records.

A file is the set of rows sharing ``file_name``. Line 1 of every file is its
header and is skipped unread; exactly empty lines are skipped; every other
line is one record on its own. No step needs the lines of a file together,
so parsing is a map over the lines with no shuffle, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import csv as C
from landfall.schemas import SALES_CSV_COLUMNS


def records(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with typed columns and a rejection reason."""
    return _parsed(lines.where((F.col("line_no") > 1) & (F.col("line") != "")))


def _parsed(lines: DataFrame) -> DataFrame:
    """Adds the typed columns and the reason, with each line split once.

    They come out of a one-row generator, so filters on them stay above it. Pushed below, a filter
    would split the line again for every column that it mentions.
    """
    split = lines.withColumn("_fields", C.split_fields(F.col("line")))
    record = F.struct(*[value.alias(name) for name, value in C.record_columns(F.col("_fields")).items()])
    return split.select(*lines.columns, F.inline(F.array(record)))


def valid_rows(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNull()).select(*SALES_CSV_COLUMNS)


def quarantined(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


#: How the error of a strict load begins.
INVALID_RECORD = "invalid sales record at "


def strict_rows(recs: DataFrame) -> DataFrame:
    """Typed rows that make the job fail on the first invalid record it meets."""
    failure = F.raise_error(F.concat(F.lit(INVALID_RECORD), F.col("file_name"),
                                     F.lit(":"), F.col("line_no").cast("string"),
                                     F.lit(" ("), F.col("reason"), F.lit(")")))
    guarded = F.when(F.col("reason").isNull(), F.col("row_id")).otherwise(failure.cast("long"))
    return recs.select(guarded.alias("row_id"), *SALES_CSV_COLUMNS[1:])


def rows_per_file(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank lines after line 1, valid and invalid records."""
    body, blank = F.col("line_no") > 1, F.col("line") == ""
    return _parsed(lines.select("file_name", "line_no", "line")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(body & blank, 1)).alias("blank"),
        F.count(F.when(body & ~blank & F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(body & ~blank & F.col("reason").isNotNull(), 1)).alias("invalid"))


def resend_dedup(recs: DataFrame) -> DataFrame:
    """One typed row per row_id: the one from the earliest source line.

    Identical rows from a file delivered twice collapse; when a row_id still
    has distinct rows, the earliest by (file_name, line_no) wins. The choice is
    a min over a struct led by the source position, which Spark aggregates
    partially before the shuffle on row_id.
    """
    good = recs.where(F.col("reason").isNull())
    packed = F.struct(F.col("file_name").alias("_f"), F.col("line_no").alias("_l"),
                      *[F.col(c) for c in SALES_CSV_COLUMNS])
    first = good.groupBy("row_id").agg(F.min(packed).alias("_r"))
    return first.select(*[F.col(f"_r.{c}").alias(c) for c in SALES_CSV_COLUMNS])


# Order dates: month/day/four-digit year, one or two digit month and day.
_ORDER_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def order_day(text):
    """MM/DD/YYYY as a date; null unless it is a real calendar date."""
    parts = F.split(text, "/")
    return F.when(text.rlike(_ORDER_DATE),
                  F.try_make_timestamp(parts[2].cast("int"), parts[0].cast("int"),
                                       parts[1].cast("int"), F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def sales_by_order_date(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(order_day(F.col("order_date")).alias("order_day"), "region")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("sales").alias("total_sales")))


def quarantine_reasons(recs: DataFrame) -> DataFrame:
    """Quarantined lines per file and reason, for monitoring CSV deliveries."""
    return (recs.where(F.col("reason").isNotNull()).groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")))
