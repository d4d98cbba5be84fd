"""Loading exported sales CSV files into the typed, append-only sales table.

Two modes:

* **strict** (:func:`load_sales_csv` with ``strict=True``): the first invalid
  record fails the run. The check runs inside the write itself, so the data
  is read once, and the file commit protocol discards every file of the
  failed write: the table gains no rows.
* **quarantine**: valid records are appended to the sales table and invalid
  lines go, with file name, line number, raw line and reason, to a
  quarantine table. Lines are parsed once; counts are observed during the writes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from landfall.operators import csv_load
from landfall.schemas import CSV_QUARANTINE, SALES_TABLE
from landfall.session import configure, new_workspace, shared_dir
from landfall.sinks.warehouse import Warehouse
from landfall.sources.tables import SALES_CSV_LINES, read_table

SALES = "sales_table"
QUARANTINE = "sales_quarantine"


@dataclass
class CsvLoadReport:
    valid: int
    quarantined: int
    failed: bool = False
    error: str | None = None


def load_sales_csv(lines: DataFrame, warehouse: Warehouse, strict: bool = True) -> CsvLoadReport:
    """Append the records of CSV ``lines`` to the warehouse's sales table."""
    warehouse.create_if_missing(SALES, SALES_TABLE)
    recs = csv_load.records(lines)
    if strict:
        try:
            written = warehouse.append(SALES, csv_load.strict_rows(recs))
        except (Py4JJavaError, PySparkException) as exc:
            if csv_load.INVALID_RECORD not in str(exc):
                raise
            return CsvLoadReport(valid=0, quarantined=0, failed=True, error=str(exc))
        return CsvLoadReport(valid=written, quarantined=0)
    warehouse.create_if_missing(QUARANTINE, CSV_QUARANTINE)
    shared_dir(lines.sparkSession)
    recs = recs.checkpoint()  # each line is parsed once for both tables
    valid = warehouse.append(SALES, csv_load.valid_rows(recs))
    bad = warehouse.append(QUARANTINE, csv_load.quarantined(recs))
    return CsvLoadReport(valid=valid, quarantined=bad)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, SALES_CSV_LINES)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, label))


def csv_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load; returns the sales table afterwards (empty if the run failed)."""
    wh = _warehouse(spark, "csv-strict")
    load_sales_csv(_lines(spark, folder), wh, strict=True)
    return wh.table(SALES)


def csv_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient load; returns the sales table (valid records only)."""
    wh = _warehouse(spark, "csv-quarantine")
    report = load_sales_csv(_lines(spark, folder), wh, strict=False)
    logging.getLogger(__name__).warning("%d valid records loaded, %d lines quarantined", report.valid, report.quarantined)
    return wh.table(SALES)


def csv_append_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same files twice into one table; copies per row_id afterwards."""
    wh = _warehouse(spark, "csv-rerun")
    lines = _lines(spark, folder)
    load_sales_csv(lines, wh, strict=False)
    load_sales_csv(lines, wh, strict=False)
    return wh.table(SALES).groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))


def csv_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return csv_load.rows_per_file(_lines(spark, folder))


def csv_resend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return csv_load.resend_dedup(csv_load.records(_lines(spark, folder)))


def csv_sales_by_order_date(spark: SparkSession, folder: str) -> DataFrame:
    return csv_load.sales_by_order_date(csv_resend_dedup(spark, folder))


def csv_quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and reason: how many lines would be quarantined, and the first one."""
    return csv_load.quarantine_reasons(csv_load.records(_lines(spark, folder)))
