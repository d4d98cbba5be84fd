"""Dated archives of landing files.

An archived data file is the table version that was loaded from it: versions
are never changed or deleted, so the archive holds exactly what was loaded and
no second copy is written. Small control files (the marker) are copied to
``<root>/<date>/<run_id>/<file name>``. Every archived file is recorded with its
location in the warehouse's ``archive_index`` table. Earlier files stay:

* **replace** policy: the archive of a date is the set of files recorded by
  the latest run that archived that date, so a second batch on the same day
  replaces the first as one switch;
* **keep-both** policy: every archived version stays, and a name that already
  exists that day gets a ``_HHmmss`` suffix before its extension.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sinks.warehouse import Version, Warehouse
from landfall.sources import filesystem

ARCHIVE_INDEX = "archive_index"
ARCHIVE_INDEX_SCHEMA = T.StructType([
    T.StructField("archive_date", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("archived_as", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("archived_at", T.TimestampType()),
])


def archive_batch(spark: SparkSession, warehouse: Warehouse, root: str, run_id: str, run_date,
                  data_files: dict[str, Version], control_files: dict[str, str],
                  archived_at: datetime) -> None:
    """Archive one batch under ``run_date`` (replace policy)."""
    folder = f"{root.rstrip('/')}/{run_date.isoformat()}/{run_id}"
    rows = [(run_date, name, name, loaded.rows, run_id, loaded.location, archived_at)
            for name, loaded in data_files.items()]
    for name, source in control_files.items():
        target = f"{folder}/{name}"
        filesystem.copy_file(spark, source, target)
        rows.append((run_date, name, name, None, run_id, target, archived_at))
    warehouse.create_if_missing(ARCHIVE_INDEX, ARCHIVE_INDEX_SCHEMA)
    warehouse.append(ARCHIVE_INDEX, spark.createDataFrame(rows, ARCHIVE_INDEX_SCHEMA))


def current_archive(warehouse: Warehouse) -> DataFrame:
    """Archived files per date under the replace policy (latest run of each date)."""
    index = warehouse.table(ARCHIVE_INDEX)
    latest = Window.partitionBy("archive_date").orderBy(F.col("archived_at").desc(), F.col("run_id").desc())
    runs = (index.select("archive_date", "run_id", "archived_at").distinct()
            .withColumn("_rank", F.rank().over(latest)).where(F.col("_rank") == 1)
            .select("archive_date", "run_id"))
    return index.join(runs, ["archive_date", "run_id"], "left_semi")


def restore_batch(warehouse: Warehouse, day: date, file_tables: dict[str, str]) -> None:
    """Bring the tables of ``file_tables`` (file name: table) back to the archive of an earlier day.

    Fails before it changes any table if the day has no archive of one of the files. The archives stay
    as they are, and each table switches at once.
    """
    archived = {}
    if warehouse.exists(ARCHIVE_INDEX):
        found = current_archive(warehouse).where((F.col("archive_date") == F.lit(day)) & F.col("file_name").isin(*file_tables))
        archived = {row["file_name"]: row["location"] for row in found.collect()}  # a row for each mapped file
    if missing := sorted(file_tables.keys() - archived.keys()):
        raise LookupError(f"no archive of {day} holds {', '.join(missing)}")
    for location in archived.values():
        warehouse.spark.read.parquet(location)  # raises if one can't be read, before any table changes
    for name, table in file_tables.items():
        warehouse.restore(table, archived[name])
