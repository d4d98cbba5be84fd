"""Incremental staging of landing folders, triggered by their markers.

Every listed regular file whose version ``(bucket, path, size_bytes, modified_at)`` is not in the
staging ledger yet is staged once. Spark tasks copy its bytes to the staging area and to the archive
of the run's UTC date. The archive keeps every version: a name that is taken that day gets the time of the
run before its extension (``stem_HHmmss.ext``).

Copies go to folders of the run's own, and count only once the ledger lists them. The ledger gets all
files of a run as one file, so a crash at any point either stages all of them or none, and the next run
stages what is missing. Nothing ever changes or deletes an earlier version, or a landing file.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import with_time_suffix
from landfall.operators import landing
from landfall.plans.loader import CONSUMED_MARKERS, CONSUMED_SCHEMA, marker_consumed
from landfall.schemas import MARKER_NAME
from landfall.session import configure, new_workspace, shared_dir
from landfall.sinks.file_copy import copy_files
from landfall.sinks.warehouse import Warehouse
from landfall.sources import filesystem
from landfall.sources import tables as TB
from landfall.sources.landing import list_landing_folder

LEDGER = "staged_files"
VERSION_KEY = ["bucket", "path", "size_bytes", "modified_at"]
#: A row for each staged version; the last three are null if only its notification was recorded.
LEDGER_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("path", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()), T.StructField("staged_at", T.TimestampType()),
    T.StructField("archive_date", T.DateType()), T.StructField("archived_as", T.StringType()),
    T.StructField("staged_path", T.StringType()), T.StructField("archived_path", T.StringType()),
    T.StructField("sha256", T.StringType()),
])


@dataclass
class StagingRun:
    started: bool
    run_id: str | None = None
    pending: int = 0
    staged: int = 0

    @property
    def all_staged(self) -> bool:
        return self.started and self.staged == self.pending


def _pending(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Listed versions that the ledger doesn't have."""
    warehouse.create_if_missing(LEDGER, LEDGER_SCHEMA)
    known = warehouse.table(LEDGER).select(*[F.col(name).alias(f"_{name}") for name in VERSION_KEY])
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in VERSION_KEY]
    return listing.select("bucket", "path", "name", "size_bytes", "modified_at").join(known, same, "left_anti")


def _archive_names(pending: DataFrame, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """``pending`` with the name that each file gets in the archive of the day."""
    day = F.lit(run_time.date())
    taken = (warehouse.table(LEDGER).where(F.col("archive_date") == day)
             .select("bucket", F.col("archived_as").alias("name"), F.lit(True).alias("_taken")).distinct())

    def suffixed(name: Column) -> Column:
        return with_time_suffix(name, F.lit(run_time.strftime("%H%M%S")))

    named = pending.join(taken, ["bucket", "name"], "left").withColumn(
        "archived_as", F.when(F.col("_taken"), suffixed(F.col("name"))).otherwise(F.col("name")))
    # A suffixed name can meet another file's own name. Files of one folder and name are few.
    same = F.row_number().over(Window.partitionBy("bucket", "archived_as").orderBy(F.col("_taken").isNotNull(), "path"))
    again = with_time_suffix(F.col("archived_as"), F.col("_same").cast("string"))
    return (named.withColumn("_same", same).withColumn("archived_as", F.when(F.col("_same") > 1, again).otherwise(F.col("archived_as")))
            .withColumn("archive_date", day).drop("_taken", "_same"))


def _commit(files: DataFrame, warehouse: Warehouse, run_id: str, run_time: datetime) -> int:
    """Adds a run's files to the ledger in one file, which appears whole or not at all."""
    stamped = files.withColumns({"run_id": F.lit(run_id), "staged_at": F.lit(run_time)})
    return warehouse.append(LEDGER, stamped.select(*LEDGER_SCHEMA.fieldNames()).coalesce(1))


def staged_by(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The ledger's rows of one run."""
    return warehouse.table(LEDGER).where(F.col("run_id") == run_id)


def record_pending(listing: DataFrame, warehouse: Warehouse, run_time: datetime | None = None) -> DataFrame:
    """Enters listed versions in the ledger without copying them, for listings made from notifications."""
    run_time, run_id = run_time or datetime.now(timezone.utc), uuid.uuid4().hex
    named = _archive_names(_pending(listing, warehouse), warehouse, run_time)
    nothing = {name: F.lit(None).cast("string") for name in ("staged_path", "archived_path", "sha256")}
    _commit(named.withColumns(nothing), warehouse, run_id, run_time)
    return staged_by(warehouse, run_id)


def stage_files(spark: SparkSession, listing: DataFrame, warehouse: Warehouse, run_time: datetime | None = None) -> StagingRun:
    """Copies every pending file of ``listing`` to the staging area and the archive.

    A file that can't be read, or has another size than was listed, stops no other one. It stays out
    of the ledger, so the next run tries it again.
    """
    shared_dir(spark)
    run_time, run_id = run_time or datetime.now(timezone.utc), uuid.uuid4().hex
    named = _archive_names(_pending(listing, warehouse), warehouse, run_time)
    folder, day = F.url_encode("bucket"), run_time.date().isoformat()
    targets = {"staged_path": F.concat_ws("/", F.lit(f"{warehouse.root}/staging/{run_id}"), folder, "name"),
               "archived_path": F.concat_ws("/", F.lit(f"{warehouse.root}/archive"), folder, F.lit(day), F.lit(run_id), "archived_as")}
    planned = named.withColumns(targets).withColumn("targets", F.array("staged_path", "archived_path"))
    # Files are few rows but much work, so they are dealt over all tasks.
    copied = copy_files(planned.repartition(4 * spark.sparkContext.defaultParallelism)).checkpoint()
    whole = F.col("error").isNull() & F.col("bytes").eqNullSafe(F.coalesce("size_bytes", "bytes"))
    staged = _commit(copied.where(whole), warehouse, run_id, run_time)
    return StagingRun(started=True, run_id=run_id, pending=copied.count(), staged=staged)


def stage_folder(spark: SparkSession, landing_dir: str, warehouse: Warehouse, bucket: str,
                 marker_name: str = MARKER_NAME, run_time: datetime | None = None) -> StagingRun:
    """Marker-gated staging of a landing folder.

    Nothing happens without the marker, or for a marker version already consumed. The marker is
    consumed (recorded in the ledger of consumed markers) only when every pending file was staged;
    otherwise it stays, and the next trigger retries only the files still pending.
    """
    marker = f"{landing_dir.rstrip('/')}/{marker_name}"
    if not filesystem.exists(spark, marker):
        return StagingRun(started=False)
    marker_status = filesystem.status(spark, marker)
    if marker_consumed(warehouse, marker, marker_status):
        return StagingRun(started=False)
    run_time = run_time or datetime.now(timezone.utc)
    run = stage_files(spark, list_landing_folder(spark, landing_dir, bucket, marker_name), warehouse, run_time)
    if run.all_staged:
        warehouse.create_if_missing(CONSUMED_MARKERS, CONSUMED_SCHEMA)
        warehouse.append(CONSUMED_MARKERS, spark.createDataFrame(
            [(marker, marker_status.modification_time, marker_status.length, "staging", run_time)],
            CONSUMED_SCHEMA))
    return run


def incremental_file_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every bucket's landing listing once; a second run stages nothing."""
    configure(spark)
    wh = Warehouse(spark, new_workspace(spark, "staging"))
    listing = landing.landing_manifest(TB.read_table(spark, folder, TB.LANDING_EVENTS))
    first = record_pending(listing, wh)
    if not record_pending(listing, wh).isEmpty():
        raise AssertionError("a second run staged files again")
    return first.select("bucket", "name", "size_bytes")
