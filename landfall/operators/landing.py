"""Landing-folder logic over object-store notifications.

A landing folder holds data files and, written last, the marker
``landing/complete.txt``. Notifications say what was created, modified or
moved, and when. From them this module picks the loader's and the watcher's
trigger events, rebuilds the folder listing at any moment, groups data files
into marker-sealed batches, and reconstructs archives.

Assigning each notification to "the next marker at or after it" is an as-of
join. Notifications and markers are put in one order and the next marker is
carried back, hour by hour (:mod:`landfall.operators.ordered`), since one
bucket may hold most notifications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import base_name, with_time_suffix
from landfall.operators.ordered import first_from, last_before, next_time
from landfall.schemas import LANDING_FILE_TABLES, LANDING_PREFIX, MARKER_NAME, MARKER_PATH

DIRECT_CHILD = r"^landing/[^/]+$"


def distinct_events(events: DataFrame) -> DataFrame:
    """Redelivered copies share an event id and are identical; keep one."""
    return events.dropDuplicates(["event_id"])


def marker_events(events: DataFrame, marker_path: str = MARKER_PATH) -> DataFrame:
    """Notifications whose object name is exactly the marker path (no folders)."""
    return (events.where((F.col("name") == marker_path) & ~F.col("is_directory"))
            .select("event_id", "bucket", "name", "event_type", "generation", "ts"))


def watcher_trigger_events(events: DataFrame, marker_name: str = MARKER_NAME) -> DataFrame:
    """Created, modified or moved-to files whose base name is the marker name."""
    path = F.when(F.col("event_type") == "moved", F.col("dest_name")).otherwise(F.col("name"))
    return (events.where(~F.col("is_directory")
                         & F.col("event_type").isin("created", "modified", "moved"))
            .withColumn("path", path)
            .where(base_name(F.col("path")) == marker_name)
            .select("event_id", "bucket", "event_type", "path", "ts"))


def suppress_duplicate_triggers(markers: DataFrame) -> DataFrame:
    """One trigger per marker version: the earliest notification, then smallest id."""
    first = (markers.where(F.col("generation").isNotNull())
             .groupBy("bucket", "name", "generation")
             .agg(F.min(F.struct("ts", "event_id")).alias("_first")))
    return first.select(F.col("_first.event_id").alias("event_id"), "bucket", "name", "generation",
                        F.col("_first.ts").alias("ts"))


def landing_manifest(events: DataFrame, marker_name: str = MARKER_NAME) -> DataFrame:
    """Regular files directly under ``landing/`` with latest size and modification time."""
    files = events.where(~F.col("is_directory") & F.col("event_type").isin("created", "modified")
                         & F.col("name").rlike(DIRECT_CHILD))
    order = F.struct("ts", "event_id")
    listing = files.groupBy("bucket", F.col("name").alias("path")).agg(
        F.max(order).alias("_last"),
        F.max_by("size_bytes", F.when(F.col("size_bytes").isNotNull(), order)).alias("_size"))
    return (listing.withColumn("name", base_name(F.col("path")))
            .where(F.col("name") != marker_name)
            .select("bucket", "path", "name", F.coalesce("_size", F.lit(0)).cast("long").alias("size_bytes"),
                    F.col("_last.ts").alias("modified_at")))


def assign_to_next_mark(items: DataFrame, marks: DataFrame, key: str = "bucket",
                        ts: str = "ts", prefix: str = "mark_") -> DataFrame:
    """Attach to every item the first mark (by ts, then id) at or after it.

    ``marks`` needs ``key``, ``ts`` and ``event_id``. Output adds ``mark_event_id`` and ``mark_ts``,
    null for items after the last mark and for those without a key.
    """
    mark = F.struct(F.col(ts).alias("ts"), F.col("event_id").alias("event_id"))
    rows = items.select(key, ts, F.struct(*items.columns).alias("_item")).unionByName(
        marks.where(F.col(key).isNotNull()).select(key, ts, mark.alias("_mark")), allowMissingColumns=True)
    found = first_from(rows, [key], ts, "_mark", "_next").where(F.col("_item").isNotNull())
    return found.select("_item.*", F.col("_next.event_id").alias(f"{prefix}event_id"), F.col("_next.ts").alias(f"{prefix}ts"))


def batch_completeness(events: DataFrame) -> DataFrame:
    """For each marker-sealed batch, which mapped data files arrived before it."""
    events = distinct_events(events)
    batches = suppress_duplicate_triggers(marker_events(events))
    created = events.where((F.col("event_type") == "created") & ~F.col("is_directory")
                           & F.col("name").rlike(DIRECT_CHILD) & (F.col("name") != MARKER_PATH))
    created = created.select("bucket", "name", "ts")
    assigned = assign_to_next_mark(created, batches).where(F.col("mark_event_id").isNotNull())
    mapped = [LANDING_PREFIX + f for f in LANDING_FILE_TABLES]
    is_mapped = F.col("name").isin(*mapped)
    per_batch = assigned.groupBy("mark_event_id").agg(
        F.collect_set(F.when(is_mapped, base_name(F.col("name")))).alias("_present"),
        F.count_distinct(F.when(~is_mapped, F.col("name"))).alias("extra_files"))
    expected = F.array(*[F.lit(f) for f in sorted(LANDING_FILE_TABLES)])
    result = batches.join(per_batch, batches["event_id"] == per_batch["mark_event_id"], "left")
    present = F.coalesce(F.col("_present"), F.array().cast("array<string>"))
    return result.select(
        "bucket", F.col("event_id").alias("marker_event_id"), F.col("ts").alias("marker_ts"),
        F.size(present).cast("int").alias("files_present"),
        F.array_sort(F.array_except(expected, present)).alias("missing"),
        F.coalesce("extra_files", F.lit(0)).alias("extra_files"))


_ARCHIVE_DEST = r"^archive/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)$"


def archived_files_by_date(events: DataFrame) -> DataFrame:
    """Which files were moved into each dated archive folder, from notifications."""
    moves = distinct_events(events).where(
        (F.col("event_type") == "moved") & ~F.col("is_directory") & F.col("dest_name").rlike(_ARCHIVE_DEST))
    day = F.try_to_date(F.regexp_extract("dest_name", _ARCHIVE_DEST, 1), "yyyy-MM-dd")
    dated = moves.withColumns({"archive_date": day, "file_name": F.regexp_extract("dest_name", _ARCHIVE_DEST, 2)})
    return (dated.where(F.col("archive_date").isNotNull())
            .groupBy("bucket", "archive_date", "file_name")
            .agg(F.count_distinct("event_id").alias("moves"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def file_versions(events: DataFrame, marker_name: str = MARKER_NAME) -> DataFrame:
    """Versions of each landing file as a listing would show them over time.

    A version starts at a created or modified notification and lasts until the
    next one with a later time; its size is the latest known size so far.
    """
    files = distinct_events(events).where(
        ~F.col("is_directory") & F.col("event_type").isin("created", "modified")
        & F.col("name").rlike(DIRECT_CHILD) & (base_name(F.col("name")) != marker_name))
    at_ts = files.groupBy("bucket", "name", "ts").agg(
        F.max_by("size_bytes", F.when(F.col("size_bytes").isNotNull(), F.col("event_id"))).alias("_at_ts"))
    sized = last_before(at_ts, ["bucket", "name"], "ts", "ts", "_at_ts", "_size")
    timed = next_time(sized, ["bucket", "name"], "ts", "superseded_at")
    return timed.select("bucket", F.col("name").alias("path"), base_name(F.col("name")).alias("name"),
                        F.coalesce("_size", F.lit(0)).cast("long").alias("size_bytes"),
                        F.col("ts").alias("modified_at"), "superseded_at")


def staging_triggers(events: DataFrame) -> DataFrame:
    """Watcher triggers of the landing marker itself, one per notification id."""
    trig = watcher_trigger_events(distinct_events(events))
    return trig.where(F.col("path") == MARKER_PATH).select("event_id", "bucket", "ts")


def archive_keep_both(events: DataFrame) -> DataFrame:
    """File versions staged at each watcher trigger and their archive names.

    A version is staged at the first trigger at or after it, if it is still
    the current version then; it is never staged twice. Its archive name is
    the base name, or ``stem_HHmmss.ext`` when an earlier version of that name
    is already archived in the bucket on the same UTC date.
    """
    versions = file_versions(events).withColumnRenamed("modified_at", "ts")
    triggers = staging_triggers(events)
    assigned = assign_to_next_mark(versions, triggers, prefix="trig_")
    staged = assigned.where(F.col("trig_event_id").isNotNull()
                            & (F.col("superseded_at").isNull() | (F.col("trig_ts") < F.col("superseded_at"))))
    staged = staged.withColumn("archive_date", F.to_date("trig_ts"))
    order = Window.partitionBy("bucket", "archive_date", "name").orderBy("trig_ts", "trig_event_id")
    first = F.row_number().over(order) == 1
    archived_as = F.when(first, F.col("name")).otherwise(
        with_time_suffix(F.col("name"), F.date_format("trig_ts", "HHmmss")))
    return staged.select("bucket", "archive_date", "name", archived_as.alias("archived_as"), "size_bytes",
                         "path", F.col("ts").alias("modified_at"), "trig_event_id", "trig_ts")
