"""Analytics over the load audit log (one row per run and file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.timefmt import elapsed_seconds
from landfall.schemas import LANDING_FILE_TABLES

FAILED = "FAILED"
SUCCESS = "SUCCESS"


def preview(log: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` audit rows, unchanged, for a quick look."""
    return log.limit(n)


def failed_load_tables(log: DataFrame) -> DataFrame:
    return (log.where(F.col("status") == FAILED)
            .groupBy("run_id", "table_name").agg(F.min("error_message").alias("error_message")))


def run_verdict(log: DataFrame, expected_files=tuple(LANDING_FILE_TABLES)) -> DataFrame:
    """Per run: files, verdict, sorted failed tables, rows loaded and time span.

    Copies of a (run, file) row are merged first, so each file counts once
    and plain counts give the distinct file counts.
    The failed-table list holds distinct table names of one run, which the
    file map bounds.
    """
    files = log.dropDuplicates(["run_id", "file_name"])
    expected = F.col("file_name").isin(*expected_files)
    per_run = files.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.bool_and(F.col("status") == SUCCESS).alias("_all_ok"),
        F.count(F.when(expected, 1)).alias("_expected"),
        F.sort_array(F.collect_set(F.when(F.col("status") == FAILED, F.col("table_name")))).alias("failed_tables"),
        F.sum("rows_loaded").alias("total_rows"),
        F.min("started_at").alias("started_at"),
        F.max("completed_at").alias("completed_at"))
    ok = F.coalesce(F.col("_all_ok"), F.lit(False)) & (F.col("_expected") == len(expected_files))
    return per_run.select("run_id", "files", ok.alias("ok"), "failed_tables", "total_rows",
                          "started_at", "completed_at")


def load_duration_by_table(log: DataFrame) -> DataFrame:
    rows = log.distinct().withColumn("_sec", elapsed_seconds(F.col("started_at"), F.col("completed_at")))
    ok = F.col("status") == SUCCESS
    stats = rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count(F.when(F.col("status") == FAILED, 1)).alias("failures"),
        F.avg("_sec").alias("mean_sec"), F.max("_sec").alias("max_sec"),
        F.sum(F.when(ok, F.col("rows_loaded"))).alias("_rows"),
        F.sum(F.when(ok, F.col("_sec"))).alias("_secs"))
    rate = F.when(F.col("_secs") != 0, F.col("_rows") / F.col("_secs"))
    return stats.select("table_name", "loads", "failures", "mean_sec", "max_sec", rate.alias("rows_per_sec"))


def daily_load_summary(log: DataFrame) -> DataFrame:
    per_run = log.distinct().groupBy("run_id").agg(
        F.to_date(F.min("started_at")).alias("day"),
        F.max((F.col("status") == FAILED).cast("int")).alias("_failed"),
        F.sum("rows_loaded").alias("_rows"))
    return per_run.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("_failed"), F.lit(0)).cast("long").alias("failed_runs"),
        F.sum("_rows").alias("rows_loaded"))


def table_load_freshness(log: DataFrame) -> DataFrame:
    """Per target table: latest successful load, its rows, and failures since then.

    ``failures_since_success`` counts distinct failed audit rows completed
    after the latest success (all failures when the table never loaded).
    """
    rows = log.distinct()
    ok = F.col("status") == SUCCESS
    latest = rows.groupBy("table_name").agg(
        F.max(F.when(ok, F.col("completed_at"))).alias("last_success_at"),
        F.max_by(F.when(ok, F.col("rows_loaded")),
                 F.when(ok, F.struct("completed_at", "run_id"))).alias("last_success_rows"),
        F.max(F.when(F.col("status") == FAILED, F.col("completed_at"))).alias("last_failure_at"))
    failures = rows.where(F.col("status") == FAILED).select("table_name", F.col("completed_at").alias("_failed_at"))
    since = (failures.join(latest.select("table_name", "last_success_at"), "table_name")
             .where(F.col("last_success_at").isNull() | (F.col("_failed_at") > F.col("last_success_at")))
             .groupBy("table_name").agg(F.count(F.lit(1)).alias("failures_since_success")))
    return (latest.join(since, "table_name", "left")
            .select("table_name", "last_success_at", "last_success_rows", "last_failure_at",
                    F.coalesce("failures_since_success", F.lit(0)).alias("failures_since_success")))
