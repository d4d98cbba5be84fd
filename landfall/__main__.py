"""Run one landfall job over a tables folder and write its result.

    python -m landfall windowed_sales_batch /data/tables /data/out/windowed_sales
    python -m landfall marker_gated_load /data/landing /data/warehouse
    python -m landfall windowed_sales_stream /data/messages /data/warehouse --lateness "1 hour"
    python -m landfall --list

The second loads a landing folder into the shop tables once its marker has arrived. The third adds new
message files to the table of windowed sales and stops. Both keep named tables in the database
``landfall``, so run them with a catalog that outlives the session, such as
``spark.sql.catalogImplementation=hive``.

The result of all other jobs is written as Parquet (``--format`` chooses another format). Jobs
that write tables of their own put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from landfall.plans import csv_sales, facts, loader, messages, publish, reports, staging, streams, text_export
from landfall.session import configure
from landfall.sinks.warehouse import Warehouse
from landfall.sources.messages import read_message_stream
from landfall.streaming import jobs

JOBS = {
    "dead_letter_classification": messages.dead_letter_classification,
    "dead_letter_routing": streams.dead_letter_routing,
    "message_stream_append": streams.message_stream_append,
    "hourly_error_counts_stream": streams.hourly_error_counts_stream,
    "message_error_counts": messages.message_error_counts,
    "required_field_check": messages.required_field_check,
    "payload_text_decode": messages.payload_text_decode,
    "message_redelivery_dedup": messages.message_redelivery_dedup,
    "message_roundtrip": messages.message_roundtrip,
    "windowed_sales_batch": messages.windowed_sales_batch,
    "windowed_sales_per_product": messages.windowed_sales_per_product,
    "windowed_sales_stats": messages.windowed_sales_stats,
    "hourly_message_accounting": messages.hourly_message_accounting,
    "product_sales_daily": messages.product_sales_daily,
    "top_products_daily": messages.top_products_daily,
    "approx_distinct_products_hourly": messages.approx_distinct_products_hourly,
    "approx_sales_quantiles_daily": messages.approx_sales_quantiles_daily,
    "csv_sales_load": csv_sales.csv_sales_load,
    "csv_quarantine_load": csv_sales.csv_quarantine_load,
    "csv_rows_per_file": csv_sales.csv_rows_per_file,
    "csv_resend_dedup": csv_sales.csv_resend_dedup,
    "csv_sales_by_order_date": csv_sales.csv_sales_by_order_date,
    "table_row_reconciliation": reports.table_row_reconciliation,
    "null_profile": reports.null_profile,
    "duplicate_key_report": reports.duplicate_key_report,
    "daily_order_revenue": reports.daily_order_revenue,
    "product_line_sales": reports.product_line_sales,
    "customer_order_counts": reports.customer_order_counts,
    "premium_customer_revenue": reports.premium_customer_revenue,
    "order_total_reconciliation": reports.order_total_reconciliation,
    "line_total_check": reports.line_total_check,
    "orphan_order_lines": reports.orphan_order_lines,
    "orders_without_customer": reports.orders_without_customer,
    "customer_latest_view": reports.customer_latest_view,
    "audit_log_preview": reports.audit_log_preview,
    "failed_load_tables": reports.failed_load_tables,
    "run_verdict": reports.run_verdict,
    "load_duration_by_table": reports.load_duration_by_table,
    "daily_load_summary": reports.daily_load_summary,
    "marker_events": reports.marker_events,
    "watcher_trigger_events": reports.watcher_trigger_events,
    "duplicate_trigger_suppression": reports.duplicate_trigger_suppression,
    "landing_manifest": reports.landing_manifest,
    "batch_completeness": reports.batch_completeness,
    "archived_files_by_date": reports.archived_files_by_date,
    "dated_archive_keep_both": reports.dated_archive_keep_both,
    "incremental_file_staging": staging.incremental_file_staging,
    "dead_letter_replay": streams.dead_letter_replay,
    "sales_stream_enrichment": streams.sales_stream_enrichment,
    "order_item_facts": facts.order_item_facts,
    "products_bought_together": facts.products_bought_together,
    "truncate_tables": loader.truncate_tables,
    "rows_to_json_messages": publish.rows_to_json_messages,
    "text_uppercase_export": text_export.text_uppercase_export,
    "csv_quarantine_reasons": csv_sales.csv_quarantine_reasons,
    "table_load_freshness": reports.table_load_freshness,
    "unknown_message_products": messages.unknown_message_products,
}


DATABASE = "landfall"


def marker_gated_load(spark: SparkSession, landing: str, root: str, lateness: str) -> None:
    loader.run_marker_gated_load(spark, landing, Warehouse(spark, root, DATABASE), f"{root}/archive")


def windowed_sales_stream(spark: SparkSession, messages_dir: str, root: str, lateness: str) -> None:
    jobs.windowed_sales_stream(read_message_stream(spark, messages_dir), Warehouse(spark, root, DATABASE),
                               f"{root}/_checkpoints/windowed_sales", lateness).await_all()


#: Jobs that keep tables of their own up to date.
TABLE_JOBS = {"marker_gated_load": marker_gated_load, "windowed_sales_stream": windowed_sales_stream}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m landfall", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input")
    parser.add_argument("output", nargs="?", help="where to write the result or keep the tables")
    parser.add_argument("--lateness", default="1 day", help="how late messages may be for their window")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS | TABLE_JOBS)))
        return 0
    if args.job not in JOBS | TABLE_JOBS or not args.tables or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    spark = SparkSession.builder.appName(f"landfall-{args.job}").getOrCreate()
    if args.job in TABLE_JOBS:
        TABLE_JOBS[args.job](configure(spark), args.tables, args.output.rstrip("/"), args.lateness)
        return 0
    JOBS[args.job](spark, args.tables).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
