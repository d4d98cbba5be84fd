"""Physical plans stay in the JVM, prune columns at the scan and avoid pairwise joins."""

import pytest

from landfall.plans import csv_sales, messages, reports
from tests.conftest import tables

QUERIES = [messages.windowed_sales_batch, messages.message_error_counts, messages.top_products_daily,
           messages.hourly_message_accounting, csv_sales.csv_resend_dedup, csv_sales.csv_rows_per_file,
           reports.product_line_sales, reports.order_total_reconciliation, reports.orphan_order_lines,
           reports.batch_completeness, reports.dated_archive_keep_both, reports.run_verdict]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_pairwise_joins(spark, query):
    plan = _plan(query(spark, tables("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_message_scan_reads_only_needed_columns(spark):
    plan = _plan(messages.windowed_sales_batch(spark, tables("sf0.01")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("msg_id" not in s for s in schemas)


def test_each_payload_is_parsed_once(spark):
    df = messages.windowed_sales_batch(spark, tables("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # One parse of "[t]" and one (only for texts holding "]") of "[t,0]".
    assert plan.count("parseJson(") == 2
