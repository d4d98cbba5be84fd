import collections
import math
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from landfall.plans import csv_sales
from landfall.schemas import SALES_CSV_COLUMNS
from tests.conftest import tables
from tests.python_rules import parse_sales_record


def _records(scale):
    rows = pq.read_table(f"{tables(scale)}/sales_csv_lines.parquet").to_pylist()
    return rows, [(r, parse_sales_record(r["line"])) for r in rows if r["line_no"] > 1 and r["line"] != ""]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_per_file(spark, scale):
    rows, recs = _records(scale)
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        w = want[r["file_name"]]
        w[0] += 1
        if r["line_no"] > 1 and r["line"] == "":
            w[1] += 1
    for r, rec in recs:
        want[r["file_name"]][2 if rec is not None else 3] += 1
    got = {r.file_name: [r.lines, r.blank, r.valid, r.invalid]
           for r in csv_sales.csv_rows_per_file(spark, tables(scale)).collect()}
    assert got == dict(want)


def _dedup(recs):
    best = {}
    for r, rec in recs:
        if rec is None:
            continue
        key = (r["file_name"].encode("utf-8"), r["line_no"])
        if rec[0] not in best or key < best[rec[0]][0]:
            best[rec[0]] = (key, rec)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resend_dedup_and_sales_by_order_date(spark, scale):
    _, recs = _records(scale)
    want = _dedup(recs)
    got = {r.row_id: tuple(r) for r in csv_sales.csv_resend_dedup(spark, tables(scale)).collect()}
    assert got == want
    groups = collections.defaultdict(list)
    pattern = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
    for rec in want.values():
        m = pattern.fullmatch(rec[2])
        day = None
        if m:
            try:
                day = date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
            except ValueError:
                day = None
        groups[(day, rec[12])].append(rec[17])
    got = {(r.order_day, r.region): (r.records, r.total_sales)
           for r in csv_sales.csv_sales_by_order_date(spark, tables(scale)).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        assert got[k][0] == len(v) and abs(got[k][1] - math.fsum(v)) < 1e-6 * max(1, abs(got[k][1]))


def test_quarantine_and_rerun(spark):
    _, recs = _records("odd")
    valid = collections.Counter(rec for _, rec in recs if rec is not None)
    loaded = collections.Counter(tuple(r) for r in csv_sales.csv_quarantine_load(spark, tables("odd")).collect())
    assert loaded == valid
    per_id = collections.Counter(rec[0] for rec in valid.elements())
    copies = {r.row_id: r.copies for r in csv_sales.csv_append_rerun(spark, tables("odd")).collect()}
    assert copies == {k: 2 * v for k, v in per_id.items()}


def test_strict_load_is_empty_on_dirty_files(spark):
    df = csv_sales.csv_sales_load(spark, tables("odd"))
    assert df.count() == 0 and df.columns == SALES_CSV_COLUMNS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, scale):
    from tests.python_rules import sales_record_reason
    rows = pq.read_table(f"{tables(scale)}/sales_csv_lines.parquet").to_pylist()
    want = {}
    for r in rows:
        if r["line_no"] == 1 or r["line"] == "":
            continue
        reason = sales_record_reason(r["line"])
        if reason:
            n, first = want.get((r["file_name"], reason), (0, None))
            want[(r["file_name"], reason)] = (n + 1, r["line_no"] if first is None else min(first, r["line_no"]))
    got = {(r.file_name, r.reason): (r.lines, r.first_line_no)
           for r in csv_sales.csv_quarantine_reasons(spark, tables(scale)).collect()}
    assert got == want
