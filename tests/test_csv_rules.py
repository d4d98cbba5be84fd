import collections

import pyarrow.parquet as pq
import pytest

from landfall.operators import csv_load
from landfall.plans import csv_sales
from landfall.session import configure
from tests.conftest import tables
from tests.python_rules import parse_sales_record, split_csv_line

BASE = "1,A-1,08/11/2017,11/11/2017,Standard,C-1,Sam Doe,Consumer,US,Springfield,MA,01101,East,P-1,Furniture,Chairs,Chair,261.96"
LINES = [
    "header ignored", BASE, BASE.replace("Chair,261", '"Chair, oak",261'),
    BASE.replace("Chair,261", '"24"" desk",261'), BASE.replace("01101", ""),
    BASE.replace("Springfield", "  Springfield "), BASE + ",extra", BASE.replace("Chair,", ""),
    BASE.replace("1,A-1", "1.0,A-1", 1), BASE.replace("261.96", ""), BASE.replace("261.96", "abc"),
    BASE.replace("Chair,261.96", '"Chair'), 'oak",261.96', "", "   ", BASE.replace("Chair", '"a"b"c'),
    BASE.replace("Chair", 'x"y'), BASE.replace("1,A-1", " -7 ,A-1", 1), BASE.replace("Chair", '"a""'),
    BASE.replace("1,A-1", "99999999999999999999,A-1", 1), ',,,', '"', '""', BASE.replace("261.96", "-.5"),
]


def test_split_matches_python_csv(spark):
    configure(spark)
    from landfall.functions.csv import split_fields
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i long, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(LINES):
        if line:
            assert got[i] == split_csv_line(line), line


def _spark_records(spark, path):
    lines = spark.read.parquet(path)
    recs = csv_load.records(lines).collect()
    return recs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_match_brute_force(spark, scale):
    configure(spark)
    path = f"{tables(scale)}/sales_csv_lines.parquet"
    rows = pq.read_table(path).to_pylist()
    expected_valid = collections.Counter()
    expected_invalid = 0
    for r in rows:
        if r["line_no"] == 1 or r["line"] == "":
            continue
        rec = parse_sales_record(r["line"])
        if rec is None:
            expected_invalid += 1
        else:
            expected_valid[rec] += 1
    got = _spark_records(spark, path)
    got_valid = collections.Counter(tuple(r[c] for c in csv_load.SALES_CSV_COLUMNS)
                                    for r in got if r["reason"] is None)
    assert got_valid == expected_valid
    assert sum(1 for r in got if r["reason"] is not None) == expected_invalid


def test_strict_load_adds_nothing_on_invalid(spark):
    from landfall.session import new_workspace
    from landfall.sinks.warehouse import Warehouse
    configure(spark)
    wh = Warehouse(spark, new_workspace(spark, "t-strict"))
    good = spark.createDataFrame([(1, "f.csv", 1, "header"), (2, "f.csv", 2, BASE)],
                                 "line_id long, file_name string, line_no long, line string")
    report = csv_sales.load_sales_csv(good, wh, strict=True)
    assert report.valid == 1 and not report.failed
    bad = good.union(spark.createDataFrame([(3, "f.csv", 3, BASE + ",x")], good.schema))
    report = csv_sales.load_sales_csv(bad, wh, strict=True)
    assert report.failed
    assert wh.table(csv_sales.SALES).count() == 1


def test_rows_per_file_law(spark):
    df = csv_sales.csv_rows_per_file(spark, tables("odd"))
    for r in df.collect():
        assert r.lines == 1 + r.blank + r.valid + r.invalid
