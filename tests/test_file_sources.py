import collections
import hashlib
import os
from datetime import datetime, timezone

import pytest

from landfall.operators import csv_load
from landfall.plans import staging
from landfall.session import configure, new_workspace
from landfall.sinks.warehouse import Warehouse
from landfall.sources.csv_files import csv_file_lines
from landfall.sources.landing import list_landing_folder
from tests.python_rules import parse_sales_record

HEADER = ("row_id,order_id,order_date,ship_date,ship_mode,customer_id,customer_name,segment,country,city,"
          "state,postal_code,region,product_id,category,sub_category,product_name,sales")
# Made-up sales rows for the test, including quoting, blanks and broken records.
ROW = "1,A-1,08/11/2017,11/11/2017,Standard,C-1,Sam Doe,Consumer,US,Springfield,MA,01101,East,P-1,Furniture,Chairs,Chair,261.96"
FILES = {
    "a.csv": [HEADER, ROW, ROW.replace("Chair,261", '"Chair, oak",261'), "", ROW + ",x", ROW.replace("1,A-1", "2,A-2", 1)],
    "b.csv": [HEADER, ROW.replace("Chair,261.96", '"Chair'), 'oak",261.96', ROW.replace("261.96", "abc")],
    "empty.csv": [""],
}


def test_csv_files_read_like_python(spark, tmp_path):
    configure(spark)
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    lines = csv_file_lines(spark, str(tmp_path))
    recs = csv_load.records(lines).collect()
    expected = collections.Counter()
    invalid = 0
    for name, body in FILES.items():
        for i, line in enumerate(body, start=1):
            if i == 1 or line == "":
                continue
            rec = parse_sales_record(line)
            if rec is None:
                invalid += 1
            else:
                expected[rec] += 1
    got = collections.Counter(tuple(r[c] for c in csv_load.SALES_CSV_COLUMNS) for r in recs if r["reason"] is None)
    assert got == expected
    assert sum(1 for r in recs if r["reason"] is not None) == invalid
    per_file = {os.path.basename(r.file_name): r.lines for r in csv_load.rows_per_file(lines).collect()}
    assert per_file == {"a.csv": 6, "b.csv": 4, "empty.csv": 1}


def content(path):
    with open(path.removeprefix("file:"), "rb") as file:
        return file.read()


def test_staging_a_real_folder_keeps_every_version(spark, tmp_path):
    configure(spark)
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "sub").mkdir()
    (landing / "sub" / "ignored.csv").write_bytes(b"x")
    (landing / "orders.parquet").write_bytes(b"first version")
    (landing / "notes").write_bytes(b"")
    (landing / "large.bin").write_bytes(bytes(range(256)) * 40_000)  # more than one piece
    (landing / "complete.txt").write_bytes(b"")
    wh = Warehouse(spark, new_workspace(spark, "t-stage"))

    def run(hour):
        done = staging.stage_files(spark, list_landing_folder(spark, str(landing), "local"), wh, datetime(2024, 4, 1, hour, tzinfo=timezone.utc))
        assert done.all_staged
        return {r.archived_as: r for r in staging.staged_by(wh, done.run_id).collect()}

    first = run(6)
    assert {name: r.size_bytes for name, r in first.items()} == {"notes": 0, "orders.parquet": 13, "large.bin": 10_240_000}
    assert run(7) == {}
    (landing / "orders.parquet").write_bytes(b"second")
    (landing / "orders_180000.parquet").write_bytes(b"a name that the second version would get")
    second = run(18)
    assert len(second) == 2 and "orders_180000.parquet" in second
    assert sorted(content(r.archived_path) for r in second.values()) == [b"a name that the second version would get", b"second"]
    for r in [*first.values(), *second.values()]:
        assert hashlib.sha256(content(r.archived_path)).hexdigest() == hashlib.sha256(content(r.staged_path)).hexdigest() == r.sha256
    assert content(first["orders.parquet"].archived_path) == b"first version"


@pytest.mark.parametrize("step, staged_before", [("copy_files", 0), ("_commit", 1)])
def test_a_crash_while_staging_stages_nothing_twice(spark, tmp_path, monkeypatch, step, staged_before):
    configure(spark)
    (tmp_path / "a.csv").write_bytes(b"one")
    wh = Warehouse(spark, new_workspace(spark, "t-stage-crash"))
    whole = getattr(staging, step)

    def crash(*args):
        out = whole(*args)
        if step == "copy_files":
            out.collect()
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(staging, step, crash)
    with pytest.raises(RuntimeError):
        staging.stage_files(spark, list_landing_folder(spark, str(tmp_path), "local"), wh)
    monkeypatch.setattr(staging, step, whole)
    assert staging.stage_files(spark, list_landing_folder(spark, str(tmp_path), "local"), wh).staged == 1 - staged_before
    assert staging.stage_files(spark, list_landing_folder(spark, str(tmp_path), "local"), wh).pending == 0
    assert [r.name for r in wh.table(staging.LEDGER).collect()] == ["a.csv"]


def test_folder_staging_retries_a_failed_file(spark, tmp_path):
    configure(spark)
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_bytes(b"one")
    (landing / "b.csv").write_bytes(b"two")
    wh = Warehouse(spark, new_workspace(spark, "t-stage-retry"))
    assert not staging.stage_folder(spark, str(landing), wh, "local").started
    (landing / "complete.txt").write_bytes(b"")
    listing = list_landing_folder(spark, str(landing), "local")
    # A listed file that is gone by the time it is read: made up for the test.
    gone = spark.createDataFrame([("local", f"file:{landing}/c.csv", "c.csv", 5, datetime(2024, 1, 1, tzinfo=timezone.utc))],
                                 listing.schema)
    run = staging.stage_files(spark, listing.unionByName(gone), wh)
    assert (run.pending, run.staged, run.all_staged) == (3, 2, False)
    (landing / "c.csv").write_bytes(b"three")
    first = staging.stage_folder(spark, str(landing), wh, "local")
    assert (first.pending, first.staged, first.all_staged) == (1, 1, True)
    assert not staging.stage_folder(spark, str(landing), wh, "local").started
    staged = sorted(r.name for r in wh.table(staging.LEDGER).where("sha256 IS NOT NULL").collect())
    assert staged == ["a.csv", "b.csv", "c.csv"]


def test_crlf_csv_files_read_like_lf(spark, tmp_path):
    configure(spark)
    lf, crlf = tmp_path / "lf", tmp_path / "crlf"
    lf.mkdir()
    crlf.mkdir()
    for name, lines in FILES.items():
        (lf / name).write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
        (crlf / name).write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))

    def rows(folder):
        recs = csv_load.records(csv_file_lines(spark, str(folder))).collect()
        return sorted((os.path.basename(r.file_name), r.line_no, r.reason, r.sales, r.product_name) for r in recs)

    assert rows(crlf) == rows(lf)
