"""Brute-force statements of the landing-folder rules, compared with the Spark plans."""

import collections
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from landfall.plans import reports
from tests.conftest import tables

MAPPED = ["customers.parquet", "order_items.parquet", "orders.parquet", "products.parquet"]


def _events(scale):
    rows = pq.read_table(f"{tables(scale)}/landing_events.parquet").to_pylist()
    unique = {}
    for r in rows:
        r["ts"] = r["ts"].replace(tzinfo=None)
        unique.setdefault(r["event_id"], r)
    return rows, list(unique.values())


def _batches(rows):
    first = {}
    for r in rows:
        if r["name"] == "landing/complete.txt" and not r["is_directory"] and r["generation"] is not None:
            key = (r["bucket"], r["name"], r["generation"])
            if key not in first or (r["ts"], r["event_id"]) < (first[key]["ts"], first[key]["event_id"]):
                first[key] = r
    per_bucket = collections.defaultdict(list)
    for r in first.values():
        per_bucket[r["bucket"]].append(r)
    return {b: sorted(v, key=lambda r: (r["ts"], r["event_id"])) for b, v in per_bucket.items()}


def _direct(name):
    return name.startswith("landing/") and "/" not in name[len("landing/"):] and len(name) > len("landing/")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_completeness(spark, scale):
    rows, unique = _events(scale)
    want = {}
    for bucket, markers in _batches(rows).items():
        prev = None
        for m in markers:
            inside = [r for r in unique if r["bucket"] == bucket and r["event_type"] == "created"
                      and not r["is_directory"] and _direct(r["name"]) and r["name"] != "landing/complete.txt"
                      and (prev is None or r["ts"] > prev) and r["ts"] <= m["ts"]]
            names = {r["name"][len("landing/"):] for r in inside}
            present = sorted(n for n in names if n in MAPPED)
            want[m["event_id"]] = (bucket, m["ts"], len(present), sorted(set(MAPPED) - set(present)),
                                   len(names - set(MAPPED)))
            prev = m["ts"]
    got = {r.marker_event_id: (r.bucket, r.marker_ts, r.files_present, list(r.missing), r.extra_files)
           for r in reports.batch_completeness(spark, tables(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_keep_both(spark, scale):
    _, unique = _events(scale)
    by_bucket = collections.defaultdict(list)
    for r in unique:
        by_bucket[r["bucket"]].append(r)
    want = collections.Counter()
    for bucket, events in by_bucket.items():
        triggers = sorted((r for r in events if not r["is_directory"]
                           and r["event_type"] in ("created", "modified", "moved")
                           and (r["dest_name"] if r["event_type"] == "moved" else r["name"]) == "landing/complete.txt"),
                          key=lambda r: (r["ts"], r["event_id"]))
        ledger, archived = set(), collections.defaultdict(int)
        for t in triggers:
            listing = {}
            files = sorted((r for r in events if not r["is_directory"] and r["event_type"] in ("created", "modified")
                            and _direct(r["name"]) and r["ts"] <= t["ts"]), key=lambda r: (r["ts"], r["event_id"]))
            for r in files:
                size = listing.get(r["name"], (None, None))[1]
                listing[r["name"]] = (r["ts"], r["size_bytes"] if r["size_bytes"] is not None else size)
            for path, (modified, size) in sorted(listing.items()):
                name = path.split("/")[-1]
                if name == "complete.txt" or (path, size or 0, modified) in ledger:
                    continue
                ledger.add((path, size or 0, modified))
                day = t["ts"].date()
                if archived[(day, name)]:
                    stem, dot, ext = name.rpartition(".")
                    stamp = t["ts"].strftime("%H%M%S")
                    as_name = f"{stem}_{stamp}.{ext}" if dot else f"{name}_{stamp}"
                else:
                    as_name = name
                archived[(day, name)] += 1
                want[(bucket, day, name, as_name, size or 0)] += 1
    got = collections.Counter((r.bucket, r.archive_date, r.name, r.archived_as, r.size_bytes)
                              for r in reports.dated_archive_keep_both(spark, tables(scale)).collect())
    assert got == want
