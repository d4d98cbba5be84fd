import collections
import json
import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from landfall.plans import messages, publish
from tests.conftest import tables
from tests.python_rules import classify_payload


def _deliveries(scale):
    t = pq.read_table(f"{tables(scale)}/sales_messages.parquet").to_pylist()
    out = []
    for r in t:
        product, sales, raw, error = classify_payload(r["value"])
        ts = r["ts"].replace(tzinfo=None)
        out.append(dict(msg_id=r["msg_id"], ts=ts, product=product, sales=sales, error=error))
    return out


def _sum(values):
    vals = [v for v in values if v is not None]
    return math.fsum(vals) if vals else None


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def _window_end(ts):
    start = ts.replace(second=0, microsecond=0)
    return (start + timedelta(seconds=60)).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_error_counts_and_hourly_accounting(spark, scale):
    rows = _deliveries(scale)
    expected = collections.Counter(r["error"] or "good" for r in rows)
    got = {r.outcome: r.deliveries for r in messages.message_error_counts(spark, tables(scale)).collect()}
    assert got == dict(expected)
    hours = collections.defaultdict(lambda: [0, set(), 0, 0])
    for r in rows:
        h = hours[r["ts"].replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1].add(r["msg_id"])
        h[2 if r["error"] is None else 3] += 1
    want = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in hours.items()}
    got = {r.hour: (r.deliveries, r.distinct_ids, r.good, r.bad)
           for r in messages.hourly_message_accounting(spark, tables(scale)).collect()}
    assert got == want


def test_windowed_totals(spark, scale):
    rows = [r for r in _deliveries(scale) if r["error"] is None]
    groups = collections.defaultdict(list)
    per_product = collections.defaultdict(list)
    for r in rows:
        groups[_window_end(r["ts"])].append(r["sales"])
        per_product[(_window_end(r["ts"]), r["product"])].append(r["sales"])
    got = {r.window_end: r.total_sales for r in messages.windowed_sales_batch(spark, tables(scale)).collect()}
    assert set(got) == set(groups)
    assert all(_close(got[k], _sum(v)) for k, v in groups.items())
    stats = {r.window_end: r for r in messages.windowed_sales_stats(spark, tables(scale)).collect()}
    for k, v in groups.items():
        vals = [x for x in v if x is not None]
        s = stats[k]
        assert (s.deliveries, s.n) == (len(v), len(vals))
        assert _close(s.min_sales, min(vals) if vals else None) and _close(s.max_sales, max(vals) if vals else None)
    got = {(r.window_end, r.product): (r.deliveries, r.total_sales)
           for r in messages.windowed_sales_per_product(spark, tables(scale)).collect()}
    assert set(got) == set(per_product)
    assert all(got[k][0] == len(v) and _close(got[k][1], _sum(v)) for k, v in per_product.items())


def test_daily_products_and_top_five(spark, scale):
    rows = [r for r in _deliveries(scale) if r["error"] is None and r["product"] is not None]
    daily = collections.defaultdict(list)
    for r in rows:
        daily[(r["ts"].date(), r["product"].strip().lower())].append(r["sales"])
    got = {(r.day, r.product_key): (r.deliveries, r.total_sales)
           for r in messages.product_sales_daily(spark, tables(scale)).collect()}
    assert set(got) == set(daily)
    assert all(got[k][0] == len(v) and _close(got[k][1], _sum(v)) for k, v in daily.items())
    top = {(r.day, r.rank): r.product_key for r in messages.top_products_daily(spark, tables(scale)).collect()}
    by_day = collections.defaultdict(list)
    for (day, key), (_, total) in got.items():
        if total is not None:
            by_day[day].append((-total, key))
    for day, items in by_day.items():
        for rank, (_, key) in enumerate(sorted(items)[:5], start=1):
            assert top[(day, rank)] == key


def test_approximate_reports_are_within_bounds(spark, scale):
    rows = [r for r in _deliveries(scale) if r["error"] is None]
    days = collections.defaultdict(list)
    hours = collections.defaultdict(set)
    for r in rows:
        if r["sales"] is not None:
            days[r["ts"].date()].append(r["sales"])
        if r["product"] is not None:
            hours[r["ts"].replace(minute=0, second=0, microsecond=0)].add(r["product"])
    for r in messages.approx_sales_quantiles_daily(spark, tables(scale)).collect():
        vals = sorted(days[r.day])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    for r in messages.approx_distinct_products_hourly(spark, tables(scale)).collect():
        true = len(hours[r.hour])
        assert abs(r.products - true) <= 0.15 * true
        if true == 1:
            assert r.products == 1


def test_required_fields_and_decoding(spark, scale):
    raw = pq.read_table(f"{tables(scale)}/sales_messages.parquet").to_pylist()
    flags = collections.Counter()
    for r in raw:
        try:
            doc = json.loads(r["value"].decode("utf-8"), parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(doc, dict):
            flags[("product" in doc, "sales" in doc)] += 1
    got = collections.Counter((r.has_product, r.has_sales)
                              for r in messages.required_field_check(spark, tables(scale)).collect())
    assert got == flags
    decoded = collections.Counter((r.valid_utf8, r.text) for r in messages.payload_text_decode(spark, tables(scale)).collect())
    want = collections.Counter()
    for r in raw:
        try:
            r["value"].decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        want[(ok, r["value"].decode("utf-8", errors="replace"))] += 1
    assert decoded == want


def test_roundtrip_and_publishing(spark, scale):
    out = messages.message_roundtrip(spark, tables(scale)).collect()
    good = {r["msg_id"]: r for r in _deliveries(scale) if r["error"] is None}
    assert len(out) == sum(1 for r in _deliveries(scale) if r["error"] is None)
    for r in out:
        assert r.error is None
        assert r.product == good[r.msg_id]["product"] and r.sales == good[r.msg_id]["sales"]
    lines = pq.read_table(f"{tables(scale)}/order_lines.parquet").to_pylist()
    published = publish.rows_to_json_messages(spark, tables(scale)).collect()
    assert len(published) == len(lines)
    totals = collections.Counter((r["item_id"], r["line_total"]) for r in lines)
    got = collections.Counter((r.msg_id, json.loads(bytes(r.value))["sales"]) for r in published)
    assert got == totals
    assert all(set(json.loads(bytes(r.value))) == {"product", "sales"} for r in published)


def test_unknown_products(spark, scale):
    names = {r["product_name"].strip().lower() for r in
             pq.read_table(f"{tables(scale)}/shop_products.parquet").to_pylist() if r["product_name"] is not None}
    per_key = collections.defaultdict(list)
    for r in _deliveries(scale):
        if r["error"] is None and r["product"] is not None:
            key = r["product"].strip().lower()
            if key not in names:
                per_key[key].append(r)
    got = {r.product_key: r for r in messages.unknown_message_products(spark, tables(scale)).collect()}
    assert set(got) == set(per_key)
    for key, items in per_key.items():
        assert got[key].deliveries == len(items)
        assert _close(got[key].total_sales, _sum([i["sales"] for i in items]))
        assert got[key].first_seen == min(i["ts"] for i in items)
