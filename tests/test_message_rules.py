import pyarrow.parquet as pq
import pytest

from landfall.operators import routing
from landfall.session import configure
from tests.conftest import tables
from tests.python_rules import classify_payload

# Payloads made up for the test, one per rule and corner.
CASES = [
    b'{"product":"Mouse","sales":12.5}', b'{"product":null,"sales":null}',
    b'{"product":"Mouse","sales":"12.5"}', b'{"product":"Mouse","sales":1,"x":1}',
    b'{"product":"Mouse","sales":1,"sales":2}', b'{"product":"Mouse"}',
    b'{"Product":"Mouse","sales":1}', b'{"product":', b'', b"{'product':'Mouse','sales':1}",
    b'{"product":"Mouse","sales":1} x', b'{"product":"Mouse","sales":1}]', b'a\xffb', b'42',
    b'null', b'["product","sales"]', b'"product sales"', b'{"product":"Mouse","sales":"abc"}',
    b'{"product":"Mouse","sales":NaN}', b'{"product":"M","sales":-Infinity}',
    b' \n{"product":"M","sales":1}\t', b'{"product":"M","sales":1},0]x', b'{"product":"M","sales":01}',
    b'{"product":true,"sales":1}', b'{"product":"M","sales":true}', b'{"product":"M","sales":[1]}',
    b'{"product":"M","sales":"-4.5"}', b'{"product":"M","sales":" 4"}', b'{"product":"M","sales":1e3}',
    b'{"product":"Stra\\u00dfe","sales":2}', b'{"product":"\xef\xbc\xac","sales":2}', b'\xc0\x80',
    b'{"product":"M","sales":1}\x0c', b'{"a":1,}', b'  ', b'{"product":"M","sales":12345678901234567890}',
]


def _compare(rows):
    mismatches = []
    for r in rows:
        expected = classify_payload(bytes(r["value"]))
        got = (r["product"], r["sales"], r["raw_message"], r["error"])
        if expected != got:
            mismatches.append((bytes(r["value"])[:80], expected, got))
    return mismatches


def test_hand_made_cases(spark):
    configure(spark)
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CASES)], "msg_id long, value binary")
    rows = routing.classify_messages(df).collect()
    assert _compare([r.asDict() for r in rows]) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table_matches_brute_force(spark, scale):
    configure(spark)
    path = f"{tables(scale)}/sales_messages.parquet"
    df = spark.read.parquet(path)
    rows = [r.asDict() for r in routing.classify_messages(df).select(
        "value", "product", "sales", "raw_message", "error").collect()]
    assert len(rows) == pq.read_metadata(path).num_rows
    assert _compare(rows) == []
