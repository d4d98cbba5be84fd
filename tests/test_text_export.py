import collections

import pyarrow.parquet as pq
import pytest
from landfall.plans import text_export
from tests.conftest import tables


def _lines(text):
    if text is None or text == "":
        return []
    *ended, last = text.split("\n")
    return [p[:-1] if p.endswith("\r") else p for p in ended] + ([last] if last else [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upper_case_export_matches_python(spark, scale):
    docs = pq.read_table(f"{tables(scale)}/documents.parquet", columns=["text"]).to_pylist()
    want = collections.Counter(line.upper() for d in docs for line in _lines(d["text"]))
    got = collections.Counter(r.value for r in text_export.text_uppercase_export(spark, tables(scale)).collect())
    assert got == want
