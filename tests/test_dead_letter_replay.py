"""Repair and replay of dead letters, and streamed sales with catalog columns. All messages are made up for the tests."""

import pytest

from landfall.operators import replay
from landfall.session import configure

LETTERS = [
    ('{"product":"a","sales":1} tail', ("a", 1.0)),
    (' {"product":"x}{\\"","sales":"3.5"}}}', ('x}{"', 3.5)),
    ('{"Product":"b","PRODUCT":"c","sales":2.5}', ("c", 2.5)),
    ('{"product":"d","Product":"e","SALES":null}', ("d", None)),
    ('{"note":"' + "\\u00e9" * 5000 + '","Product":"long","sales":1} {', ("long", 1.0)),
    ('{"a":' * 300 + "1" + "}" * 300, None),
    ('{"product":"a"}', None), ('{"Product":"a","sales":NaN}', None), ("{'product':'a','sales':1}", None),
    ('{"product":"a","Sales":5,"sales":"abc"}', None), ("[1]", None), ("", None), ('{"product":"a","sales":1', None),
]


@pytest.fixture(scope="module")
def letters(spark):
    configure(spark)
    rows = [(i, 0, text, "Malformed JSON") for i, (text, _) in enumerate(LETTERS)] + [(99, 0, '{"product":"a","sales":1} �', "Invalid UTF-8")]
    return spark.createDataFrame(rows, "msg_id long, batch_id int, raw_message string, error string")


def test_two_repairs(letters):
    found = {r.msg_id: r for r in replay.repaired(letters).collect()}
    assert len(found) == len(LETTERS) + 1
    for i, (_, wanted) in enumerate(LETTERS):
        assert (found[i].recovered, found[i]["product"], found[i].sales) == ((True, *wanted) if wanted else (False, None, None)), LETTERS[i][0][:50]
    assert not found[99].recovered
