import random
from datetime import datetime, timedelta

from landfall.operators.ordered import last_before, next_time


def test_last_before_and_next_time_match_python(spark):
    rnd = random.Random(3)
    start = datetime(2024, 3, 1)
    rows = []
    # Made-up rows: one hot key over several days, a small key, repeated times and null values.
    for i in range(400):
        key = "hot" if rnd.random() < 0.8 else "small"
        ts = start + timedelta(minutes=rnd.randrange(0, 60 * 24 * 5, 7))
        value = rnd.choice([None, None, rnd.randrange(100)])
        rows.append((key, ts, i, value))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, v long")
    inc = {r.id: r.out for r in last_before(df, ["k"], "ts", "id", "v", "out").collect()}
    exc = {r.id: r.out for r in last_before(df, ["k"], "ts", "id", "v", "out", inclusive=False).collect()}
    for k, ts, i, _ in rows:
        before = sorted((r for r in rows if r[0] == k and (r[1], r[2]) <= (ts, i)), key=lambda r: (r[1], r[2]))
        seen = [r[3] for r in before if r[3] is not None]
        assert inc[i] == (seen[-1] if seen else None)
        strictly = [r[3] for r in before if r[3] is not None and r[2] != i]
        assert exc[i] == (strictly[-1] if strictly else None)
    distinct = sorted({(k, ts) for k, ts, _, _ in rows})
    times = spark.createDataFrame(distinct, "k string, ts timestamp")
    got = {(r.k, r.ts): r.nxt for r in next_time(times, ["k"], "ts", "nxt").collect()}
    for k, ts in distinct:
        later = [t for kk, t in distinct if kk == k and t > ts]
        assert got[(k, ts)] == (min(later) if later else None)
