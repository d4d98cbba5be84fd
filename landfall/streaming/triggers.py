"""Streaming suppression of repeated marker notifications, with bounded state.

One trigger is kept per marker version ``(bucket, name, generation)``: the
earliest notification by time, then smallest id. Per version the state
holds only that candidate. Once the watermark passes its time, no earlier
notification can still arrive (later-arriving rows behind the watermark are
dropped by Spark), so the candidate is emitted; a tombstone then swallows
further notifications of the same version for ``retention`` and is removed,
so state never grows with the history of the stream.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landfall.operators.landing import marker_events

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run the stateful function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "event_id long, bucket string, name string, generation long, ts timestamp"
STATE_SCHEMA = "event_id long, ts_us long, emitted boolean"


def _micros(value) -> int:
    return int(pd.Timestamp(value).value // 1000)


def _suppress(retention_us: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bucket, name, generation = key
        if state.hasTimedOut:
            event_id, ts_us, emitted = state.get
            if emitted:
                state.remove()
                return
            state.update((event_id, ts_us, True))
            state.setTimeoutTimestamp(max(ts_us // 1000 + retention_us // 1000,
                                          state.getCurrentWatermarkMs() + 1))
            yield pd.DataFrame({"event_id": [event_id], "bucket": [bucket], "name": [name],
                                "generation": [generation],
                                "ts": [pd.Timestamp(ts_us * 1000, unit="ns")]})
            return
        best = state.get if state.exists else None
        if best is not None and best[2]:
            return
        for pdf in batches:
            for event_id, ts in zip(pdf["event_id"], pdf["ts"]):
                cand = (int(event_id), _micros(ts), False)
                if best is None or (cand[1], cand[0]) < (best[1], best[0]):
                    best = cand
        if best is not None:
            state.update(best)
            state.setTimeoutTimestamp(max(best[1] // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    return run


def suppress_duplicate_triggers_stream(notifications: DataFrame, lateness: str,
                                       retention_seconds: int = 86400) -> DataFrame:
    """Streaming form of :func:`landfall.operators.landing.suppress_duplicate_triggers`.

    Spark applies the marker filter before the watermark, so event time
    advances with marker notifications.
    """
    timed = notifications.withWatermark("ts", lateness)
    markers = marker_events(timed).where(F.col("generation").isNotNull())
    return (markers.groupBy("bucket", "name", "generation")
            .applyInPandasWithState(_suppress(retention_seconds * 1_000_000), OUTPUT_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.EventTimeTimeout))
