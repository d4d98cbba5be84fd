"""Ordered look-backs within a key, split by hour so no window holds a whole key.

"The last value before this row" over a key ordered by time is a window
function, and a window puts all rows of one key in one task. These helpers
split the work in two levels: a window within each (key, hour), and a window
over one summary row per (key, hour) that carries the last value of earlier
hours forward. The second window grows with the number of hours the key
spans, not with its rows, so a key holding most of the rows is spread over
its hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, value: str, out: str,
                inclusive: bool = True) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same keys ordered by
    (``ts``, ``tiebreak``), up to and including the row (or strictly before it)."""
    keys = list(keys)
    day = "_lb_slot"
    dated = df.withColumn(day, F.date_trunc("hour", F.col(ts)))
    local = Window.partitionBy(*keys, day).orderBy(ts, tiebreak).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    dated = dated.withColumn("_lb_local", F.last(value, ignorenulls=True).over(local))
    order = F.when(F.col(value).isNotNull(), F.struct(ts, tiebreak))
    days = dated.groupBy(*keys, day).agg(F.max_by(value, order).alias("_lb_day_last"))
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, day, F.last("_lb_day_last", ignorenulls=True).over(earlier).alias("_lb_carry"))
    joined = dated.join(days, [*keys, day], "left")
    return joined.withColumn(out, F.coalesce("_lb_local", "_lb_carry")).drop(day, "_lb_local", "_lb_carry")


def next_time(df: DataFrame, keys: Sequence[str], ts: str, out: str) -> DataFrame:
    """Add ``out``: the next larger ``ts`` within the same keys (rows are distinct per ts)."""
    keys = list(keys)
    day = "_nt_slot"
    dated = df.withColumn(day, F.date_trunc("hour", F.col(ts)))
    dated = dated.withColumn("_nt_local", F.lead(ts).over(Window.partitionBy(*keys, day).orderBy(ts)))
    days = dated.groupBy(*keys, day).agg(F.min(ts).alias("_nt_first"))
    days = days.select(*keys, day, F.lead("_nt_first").over(Window.partitionBy(*keys).orderBy(day)).alias("_nt_next"))
    joined = dated.join(days, [*keys, day], "left")
    return joined.withColumn(out, F.coalesce("_nt_local", "_nt_next")).drop(day, "_nt_local", "_nt_next")


def first_from(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the first non-null ``value`` of the same keys whose ``ts`` is the row's or later.

    Values of one ``ts`` count in their own order.
    """
    keys, slot = list(keys), "_ff_slot"
    back = F.last(value, ignorenulls=True)
    dated = df.withColumn(slot, F.date_trunc("hour", F.col(ts)))
    local = Window.partitionBy(*keys, slot).orderBy(F.col(ts).desc(), F.col(value).desc_nulls_last())
    dated = dated.withColumn("_ff_local", back.over(local.rowsBetween(Window.unboundedPreceding, 0)))
    hours = dated.groupBy(*keys, slot).agg(F.min_by(
        value, F.when(F.col(value).isNotNull(), F.struct(ts, value))).alias(value))
    later = Window.partitionBy(*keys).orderBy(F.col(slot).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, slot, back.over(later).alias("_ff_carry"))
    return (dated.join(hours, [*keys, slot], "left").withColumn(out, F.coalesce("_ff_local", "_ff_carry"))
            .drop(slot, "_ff_local", "_ff_carry"))
