"""Curriculum mixing: documents take training positions by their source's weight over time.

A source's weight is a piecewise linear function of the training time from 0 to 1. Its integral is
the demand for the source's tokens up to that time. Documents of a source stand in a random but
fixed order, end to end on the source's token axis and again for each further epoch; where the
demand reaches a document's start, there its training position lies. Sorting by position mixes
the sources as scheduled, for any number of workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of each source that are summed up on their own, so that a large source is spread.
PARTS = 4096
# Columns of the steps between.
OWN = ("_key", "_place", "_part", "_before", "_inside", "_begin", "_epochs", "_demands", "turn")
#: Weight over time, as (time, factor) in ascending time from 0 to 1.
STEADY = ((0.0, 1.0), (1.0, 1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Tokens to take of each source: ``target``, and ``turn``, the source's number.

    ``sizes`` has a row for each source with its size, source_size. Sources in code point order, null last, take
    the weights in turn and divide ``share`` times all tokens by them. No target exceeds
    ``most_epochs`` times its source's size; the excess goes to the other sources by weight. With
    s = size / weight, sources that reach their limit are those of the smallest s, so one sorted
    pass over the per-source totals finds them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy("place")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes.withColumn("turn", turn).withColumn("weight", weight)
            .withColumn("place", F.struct(F.col("source_size") / F.col("weight"), "turn"))
            .withColumn("limit", F.lit(float(most_epochs)) * F.col("source_size"))
            .withColumn("left", F.lit(float(share)) * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("rate", F.col("left") / F.sum("weight").over(onward))
            # The first source that stays below its limit sets the rate for all after it.
            .withColumn("first", F.min(F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.struct("place", "rate")))
                        .over(everything))
            .withColumn("target", F.when(F.col("place") >= F.col("first.place"), F.col("first.rate") * F.col("weight"))
                        .otherwise(F.col("limit")))
            .select(*sizes.columns, "target", "turn"))


def reached(demand: Column, schedule: Sequence[tuple[float, float]]) -> Column:
    """Time at which the integral of the schedule, scaled to 1 at the end, is ``demand``."""
    pieces, total = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        pieces.append((t0, t1, w0, w1, total))
        total += (t1 - t0) * (w0 + w1) / 2
    out = F.lit(1.0)
    for t0, t1, w0, w1, before in reversed(pieces):
        area = demand * total - before
        slope = (w1 - w0) / (t1 - t0)
        # Solves w0 * x + slope * x * x / 2 = area for the time x since t0.
        # With no weight and no area yet, x is 0.
        x = F.coalesce(F.try_divide(2 * area, w0 + F.sqrt(F.greatest(F.lit(0.0), w0 * w0 + 2 * slope * area))), F.lit(0.0))
        end = before + (t1 - t0) * (w0 + w1) / 2
        out = F.when(demand * total < end, t0 + F.greatest(x, F.lit(0.0))).otherwise(out)
    return out


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2,
        schedules: Sequence[Sequence[tuple[float, float]]] = (STEADY,), seed: int = 0) -> DataFrame:
    """Every document with its source's target and its own training positions.

    ``docs`` has doc_id, source and size (its tokens); other columns are kept. Added are
    source_size, target (tokens to take of the source) and positions: one number from 0 to 1 for
    each time the document is read, none if it is left out. Schedules go to sources in turn, as
    weights do. A null source is a source, a null size counts as 0, and a document without tokens
    is never read. Reruns give the same positions. Documents that are equal in doc_id and source
    stand next to each other in any order.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    docs = (docs.drop("source_size", "target", "positions", *OWN)
            .withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
            .withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("_place", place).withColumn("_part", F.pmod("_place", F.lit(PARTS))))
    parts = docs.groupBy("_key", "_part").agg(F.sum("size").alias("_size"), F.first("source").alias("source"))
    targets = source_targets(parts.groupBy("_key").agg(F.first("source").alias("source"), F.sum("_size").alias("source_size")),
                             weights, share, most_epochs)
    preceding = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    plan = (parts.withColumn("_before", F.coalesce(F.sum("_size").over(preceding), F.lit(0)))
            .drop("_size", "source").join(targets.drop("source"), "_key"))
    within = Window.partitionBy("_key", "_part").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(plan, ["_key", "_part"])
    begin = F.col("_before") + F.col("_inside")
    middle = begin + F.col("size") / 2
    # Read in epoch e if the demand of the whole training reaches the document's middle then.
    epochs = F.when(F.col("size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)

    def reached_by(schedule: Sequence[tuple[float, float]]) -> Column:
        return F.transform("_demands", lambda demand: reached(demand, schedule))

    curve = F.array().cast("array<double>")
    for i, schedule in enumerate(schedules):
        curve = F.when(F.col("turn") % len(schedules) == i, reached_by(schedule)).otherwise(curve)
    return (placed.withColumn("_epochs", F.greatest(epochs, F.lit(0)).cast("int"))
            .withColumn("_begin", begin)
            .withColumn("_demands", F.when(F.col("_epochs") > 0, F.transform(
                F.sequence(F.lit(0), F.col("_epochs") - 1),
                lambda epoch: (F.col("_begin") + epoch * F.col("source_size")) / F.col("target")))
                .otherwise(F.array().cast("array<double>")))
            .withColumn("positions", curve).drop(*OWN))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents as often as they are read, range-sorted by training position."""
    return (mixed.withColumn("position", F.explode("positions")).drop("positions")
            .orderBy("position", "doc_id"))
