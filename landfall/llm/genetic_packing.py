"""Best-fit packing by a grouping genetic algorithm on islands.

Pieces of equal length can stand in for each other, so the whole corpus is a table of how many pieces
each length has, and a packing is a list of bins, each a set of lengths with a number of copies. That
stays small at any size of the corpus. Islands improve packings of this table: a child takes whole
well-filled bins from one parent, keeps what bins of the other parent it still can, and the pieces
left over go where they fit best. After each epoch the best packings migrate to all islands. In the
end every piece looks up its place in the best packing by its length and its number.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.encoding import worker_encoder
from landfall.session import shared_dir

ISLANDS = 4
EPOCHS = 3
#: Packings on an island, and children of an epoch.
POPULATION = 4
CHILDREN = 8

#: A bin is its (length, copies) pairs, longest first; a packing counts its bins.
Bin = tuple[tuple[int, int], ...]
Packing = dict[Bin, int]

OWN = ("_part", "_number", "_place")


def used(content: Bin) -> int:
    return sum(length * times for length, times in content)


def worth(content: Bin) -> tuple[int, int]:
    """Full bins of few pieces are the best to keep: small pieces are more useful for filling others."""
    return used(content), -sum(times for _, times in content)


def best_fit(packing: Packing, left: dict[int, int], capacity: int) -> Packing:
    """The packing with the pieces of ``left`` (length: number), longest first, where least room stays.

    Equal bins are filled together: a piece put into the tightest bin makes it tighter still, so it
    takes as many pieces of the length as fit before the next one gets any.
    """
    rooms: dict[int, list[tuple[Bin, int]]] = {}
    free = 0  # a bit for each room that some bin has
    for content, copies in packing.items():
        room = capacity - used(content)
        rooms.setdefault(room, []).append((content, copies))
        free |= 1 << room
    for length in sorted(left, reverse=True):
        number = left[length]
        while number:
            fitting = free >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                content, copies = rooms[room].pop()
            else:
                room, content, copies = capacity, (), number
            each = min(number, room // length)
            filled = min(copies, number // each)
            number -= each * filled
            rest = room - each * length
            rooms.setdefault(rest, []).append(((*content, (length, each)), filled))
            free |= 1 << rest
            if copies > filled and content:
                rooms[room].append((content, copies - filled))
            elif content and not rooms[room]:
                free &= ~(1 << room)
    out: Packing = {}
    for bins in rooms.values():
        for content, copies in bins:
            content = tuple(sorted(content, reverse=True))
            out[content] = out.get(content, 0) + copies
    return out


def child(one: Packing, other: Packing, counts: dict[int, int], capacity: int, dice: random.Random) -> Packing:
    """Crossover: fullest bins of ``other`` enter whole, bins of ``one`` stay if their pieces are still free."""
    left, out = dict(counts), {}

    def keep(content: Bin, copies: int) -> None:
        copies = min(copies, min(left[length] // times for length, times in content))
        if copies:
            out[content] = out.get(content, 0) + copies
            for length, times in content:
                left[length] -= times * copies

    share, worst = dice.uniform(0.2, 0.8), dice.uniform(0, 0.9)
    for content in sorted(other, key=worth, reverse=True)[: 1 + int(share * len(other))]:
        if dice.random() < 0.5:
            keep(content, other[content])
    bins = sorted(one, key=worth, reverse=True)
    for content in bins[: max(1, int((1 - worst) * len(bins)))]:  # the worst are always packed anew
        keep(content, one[content])
    return best_fit(out, {length: number for length, number in left.items() if number}, capacity)


def cost(packing: Packing, capacity: int) -> tuple[int, int]:
    """Number of bins, then their evenness: at the same number, one empty bin is worth more than many half full."""
    return sum(packing.values()), -sum(copies * used(content) ** 2 for content, copies in packing.items())


def fewest(counts: dict[int, int], capacity: int) -> int:
    """No packing has fewer bins: by all tokens, and by the pieces of which no two fit together."""
    return max(-(-sum(length * number for length, number in counts.items()) // capacity),
               sum(number for length, number in counts.items() if 2 * length > capacity))


def evolve(seed: int, elite: list[Packing], counts: dict[int, int], capacity: int) -> Packing:
    """The best packing of an island after an epoch that starts with the elite of all islands."""
    dice, least = random.Random(seed), fewest(counts, capacity)
    people = list(elite)
    while len(people) < POPULATION:  # newcomers pack the lengths in two random halves
        first = {length: number for length, number in counts.items() if dice.random() < 0.5}
        rest = {length: number for length, number in counts.items() if length not in first}
        people.append(best_fit(best_fit({}, first, capacity), rest, capacity))
    people.sort(key=lambda packing: cost(packing, capacity))
    for _ in range(CHILDREN):
        if cost(people[0], capacity)[0] <= least:
            break
        one, other = dice.sample(people[: POPULATION], 2)
        people = sorted([*people, child(one, other, counts, capacity, dice)], key=lambda packing: cost(packing, capacity))[: POPULATION]
    return people[0]


def best_packing(spark: SparkSession, counts: dict[int, int], capacity: int) -> Packing:
    """The best packing that the islands find; they stop early at a packing that can't be improved."""
    elite: list[Packing] = []
    for epoch in range(EPOCHS):
        if elite and cost(elite[0], capacity)[0] <= fewest(counts, capacity):
            break
        sent = spark.sparkContext.broadcast((elite[: POPULATION], counts))
        islands = spark.sparkContext.parallelize(range(ISLANDS), ISLANDS)
        found = islands.map(lambda island: evolve(epoch * ISLANDS + island, *sent.value, capacity)).collect()
        elite = sorted([*found, *elite[:1]], key=lambda packing: cost(packing, capacity))
    return elite[0]


def places(packing: Packing) -> tuple[np.ndarray, ...]:
    """Where pieces go, by length and number: arrays of (key, first bin, pieces of the length in each, offset).

    A key is the length and the number of the first piece that a row holds for; keys ascend.
    """
    rows, given, first = [], Counter(), 0
    for content, copies in packing.items():
        offset = 0
        for length, times in content:
            rows.append(((length << 44) + given[length], first, times, offset))
            given[length] += times * copies
            offset += times * length
        first += copies
    return tuple(np.array(column, np.int64) for column in zip(*sorted(rows)))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset, the place of each in as few sequences of ``capacity`` as were found.

    ``pieces`` has length, from 1 to ``capacity``; all other columns stay, and existing ones of the
    new names are replaced. Sequences are filled from offset 0 without gaps. Repeated rows are packed
    each for itself; an empty table gives no rows.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    pieces = pieces.drop("sequence_id", "offset", *OWN).checkpoint()
    columns = pieces.columns
    # Pieces of a length are counted in the parts they are stored in, so a common length is spread.
    pieces = pieces.withColumn("_part", F.spark_partition_id())
    parts = pieces.groupBy("length", "_part").count().checkpoint()
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # capacity rows at most
    if not counts:
        return pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    table = spark.sparkContext.broadcast(places(best_packing(spark, counts, capacity)))

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_number"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(F.lit(0))) - 1
    numbered = pieces.withColumn("_place", within).join(parts, ["length", "_part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        keys, first, times, offset = table.value
        lengths, numbers = lengths.to_numpy(np.int64), numbers.to_numpy(np.int64)
        at = np.searchsorted(keys, (lengths << 44) + numbers, side="right") - 1
        numbers = numbers - (keys[at] & ((1 << 44) - 1))
        return pd.DataFrame({"sequence_id": first[at] + numbers // times[at], "offset": offset[at] + numbers % times[at] * lengths})

    return (numbered.withColumn("_place", place(F.col("length"), F.col("_number") + F.col("_place")))
            .select(*columns, "_place.sequence_id", "_place.offset"))


def pieces_of(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as token ids, cut only if longer than ``capacity``: doc_id, piece, start, length and ids.

    ``docs`` has doc_id and text; other columns are left out. ``tokenizer`` is the content of a tokenizer
    file. Every document ends with ``end_id``, so a null or empty text makes one piece of one id. ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = worker_encoder(content.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()).tobytes() + end
                rows += [(doc_id, start // capacity, start, min(capacity, len(ids) // 4 - start), ids[4 * start: 4 * (start + capacity)])
                         for start in range(0, len(ids) // 4, capacity)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")
