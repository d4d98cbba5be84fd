"""Harmonic packing: documents as token ids in sequences of one length, with little padding.

A document's ids are cut into whole sequences and a rest. The rest is cut on into pieces that fill
the j-th part of a sequence almost exactly; pieces of class j share sequences, always j to each. A
class needs nothing but its own count, so every task packs its documents alone and nothing is
shuffled. What is left in unfilled sequences at a task's end goes together into full ones and, for
the last of it, sequences whose length is a power of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.encoding import worker_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
ARROW = pa.schema([(name, pa.int64()) for name in
                   ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])

#: A piece may leave so small a share of its class's sequences empty before it is cut further.
SPARE = 1 / 64
#: Sequences that one task can number.
SEQUENCES_PER_TASK = 1 << 40
ROWS_PER_BATCH = 4096


def cut(length: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces, each near a whole part of the capacity."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        together = capacity // rest
        piece = rest if capacity - together * rest <= SPARE * capacity else capacity // (together + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class Packer:
    """Fills the sequences of one task; a piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Rows of one sequence."""
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, len(ids), doc_tokens, self.next, offset, ids.tobytes()
            offset += len(ids)
        self.next += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cut(len(ids), self.capacity):
            together = self.capacity // length
            pieces = self.open.setdefault(together, [])
            pieces.append((doc_id, start, len(ids), ids[start: start + length]))
            start += length
            if len(pieces) == together:
                yield from self.close(self.open.pop(together))

    def finish(self) -> Iterator[tuple]:
        """Pieces of sequences that did not fill, end to end in the fewest sequences."""
        left = [piece for together in sorted(self.open) for piece in self.open[together]]
        self.open = {}
        total = sum(len(piece[3]) for piece in left)
        while total:
            room = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
            total -= room
            pieces = []
            while room:
                doc_id, start, doc_tokens, ids = left.pop(0)
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, doc_tokens, ids[room:]))
                    ids = ids[:room]
                pieces.append((doc_id, start, doc_tokens, ids))
                room -= len(ids)
            yield from self.close(pieces)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    ``docs`` has doc_id and text; other columns are left out. ``tokenizer`` is the content of a
    tokenizer file. Every document ends with ``end_id``, so an empty or null text makes one piece
    of one id. ``ids`` holds little-endian unsigned 32-bit integers. Equal rows are packed each for
    itself, and an empty table gives no rows. ``sequence_id`` starts with the task's number.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(content.value)
        packer = Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        end = np.array([end_id], np.uint32)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield from packer.add(doc_id, np.concatenate((encode(text.as_py()), end)))
            yield from packer.finish()

        waiting = []
        for row in rows():
            waiting.append(row)
            if len(waiting) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), ARROW)], schema=ARROW)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), ARROW)], schema=ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
