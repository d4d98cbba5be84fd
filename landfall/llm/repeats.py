"""Removal of repeated passages by recompression.

Each round names runs of equal symbols, and then pairs of neighbours, by hashes. The same words get
the same names in every document, whatever surrounds them, but for a symbol at either end. After
some rounds a passage that occurs twice therefore shares its inner symbols, which stand for several
words each. Spark counts those of the whole corpus; only windows whose inner symbols are all shared
can be repeats, and these are compared in full.

Documents are packed into chunks, written once. What a chunk asks about its symbols or windows is
dealt by their value to tasks that see all chunks, each value once, and the answers are joined to
the chunk again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import WordNumbers, mix, words_of
from landfall.session import new_workspace

ROUNDS = 3
#: Shorter symbols occur everywhere and aren't asked about.
LEAST_WORDS = 3
CHUNK_BYTES = 8 << 20
#: Chunks whose questions make up one group of values.
CHUNKS_PER_GROUP = 16
#: Chunks that one task can number.
CHUNKS_PER_TASK = 1 << 32

CHUNKS = "chunk long, content binary"
QUESTIONS = "part int, chunk long, keys binary, docs binary"
ANSWERS = "chunk long, keys binary"
# Stands for a null doc_id, which comes before all others.
NO_ID = -(1 << 63)
KEPT = "doc_id long, n_words long, n_removed long, kept string"


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many documents each, named by the task's number and a running one."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    name = TaskContext.get().partitionId() * CHUNKS_PER_TASK

    def pack(name: int, part: pa.RecordBatch) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
            writer.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                          names=["chunk", "content"])

    for batch in batches:
        sizes = np.cumsum([0, *(value.as_buffer().size if value.is_valid else 0 for value in batch.column(1))])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + CHUNK_BYTES, side="right")) - 1)
            yield pack(name, batch.slice(start, end - start))
            start, name = end, name + 1


class Chunk:
    """Documents in ascending order of doc_id, with their words as numbers, end to end."""

    def __init__(self, content: bytes, numbers: WordNumbers):
        table = pa.ipc.open_stream(content).read_all().sort_by("doc_id")
        self.doc_ids = table.column("doc_id").to_numpy()
        self.texts = table.column("text")
        found = [numbers.of(words_of(text.as_py())) for text in self.texts]
        self.sizes = np.array([len(words) for words in found])
        self.ends = np.cumsum(self.sizes)
        self.words = np.concatenate(found)
        self.first = np.zeros(len(self.words) + 1, bool)  # words that start a document
        self.first[self.ends - self.sizes] = True

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window within one document."""
        left = np.repeat(self.ends, self.sizes) - np.arange(len(self.words))
        hashes, covered = self.words, 1
        while 2 * covered <= length:
            hashes, covered = mix(hashes[: max(0, len(hashes) - covered)], hashes[covered:]), 2 * covered
        last = max(0, len(self.words) - length + 1)
        starts = np.flatnonzero(left[:last] >= length)
        return starts, mix(hashes[starts], hashes[starts + length - covered])

    def symbols(self, length: int) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
        """Names and word counts of the symbols after all rounds, and a test of windows by them.

        The test takes window starts and marks of symbols; it tells which windows have no marked
        symbol among those that do not depend on what surrounds the window.
        """
        names, at, total = self.words, np.arange(len(self.words)), len(self.words)
        levels = []
        for round_number in range(ROUNDS):
            first = self.first[at]
            head = np.concatenate(([True], (names[1:] != names[:-1]) | first[1:]))[: len(names)]
            runs = np.flatnonzero(head)
            lengths = np.diff(np.append(runs, len(names)))
            base, at, first = names[runs], at[runs], first[runs]
            names = np.where(lengths > 1, mix(base, lengths.astype(np.uint64)), base)
            # A hash puts each symbol on the left or the right; left and right neighbours join. A run
            # goes by its symbol, so its length at a passage's end doesn't matter.
            right = (mix(base, np.full(len(base), round_number, np.uint64)) >> np.uint64(40)) & np.uint64(1) == 1
            joined = np.concatenate((~right[:-1] & right[1:] & ~first[1:], [False]))[: len(names)]
            names = np.where(joined, mix(names, np.append(names[1:], names[:1])), names)
            kept = np.concatenate(([True], ~joined[:-1]))[: len(names)]
            names, at = names[kept], at[kept]
            levels.append(at)

        def unmarked(starts: np.ndarray, marks: np.ndarray) -> np.ndarray:
            begin, end = starts, starts + length
            for level in levels:
                starts_here = np.zeros(total + 1, np.int64)
                starts_here[level] = 1
                index = np.cumsum(starts_here) - 1  # symbol of each word
                following = np.append(level, total)
                # The symbols at both ends may differ elsewhere.
                begin, end = following[index[begin] + 1], np.maximum(level[index[end - 1]], 1)
            before = np.concatenate(([0], np.cumsum(marks)))
            low, high = index[np.minimum(begin, total - 1)], index[np.minimum(end, total) - 1] + 1
            return (begin >= end) | (before[high] - before[np.minimum(low, high)] == 0)

        return names, np.diff(np.append(at, total)), unmarked


def questions(chunk: int, keys: np.ndarray, docs: np.ndarray | None, parts: int) -> pa.RecordBatch:
    """Distinct keys, dealt to parts by value; docs holds the document of each."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    keys, docs = keys[order], docs[order] if docs is not None else None
    return pa.RecordBatch.from_arrays([
        pa.array(range(parts), pa.int32()), pa.array([chunk] * parts, pa.int64()),
        pa.array([keys[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
        pa.array([docs[a:b].tobytes() if docs is not None else b"" for a, b in zip(ends, ends[1:])], pa.binary())],
        names=["part", "chunk", "keys", "docs"])


def answered(asked: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, its keys that others have too; with docs, only if an earlier document has them."""
    keys = [np.frombuffer(row, np.uint64) for row in asked["keys"]]
    every = np.concatenate(keys)
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    docs = np.frombuffer(b"".join(asked["docs"]), np.int64)
    # Of equal doc_ids, the one in the chunk of the smaller name is the earlier for all keys alike.
    order = np.lexsort((asked["chunk"].to_numpy()[owner], docs, every)) if len(docs) else np.argsort(every, kind="stable")
    same = every[order][1:] == every[order][:-1]
    told = np.zeros(len(every), bool)
    told[order[1:]] = same
    if not len(docs):
        told[order[:-1]] |= same
    ends = np.searchsorted(owner[told], np.arange(1, len(keys)))
    return pd.DataFrame({"chunk": asked["chunk"], "keys": [k.tobytes() for k in np.split(every[told], ends)]})


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the words left, joined by single spaces.

    ``docs`` has doc_id and text; other columns are left out. A window is ``length`` words in a row
    of one document. Every word of a window is removed if the same words already start earlier: in
    a document of smaller doc_id, or before in the same one. A null doc_id comes before all others,
    and rows of equal doc_id follow each other in the order they are read. Windows are judged on the
    texts as they came. A null text has no words. Windows are compared as 64-bit hashes.
    """
    spark = docs.sparkSession
    path = f"{new_workspace(spark, 'repeats')}/chunks"
    (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
     .mapInArrow(packed, CHUNKS).write.parquet(path))
    chunks = spark.read.parquet(path)
    parts = 1 + chunks.count() // CHUNKS_PER_GROUP

    def over(rows: DataFrame, work: Callable[..., pa.RecordBatch | None], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = WordNumbers()
            for batch in batches:
                for row in range(batch.num_rows):
                    name, content, *told = (column[row].as_py() for column in batch.columns)
                    told = np.unique(np.frombuffer(b"".join(told[0] or []), np.uint64)) if told else None
                    yield work(name, Chunk(content, numbers), told)
        return rows.mapInArrow(run, schema)

    def ask_symbols(name: int, chunk: Chunk, _: None) -> pa.RecordBatch:
        names, sizes, _ = chunk.symbols(length)
        return questions(name, np.unique(names[sizes >= LEAST_WORDS]), None, parts)

    def ask_windows(name: int, chunk: Chunk, shared: np.ndarray) -> pa.RecordBatch:
        names, sizes, unmarked = chunk.symbols(length)
        found, times = np.unique(names, return_counts=True)
        alone = np.setdiff1d(found[times == 1], shared, assume_unique=True)
        starts, hashes = chunk.windows(length)
        if len(starts):
            possible = unmarked(starts, (sizes >= LEAST_WORDS) & np.isin(names, alone))
            starts, hashes = starts[possible], hashes[possible]
        hashes, first = np.unique(hashes, return_index=True)
        return questions(name, hashes, chunk.doc_ids[np.searchsorted(chunk.ends, starts[first], side="right")], parts)

    def remove(name: int, chunk: Chunk, earlier: np.ndarray) -> pa.RecordBatch:
        starts, hashes = chunk.windows(length)
        repeated = np.ones(len(starts), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        starts = starts[repeated | np.isin(hashes, earlier)]
        change = np.bincount(starts, minlength=len(chunk.words) + 1) - np.bincount(starts + length, minlength=len(chunk.words) + 1)
        gone = np.cumsum(change)[:-1] > 0
        kept = []
        for text, start, end in zip(chunk.texts, chunk.ends - chunk.sizes, chunk.ends):
            words = words_of(text.as_py())
            kept.append(b" ".join(words if not gone[start:end].any() else
                                  [word for word, out in zip(words, gone[start:end].tolist()) if not out]).decode("utf-8"))
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[np.concatenate(([0], chunk.ends))])
        return pa.RecordBatch.from_arrays([pa.array(chunk.doc_ids), pa.array(chunk.sizes), pa.array(removed), pa.array(kept)],
                                          names=["doc_id", "n_words", "n_removed", "kept"])

    def told(asked: DataFrame) -> DataFrame:
        answers = asked.where("length(keys) > 0").groupBy("part").applyInPandas(answered, ANSWERS)
        answers = answers.where("length(keys) > 0").groupBy("chunk").agg(F.collect_list("keys").alias("told"))
        return chunks.join(answers, "chunk", "left").select("chunk", "content", "told")

    shared = told(over(chunks, ask_symbols, QUESTIONS))
    return over(told(over(shared, ask_windows, QUESTIONS)), remove, KEPT).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
