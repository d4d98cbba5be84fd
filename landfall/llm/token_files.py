"""Token files: ids ranked by frequency, in one to four bytes each, with the lengths kept apart.

A file is a row of a Parquet table and holds documents of consecutive doc_id. Its ids are numbered
by how often the file has them, so that most take one byte. Control bytes hold the lengths of four
numbers each, apart from the data bytes, so a table lookup decodes whole arrays at once. Each file
has its own list of ids and can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.encoding import worker_encoder

#: Ids in a file; it closes with the document that reaches this number.
FILE_IDS = 4 << 20

#: part and first order the files; doc_ids, lengths and vocabulary are arrays of whole numbers.
FILES = "part int, first long, n long, doc_ids binary, lengths binary, vocabulary binary, control binary, data binary"

#: Which of four numbers' bytes are present, for each control byte.
PRESENT = np.array([[[byte <= (control >> 2 * place & 3) for byte in range(4)] for place in range(4)]
                    for control in range(256)])


def encode(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    groups = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    control = (groups << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) <= extra[:, None]].tobytes()


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n integers that ``encode`` was given."""
    present = PRESENT[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[present] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")


def write(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Writes the ids of all documents, each with ``end_id`` after it, in ascending order of doc_id.

    ``docs`` has doc_id and text; other columns are left out. A null text counts as an empty one and
    a null doc_id comes first, as -1. Equal rows are written each for itself. ``tokenizer`` is the
    content of a tokenizer file.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(content.value), np.array([end_id], np.uint32)
        doc_ids, found, total, part = [], [], 0, 0

        def file() -> pa.RecordBatch:
            ids = np.concatenate([x for row in found for x in (row, end)])
            counts = np.bincount(ids)
            vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
            ranks = np.zeros(len(counts), np.uint32)
            ranks[vocabulary] = np.arange(len(vocabulary), dtype=np.uint32)
            lengths = np.array([len(row) + 1 for row in found], np.int64)
            row = (part, doc_ids[0], len(ids), np.array(doc_ids, np.int64).tobytes(), lengths.tobytes(),
                   vocabulary.tobytes(), *encode(ranks[ids]))
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5])],
                names=["part", "first", "n", "doc_ids", "lengths", "vocabulary", "control", "data"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder(text.as_py())
                doc_ids.append(doc_id)
                found.append(ids)
                total += len(ids) + 1
                if total >= FILE_IDS:
                    yield file()
                    doc_ids, found, total, part = [], [], 0, part + 1
        if doc_ids:
            yield file()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, FILES).write.option(
        "compression", "uncompressed").parquet(path)


def read(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary = np.frombuffer(row["vocabulary"], "<u4")
                ids = vocabulary[decode(row["control"], row["data"], row["n"])]
                lengths = np.frombuffer(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[end - n: end]) for n, end in zip(lengths.tolist(), ends.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["first"]] * n, pa.int64()), pa.array([row["part"]] * n, pa.int32()),
                     pa.array(np.frombuffer(row["doc_ids"], np.int64)), pa.array(ends - lengths), pa.array(lengths),
                     pa.array(checks, pa.int64())],
                    names=["first", "part", "doc_id", "within", "n_tokens", "ids_crc32"])

    # A row for each file, so one ordered pass gives where it starts.
    before = Window.orderBy("first", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("first", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = files.select("part", "first", "n", "doc_ids", "lengths", "vocabulary", "control", "data").mapInArrow(
        run, "first long, part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["first", "part"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
