"""Importance resampling towards a target distribution, with bit-sliced weights.

Texts are bags of hashed words and word pairs. A bucket's gain is the logarithm of how much more
often the target has it than the corpus; a document's weight is the mean gain of its features.
The sums are exact and take no multiplication: a document's counts are cut into planes of one bit for
each bucket, and so are the gains, apart by sign. Two planes meet by AND; the number of common bits
times a power of two is their share of the sum. Noise from a hash turns the order by weight into a
draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import shared_dir

BUCKETS = 10_000
#: Bytes of a plane: a bit for each bucket, in whole 64-bit numbers.
PLANE = 8 * -(-BUCKETS // 64)
#: Documents whose planes are made at once.
TOGETHER = 32

# Letters A to Z in lower case; every other ASCII character that is no digit or letter parts words.
LOWERED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a text in UTF-8, and the bucket of each word and of each two words in a row."""
    words = text.translate(LOWERED).split() if text else []
    single = list(map(crc32, words))
    # The checksum of "a b" goes on from that of "a".
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    numbers = np.fromiter((*single, *pairs), np.int64, max(0, 2 * len(words) - 1))
    return len(words), numbers % BUCKETS


def planes(numbers: np.ndarray) -> list[np.ndarray]:
    """The bits of rows of BUCKETS whole numbers, lowest first, each plane as 64-bit integers."""
    out = []
    while numbers.any():
        bits = np.packbits((numbers & 1).astype(bool), axis=1)
        out.append(np.pad(bits, ((0, 0), (0, PLANE - bits.shape[1]))).view(np.uint64))
        numbers = numbers >> 1
    return out


def weighted_sums(counts: list[np.ndarray], more: list[np.ndarray], less: list[np.ndarray]) -> np.ndarray:
    """Sum of count times gain for each document, from the planes of counts and of either sign's gains."""
    total = np.zeros(len(counts[0]) if counts else 0, np.int64)
    for sign, gains in ((1, more), (-1, less)):
        for i, count in enumerate(counts):
            for j, gain in enumerate(gains):
                total += sign * (np.bitwise_count(count & gain).sum(axis=1, dtype=np.int64) << (i + j))
    return total


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of a table; each task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the floored mean gain of the features, of each document."""
    more, less = planes(np.maximum(gain, 0)[None]), planes(np.maximum(-gain, 0)[None])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                words, buckets = zip(*(feature_buckets(text.as_py()) for text in part.column(1)))
                features = np.array([len(b) for b in buckets], np.int64)
                places = np.repeat(np.arange(len(buckets)) * BUCKETS, features) + np.concatenate(buckets)
                counts = np.bincount(places, minlength=len(buckets) * BUCKETS).reshape(-1, BUCKETS)
                total = weighted_sums(planes(counts), more, less) if features.any() else features
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words, pa.int64()), pa.array(features), pa.array(total // np.maximum(features, 1))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight, score and rank of each document; rank is null unless it is drawn.

    ``docs`` has doc_id and text, ``target`` has text; other columns are left out. ``percent`` of the
    documents with ``least_words`` are drawn, those of the highest scores; ties go to the smaller
    doc_id. A null or empty text has no features and weight 0. Repeated rows are drawn each for itself.
    A null doc_id has no noise, so its score is null and it is never drawn. Empty tables are allowed.
    """
    shared_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs), bucket_counts(target))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((number.cast("double") + 0.5) / 4294967296)))
    scored = weights(docs, gain).withColumn("score", F.col("weight") + noise).checkpoint()

    fit = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    # Scores are thousandths of logarithms, so there are some ten thousand different ones, whatever the size of the corpus.
    levels = scored.where(fit).groupBy("score").count()
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above"))
    drawn = scored.where("n_words >= %d" % least_words).count() * percent // 100
    within = F.row_number().over(Window.partitionBy("score", "fit").orderBy("doc_id"))
    place = F.when(F.col("fit"), F.col("above") + within)
    return (scored.withColumn("fit", fit).join(F.broadcast(levels), "score", "left").withColumn("rank", place)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))
