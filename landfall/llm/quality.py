"""Ordinal quality classifier: a cumulative-link regression on graded documents.

One weight for each hashed feature of a text is shared by all grades; ordered thresholds divide the
sum of weights into grades: P(grade > k) = sigmoid(score - threshold k). The model gives an expected
grade, for ranking, and the tail probability of the better grades, for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import REMEMBERED_WORDS, words_of

#: A feature counts if so many of the sampled documents have it.
LEAST_DOCUMENTS = 4
STEPS = 600
#: After so many, features whose weight is 0 are left out.
SCREENING = 20
RATE = 0.3
#: Pulls weights to 0, so that only words that tell something about grades take part.
SPARSITY = 6e-4

#: Labelled documents that the model is fitted on; fewer only if there are fewer.
SAMPLE = 10_000


def number(feature: bytes) -> int:
    return xxhash.xxh3_64_intdigest(feature) >> 1


def shares(words: list[bytes]) -> list[bytes]:
    """Features of the whole text: one for each tenth of its words that repeats the word before or shouts."""
    same = sum(map(bytes.__eq__, words, words[1:]))
    loud = sum(map(bytes.isupper, words))
    return ([b" same %d" % i for i in range(1, 1 + 10 * same // max(1, len(words)))]
            + [b" loud %d" % i for i in range(1, 1 + 10 * loud // max(1, len(words)))])


def parts(word: bytes) -> tuple[int, ...]:
    """Numbers of a word's features: itself, its first bytes, which inflected forms share, and marks at its end."""
    end = word[-3:]
    marks = (number(b" end " + end),) if end.isascii() and not end[-2:-1].isalnum() and len(end) > 1 else ()
    return number(word), number(b" begin " + word[:4]), *marks


def features(text: str | None) -> np.ndarray:
    """Numbers of the distinct features of a text; presence counts, not frequency."""
    words = words_of(text)
    found = {*chain.from_iterable(map(parts, set(words))), *map(number, shares(words))}
    return np.fromiter(found, np.int64, len(found))


@dataclass
class Model:
    """Weights by feature number, and a threshold below each grade but the lowest."""

    weights: dict[int, float]
    thresholds: list[float]


class Scorer(dict):
    """Scores texts; remembers which of a word's features have a weight, mostly none."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        telling = self[word] = tuple(part for part in parts(word) if part in self.weights)
        return telling

    def score(self, text: str | None) -> float:
        words = words_of(text)
        found = set(chain.from_iterable(set(map(self.__getitem__, set(words)))))
        found.update(f for f in map(number, shares(words)) if f in self.weights)
        return sum(map(self.weights.__getitem__, sorted(found)))


def fit(rows: list[np.ndarray], grades: np.ndarray) -> Model:
    """Fits by gradient steps of a size for each weight, with shrinkage towards 0."""
    top = int(grades.max(initial=0))
    if not rows or top == 0:
        return Model({}, [-50.0] * max(top, 1))
    count = len(rows)
    owner = np.repeat(np.arange(count, dtype=np.int32), [len(r) for r in rows])
    numbers = np.concatenate(rows)
    names = np.unique(numbers)
    index = np.searchsorted(names, numbers).astype(np.int32)
    del numbers
    keep = np.bincount(index, minlength=len(names)) >= LEAST_DOCUMENTS
    column = (np.cumsum(keep, dtype=np.int32) - 1)[index]
    used = keep[index]
    column, owner, names = column[used], owner[used], names[keep]
    weights, past = np.zeros(len(names)), np.full(len(names), 1e-8)
    above = grades[:, None] > np.arange(top)[None, :]
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    thresholds = np.log((1 - share) / share)
    for step_number in range(STEPS):
        if step_number == SCREENING:
            telling = weights != 0
            used = telling[column]
            column, owner = (np.cumsum(telling) - 1)[column[used]], owner[used]
            names, weights, past = names[telling], weights[telling], past[telling]
        scores = np.bincount(owner, weights[column], count)
        tail = 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -50, 50)))
        # Likelihood of a grade: the difference of its neighbouring tails.
        bounds = np.hstack([np.ones((count, 1)), tail, np.zeros((count, 1))])
        at = np.arange(count)
        upper, lower = bounds[at, grades], bounds[at, grades + 1]
        likely = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        gradient = np.bincount(column, (d_upper - d_lower)[owner], len(names)) / count
        past += gradient ** 2
        step = RATE / np.sqrt(past)
        moved = weights + step * gradient
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * SPARSITY, 0)
        for k in range(top):
            slope = (d_lower[grades == k].sum() - d_upper[grades == k + 1].sum()) / count
            thresholds[k] += 2 * slope
        thresholds = np.maximum.accumulate(thresholds)
    kept = np.flatnonzero(weights)
    return Model(dict(zip(names[kept].tolist(), weights[kept].tolist())), thresholds.tolist())


def train(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> Model:
    """Fits the model on ``sample`` documents of ``grades`` (doc_id, grade from 0), chosen by a hash.

    Null grades don't count. Without any graded document every text gets the highest grade.
    """
    chosen = (grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             names=["doc_id", "grade", "features"])

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("grade", pa.int32()), ("features", pa.binary())]))
        found = found.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
        model = fit([np.frombuffer(row.as_buffer(), np.int64) for row in found["features"]], found["grade"].to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array([[*model.weights]], pa.list_(pa.int64())), pa.array([[*model.weights.values()]], pa.list_(pa.float64())),
             pa.array([model.thresholds], pa.list_(pa.float64()))], names=["names", "weights", "thresholds"])

    # The sample is fitted in one task, as its features would fill a driver's memory.
    found = (rows.mapInArrow(extract, "doc_id long, grade int, features binary").repartition(1)
             .mapInArrow(fit_all, "names array<long>, weights array<double>, thresholds array<double>").collect())
    return Model(dict(zip(found[0]["names"], found[0]["weights"])), found[0]["thresholds"]) if found else fit([], np.zeros(0, np.int64))


def grade(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with expected_grade and tails, the probabilities of more than grade 0, 1 and so on.

    A null or empty text has no features and is graded by the thresholds alone. Existing columns
    of these names are replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(weights.value)
        for batch in texts:
            yield pd.Series([scorer.score(text) for text in batch], dtype="float64")

    tails = F.array(*[1 / (1 + F.exp(F.lit(threshold) - F.col("_score"))) for threshold in model.thresholds])
    return (docs.drop("expected_grade", "tails", "_score").withColumn("_score", score("text")).withColumn("tails", tails)
            .withColumn("expected_grade", F.aggregate("tails", F.lit(0.0), lambda total, tail: total + tail)).drop("_score"))
