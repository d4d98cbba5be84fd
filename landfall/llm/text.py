"""Words of a text, for tasks that run Python and for expressions that stay in the JVM.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Words kept in a worker's table of word numbers before it starts afresh.
REMEMBERED_WORDS = 400_000


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words as UTF-8 (``bytes.split`` splits at exactly the six white-space characters)."""
    return text.encode("utf-8").split() if text else []


class WordNumbers(dict):
    """A 64-bit number for each word, the same in every worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash two arrays of 64-bit numbers into one; the order of the two matters."""
    with np.errstate(over="ignore"):
        x = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + (left >> np.uint64(29)))
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def shingles(numbers: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the distinct runs of ``size`` words, ascending; of the whole text if it is shorter."""
    if not len(numbers):
        return numbers
    size = min(size, len(numbers))
    last = len(numbers) - size + 1
    out = numbers[:last] + np.uint64(size)
    for i in range(1, size):
        out = mix(out, numbers[i: i + last])
    return np.unique(out >> np.uint64(1))  # the same order as signed integers
