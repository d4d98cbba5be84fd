"""Token ids of texts by a tokenizer file, with the ids of words already met remembered."""

from __future__ import annotations

import os
import re
import sys
from array import array
from types import ModuleType

import numpy as np

#: Pieces of text whose ids a worker remembers; as many older ones are kept besides.
REMEMBERED_PIECES = 400_000
#: Longer pieces are encoded each time.
LONGEST_PIECE = 64

# Letters that a normalizer changes one by one, if at all, and marks that never join a word before them.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
WORD = re.compile(f"[{LETTERS}]+")

# Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``.

    The driver reads it once and tasks get the content, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_names(text: str) -> str:
    return text.encode("utf-8").decode("latin-1").translate(BYTE_NAMES)


class SpacesInARow(Exception):
    """A piece is empty or has white space at an end, which belongs together with the space before it."""


class Pieces(dict):
    """Ids, as unsigned 32-bit integers in bytes, of each piece of text that follows ``space``."""

    def __init__(self, tokenizer, space: str, spaces_count: bool):
        super().__init__()
        self.encode, self.tokenize, self.space, self.spaces_count = tokenizer.encode, tokenizer.model.tokenize, space, spaces_count
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        # A word has no inner boundary, so the merges apply directly to the names of its bytes.
        self.first, self.names = byte_names(space), {ord(letter): byte_names(normal(letter)) for letter in LETTERS}
        self.marks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        return array("I", self.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            word = piece.rstrip(MARKS)
            if not WORD.fullmatch(word):
                if self.spaces_count and (not piece or piece[0].isspace() or piece[-1].isspace()):
                    raise SpacesInARow
                ids = self.plain(self.space + piece)
            elif len(word) < len(piece):
                ids = self[word] + self.ids_of_marks(piece[len(word):])
            else:
                ids = array("I", [token.id for token in self.tokenize(self.first + word.translate(self.names))]).tobytes()
        if len(piece) <= LONGEST_PIECE:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def ids_of_marks(self, marks: str) -> bytes:
        ids = self.marks.get(marks)
        if ids is None:
            ids = self.plain(marks)
            if len(self.marks) < 10_000 and len(marks) <= 8:
                self.marks[marks] = ids
        return ids


class TextEncoder:
    """Encodes whole texts piece by piece, cut before each single space and around each single line feed.

    BPE tokenizers split a text wherever a space follows something else, so the ids of the pieces
    in a row are the ids of the text. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_str(tokenizer)
        loaded.encode_special_tokens = True
        # Byte-level vocabularies hold the white space between words, word-level ones drop it.
        spaces_count = loaded.encode(" a").ids != loaded.encode("a").ids
        self.at_start = Pieces(loaded, "", spaces_count)
        self.after_space = Pieces(loaded, " ", True) if spaces_count else self.at_start
        self.line_feed = self.at_start.plain("\n")

    def __call__(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; a null text is an empty one."""
        if not text:
            return np.zeros(0, np.uint32)
        try:
            ids = self.line_feed.join(map(self.line, text.split("\n")))
        except SpacesInARow:
            ids = self.at_start.plain(text)
        return np.frombuffer(ids, np.uint32)

    def line(self, line: str) -> bytes:
        first, *others = line.split(" ")
        return self.at_start[first] + b"".join(map(self.after_space.__getitem__, others))


def worker_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this Python worker, which lasts from task to task with the words that it has met."""
    # Functions reach workers by value, with globals of their own for each task; modules stay.
    kept = sys.modules.setdefault("landfall_worker_encoder", ModuleType("landfall_worker_encoder"))
    if getattr(kept, "tokenizer", None) != tokenizer:
        kept.encoder, kept.tokenizer = TextEncoder(tokenizer), tokenizer
    return kept.encoder
