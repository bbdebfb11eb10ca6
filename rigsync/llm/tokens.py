"""Token ids of whole texts from a public tokenizer file, with each distinct word encoded once.

The tokenizer splits at white space before it looks up anything, so the ids of a text are
the ids of its words in order. Words repeat a lot: a table of recently seen words, held per
Python worker and bounded in size, turns most of the work into array look-ups.
"""

from __future__ import annotations

import string
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

from rigsync.llm.text import Words, word_chunks

SLOTS = 1 << 20
POOL = 1 << 23
LONGEST = 64  # bytes; longer words are encoded each time
MARKS = string.punctuation.replace("'", "")


def byte_letters() -> dict[int, str]:
    """The letter that a byte-level vocabulary writes for each byte: itself where it prints,
    else the next unused letter from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TokenTable:
    """Word code to token ids, a direct-mapped table that forgets on collision."""

    def __init__(self, path: str, pool: int = POOL) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.marks: dict[str, list[int]] = {"": []}
        self.code = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int64)
        self.size = np.zeros(SLOTS, np.int64)
        self.pool = np.zeros(pool, np.uint32)
        self.used = 0

    def encode(self, word: str) -> list[int]:
        """Ids of one word. Letters followed by marks, the common case, are two vocabulary
        look-ups; anything else goes through the whole tokenizer."""
        core = word.rstrip(MARKS)
        if core.isascii():
            plain = core.lower()
        else:
            plain = "".join(map(str.lower, unicodedata.normalize("NFC", core)))
        if not plain.isalpha():
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if not plain.isascii():
            plain = plain.encode().decode("latin-1").translate(self.letters)
        marks = word[len(core):]
        if marks not in self.marks:
            if len(self.marks) > 10_000:
                self.marks = {"": []}
            self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return [t.id for t in self.tokenizer.model.tokenize(plain)] + self.marks[marks]

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk's words, and the offset of each word in them."""
        slot = (words.code & np.uint64(SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero((self.code[slot] != words.code) | (words.end - words.start > LONGEST))
        at, size = self.at[slot], self.size[slot]
        if len(missing):
            _, pick, back = np.unique(words.code[missing], return_index=True, return_inverse=True)
            found = [self.encode(words.bytes_of(i).decode()) for i in missing[pick]]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            if self.used + counts.sum() > len(self.pool):
                if self.used:  # full: forget all words and encode the whole chunk anew
                    self.code[:] = 0
                    self.used = 0
                    return self.ids(words)
                self.pool = np.zeros(int(counts.sum()), np.uint32)
            place = self.used + np.cumsum(counts) - counts
            self.pool[self.used:self.used + counts.sum()] = np.fromiter(
                (i for ids in found for i in ids), np.uint32, int(counts.sum()))
            self.used += int(counts.sum())
            at[missing], size[missing] = place[back], counts[back]
            self.code[slot[missing]], self.at[slot[missing]], self.size[slot[missing]] = (
                words.code[missing], at[missing], size[missing])
        return _gather(self.pool, at, size), np.concatenate([[0], np.cumsum(size)])


def _gather(pool: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate pool[at[i] : at[i] + size[i]] for every i."""
    total = int(size.sum())
    return pool[np.repeat(at - (np.cumsum(size) - size), size) + np.arange(total)]


@lru_cache(maxsize=2)
def token_table(path: str) -> TokenTable:
    return TokenTable(path)


def token_ids(column: pa.Array | pa.ChunkedArray, path: str):
    """Yield the uint32 token ids of every row of a text column (null: none), in row order."""
    table = token_table(path)
    for words in word_chunks(column):
        ids, offset = table.ids(words)
        edge = offset[words.row]
        for i in range(words.last - words.first):
            yield ids[edge[i]:edge[i + 1]]
