"""Find benchmark items inside documents, word for word or nearly so.

Each document is read through windows as long as the items. A window is summarised by a
64-bit SimHash of its runs of five words; an index over four 16-bit parts finds every item
whose SimHash differs in at most 19 bits, since one of the parts then differs in at most 4.
The weighted share of common runs decides, exactly, for the items found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.text import Words, bound_batches, row_shingles, word_chunks

RUN_WORDS = 5
SIMILARITY = 0.8
PARTS, PART_BITS, PART_RADIUS = 4, 16, 4
RADIUS = PARTS * (PART_RADIUS + 1) - 1
ITEMS_AT_ONCE = 5_000  # items whose texts a pass over the documents carries
CHARACTERS_AT_ONCE = 20_000_000

_FLIPS = np.array([sum(1 << b for b in bits) for n in range(PART_RADIUS + 1) for bits in combinations(range(PART_BITS), n)])
_BITS = np.arange(64, dtype=np.uint64)


def simhash(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One fingerprint per row of run codes: each bit is the weighted majority of the runs'."""
    votes = np.zeros((len(codes), 64))
    for i in range(codes.shape[1]):
        votes += np.where((codes[:, i, None] >> _BITS) & np.uint64(1), weights[:, i, None], -weights[:, i, None])
    return ((votes > 0).astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


class ItemIndex:
    """Items whose runs have the same number of words, ready for look-ups."""

    def __init__(self, ids: list, words: list[np.ndarray], runs: list[np.ndarray]) -> None:
        self.ids, self.size = ids, np.array([len(w) for w in words])
        self.counts = [Counter(r.tolist()) for r in runs]
        held = Counter(c for counts in self.counts for c in counts)
        # A run in many items says less about each of them.
        self.known = np.array(sorted(held), np.uint64)
        self.rarest = 1 + np.log(len(ids))
        self.weight = 1 + np.log(len(ids) / np.array([held[c] for c in self.known.tolist()]))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.known & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        self.sizes, of_size = np.unique(self.size, return_inverse=True)
        self.in_size = np.zeros((len(self.known), len(self.sizes)), bool)  # whether an item of that size holds the run
        for r, s in zip(runs, of_size, strict=True):
            self.in_size[np.searchsorted(self.known, r), s] = True
        self.total = np.array([self.weigh(r)[0].sum() for r in runs])
        self.print = np.concatenate([simhash(r[None], self.weigh(r)[0][None]) for r in runs])
        self.parts = []
        for p in range(PARTS):
            value = self._part(self.print, p)
            order = np.argsort(value, kind="stable")
            self.parts.append((order, np.searchsorted(value[order], np.arange((1 << PART_BITS) + 1))))

    @staticmethod
    def _part(prints: np.ndarray, p: int) -> np.ndarray:
        return ((prints >> np.uint64(p * PART_BITS)) & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)

    def weigh(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each run, and its place among the runs of items (-1: in none)."""
        weight, known = np.full(len(codes), self.rarest), np.full(len(codes), -1)
        at = np.flatnonzero(self.maybe[(codes & np.uint64(len(self.maybe) - 1)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.known, codes[at]), len(self.known) - 1)
        hit = self.known[place] == codes[at]
        weight[at[hit]], known[at[hit]] = self.weight[place[hit]], place[hit]
        return weight, known

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """Items whose fingerprint differs in at most RADIUS bits."""
        some = []
        for p, (order, start) in enumerate(self.parts):
            value = int(self._part(fingerprint, p)) ^ _FLIPS
            for v in value[start[value + 1] > start[value]]:
                some.append(order[start[v]:start[v + 1]])
        some = np.unique(np.concatenate(some)) if some else np.zeros(0, int)
        return some[np.bitwise_count(self.print[some] ^ fingerprint) <= RADIUS]

    def similarity(self, item: int, codes: np.ndarray, weights: np.ndarray) -> float:
        """Weight of the runs that a window and an item share, over that of all their runs."""
        mine, window = self.counts[item], Counter(codes.tolist())
        weight = dict(zip(codes.tolist(), weights.tolist(), strict=True))
        both = sum(weight[c] * min(n, mine[c]) for c, n in window.items() if c in mine)
        return both / (self.total[item] + weights.sum() - both)


@lru_cache(maxsize=4)
def _indexes(items: tuple) -> list[tuple[int, ItemIndex]]:
    """An index for each run length: items of fewer than five words are one run of all their words."""
    column = pa.array([text for _, text in items], pa.string())
    by_run: dict[int, tuple[list, list, list]] = {}
    for words in word_chunks(column):
        runs, offset = row_shingles(words, RUN_WORDS)
        for i in range(words.last - words.first):
            own = words.code[words.row[i]:words.row[i + 1]]
            if len(own):
                ids, all_words, all_runs = by_run.setdefault(min(RUN_WORDS, len(own)), ([], [], []))
                ids.append(items[words.first + i][0])
                all_words.append(own)
                all_runs.append(runs[offset[i]:offset[i + 1]])
    return [(run, ItemIndex(*found)) for run, found in by_run.items()]


def leaks_in(words: Words, run: int, index: ItemIndex, least: float) -> Iterator[tuple[int, object, int, int, float]]:
    """(row, item id, first word, words, similarity): the best window of each item in each row.

    Windows are skipped only if the runs they share with items of their size weigh too little
    for any of these.
    """
    codes, offset = row_shingles(words, run)
    weights, known = index.weigh(codes)
    held = np.flatnonzero(known >= 0)
    for row in np.unique(np.searchsorted(offset, held, side="right") - 1):
        own, weight = codes[offset[row]:offset[row + 1]], weights[offset[row]:offset[row + 1]]
        if words.row[row + 1] - words.row[row] < run:
            continue
        place = known[offset[row]:offset[row + 1]]
        in_size = index.in_size[place] & (place >= 0)[:, None]
        best: dict[int, tuple[float, int, int]] = {}
        for i in np.flatnonzero(in_size.any(0)):
            size = index.sizes[i]
            shared = np.concatenate([[0], np.cumsum(np.where(in_size[:, i], weight, 0))])
            width = min(size - run + 1, len(own))
            needed = least * index.total[index.size == size].min()
            start = np.flatnonzero(shared[width:] - shared[:-width] >= needed - 1e-9)
            for part in np.array_split(start, len(start) // 2000 + 1):
                at = part[:, None] + np.arange(width)
                for first, fingerprint in zip(part, simhash(own[at], weight[at]) if len(part) else (), strict=True):
                    for item in index.near(fingerprint):
                        if index.size[item] == size:
                            s = index.similarity(item, own[first:first + width], weight[first:first + width])
                            if s >= least and s > best.get(item, (0, 0, 0))[0]:
                                best[item] = (s, int(first), int(width + run - 1))
        for item, (s, first, size) in best.items():
            yield words.first + int(row), index.ids[item], first, size, s


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, start, n_words and similarity for each benchmark item in each document.

    start and n_words give the most similar window in words. An item counts as found where
    the window's weighted runs match for at least ``least``. Null and empty texts, on either
    side, match nothing; repeated rows are answered once each; items with a null id keep it.
    Columns other than the id and the text are not read.

    The items are the query set: they travel to the tasks in passes of a bounded size, so a
    large benchmark means more passes over the documents, not more memory.
    """
    bound_batches(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("text is not null")
    rows, characters = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = 1 + max(rows // ITEMS_AT_ONCE, characters // CHARACTERS_AT_ONCE)
    id_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type[0]}, item_id {id_type[1]}, start long, n_words long, similarity double"
    out = None
    for n in range(passes):
        some = tuple(map(tuple, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()))

        def run(batches: Iterator[pa.RecordBatch], some: tuple = some) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [leak for words in word_chunks(batch.column(1)) for length, index in _indexes(some)
                         for leak in leaks_in(words, length, index, least)]
                row, item, start, size, similarity = zip(*found, strict=True) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()), pa.array(similarity, pa.float64())],
                    names=["doc_id", "item_id", "start", "n_words", "similarity"])

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        out = part if out is None else out.unionByName(part)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    found = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark)
    return docs.join(found.select(F.col("doc_id").alias("leaked")).distinct(), key == F.col("leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
