"""Remove passages that an earlier document, or an earlier place, already holds.

Equal windows of words must meet in one task without every document meeting every other.
Each window is therefore sent where its anchor, the smallest hash of five words in it, is
sent; equal windows have equal anchors. A task joins the segments that it gets into a text,
builds a compressed full-text index over it (a wavelet matrix over the Burrows-Wheeler
transform) and streams the segments through it backwards: the interval of suffixes that
start with the words read so far says where else they stand, and once it has grown to a
whole window, whether one of those places comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.text import Words, bound_batches, mix, shingles, word_chunks

WINDOW = 20
ANCHOR_WORDS = 5
SHARD_WORDS = 1 << 19
CROWDED = 20_000  # places of one anchor beyond which its windows are dealt out by their own hash
CODE_BYTES = 6


class WaveletMatrix:
    """Counts of a symbol before a position, from one packed bit per symbol and level."""

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        text = text.astype(np.int32)
        self.size, self.levels = len(text), max(1, int(symbols - 1).bit_length())
        self.bits, self.ones, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (text & np.int32(1 << level)) != 0
            packed = np.packbits(bit, bitorder="little")
            packed = np.pad(packed, (0, 8 * (self.size // 64 + 1) - len(packed))).view(np.uint64)
            self.bits.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32))
            self.zeros.append(int(self.size - np.count_nonzero(bit)))
            text = np.concatenate([text[~bit], text[bit]])

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Follow each symbol's bits down from a place; differences between places are counts."""
        place = place.astype(np.int64)
        for k, level in enumerate(reversed(range(self.levels))):
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.ones[k][block] + np.bitwise_count(self.bits[k][block] & below)
            place = np.where((symbol >> level) & 1, self.zeros[k] + ones, place - ones)
        return place


class TextIndex:
    """Suffixes of a text, sorted by their first ``depth`` symbols, searched backwards."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        """``text`` holds dense symbols; the largest ones may serve as separators."""
        n = len(text)
        rank, known, order = text.astype(np.int64), 1, None
        ranks = {1: rank}
        while known < depth:
            step = min(known, depth - known)
            rank, order = self._longer(ranks[known], ranks[known], step, n)
            known += step
            ranks = {known: rank}
            if known == depth - 1:
                self.shorter = rank
            elif known < depth - 1 and 2 * known >= depth:
                self.shorter, _ = self._longer(rank, rank, depth - 1 - known, n)
        self.order = order
        sorted_rank = rank[order]
        self.first = np.searchsorted(sorted_rank, sorted_rank, side="left")
        # The interval of the first depth - 1 symbols around each suffix.
        sorted_rank = self.shorter[order]
        self.wide = np.searchsorted(sorted_rank, sorted_rank, side="left"), np.searchsorted(sorted_rank, sorted_rank, side="right")
        symbols = int(text.max()) + 1
        self.matrix = WaveletMatrix(text[order - 1], symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.start = self.matrix.descend(np.arange(symbols), np.zeros(symbols, np.int64))

    @staticmethod
    def _longer(left: np.ndarray, right: np.ndarray, step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the symbols of ``left`` followed by those of ``right``, which start ``step`` later; the text is a ring."""
        bits = n.bit_length()  # three numbers of so many bits fit one integer, and integers sort fast
        packed = np.sort((((left << bits) | np.roll(right, -step)) << bits) | np.arange(n))
        order = packed & ((1 << bits) - 1)
        new = np.concatenate([[0], np.cumsum(np.diff(packed >> bits) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        return rank, order

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with a symbol and then go on as those from low to high do."""
        base = self.before[symbol] - self.start[symbol]
        return base + self.matrix.descend(symbol, low), base + self.matrix.descend(symbol, high)


def repeated_windows(code: np.ndarray, offset: np.ndarray, place: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each word of the segments, whether the window that starts there also starts at a smaller place.

    ``code`` has the words of all segments, ``offset`` where each begins and ``place`` the
    order of each word's place in the corpus. Segments have at least ``window`` words.
    """
    size = np.diff(offset)
    names = np.sort(code)
    names = names[np.flatnonzero(np.diff(names, prepend=~names[:1]))]
    text = np.searchsorted(names, code)
    ends = offset[1:] + np.arange(len(size))  # each segment ends with a separator of its own rank
    joined = np.empty(len(text) + len(size), np.int64)
    is_end = np.zeros(len(joined), bool)
    is_end[ends] = True
    joined[~is_end], joined[is_end] = text, len(names)
    index = TextIndex(joined, window)
    where = np.full(len(joined), np.iinfo(np.int64).max)
    where[~is_end] = place
    group = np.flatnonzero(np.diff(index.first, prepend=-1))
    earliest = np.zeros(len(joined), np.int64)
    earliest[group] = np.minimum.reduceat(where[index.order], group)

    out = np.zeros(len(code), bool)
    order = np.argsort(-size, kind="stable")
    live, at = order, offset[1:][order] - 1  # all segments are read at once, each from its last word
    low, high = np.zeros(len(order), np.int64), np.full(len(order), len(joined))
    for read in range(1, int(size.max()) + 1):
        count = np.searchsorted(-size[order], -read, side="right")  # segments that still have words
        live, at, low, high = live[:count], at[:count], low[:count], high[:count]
        if read > window:  # forget the last word, so that a whole window is matched again
            low, high = index.wide[0][low], index.wide[1][low]
        low, high = index.extend(text[at], low, high)
        if read >= window:
            out[at] = earliest[low] < place[at]
        at = at - 1
    return out


def segments(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first window, windows, anchor) of the runs of consecutive windows with the same anchor place."""
    none = np.zeros(0, np.int64)
    count = len(words.code) - window + 1
    if count <= 0:
        return none, none, none, none.astype(np.uint64)
    runs = shingles(words.code, ANCHOR_WORDS)
    width = window - ANCHOR_WORDS + 1
    # Sliding minimum with its leftmost place, by doubling.
    least, at, known = runs, np.arange(len(runs)), 1
    while known < width:
        step = min(known, width - known)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        known += step
    row = np.searchsorted(words.row, np.arange(count), side="right") - 1
    whole = np.arange(count) + window <= words.row[row + 1]
    begins = whole.copy()
    begins[1:] &= (at[1:] != at[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
    first = np.flatnonzero(begins)
    number = np.cumsum(begins) - 1
    windows = np.bincount(number[whole], minlength=len(first))
    return row[first], first, windows, least[first]


def _spans(row: np.ndarray, start: np.ndarray, windows: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(document key, packed starts and numbers of repeated windows), one per row that has any."""
    order = np.argsort(row, kind="stable")
    row, packed = row[order], np.stack([start[order], windows[order]], 1).astype(np.int32)
    cuts = np.flatnonzero(np.diff(row, prepend=-1))
    for a, b in zip(cuts, np.append(cuts, len(row))[1:], strict=True):
        yield int(keys[row[a]]), packed[a:b].tobytes()


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """document key, text -> one row per segment: its anchor, the document key and its first word."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for words in word_chunks(batch.column(1)):
            row, first, _, anchor = segments(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(keys[words.first + row]), pa.array((first - words.row[row]).astype(np.int32))],
                names=["anchor", "key", "first"])


SEGMENTS = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()),
                      ("codes", pa.binary()), ("spans", pa.binary())])


def _shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """key, doc_id, text, shared -> the words of the segments whose anchors stand elsewhere too.

    Of equal segments in a chunk only the earliest goes on, with its words; the others are
    known to repeat and go on as places, one row per document.
    """
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1).fill_null(np.iinfo(np.int64).max).to_numpy()
        shared = batch.column(3)
        found = []
        for words in word_chunks(batch.column(2)):
            row, first, windows, anchor = segments(words)
            start = first - words.row[row]
            rows = np.unique(row)
            keep, crowded = np.zeros(len(row), bool), np.zeros(len(row), bool)
            lows, highs = np.searchsorted(row, rows), np.searchsorted(row, rows, side="right")
            for r, a, b in zip(rows.tolist(), lows.tolist(), highs.tolist(), strict=True):
                firsts = shared[words.first + r].values
                if firsts is not None:
                    firsts = firsts.to_numpy()
                    place = np.searchsorted(start[a:b], np.where(firsts < 0, ~firsts, firsts)) + a
                    keep[place], crowded[place] = True, firsts < 0
            single = np.flatnonzero(keep & crowded)
            keep &= ~crowded
            whole = shingles(words.code, WINDOW)
            # Windows around a crowded anchor are segments of their own.
            count = windows[single]
            each = np.repeat(first[single] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            row = np.concatenate([row[keep], np.repeat(row[single], count)])
            anchor = np.concatenate([anchor[keep], whole[each]])
            first, windows = np.concatenate([first[keep], each]), np.concatenate([windows[keep], np.ones(len(each), np.int64)])
            if not len(row):
                continue
            # At most 35 words: the first and the last window hold them all.
            same = mix(whole[first] * np.uint64(3) + mix(whole[first + windows - 1]) + windows.astype(np.uint64))
            start, doc = first - words.row[row], words.first + row
            order = np.lexsort((start, ids[doc], same))
            new = np.diff(same[order], prepend=~same[order][:1]) != 0
            head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            again = (ids[doc[order]] != ids[doc[head]]) | (start[order] != start[head])
            found += [(None, key, None, None, None, spans) for key, spans in
                      _spans(doc[order[again]], start[order[again]], windows[order[again]], keys)]
            data = words.code.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()
            for i in order[~again].tolist():
                a = int(first[i]) * CODE_BYTES
                found.append((int(anchor[i]) - (1 << 64 if anchor[i] >> np.uint64(63) else 0), int(keys[doc[i]]), int(ids[doc[i]]), int(start[i]),
                              data[a:a + (int(windows[i]) + WINDOW - 1) * CODE_BYTES], None))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), SEGMENTS, strict=True)], schema=SEGMENTS)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments in order of anchor, words and place -> key, spans of repeated windows.

    The first of equal segments goes into the index; the others repeat it and need no search.
    Segments gather until a shard is full and its last anchor is complete.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    head = (None, 0, 0)
    for batch in batches:
        known = batch.column("anchor").is_null()
        if (passed := batch.filter(known)).num_rows:
            yield passed.select(["key", "spans"])
        batch = batch.filter(pc.invert(known)) if passed.num_rows else batch
        if batch.num_rows:
            codes, key, doc, first = (batch.column(c) for c in ("codes", "key", "doc_id", "first"))
            same = np.concatenate([[codes[0].as_py() == head[0]], pc.equal(codes.slice(1), codes.slice(0, len(codes) - 1)).to_numpy(zero_copy_only=False)])
            at = np.maximum.accumulate(np.where(same, -1, np.arange(len(same))))
            doc, first = doc.to_numpy(), first.to_numpy()
            head_doc, head_first = np.where(at < 0, head[1], doc[at]), np.where(at < 0, head[2], first[at])
            again = np.flatnonzero(same & ((doc != head_doc) | (first != head_first)))
            if len(again):
                windows = pc.binary_length(codes).to_numpy()[again] // CODE_BYTES - WINDOW + 1
                found = list(_spans(np.arange(len(again)), first[again], windows, key.to_numpy()[again]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["key", "spans"])
            head = codes[-1].as_py(), int(head_doc[-1]), int(head_first[-1])
            batch = batch.filter(pa.array(~same | (doc == head_doc) & (first == head_first)))
        while batch.num_rows:
            anchor = batch.column("anchor").to_numpy()
            length = pc.binary_length(batch.column("codes")).to_numpy() // CODE_BYTES
            full = np.searchsorted(size + np.cumsum(length), SHARD_WORDS)
            last = held[-1].column("anchor")[-1].as_py() if held else anchor[0]
            change = np.flatnonzero(np.diff(anchor, prepend=last) != 0)
            change = change[change >= full]
            cut = int(change[0]) if len(change) else len(anchor)
            if cut:
                held.append(batch.slice(0, cut))
                size += int(length[:cut].sum())
            if len(change):
                yield _search_shard(held)
                held, size = [], 0
            batch = batch.slice(cut)
    if held:
        yield _search_shard(held)


def _search_shard(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    key, doc, first = (table[c].to_numpy() for c in ("key", "doc_id", "first"))
    codes = table["codes"].to_pylist()
    size = np.array([len(c) // CODE_BYTES for c in codes])
    wide = np.zeros((int(size.sum()), 8), np.uint8)
    wide[:, :CODE_BYTES] = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, CODE_BYTES)
    offset = np.concatenate([[0], np.cumsum(size)])
    inside = np.arange(offset[-1]) - np.repeat(offset[:-1], size)
    _, rank = np.unique(doc, return_inverse=True)
    place = np.repeat((rank.astype(np.int64) << 32) + first, size) + inside
    again = np.flatnonzero(repeated_windows(wide.view(np.uint64)[:, 0], offset, place))
    # Neighbouring windows of a segment make one span.
    segment = np.searchsorted(offset, again, side="right") - 1
    new = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
    count = np.diff(np.append(new, len(again)))
    row = segment[new]
    found = list(_spans(row, first[row] + inside[again[new]], count, key))
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], names=["key", "spans"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text, list of spans -> doc_id, the text of the words that stay, n_words, n_removed."""
    for batch in batches:
        texts, total, removed = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            gone = 0
            if spans.is_valid:
                span = np.frombuffer(b"".join(spans.as_py()), np.int32).reshape(-1, 2)
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, span[:, 0], 1)
                np.add.at(edge, span[:, 0] + span[:, 1] + WINDOW - 1, -1)
                stays = np.cumsum(edge[:-1]) == 0
                gone = len(words) - int(stays.sum())
                total.append(len(words))
                words = list(compress(words, stays.tolist()))
            else:
                total.append(len(words))
            texts.append(b" ".join(words))
            removed.append(gone)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                         names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_words and n_removed for each row of ``docs``.

    A word goes if a window of 20 consecutive words over it also starts earlier: in a row
    with a smaller doc_id, or before in a row with the same one. Windows are judged on the
    input. ``text`` has the words that stay, joined by single spaces. Words are runs of
    characters other than the space and the ASCII controls 9 to 13. A null text has no words,
    a null doc_id counts as the largest, and rows that repeat a row, id included, don't make
    each other go. Other columns are not read.

    Words are compared by 48-bit codes, 20 in a row; anchors that only one place has are
    ruled out before any text moves. Windows around an anchor with very many places are dealt
    out by their own hash, so no task gets more than its share.
    """
    bound_batches(docs.sparkSession)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = keyed.select("key", "text").mapInArrow(_anchors, "anchor long, key long, first int")
    often = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = (places.join(often.select(F.struct("anchor").alias("of"), (F.col("n") > CROWDED).alias("crowded")), F.struct("anchor") == F.col("of"))
              .groupBy("key").agg(F.collect_set(F.when(F.col("crowded"), F.bitwise_not("first")).otherwise(F.col("first"))).alias("shared"))
              .select(F.col("key").alias("of"), "shared"))
    found = (keyed.join(shared, F.col("key") == F.col("of"), "left").where("shared is not null").select("key", "doc_id", "text", "shared")
             .mapInArrow(_shared_segments, "anchor long, key long, doc_id long, first int, codes binary, spans binary"))
    spans = (found.repartition(F.coalesce("anchor", "key")).sortWithinPartitions("anchor", "codes", "doc_id", "first").mapInArrow(_search, "key long, spans binary")
             .groupBy("key").agg(F.collect_set("spans").alias("spans")).select(F.col("key").alias("of"), "spans"))
    return keyed.join(spans, F.col("key") == F.col("of"), "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_out, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a checksum of the rest."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
