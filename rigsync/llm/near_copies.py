"""Group near copies of documents by order min-hash sketches and banded alignment.

A sketch takes the two runs of five words with the smallest hashes, each labelled with how
often it occurred before, and keeps the order in which they stand in the text. Two texts
share a sketch with a probability that follows their edit similarity, not just their set of
words. Texts that share one are candidates; aligning their words within a band decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.links import checkpointed, components, release
from rigsync.llm.text import Words, bound_batches, mix, row_shingles, word_chunks

RUN_WORDS = 5
SKETCHES = 20
SIMILARITY = 0.8
PARITIES = 4096
COARSE_PARITIES = 1024  # the same bits folded, which rule out most pairs faster
PART_TEXTS = 4096  # larger buckets are compared in parts of about so many texts
ROWS_AT_ONCE = 16  # texts of a block compared with all others of it in one step
PART_ROWS = 100_000  # rows of ids that a task writes at least, where there are more tasks than a few per core
FEW_TEXTS = 500_000  # so many 16-byte codes are sent to every task at most

_SEEDS = np.random.default_rng(11).integers(0, 2**63, (SKETCHES, 2)).astype(np.uint64) | np.uint64(1)
_TOP = np.uint64(2**64 - 1)


def _occurrence_labelled(code: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Make repeats of a run within its row distinct by their number."""
    order = np.lexsort((code, row))
    first = np.ones(len(code), bool)
    first[1:] = (code[order][1:] != code[order][:-1]) | (row[order][1:] != row[order][:-1])
    at = np.arange(len(code))
    number = np.empty(len(code), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(number > 0, mix(code + number * np.uint64(0x9E3779B97F4A7C15)), code)


def order_min_hashes(words: Words, sketches: int = SKETCHES) -> np.ndarray:
    """One row of sketches per text; a text without words has zeros."""
    code, offset = row_shingles(words, RUN_WORDS)
    out = np.zeros((words.last - words.first, sketches), np.uint64)
    full = np.flatnonzero(np.diff(offset))
    if not len(full):
        return out
    size = np.diff(offset)[full]
    start = offset[:-1][full]
    row = np.repeat(np.arange(len(full)), size)
    code = _occurrence_labelled(code, row)
    for i, (shift, factor) in enumerate(_SEEDS[:sketches]):
        hashed = (code ^ shift) * factor
        least = np.minimum.reduceat(hashed, start)
        at = np.flatnonzero(hashed == least[row])
        hashed[at] = _TOP
        first = np.full(len(full), len(code))
        np.minimum.at(first, row[at], at)
        second = np.minimum.reduceat(hashed, start)
        at = np.flatnonzero(hashed == second[row])
        later = np.full(len(full), -1)
        np.maximum.at(later, row[at], at)
        before = first < later
        out[full, i] = mix(np.where(before, least, second) * np.uint64(3) + mix(np.where(before, second, least))) + np.uint64(i)
    return out


def edit_distance_within(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` words must be inserted, deleted or replaced to turn a into b.

    Only cells within ``most`` of the diagonal can lie on such an alignment, so one column of
    that band is held in the bits of an integer and updated at once.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    same = a[:len(b)] == b
    head = int(np.argmin(same)) if len(b) and not same.all() else len(b)
    a, b = a[head:], b[head:]
    if len(b):
        same = a[len(a) - len(b):][::-1] == b[::-1]
        tail = int(np.argmin(same)) if not same.all() else len(b)
        a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not len(b) or len(a) <= most:
        return len(a) <= most
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << (2 * most + 1)) - 1
    last = 1 << (len(a) - len(b) + most)
    cost = len(a) - len(b)
    up, down = full ^ ((1 << (most + 1)) - 1), 0  # where a cell is one more, or one less, than the cell above
    up >>= 1
    up |= 1 << (2 * most)
    for j, word in enumerate(b.tolist()):
        match = where.get(word, 0)
        match = (match >> (j - most) if j >= most else match << (most - j)) & full
        level = ((((match & up) + up) ^ up) | match | down) & full
        right = down | (full & ~(level | up))
        left = level & up
        if not level & last:
            cost += 1
            if cost > most:
                return False
        up = left | (full & ~((level >> 1) | right))
        down = (level >> 1) & right
    return True


def similar(a: pa.Array, b: pa.Array, least: float = SIMILARITY) -> np.ndarray:
    """Whether the words of two texts match for at least ``least`` of the longer one, pair by pair."""
    out, held = [], {}
    for side, column in (("a", a), ("b", b)):
        held[side] = [w.code[w.row[i]:w.row[i + 1]] for w in word_chunks(column) for i in range(w.last - w.first)]
    for x, y in zip(held["a"], held["b"], strict=True):
        out.append(edit_distance_within(x, y, int((1 - least) * max(len(x), len(y)) + 1e-9)))
    return np.array(out, bool)


def word_parities(words: Words) -> np.ndarray:
    """COARSE_PARITIES and then PARITIES bits per text: whether it has an odd number of words with each remainder of their code.

    Repeats of a word count as words of their own, or two of them would cancel out. A word that
    is inserted or deleted turns one bit, and one that is replaced at most two.
    """
    rows = words.last - words.first
    row = np.repeat(np.arange(rows), np.diff(words.row))
    code = _occurrence_labelled(words.code, row)
    out = np.zeros((rows, (COARSE_PARITIES + PARITIES) // 64), np.uint64)
    for bits, first in ((COARSE_PARITIES, 0), (PARITIES, COARSE_PARITIES // 64)):
        at = (code % np.uint64(bits)).astype(np.int64)
        np.bitwise_xor.at(out, (row, first + at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
    return out.view(np.int64)


def _led(members: DataFrame, least: float) -> DataFrame:
    """Each member of a bucket with the text that leads it, where they are in different groups and their lengths allow a match."""
    lead = members.where("may_lead").groupBy("sketch").agg(
        F.max_by(F.struct("text_code", "component", "words"), F.struct("weight", "text_code")).alias("lead"))
    return members.join(lead.select(F.struct("sketch").alias("of"), "lead"), F.struct("sketch") == F.col("of")).where(
        (F.col("component") != F.col("lead.component"))
        & (F.least("words", "lead.words") >= least * F.greatest("words", "lead.words") - 1e-6)
    ).select("sketch", "text_code", F.col("lead.text_code").alias("first"))


def _link_members(members: DataFrame, aligned: Callable[[DataFrame], DataFrame], least: float, parts: int) -> DataFrame | None:
    """node and component of the texts that align with a leader of one of their buckets; None if no two do.

    ``members`` has text_code, words and weight for each sketch that texts share. The most
    central text leads: the one whose buckets hold the most texts. All others are compared
    with it, so a bucket costs as many pairs as it has texts. Where a leader has found copies,
    the most central text of the groups without a turn leads next.
    """
    groups = None
    members = members.withColumns({"component": F.col("text_code"), "may_lead": F.lit(True)})
    while True:
        met = _led(members, least).coalesce(parts).checkpoint()
        links = aligned(met.select("text_code", "first").distinct()).checkpoint()
        if links.isEmpty():
            return groups
        groups = components(links if groups is None else groups.union(links), lambda edges: checkpointed(edges, parts))
        found = met.join(links.select(F.struct("text_code", "first").alias("pair")), F.struct("text_code", "first") == F.col("pair"), "left_semi")
        placed = lambda rows, code: rows.join(groups.select(F.struct("node").alias("of"), F.col("component").alias("own")), F.struct(code) == F.col("of"), "left")
        led = placed(found.groupBy("sketch").agg(F.first("first").alias("first")), "first").select(
            F.struct("sketch").alias("in"), F.coalesce("own", "first").alias("leader"))
        members = placed(members.join(led, F.struct("sketch") == F.col("in")), "text_code").select(
            "sketch", "text_code", "words", "weight", F.coalesce("own", "text_code").alias("component"),
            (F.col("may_lead") & (F.coalesce("own", "text_code") != F.col("leader"))).alias("may_lead")).coalesce(parts).checkpoint()
        met = found = led = None  # or the round's shuffles stay on disk during the next
        release(members)


def pairs_in_block(block: pa.Table, least: float) -> pa.Table:
    """text_code and first: texts of a block that are in different groups and that their lengths and parities allow to align.

    A block holds the texts of one part of a sketch, or of two whose texts are compared with each
    other. A pair that shares several sketches is left to the smallest.
    """
    block = block.sort_by("text_code")
    column = lambda name: block[name].combine_chunks()
    words, part, group = column("words").to_numpy(), column("part").to_numpy(), column("component").dictionary_encode().indices.to_numpy()
    odd, coarse = column("parities").flatten().to_numpy().reshape(len(block), -1), COARSE_PARITIES // 64
    sketch, two_parts = block["sketch"][0].as_py(), block["low"][0] != block["high"][0]
    # Two texts of different groups are never both in the largest one.
    largest = group == np.bincount(group).argmax()
    few, every = np.flatnonzero(~largest), np.arange(len(block))
    bits = np.ascontiguousarray(odd[:, :coarse].T)
    found = []
    for start in range(0, len(few), ROWS_AT_ONCE):
        a = few[start:start + ROWS_AT_ONCE, None]
        # An edit mends one word too many, one too few or one of each, so twice the edits are no fewer than the words
        # that differ and the difference in length.
        most = 2 * np.floor((1 - least) * np.maximum(words[a], words) + 1e-9) - np.abs(words[a] - words)
        turned = np.zeros(most.shape, np.uint16)
        for of_word in bits:
            turned += np.bitwise_count(of_word[a] ^ of_word)
        near = (group[a] != group) & (turned <= most) & (largest | (a < every))
        if two_parts:
            near &= part[a] != part
        i, b = np.nonzero(near)
        a, most = a[i, 0], most[i, b]
        near = np.bitwise_count(odd[a, coarse:] ^ odd[b, coarse:]).sum(1, dtype=np.int64) <= most
        found += zip(np.minimum(a, b)[near].tolist(), np.maximum(a, b)[near].tolist(), strict=True)
    held = {i: set(block["sketches"][i].as_py()) for i in {i for pair in found for i in pair}}
    found = [(a, b) for a, b in found if min(held[a] & held[b]) == sketch]
    return pa.table({name: column("text_code").take(pa.array([pair[k] for pair in found], pa.int64())) for name, k in (("text_code", 1), ("first", 0))})


def _pairs_left(members: DataFrame, groups: DataFrame | None, parities: DataFrame, least: float) -> DataFrame:
    """text_code and first: texts that share a sketch and may align, but are in different groups.

    The texts of a sketch are dealt into parts of bounded size, and each two parts are compared
    as a block. Only pairs that may match are written and aligned.
    """
    members = members.withColumn("component", F.col("text_code"))
    if groups is not None:
        members = members.drop("component").join(groups.select(F.struct("node").alias("of"), "component"), F.struct("text_code") == F.col("of"), "left").select(
            "sketch", "text_code", "words", F.coalesce("component", "text_code").alias("component"))
    mixed = (members.groupBy("sketch").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select(F.struct("sketch").alias("of"), F.ceil(F.col("n") / PART_TEXTS).cast("int").alias("parts")))
    rows = members.join(mixed, F.struct("sketch") == F.col("of")).select(
        "sketch", "text_code", "words", "component", "parts", F.pmod(F.xxhash64("text_code"), "parts").cast("int").alias("part"))
    held = rows.groupBy("text_code").agg(F.collect_set("sketch").alias("sketches")).join(parities, "text_code")
    blocks = (rows.join(held.select(F.struct("text_code").alias("of"), "sketches", "parities"), F.struct("text_code") == F.col("of")).drop("of")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other"))
    return blocks.groupBy("sketch", "low", "high").applyInArrow(lambda block: pairs_in_block(block, least), "text_code binary, first binary")


def group_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, text_code, group_id, group_size and kept for each row of ``docs``.

    Rows with the same text, or whose words align for at least ``least`` of the longer text,
    share a group, also by way of others. group_id is the smallest doc_id in the group (null
    if it has none) and kept marks its row; where that row is repeated, every repeat is
    marked. A null text counts as empty, and texts without words only match the same text.
    Other columns are not read.

    Equal texts are compared once. A text is compared with the most central text of each
    sketch, and of each pair of neighbouring sketches, that it shares; then with all others
    there that are not in its group yet.
    """
    bound_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    coded = docs.select("doc_id", F.unhex(F.md5(text)).alias("text_code"), text.alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size, odd = [], [], [np.zeros((0, (COARSE_PARITIES + PARITIES) // 64), np.int64)]
            for w in word_chunks(batch.column(2)):
                odd.append(word_parities(w))
                rows += order_min_hashes(w).view(np.int64).tolist()
                size += np.diff(w.row).tolist()
            odd = np.concatenate(odd)
            parities = pa.ListArray.from_arrays(np.arange(len(odd) + 1, dtype=np.int32) * odd.shape[1], odd.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(rows, pa.list_(pa.int64())), parities],
                                             names=["doc_id", "text_code", "words", "sketches", "parities"])

    rows = coded.mapInArrow(sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_code binary, words long, sketches array<bigint>, parities array<bigint>").checkpoint()
    texts = rows.where(F.exists("sketches", lambda s: s != 0)).groupBy("text_code").agg(F.min("words").alias("words"), F.min("sketches").alias("sketches"))
    parities = rows.groupBy("text_code").agg(F.min("parities").alias("parities"))
    pairs_of = F.transform("sketches", lambda s, i: F.xxhash64(s, F.col("sketches")[(i + 1) % SKETCHES], i))
    shared = texts.select("text_code", "words", F.posexplode(F.concat("sketches", pairs_of)).alias("place", "sketch"))
    crowd = shared.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1").select(F.struct("sketch").alias("of"), "n")
    members = shared.join(crowd, F.struct("sketch") == F.col("of")).select("sketch", "text_code", "words", "n", "place").checkpoint()
    parts = 3 * docs.sparkSession.sparkContext.defaultParallelism + members.count() // PART_ROWS
    weight = members.groupBy("text_code").agg(F.sum("n").alias("weight"))
    members = members.drop("n").join(weight, "text_code")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(similar(batch.column(2), batch.column(3), least)))

    def aligned(pairs: DataFrame) -> DataFrame:
        # One copy of each text that is in a pair. Where few are, their codes go to the texts, and no other text moves.
        wanted = pairs.select("text_code").union(pairs.select("first")).distinct().coalesce(parts).checkpoint()
        wanted = F.broadcast(wanted) if wanted.count() <= FEW_TEXTS else wanted
        held = coded.select("text_code", "text").join(wanted, "text_code", "left_semi").groupBy("text_code").agg(F.first("text").alias("text"))
        return (pairs.join(held.withColumnRenamed("text", "a"), "text_code")
                .join(held.select(F.col("text_code").alias("first"), F.col("text").alias("b")), "first")
                .select("text_code", "first", "a", "b").mapInArrow(verify, "text_code binary, first binary"))

    groups = _link_members(members, aligned, least, parts)
    # Texts that share two neighbouring sketches also share each of them.
    single = members.where(F.col("place") < SKETCHES).drop("place")
    links = aligned(_pairs_left(single, groups, parities, least).checkpoint()).checkpoint()
    if not links.isEmpty():
        groups = components(links if groups is None else groups.union(links), lambda edges: checkpointed(edges, parts))
    if groups is None:
        groups = members.select(F.col("text_code").alias("node"), F.col("text_code").alias("component")).limit(0)
    grouped = rows.select("doc_id", "text_code").join(
        groups.select(F.struct("node").alias("of"), "component"), F.struct("text_code") == F.col("of"), "left"
    ).select("doc_id", "text_code", F.coalesce("component", "text_code").alias("component"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_code")
    heads = grouped.groupBy("component").agg(F.min(order).alias("head"), F.count("*").alias("group_size"))
    return grouped.join(heads.select(F.struct("component").alias("of"), "head", "group_size"), F.struct("component") == F.col("of")).select(
        "doc_id", "text_code", F.col("head.doc_id").alias("group_id"), "group_size", (order == F.col("head")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group stays, with all its columns."""
    key = F.struct("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_code"))
    kept = group_near_copies(docs).where("kept").select(F.struct("doc_id", "text_code").alias("kept")).distinct()
    return (docs.select(key.alias("key"), F.struct(*docs.columns).alias("row")).join(kept, F.col("key") == F.col("kept"), "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one of them to keep."""
    return group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_code")
