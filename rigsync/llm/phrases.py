"""Find phrases whose words occur together far more often than apart.

Words are cut into shards. Each shard gets an index over the Burrows-Wheeler transforms of
its text and of the reversed text, so a phrase is a pair of intervals and can grow by one
word on either side, with the number of its occurrences, without a search. Counts are then
summed across shards by short codes: first those of words and word pairs, then those of
longer phrases in which every pair is frequent. One shard spells each phrase that stays.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsync.llm.text import Words, bound_batches, mix, word_chunks
from rigsync.session import written

LONGEST = 4  # words in a phrase
LEAST_COUNT = 30
TOP = 2000
SHARD_WORDS = 1 << 20
PART_WORDS = 1 << 20  # words of the corpus for each part of the codes, which is summed by itself

# Letters A to Z are read as a to z, and marks that end a piece as a line feed.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[list(b".,;:!?\n\v\f\r")] = 10

SHARD = "shard long, size long, text binary, words string, word_lang binary, langs array<string>, lang_words array<long>"


def _lang_code(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers together, then their second ones and so on, which packs well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _shard(held: list[tuple[Words, np.ndarray, np.ndarray]], langs: list[str]) -> dict:
    """The words of some texts as numbers in one sequence; each piece ends with the number after the last word's."""
    code = np.concatenate([mix(w.code + lang_code) for w, lang_code, _ in held])
    lang = np.concatenate([of for _, _, of in held])
    ends = np.concatenate([_piece_ends(w) for w, _, _ in held])
    _, first, number, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-count, kind="stable")  # small numbers for common words
    first, number = first[common], np.argsort(common)[number]
    place = np.arange(len(code)) + np.cumsum(ends) - ends
    text = np.full(len(code) + int(ends.sum()), len(first))
    text[place] = number
    chunk = np.searchsorted(np.cumsum([len(w.code) for w, _, _ in held]), first, side="right")
    start = np.concatenate([[0], np.cumsum([len(w.code) for w, _, _ in held])])
    words = [held[c][0].bytes_of(i) for c, i in zip(chunk.tolist(), (first - start[chunk]).tolist(), strict=True)]
    return {"shard": secrets.randbits(63), "text": pa.compress(_planes(text.astype(np.uint32)), "zstd", asbytes=True), "size": len(text), "words": b" ".join(words).decode(),
            "word_lang": lang[first].astype("<i4").tobytes(), "langs": langs, "lang_words": np.bincount(lang, minlength=len(langs)).tolist()}


def _piece_ends(words: Words) -> np.ndarray:
    """Whether a mark or the end of the text follows each word."""
    marks = np.cumsum(words.data == 10)
    ends = np.ones(len(words.code), bool)
    ends[:-1] = marks[words.start[1:]] > marks[words.start[:-1]]
    last = words.row[1:][np.diff(words.row) > 0] - 1
    ends[last] = True
    return ends


def _shards(texts: DataFrame, size: int) -> DataFrame:
    """lang, text -> shards of about ``size`` words, whole texts each."""
    schema = pa.schema([("shard", pa.int64()), ("size", pa.int64()), ("text", pa.binary()), ("words", pa.string()), ("word_lang", pa.binary()),
                        ("langs", pa.list_(pa.string())), ("lang_words", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, langs, n = [], {}, 0
        for batch in batches:
            lang = np.array([langs.setdefault(x, len(langs)) for x in batch.column(0).to_pylist()], np.int64)
            code = np.array([_lang_code(x) for x in langs], np.uint64)
            for words in word_chunks(batch.column(1), FOLD):
                if not len(words.code):
                    continue
                of = np.repeat(lang[words.first:words.last], np.diff(words.row))
                held.append((words, code[of], of))
                n += len(words.code)
                if n >= size:
                    yield pa.RecordBatch.from_pylist([_shard(held, list(langs))], schema)
                    held, n = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_shard(held, list(langs))], schema)

    return texts.mapInArrow(run, SHARD)


class _Side:
    """Burrows-Wheeler transform of a sequence whose suffixes are sorted by their first LONGEST numbers."""

    def __init__(self, text: np.ndarray) -> None:
        n, rank, known = len(text), text, 1
        while known < LONGEST:
            pair = (rank << 32) | np.roll(rank, -known)
            order = np.argsort(pair)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
            known *= 2
        self.before = text[order - 1]
        # Where the suffix that is longer by the number before it stands.
        self.longer = np.empty(n, np.int64)
        self.longer[np.sort((self.before << 32) | np.arange(n)) & 0xFFFFFFFF] = np.arange(n)


class PhraseIndex:
    """Phrases of a sequence as intervals that grow to both sides."""

    def __init__(self, text: np.ndarray) -> None:
        """``text`` holds numbers from 0; phrases don't hold the largest one, which ends pieces."""
        self.end = int(text.max())
        self.left, self.right = _Side(text), _Side(text[::-1])
        self.count = np.bincount(text)

    def single(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All phrases of one word: words (a column for each word), left and right interval start, occurrences."""
        low = np.cumsum(self.count) - self.count
        return np.arange(self.end)[:, None], low[:-1], low[:-1], self.count[:-1]

    def grow(self, phrases: tuple, leftwards: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every phrase that is one word longer than one of ``phrases``, on its left or right."""
        words, left, right, count = phrases
        side, low, other = (self.left, left, right) if leftwards else (self.right, right, left)
        start = np.cumsum(count) - count
        phrase = np.repeat(np.arange(len(count)), count)
        at = np.repeat(low - start, count) + np.arange(len(phrase))
        key = (phrase << 32) | side.before[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        phrase, added = key[first] >> 32, key[first] & 0xFFFFFFFF
        low = side.longer[at[order[first]]]
        # In the other direction's order the occurrences lie sorted by the word that was added.
        other = other[phrase] + first - start[phrase]
        count = np.diff(np.append(first, len(key)))
        words = np.column_stack([added, words[phrase]] if leftwards else [words[phrase], added])
        return select((words, *((low, other) if leftwards else (other, low)), count), added != self.end)


def select(phrases: tuple, keep: np.ndarray) -> tuple:
    return tuple(x[keep] for x in phrases)


class _Shard:
    """The phrases of one shard and their codes, in an order that is the same at every call."""

    def __init__(self, row: dict) -> None:
        text = pa.decompress(row["text"], 4 * row["size"], "zstd", asbytes=True)
        self.index = PhraseIndex(_from_planes(text, np.uint32).astype(np.int64))
        self.words, self.langs = row["words"], row["langs"]
        self.lang = np.frombuffer(row["word_lang"], "<i4")
        code = np.concatenate([w.code for w in word_chunks(pa.array([row["words"]]))])
        self.code = mix(code + np.array([_lang_code(x) for x in self.langs], np.uint64)[self.lang])
        single = self.index.single()
        self.short = [single, self.index.grow(single, leftwards=False)]

    def long(self, often: np.ndarray) -> list[tuple]:
        """Phrases of three and four words whose pairs are all frequent; ``often`` says which words and pairs are."""
        pairs = select(self.short[1], often[self.index.end:])
        known = np.append(np.sort(pairs[0][:, 0] << 32 | pairs[0][:, 1]), -1)

        def frequent(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return known[np.searchsorted(known[:-1], a << 32 | b)] == a << 32 | b

        triples = self.index.grow(pairs, leftwards=False)
        triples = select(triples, frequent(triples[0][:, 1], triples[0][:, 2]))
        fours = self.index.grow(triples, leftwards=True)
        return [triples, select(fours, frequent(fours[0][:, 0], fours[0][:, 1]))]

    def dealt(self, phrases: list[tuple], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the phrases, their order, and where each part of the codes begins in it."""
        codes = []
        for words, *_ in phrases:
            code = self.code[words[:, 0]]
            for column in words.T[1:]:
                code = mix(code * np.uint64(3) + self.code[column])
            codes.append(code)
        code = np.concatenate(codes)
        order = np.argsort(code)
        return code, order, np.append(np.searchsorted(code[order], np.arange(parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)), len(code))

    def told(self, phrases: list[tuple], parts: int, answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
        """Which phrases are frequent in the corpus, and the corpus count of those that this shard spells (else 0)."""
        _, order, cuts = self.dealt(phrases, parts)
        often, total = np.zeros(len(order), bool), np.zeros(len(order), np.int64)
        for answer in answers or []:
            at = order[cuts[answer["part"]]:cuts[answer["part"] + 1]]
            often[at], own = (np.unpackbits(np.frombuffer(answer[x], np.uint8), count=len(at)).astype(bool) for x in ("often", "own"))
            total[at[own]] = np.frombuffer(answer["totals"], "<i8")
        return often, total

    def spell(self, phrases: list[tuple], total: np.ndarray) -> Iterator[pa.RecordBatch]:
        words = pa.array(self.words.split(" "), pa.string())
        langs = pa.array(self.langs, pa.string()).take(pa.array(self.lang))
        for found in phrases:
            of, total = total[:len(found[0])], total[len(found[0]):]
            spelled = [words.take(pa.array(column)) for column in found[0][of > 0].T]
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(found[0][of > 0, 0])), pc.binary_join_element_wise(*spelled, " ") if len(spelled) > 1 else spelled[0],
                pa.array(of[of > 0])], names=["lang", "phrase", "n"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _sum_up(shards: DataFrame, phrases: Callable[[_Shard, dict], list[tuple]], parts: int, least: int) -> DataFrame:
    """shard and answers: for each part of the codes, which of the shard's phrases are frequent in the corpus.

    The shard that spells a phrase also gets its count.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = _Shard(row)
            found = phrases(shard, row)
            code, order, cuts = shard.dealt(found, parts)
            code, count = code[order], np.concatenate([f[3] for f in found])[order].astype(np.uint32)
            used = np.flatnonzero(np.diff(cuts)).tolist()
            spans = [slice(cuts[p], cuts[p + 1]) for p in used]
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int64()), pa.array([row["shard"]] * len(used), pa.int64()),
                pa.array([_planes(code[s]) for s in spans], pa.binary()), pa.array([_planes(count[s]) for s in spans], pa.binary())],
                names=["part", "shard", "codes", "counts"])

    def judge(table: pa.Table) -> pa.Table:
        codes = [_from_planes(c, np.uint64) for c in table["codes"].to_pylist()]
        code = np.concatenate(codes)
        order = np.argsort(code)
        first = np.flatnonzero(np.concatenate([[True], np.diff(code[order]) != 0]))
        size = np.diff(np.append(first, len(code)))
        total = np.add.reduceat(np.concatenate([_from_planes(c, np.uint32) for c in table["counts"].to_pylist()])[order].astype(np.int64), first)
        often = np.empty(len(code), bool)
        often[order] = np.repeat(total >= least, size)
        own = np.zeros(len(code), np.int64)
        speller = order[first + (code[order[first]] % size.astype(np.uint64)).astype(np.int64)]
        own[speller[total >= least]] = total[total >= least]
        ends = np.cumsum([len(c) for c in codes])[:-1]
        pack = lambda flags: pa.array([np.packbits(f).tobytes() for f in np.split(flags, ends)], pa.binary())
        return pa.table({"shard": table["shard"], "part": table["part"], "often": pack(often), "own": pack(own > 0),
                         "totals": pa.array([t[t > 0].tobytes() for t in np.split(own, ends)], pa.binary())})

    return (shards.mapInArrow(deal, "part long, shard long, codes binary, counts binary")
            .groupBy("part").applyInArrow(judge, "shard long, part long, often binary, own binary, totals binary")
            .groupBy("shard").agg(F.collect_list(F.struct("part", "often", "own", "totals")).alias("answers")))


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): lang, phrase and n of all phrases of up to 4 words that occur ``least`` times, and lang and n of all words.

    Phrases are told apart by 64-bit codes.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = written(_shards(texts, shard_words))
    totals = shards.select(F.explode(F.arrays_zip("langs", "lang_words")).alias("x")).groupBy(F.col("x.langs").alias("lang")).agg(
        F.sum("x.lang_words").alias("n")).where("n > 0")
    parts = (shards.agg(F.sum("size")).first()[0] or 0) // PART_WORDS + 1
    shards = shards.drop("lang_words")

    def long(shard: _Shard, row: dict) -> list[tuple]:
        return shard.long(shard.told(shard.short, parts, row["short"])[0])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            shard = _Shard(row)
            often, total = shard.told(shard.short, parts, row["short"])
            yield from shard.spell(shard.short, total)
            found = shard.long(often)
            yield from shard.spell(found, shard.told(found, parts, row["long"])[1])

    short = written(_sum_up(shards, lambda shard, row: shard.short, parts, least).withColumnRenamed("answers", "short"))
    more = _sum_up(shards.join(short, "shard"), long, parts, least).withColumnRenamed("answers", "long")
    return shards.join(short.join(more, "shard", "left"), "shard").mapInArrow(spell, "lang string, phrase string, n long"), totals


def _joined(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def find_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, shard_words: int = SHARD_WORDS) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases of 2 to 4 words.

    Texts are read in lower case (A to Z only) and cut into pieces at ``. , ; : ! ?`` and line
    ends; phrases lie within a piece, and overlapping occurrences all count. ``a`` is how
    often the phrase occurs in its language, at least ``least`` times. Cut after any of its
    words, its two parts occur ``l`` and ``r`` times; the cut with the lowest score, which is
    2,000,000 a / (l + r) rounded down, counts, and the first of several. A phrase inside a
    longer one that occurs at least 0.8 times as often is left out. ``n`` counts all words of
    the language. A null text is empty and a null language is ``und``. Repeated rows count
    each time. Ties in score go to the phrase that occurs more often, then to the smaller one.
    Other columns are not read.
    """
    phrases, totals = count_phrases(docs, least, shard_words)
    phrases = written(phrases.select("lang", "phrase", "n", F.split("phrase", " ").alias("words")))
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    counted = lambda part, n: phrases.select(F.struct("lang", "phrase").alias(f"{part}_key"), F.col("n").alias(n))
    candidates = phrases.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("head"),
        _joined(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    scored = (cuts.join(counted("head", "l"), F.struct("lang", "head") == F.col("head_key"))
              .join(counted("tail", "r"), F.struct("lang", "tail") == F.col("tail_key"))
              .withColumn("total", exact("l") + exact("r")).withColumn("twice", exact("a") * 2000000)
              .withColumn("score", F.expr("twice div total"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut")))
    # The most frequent longer phrase around each phrase.
    inner = candidates.where(F.size("words") > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select(
        "lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start")).select(
        "lang", _joined(F.col("words"), F.col("start"), F.col("size")).alias("inside"), "a")
    around = inner.groupBy("lang", "inside").agg(F.max("a").alias("longer")).select(F.struct("lang", "inside").alias("of"), "longer")
    kept = (scored.select("lang", "phrase", "cut.*").join(around, F.struct("lang", "phrase") == F.col("of"), "left")
            .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * 80)))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases that stand out in each language of the documents."""
    return find_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
