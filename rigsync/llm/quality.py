"""Score documents for quality with a pairwise ranking model (Bradley-Terry).

The model learns from all pairs of labelled documents, one good and one bad: the probability
that the good one wins is the logistic of the weighted difference of their features. A
document's worth is then the weighted sum of its own features, and the cut between good and
bad is the quantile of the worths that leaves as many labelled documents below as are
labelled bad. Features describe the whole text (characters, words, repetition), never its
id, language or source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rigsync.llm.text import Words, bound_batches, word_chunks

LEVEL = 0.05  # documents whose worths differ by less are compared as one
LEVELS = 2001

# Kinds of bytes: lower-case ASCII, upper-case ASCII, digits, separators, bytes of other
# letters, sentence marks, and each remaining printable mark by itself.
_KIND = np.full(256, 4, np.int64)
_KIND[0:33] = 3
_KIND[[ord(c) for c in ".,;:'?"]] = 5
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("a"):ord("z") + 1] = 0
_MARKS = [i for i in range(33, 127) if _KIND[i] == 4]
_KIND[_MARKS] = 6 + np.arange(len(_MARKS))
KINDS = 6 + len(_MARKS)


def text_features(words: Words) -> np.ndarray:
    """One row of numbers per text, all finite; an empty text gives zeros and a flag."""
    rows = words.last - words.first
    starts = words.start[np.minimum(words.row[:-1], max(0, len(words.start) - 1))] if len(words.start) else np.zeros(rows, int)
    n = np.diff(words.row)
    of_word = np.repeat(np.arange(rows), n)
    length = (words.end - words.start).astype(float)
    # Bytes belong to the text of the last word that begins at or before them; separators between texts are few.
    texts = np.flatnonzero(n)
    counts = np.zeros((rows, KINDS))
    if len(texts):
        sizes = np.diff(np.append(starts[texts], len(words.data)))
        sizes[0] += starts[texts[0]]
        counts = np.bincount(np.repeat(texts, sizes) * KINDS + _KIND[words.data], minlength=rows * KINDS).reshape(rows, KINDS)
    share = counts / np.maximum(1, counts.sum(1, keepdims=True))
    per_word = lambda x: np.bincount(of_word, x, rows) / np.maximum(1, n)
    same = np.zeros(len(words.code))
    same[1:] = (words.code[1:] == words.code[:-1]) & (of_word[1:] == of_word[:-1])
    order = np.lexsort((words.code, of_word))
    again = np.zeros(len(order))
    again[1:] = (words.code[order][1:] == words.code[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])
    repeated = np.bincount(of_word[order], again, rows) / np.maximum(1, n)
    mean = per_word(length)
    spread = np.sqrt(np.maximum(0, per_word(length ** 2) - mean ** 2))
    size = np.log1p(n)
    runs = per_word(same)
    caps = per_word(((words.data[words.start] >= 65) & (words.data[words.start] <= 90)).astype(float)) if len(words.code) else np.zeros(rows)
    marks = share[:, 6:].sum(1)
    return np.column_stack([
        share, np.sqrt(share), mean, spread, size, size ** 2, runs, np.sqrt(runs), repeated, repeated * size, caps,
        marks, np.sqrt(marks), share[:, 5] == 0, runs > 0.05, marks > 0.02, n == 0, n < 5, n < 20,
    ])


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its features in single precision."""
    for batch in batches:
        rows = [r.tobytes() for words in word_chunks(batch.column(batch.num_columns - 1)) for r in text_features(words).astype(np.float32)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.binary())], names=[*batch.schema.names[:-1], "features"])


def _examples(batches: Iterator[pa.RecordBatch], weight: np.ndarray, centre: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Centred features of labelled documents, and the level of each: its rounded worth, above LEVELS for the good ones."""
    for batch in batches:
        x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, len(weight)) - centre
        good = batch.column(0).to_numpy(zero_copy_only=False)
        yield x, np.clip(np.rint(x @ weight / LEVEL), -(LEVELS // 2), LEVELS // 2).astype(int) + LEVELS // 2 + good * LEVELS


def _level_sums(rows: DataFrame, weight: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many documents each level has, and the sums of their features."""
    width = len(weight)
    names = ["level", "n", *[f"x{i}" for i in range(width)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * LEVELS, 1 + width))
        for x, level in _examples(batches, weight, centre):
            if len(x):
                order = np.argsort(level, kind="stable")
                found, start = np.unique(level[order], return_index=True)
                total[found, 0] += np.diff(start, append=len(x))
                total[found, 1:] += np.add.reduceat(x[order], start)
        held = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *[pa.array(c) for c in total[held].T]], names=names)

    sums = (rows.mapInArrow(run, "level long, " + ", ".join(f"{c} double" for c in names[1:]))
            .groupBy("level").agg(*[F.sum(c).alias(c) for c in names[1:]]).toArrow())
    total = np.zeros((2 * LEVELS, 1 + width))
    total[sums["level"].to_numpy()] = np.column_stack([sums[c].to_numpy() for c in names[1:]])
    return total[:, 0], total[:, 1:]


def _moments(rows: DataFrame, weight: np.ndarray, centre: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Sum over all documents of the products of their features, times the share of their level."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weight), len(weight)))
        for x, level in _examples(batches, weight, centre):
            total += (x * share[level][:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "x"])

    sums = rows.mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    total = np.zeros(len(weight) ** 2)
    total[sums["at"].to_numpy()] = sums["x"].to_numpy()
    return total.reshape(len(weight), -1)


def _cut(rows: DataFrame, weight: np.ndarray, bad: int, count: int) -> float:
    """The midpoint between the worth that is number ``bad`` of all ``count``, from below, and the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, len(weight))
            yield pa.RecordBatch.from_arrays([pa.array(x @ weight)], names=["worth"])

    worths = rows.mapInArrow(run, "worth double")
    # Bounds around the place first, then the exact values between them; all lower ones are one group.
    around = [max(0.0, bad / count - 3e-4), min(1.0, bad / count + 3e-4)]
    low, high = worths.agg(F.percentile_approx("worth", around, 10_000)).first()[0]
    near = (worths.where(F.col("worth") <= high).groupBy(F.when(F.col("worth") >= low, F.col("worth")).alias("worth"))
            .count().orderBy(F.asc_nulls_first("worth")).toArrow())
    upto = np.cumsum(near["count"].to_numpy())
    value = near["worth"].to_numpy()
    return float(value[np.searchsorted(upto, [bad, bad + 1])].mean())


def learn_worth(rows: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """Weights of the features and the cut between good and bad.

    ``rows`` has good and features (``width`` single precision numbers) of every labelled
    document. Each good document is compared with each bad one: documents of the same level of
    worth win and lose alike, so sums per level stand for all pairs. Only these sums reach the driver.

    Without both a good and a bad example there is nothing to compare: all weights are 0.
    """
    count, total = _level_sums(rows, np.zeros(width), np.zeros(width))
    good, bad = int(count[LEVELS:].sum()), int(count[:LEVELS].sum())
    if not good or not bad:
        return np.zeros(width), 0.0
    centre = total.sum(0) / (good + bad)
    scale = np.sqrt(np.diag(_moments(rows, np.zeros(width), centre, np.ones(2 * LEVELS))) / (good + bad))
    scale[scale < 1e-6] = np.inf
    weight = np.zeros(width)
    for _ in range(12):  # Newton steps on the logistic loss with a small quadratic penalty
        count, total = _level_sums(rows, weight / scale, centre)
        total = total / scale
        held = np.flatnonzero(count)
        upper, lower = held[held >= LEVELS], held[held < LEVELS]
        p = 1 / (1 + np.exp(-np.clip(((upper - LEVELS)[:, None] - lower) * LEVEL, -30, 30)))
        slope = total[upper].T @ ((1 - p) @ count[lower]) - total[lower].T @ (count[upper] @ (1 - p))
        p *= 1 - p
        share = np.zeros(2 * LEVELS)
        share[upper], share[lower] = p @ count[lower], count[upper] @ p
        across = total[upper].T @ p @ total[lower]
        bend = _moments(rows, weight / scale, centre, share) / scale / scale[:, None] - across - across.T
        step = np.linalg.solve(bend / good / bad + 1e-3 * np.eye(width), slope / good / bad - 1e-3 * weight)
        weight = weight + step
        if np.abs(step).max() < 1e-3:
            break
    weight = weight / scale
    return weight, _cut(rows, weight, bad, good + bad)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Learn from all labelled documents.

    Texts become features where they are read; only these short rows meet the labels.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in either don't count.
    """
    bound_batches(docs.sparkSession)
    marked = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(_features_of, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features binary")
            .join(marked, "doc_id").select("good", "features").checkpoint())
    (none,) = word_chunks(pa.array([""]))
    return learn_worth(rows.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism), text_features(none).shape[1])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``score`` to the rows of ``docs``: 0 to 1, at least 0.5 for documents on the good side.

    Every row keeps its columns (an own column ``score`` is replaced). A null text counts as
    empty. A model learnt from nothing gives 0.5 everywhere.
    """
    bound_batches(docs.sparkSession)
    weight, cut = model
    docs = docs.drop("score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [np.zeros(0)]
            for words in word_chunks(batch.column(at)):
                worth = text_features(words) @ weight - cut if len(weight) else np.zeros(words.last - words.first)
                score.append(1 / (1 + np.exp(-np.clip(worth, -500, 500))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(score))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def held_out() -> F.Column:
    """A third of the documents, by the checksum of their id, never used for learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document as the labels mark it, learnt without the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_quality(docs, train(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
