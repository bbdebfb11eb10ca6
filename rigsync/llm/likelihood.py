"""Score documents by how well a small language model predicts each word from both sides.

The model is a network over a window: two words before and two after, each by its own table
of vectors, make a hidden layer that predicts the class of the word between. Classes are the
most frequent words of the corpus, and hash buckets for all others. Within its bucket a word has
the share that it holds in the corpus, from a table of all words. The network learns in rounds:
each masks its share of all words, so that every word of the corpus is predicted once; every
task trains on its own documents, and the tasks' weights are averaged by a grouped sum. The score of a document is its pseudo-log-likelihood, the sum over all its
words of the log-probability given the words around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.text import Words, bound_batches, mix, word_chunks

FREQUENT, BUCKETS = 96, 32
CLASSES = FREQUENT + BUCKETS
HIDDEN = 24
AROUND = (-2, -1, 1, 2)
ROUNDS = 3
BATCH = 2048  # words scored at once
STEP = 256  # masked words that a learning step looks at
SHAPES = ((len(AROUND), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
SIZES = [int(np.prod(s)) for s in SHAPES]


def word_classes(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word, and those of the words around it; beyond the text's ends stands CLASSES."""
    place = np.minimum(np.searchsorted(frequent, words.code), max(0, len(frequent) - 1))
    own = FREQUENT + (words.code % np.uint64(BUCKETS)).astype(np.int64)
    if len(frequent):
        own = np.where(frequent[place] == words.code, place, own)
    row = np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    around = np.full((len(AROUND), len(own)), CLASSES)
    for k, step in enumerate(AROUND):
        here, there = (slice(None, -step), slice(step, None)) if step > 0 else (slice(-step, None), slice(None, step))
        around[k, here] = np.where(row[here] == row[there], own[there], CLASSES)
    return own, around


def masked_words(words: Words, number: int, rounds: int) -> np.ndarray:
    """Positions of the words that round ``number`` predicts; each word of a text belongs to one of the ``rounds``."""
    place = np.arange(len(words.code)) - np.repeat(words.row[:-1], np.diff(words.row))
    return np.flatnonzero(mix(words.code + place.astype(np.uint64)) % np.uint64(rounds) == number)


def split_weights(flat: np.ndarray) -> list[np.ndarray]:
    return [part.reshape(shape) for part, shape in zip(np.split(flat, np.cumsum(SIZES)[:-1]), SHAPES, strict=True)]


def first_weights(class_counts: np.ndarray) -> np.ndarray:
    """Small random vectors, and a bias that predicts each class by its frequency."""
    dice = np.random.default_rng(5)
    weights = [dice.normal(0, 0.1, s) for s in SHAPES]
    weights[1][:] = 0
    weights[3][:] = np.log((class_counts + 1) / (class_counts + 1).sum())
    return np.concatenate([w.ravel() for w in weights]).astype(np.float32)


def _hidden_and_log_odds(weights: list[np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    table, shift, out, bias = weights
    hidden = np.tanh(sum(table[k][around[k]] for k in range(len(AROUND))) + shift)
    return hidden, hidden @ out + bias


def log_probabilities(weights: list[np.ndarray], own: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class given its neighbours."""
    found = [np.zeros(0, np.float32)]
    for a in range(0, len(own), BATCH):
        _, odds = _hidden_and_log_odds(weights, around[:, a:a + BATCH])
        np.minimum(odds, 80, out=odds)  # the largest that single precision can raise e to, safely
        right = odds[np.arange(len(odds)), own[a:a + BATCH]]
        found.append(right - np.log(np.exp(odds, out=odds).sum(1)))
    return np.concatenate(found)


class Learner:
    """Stochastic gradient steps with a step size per weight that shrinks as it is used (Adagrad)."""

    def __init__(self, flat: np.ndarray, rate: float = 0.05) -> None:
        self.flat, self.rate = flat.copy(), rate
        self.weights = split_weights(self.flat)
        self.used = [np.full(s, 1e-2, np.float32) for s in SHAPES]

    def step(self, own: np.ndarray, around: np.ndarray) -> None:
        hidden, odds = _hidden_and_log_odds(self.weights, around)
        odds = np.exp(odds - odds.max(1, keepdims=True))
        odds /= odds.sum(1, keepdims=True)
        odds[np.arange(len(own)), own] -= 1
        odds /= len(own)
        back = (odds @ self.weights[2].T) * (1 - hidden ** 2)
        table = np.zeros(SHAPES[0], np.float32)
        for k in range(len(AROUND)):
            here = np.zeros((CLASSES + 1, len(own)), np.float32)
            here[around[k], np.arange(len(own))] = 1
            table[k] = here @ back
        for weight, used, slope in zip(self.weights, self.used, (table, back.sum(0), hidden.T @ odds, odds.sum(0)), strict=True):
            used += slope ** 2
            weight -= self.rate * slope / np.sqrt(used)


def count_words(docs: DataFrame) -> DataFrame:
    """code and n: how often each word stands in all texts, by its 64-bit code."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [w.code for w in word_chunks(batch.column(0))]
            if codes:
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], names=["code", "n"])

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, DataFrame, np.ndarray]:
    """Codes of the frequent words, the weights, the counts of all words and those of the
    classes, learnt from every word of ``docs``.

    The counts of all words stay a Spark table. Only the frequent words, the counts of the
    classes and one averaged set of weights a round reach the driver.
    """
    bound_batches(docs.sparkSession)
    counts = count_words(docs).checkpoint()
    top = counts.orderBy(F.desc("n"), "code").limit(FREQUENT).collect()
    frequent = np.sort(np.array([r["code"] for r in top], np.int64).view(np.uint64))
    known = dict(zip(frequent.tolist(), range(len(frequent)), strict=True))
    by_class = np.zeros(CLASSES)
    for r in top:
        by_class[known[r["code"] % 2**64]] = r["n"]
    rare = (counts.join(F.broadcast(docs.sparkSession.createDataFrame([(r["code"],) for r in top], "code long")), "code", "left_anti")
            .groupBy(F.pmod("code", F.lit(BUCKETS)).alias("bucket")).agg(F.sum("n").alias("n")).collect())
    for r in rare:
        by_class[FREQUENT + r["bucket"]] = r["n"]
    flat = first_weights(by_class)

    for number in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], flat: np.ndarray = flat, number: int = number) -> Iterator[pa.RecordBatch]:
            learner, seen = Learner(flat, 0.05 / (1 + number)), 0
            own, around = np.zeros(0, np.int64), np.zeros((len(AROUND), 0), np.int64)
            for batch in batches:
                for words in word_chunks(batch.column(0)):
                    masked = masked_words(words, number, rounds)
                    more, near = word_classes(words, frequent)
                    own, around = np.append(own, more[masked]), np.append(around, near[:, masked], 1)
                    whole = len(own) - len(own) % STEP
                    for a in range(0, whole, STEP):
                        learner.step(own[a:a + STEP], around[:, a:a + STEP])
                    own, around, seen = own[whole:], around[:, whole:], seen + whole
            if len(own):
                learner.step(own, around)
                seen += len(own)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(learner.flat.astype(float) * seen), pa.array(np.full(len(flat), seen))],
                                                 names=["at", "weight", "seen"])

        mean = (docs.select("text").mapInArrow(run, "at long, weight double, seen long")
                .groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight")).toArrow())
        if mean.num_rows:
            flat = np.zeros(len(flat), np.float32)
            flat[mean["at"].to_numpy()] = mean["weight"].to_numpy()
    return frequent, flat, counts, by_class


def shares_in_buckets(docs: DataFrame, frequent: np.ndarray, counts: DataFrame, by_class: np.ndarray) -> DataFrame:
    """text_key and within: the summed log-share that the words of a text have in their hash buckets.

    Each bucket keeps the share of one occurrence for all words that the corpus lacks. Texts
    without words in buckets have no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in word_chunks(batch.column(1)):
                row = np.repeat(np.arange(words.first, words.last), np.diff(words.row))
                rare = ~np.isin(words.code, frequent)
                row, code = row[rare], words.code[rare]
                order = np.lexsort((code, row))
                row, code = row[order], code[order]
                new_row = np.diff(row, prepend=-1) != 0
                at = np.flatnonzero(new_row | (np.diff(code, prepend=np.uint64(0)) != 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row[at]]), pa.array(code[at].view(np.int64)), pa.array(np.diff(at, append=len(code))), pa.array(new_row[at].astype(np.int64))],
                    names=["text_key", "code", "times", "head"])

    found = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, "text_key long, code long, times long, head long")
    size = F.array(*[F.lit(float(n) + 1) for n in by_class[FREQUENT:]])[F.pmod("code", F.lit(BUCKETS)).cast("int")]
    share = F.log(F.coalesce("n", F.lit(1)) / size)
    # Equal texts add up under one key; each has one head.
    return found.join(counts, "code", "left").groupBy("text_key").agg((F.sum(F.col("times") * share) / F.sum("head")).alias("within"))


def score_likelihood(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, DataFrame, np.ndarray]) -> DataFrame:
    """doc_id, n_words, log_likelihood and mean_log_likelihood for each row of ``docs``.

    log_likelihood sums the log-probabilities of all words of the text and is never above 0;
    the mean is per word. A null or empty text has 0 words and 0 for both. Repeated rows are
    scored once each; other columns are not read.
    """
    bound_batches(docs.sparkSession)
    frequent, flat, counts, by_class = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = split_weights(flat)
        for batch in batches:
            total, count = [np.zeros(0)], [np.zeros(0, np.int64)]
            for words in word_chunks(batch.column(2)):
                sums = np.concatenate([[0], np.cumsum(log_probabilities(weights, *word_classes(words, frequent)), dtype=np.float64)])
                total.append(np.diff(sums[words.row]))
                count.append(np.diff(words.row))
            total, count = np.concatenate(total), np.concatenate(count)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(count), pa.array(total)],
                                             names=["doc_id", "text_key", "n_words", "of_classes"])

    scored = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_words long, of_classes double")
    total = F.col("of_classes") + F.coalesce("within", F.lit(0.0))
    return scored.join(shares_in_buckets(docs, frequent, counts, by_class), "text_key", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), (total / F.greatest("n_words", F.lit(1))).alias("mean_log_likelihood"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model learnt from all of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_likelihood(docs, train(docs))
