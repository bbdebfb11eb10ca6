"""Prepare a text corpus for training: keep good, distinct, clean documents and pack them.

Each stage takes the documents that the one before kept, with the columns of ``documents``,
and returns those it keeps; the last returns packed pieces of token ids.

A null text counts as empty and a null doc_id is kept as it is. Of repeated rows one stays, as of
all near copies. Further columns pass through, whatever their names. An empty table gives an
empty one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.credentials import mask_secrets
from rigsync.llm.decontamination import drop_leaks
from rigsync.llm.near_copies import keep_one_of_each
from rigsync.llm.packing import pack_documents
from rigsync.llm.quality import score_quality, train
from rigsync.session import shared_dir


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_ITEM_WORDS = 8  # shorter benchmark items are everyday phrases, which documents may hold


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage reads in one, so that none clashes with a stage's own."""
    return docs.select(*[c for c in COLUMNS if c in docs.columns], F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in COLUMNS]).alias("others"))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[F.col(c) if c in COLUMNS else F.col("others")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the quality labels finds good."""
    texts = _set_aside(docs)
    model = train(texts, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restored(score_quality(texts, model).where("score >= 0.5"), docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of LEAST_ITEM_WORDS words or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_ITEM_WORDS)
    return _restored(drop_leaks(_set_aside(docs), items), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked in their texts."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_distinct),
    ("benchmark", keep_untested),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Every stage but the last is written to a new folder under the cluster's shared
    checkpoint folder and read back, so a lost executor never repeats an earlier stage.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
