"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups, each group is packed on its own by first-fit
decreasing, and a tournament tree over the free room of the open sequences finds the first
sequence that fits in logarithmic time. No group needs to know another, so the work spreads
over any number of tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.text import bound_batches
from rigsync.llm.tokens import token_ids

END_OF_DOCUMENT = 1
GROUP_TOKENS = 4_000_000
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("token_ids", pa.binary()),
])


class FirstFit:
    """Free room of sequences in a tournament tree: each inner node holds the larger child."""

    def __init__(self, count: int, room: int) -> None:
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Take ``size`` from the first sequence that has it; its number and the room before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        room = most[node]
        most[node] = room - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            left, right = most[2 * node], most[2 * node + 1]
            most[node] = left if left > right else right
        return found, room


def pack(sizes: list[int], length: int) -> tuple[list[int], list[int]]:
    """First-fit decreasing: the sequence and the offset of each piece (each at most ``length``)."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    tree = FirstFit(len(sizes), length)
    sequence, offset = [0] * len(sizes), [0] * len(sizes)
    for i in order:
        sequence[i], room = tree.place(sizes[i])
        offset[i] = length - room
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``length`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), doc_tokens (all of
    them, with the end mark), sequence_id, offset (the piece's place in its sequence, without
    gaps) and token_ids (little-endian unsigned 32-bit). Every token lies in exactly one
    piece; a document is cut only where it exceeds a whole sequence. A null or empty text is
    its end mark alone, a null doc_id stays null, repeated rows are packed once each, and an
    empty table gives no rows. Other columns are not read.

    Rows are dealt evenly whatever their ids or texts, then ordered by content, so a task
    that runs again after a lost executor makes the same sequences.
    """
    bound_batches(docs.sparkSession)
    dealt = docs.select("doc_id", "text").hint("rebalance").sortWithinPartitions(F.xxhash64("text", "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        ids: list = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            column = batch.column(1)
            for doc_id, own in zip(batch.column(0).to_pylist(), token_ids(column, tokenizer), strict=True):
                ids.append(doc_id)
                tokens.append(np.append(own, np.uint32(END_OF_DOCUMENT)))
                held += len(own) + 1
                if held >= GROUP_TOKENS:
                    out, count = _pack_group(ids, tokens, length, (task << 32) + made)
                    yield from out
                    made, ids, tokens, held = made + count, [], [], 0
        if ids:
            yield from _pack_group(ids, tokens, length, (task << 32) + made)[0]

    return dealt.mapInArrow(run, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def _pack_group(ids: list, tokens: list[np.ndarray], length: int, first: int) -> tuple[Iterator[pa.RecordBatch], int]:
    cuts = [(i, at, min(length, len(own) - at)) for i, own in enumerate(tokens) for at in range(0, len(own), length)]
    sequence, offset = pack([size for _, _, size in cuts], length)

    def batches() -> Iterator[pa.RecordBatch]:
        for a in range(0, len(cuts), 2000):
            part = cuts[a:a + 2000]
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i, _, _ in part], pa.int64()),
                pa.array([at for _, at, _ in part], pa.int64()),
                pa.array([len(tokens[i]) for i, _, _ in part], pa.int64()),
                pa.array([first + s for s in sequence[a:a + 2000]], pa.int64()),
                pa.array(offset[a:a + 2000], pa.int64()),
                pa.array([tokens[i][at:at + size].astype("<u4").tobytes() for i, at, size in part], pa.binary()),
            ], schema=PIECES)

    return batches(), max(sequence) + 1


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
