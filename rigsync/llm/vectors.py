"""Link embeddings that point in nearly the same direction, by an epsilon grid order join.

Two unit vectors have a cosine of at least c exactly if their distance is at most
sqrt(2 - 2c). Vectors are rotated so that their first coordinates vary most, sorted by the
grid cells (as wide as that distance) of these coordinates, and cut into blocks. Only pairs
of blocks that the grid can't rule out are compared, and inside a pair the two sequences
are halved again and again, dropping parts that are provably too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.links import components
from rigsync.llm.text import bound_batches

GRID_DIMENSIONS = 8
BLOCK_ROWS = 4096
LEAF_ROWS = 512
LEAST_PARTS, PART_BLOCKS = 8, 16  # blocks are dealt to at least so many partitions, of at most about so many blocks
SAMPLE_ROWS = 5_000  # vectors that reach the driver to find the directions of most variation
BLOCKS = ("block long, low array<double>, high array<double>, codes binary, ids binary, copies binary, vectors binary")


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones are filled up with zeros."""
    offset = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width))
    size = np.diff(offset)
    place = np.arange(offset[-1] - offset[0]) - np.repeat(offset[:-1] - offset[0], size)
    out[np.repeat(np.arange(len(column)), size), place] = flat[offset[0]:offset[-1]]
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def _leading_directions(vectors: DataFrame, width: int) -> np.ndarray:
    rows = vectors.orderBy("code").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not rows.num_rows:
        return np.zeros((width, 1))
    unit = unit_rows(rows["embedding"].combine_chunks(), width)
    _, axes = np.linalg.eigh(np.cov(unit, rowvar=False) if len(unit) > 1 else np.eye(width))
    return axes.reshape(width, -1)[:, ::-1][:, :GRID_DIMENSIONS]


def _blocks(vectors: DataFrame, width: int, reach: float) -> DataFrame:
    """Vectors in grid order, cut into blocks with the box that holds each."""
    axes = _leading_directions(vectors, width)
    cells = [f"c{i}" for i in range(axes.shape[1])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.floor(unit_rows(batch.column(3), width) @ axes / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in cell.T]], names=[*batch.schema.names, *cells])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_ROWS - sum(b.num_rows for b in held))
                held.append(part)
                batch = batch.slice(part.num_rows)
                if sum(b.num_rows for b in held) == BLOCK_ROWS:
                    yield block(held)
                    held = []
        if held:
            yield block(held)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        unit = unit_rows(table["embedding"].chunk(0), width)
        along = unit @ axes
        code = table["code"].to_numpy()
        return pa.RecordBatch.from_pylist([{
            "block": int(code.min()), "low": along.min(0).tolist(), "high": along.max(0).tolist(), "codes": code.tobytes(),
            "ids": table["first_id"].to_numpy().tobytes(), "copies": table["copies"].to_numpy().tobytes(), "vectors": unit.tobytes()}])

    placed = vectors.mapInArrow(place, f"code long, first_id long, copies long, embedding array<float>, {', '.join(f'{c} int' for c in cells)}")
    return placed.repartitionByRange(*cells, "code").sortWithinPartitions(*cells, "code").drop(*cells).mapInArrow(cut, BLOCKS)


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks whose boxes are not too far apart, with their vectors (columns a_ and b_).

    Each task pairs the blocks of two partitions as it reads them, so no block is shuffled or
    written once per pair.
    """
    number = blocks.count()
    parts = blocks.coalesce(max(1, min(number, LEAST_PARTS), -(-number // PART_BLOCKS)))
    side = lambda s: parts.select(*[F.col(c).alias(f"{s}_{c}") for c in parts.columns])
    gap = F.reduce(F.sequence(F.lit(0), F.size("a_low") - 1), F.lit(0.0), lambda s, i: s + F.pow(F.greatest(
        F.lit(0.0), F.col("a_low")[i] - F.col("b_high")[i], F.col("b_low")[i] - F.col("a_high")[i]), F.lit(2)))
    return side("a").join(side("b").hint("shuffle_replicate_nl"), (F.col("a_block") <= F.col("b_block")) & (gap <= reach ** 2 + 1e-9)
                          ).drop("a_low", "a_high", "b_low", "b_high")


def _compare(row: dict, width: int, least: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links between two blocks (or within one): (code, links) arrays and (id, smallest linked id) arrays."""
    side = {}
    for s in "ab":
        side[s] = [np.frombuffer(row[f"{s}_{n}"], np.int64) for n in ("codes", "ids", "copies")] + [
            np.frombuffer(row[f"{s}_vectors"], np.float64).reshape(-1, width)]
    same = row["a_block"] == row["b_block"]
    (code_a, id_a, copies_a, va), (code_b, id_b, copies_b, vb) = side["a"], side["b"]
    small_a, small_b = va.astype(np.float32), vb.astype(np.float32)
    reach = 2 - 2 * least + 1e-9
    near_a, near_b = np.zeros(len(va), np.int64), np.zeros(len(vb), np.int64)
    edges: list[np.ndarray] = []

    def boxes(v: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        out, todo = {}, [(0, len(v))]
        while todo:
            lo, hi = todo.pop()
            out[lo, hi] = v[lo:hi].min(0), v[lo:hi].max(0)
            if hi - lo > LEAF_ROWS:
                todo += [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)]
        return out

    box_a = boxes(va)
    box_b = box_a if same else boxes(vb)
    todo = [((0, len(va)), (0, len(vb)))]
    while todo:
        a, b = todo.pop()
        if same and b[1] <= a[0]:
            continue
        gap = np.maximum(0, np.maximum(box_a[a][0] - box_b[b][1], box_b[b][0] - box_a[a][1]))
        if gap @ gap > reach:
            continue
        halves = lambda x: [(x[0], (x[0] + x[1]) // 2), ((x[0] + x[1]) // 2, x[1])] if x[1] - x[0] > LEAF_ROWS else [x]
        if a[1] - a[0] > LEAF_ROWS or b[1] - b[0] > LEAF_ROWS:
            todo += [(x, y) for x in halves(a) for y in halves(b)]
            continue
        sa, sb = slice(*a), slice(*b)
        if (small_a[sa] @ small_b[sb].T).max() < least - 1e-4:  # single precision is enough to rule out
            continue
        linked = va[sa] @ vb[sb].T >= least
        if same and a == b:
            np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        near_a[sa] += linked @ copies_b[sb]
        if not (same and a == b):
            near_b[sb] += linked.T @ copies_a[sa]
        top = np.iinfo(np.int64).max
        label_a, label_b = id_a[sa].copy(), id_b[sb].copy()
        while True:  # the smallest id of each group that this tile links
            new_b = np.minimum(label_b, np.where(linked, label_a[:, None], top).min(0))
            new_a = np.minimum(label_a, np.where(linked, new_b[None, :], top).min(1))
            if (new_a == label_a).all() and (new_b == label_b).all():
                break
            label_a, label_b = new_a, new_b
        edges += [np.stack([id_a[sa], label_a], 1)[linked.any(1)], np.stack([id_b[sb], label_b], 1)[linked.any(0)]]
    counts = [np.stack([code_a, near_a], 1)[near_a > 0], np.stack([code_b, near_b], 1)[near_b > 0]]
    return counts, edges


def link_vectors(rows: DataFrame, least: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``rows`` (vec_id, embedding).

    Two rows are linked if the cosine of their vectors is at least ``least`` (above 0) in
    double precision; all such links are found. n_links counts the other rows linked to a
    row, component_id is the smallest vec_id that links reach, and kept marks the row that
    has it. Vectors that are null, empty, all zero or hold a null or non-finite number, and
    rows without vec_id, link with nothing (component_id is their vec_id, kept is true).
    Equal vectors are compared once, whatever their number. Rows that share a vec_id are
    one member of a component. Vectors of different length are filled up with zeros.
    Other columns are not read.
    """
    bound_batches(rows.sparkSession)
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"),
                       F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding").cast("array<float>")).alias("embedding"))
    vectors = (rows.where("embedding is not null").groupBy("embedding")
               .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
               .select(F.xxhash64("embedding").alias("code"), "first_id", "copies", "embedding"))
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    reach = (2 - 2 * least) ** 0.5
    blocks = _blocks(vectors, width, reach).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts, edges = _compare(batch.slice(i, 1).to_pylist()[0], width, least)
                for link, found in ((False, counts), (True, edges)):
                    if found and len(both := np.concatenate(found)):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(both), link)), pa.array(both[:, 0]), pa.array(both[:, 1])],
                                                         names=["link", "x", "y"])

    found = _near_blocks(blocks, reach).mapInArrow(run, "link boolean, x long, y long").checkpoint()
    near = found.where("not link").groupBy("x").agg(F.sum("y").alias("near")).withColumnRenamed("x", "code")
    groups = components(found.where("link").select("x", "y"))
    known = (vectors.join(near, "code", "left").join(groups, F.col("first_id") == F.col("node"), "left")
             .select(F.struct("embedding").alias("vector"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return rows.join(known, F.struct("embedding") == F.col("vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
