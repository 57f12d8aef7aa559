"""Near-duplicate embeddings by an exact subspace pigeonhole join.

Unit vectors with cosine of at least ``MIN_COSINE`` have a bounded squared distance. Vectors are rotated by a
fixed random rotation, which spreads their variance, and split into ``BLOCKS`` subspaces. The squared distance is
the sum over the subspaces, so in at least one of them a pair lies within an equal share of the bound. Each
subspace is range-joined on its own: its vectors are put in cells along the subspace's first coordinate, as wide
as the radius, and meet only those of their own and the next cell. Candidates are verified by their full cosine.
A pair counts in the one subspace where it is nearest, so no pair is found twice and no list of pairs is kept.

Cells with many vectors are cut into tiles of ``TILE`` rows, and each pair of tiles is a task's group: a cell that
holds a third of all vectors is spread out, and memory stays bounded. Equal vectors are compared as one. What leaves
a group is a link count per vector and a spanning set of links, never all pairs.

Defined results: vectors are compared only under equal labels and equal lengths; null or zero vectors, those with
null or non-finite components, and those without a label are linked with nothing; repeated rows count as vectors of
their own; an empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.llm.components import components, with_smallest
from ledgermend.llm.storage import checkpointed

MIN_COSINE = 0.93
BLOCKS = 4
TILE = 3000
_SLICE = 1 << 16  # candidate pairs verified at a time


def _rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _units(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), dtype=np.float64)
    x = flat.reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _bounds(size: int) -> list[int]:
    """First dimension of each subspace, and the end."""
    blocks = min(BLOCKS, size)
    return [size * k // blocks for k in range(blocks + 1)]


def _radius(size: int, cosine: float) -> float:
    return float(np.sqrt((2 - 2 * cosine) / min(BLOCKS, size))) * (1 + 1e-9) + 1e-12


def _cells(cosine: float):
    """The cell of each vector in every subspace. All vectors of a batch may differ in length."""

    def cells(vectors: pa.Array) -> pa.Array:
        result: list = [None] * len(vectors)
        lengths = np.asarray(vectors.value_lengths())
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            turned = _units(vectors.take(pa.array(rows))) @ _rotation(int(size))
            firsts = turned[:, _bounds(int(size))[:-1]]
            for row, places in zip(rows, np.floor(firsts / _radius(int(size), cosine)).astype(int).tolist(), strict=True):
                result[row] = places
        return pa.array(result, type=pa.list_(pa.int32()))

    return cells


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _join_group(cosine: float):
    def join(table: pa.Table) -> pa.Table:
        """Links between two tiles of a cell (or within one) that are nearest in this subspace."""
        table = table.combine_chunks()
        block, tile_a, tile_b = (table[c][0].as_py() for c in ("block", "tile_a", "tile_b"))
        ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
        tile, home = np.asarray(table["tile"]), np.asarray(table["home"])
        x = _units(table["embedding"].chunk(0))
        size = x.shape[1]
        bounds = _bounds(size)
        turned = x @ _rotation(size)
        part = turned[:, bounds[block]: bounds[block + 1]]
        limit = _radius(size, cosine) ** 2
        square = (part ** 2).sum(axis=1)
        left = np.flatnonzero(tile == tile_a)
        right = left if tile_a == tile_b else np.flatnonzero(tile == tile_b)
        found_a, found_b = [], []
        for at in range(0, len(left), 256):
            rows = left[at: at + 256]
            near = square[rows, None] + square[right] - 2 * part[rows] @ part[right].T <= limit + 1e-9
            near &= home[rows, None] | home[right]  # two guests meet in their own cell
            if tile_a == tile_b:
                near &= rows[:, None] < right
            a, b = np.nonzero(near)
            for k in range(0, len(a), _SLICE):
                i, j = rows[a[k: k + _SLICE]], right[b[k: k + _SLICE]]
                close = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
                i, j = i[close], j[close]
                gaps = np.add.reduceat((turned[np.minimum(i, j)] - turned[np.maximum(i, j)]) ** 2, bounds[:-1], axis=1)
                own = gaps.argmin(axis=1) == block
                found_a.append(i[own])
                found_b.append(j[own])
        a = np.concatenate(found_a) if found_a else np.empty(0, np.int64)
        b = np.concatenate(found_b) if found_b else np.empty(0, np.int64)
        links = np.bincount(a, weights=copies[b], minlength=len(ids)) + np.bincount(b, weights=copies[a], minlength=len(ids))
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64),
                         "near": ids[_roots(len(ids), a, b)[linked]]})

    return join


def link_embeddings(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``)."""
    usable = (
        F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    rows = checkpointed(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding")
    ).withColumn("usable", F.coalesce(usable, F.lit(False))))
    # Equal vectors under one label form a class, named by a hash of both.
    named = rows.withColumn("class", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    classes = named.where("usable").groupBy("class").agg(
        F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    cells = F.arrow_udf(_cells(cosine), returnType="array<int>").asNondeterministic()
    placed = checkpointed(
        classes.withColumn("cells", cells("embedding"))
        .select(F.col("class").alias("id"), "copies", "label", F.size("embedding").alias("size"), "embedding",
                F.posexplode("cells").alias("block", "own"))
        # A vector is at home in its own cell and a guest in the one below.
        .select("id", "copies", "label", "size", "embedding", "block",
                F.explode(F.array(*[F.struct((F.col("own") - k).alias("cell"), F.lit(k == 0).alias("home"))
                                    for k in (0, 1)])).alias("in"))
        .select("id", "copies", "label", "size", "embedding", "block", "in.*"))
    cell = ["label", "size", "block", "cell"]
    tiles = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tiled = (
        placed.join(tiles, cell)
        .withColumn("tile", F.expr("cast(pmod(xxhash64(id, 7), tiles) AS int)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("tile_a", F.least("tile", "other")).withColumn("tile_b", F.greatest("tile", "other"))
    )
    found = checkpointed(
        tiled.groupBy(*cell, "tile_a", "tile_b").applyInArrow(_join_group(cosine), "id long, links long, near long"))
    groups = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, F.col("id") == F.col("node"), "left")
    known = classes.select("class", "copies").join(links, F.col("class") == F.col("id"), "left").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "class").alias("root"))
    joined = checkpointed(named.select("vec_id", "class").join(known, "class", "left").select("vec_id", "n_links", "root"))
    return with_smallest(joined, "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"))


def join_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Links and component of every vector."""
    return link_embeddings(spark.read.parquet(f"{source}/embeddings.parquet"))
