"""The rows with the highest inner products to each query, exactly, by a uniform threshold in three phases.

A score is the sum of the local scores of ``SLICES`` slices of the components.

1. Each block of candidates lists, for every query and slice, the rows with the highest local scores, and adds up
   their whole scores. The k-th best of all blocks is a score that the true results reach at least.
2. That cutoff goes back to all blocks with the queries. A row that reaches it must reach an equal share of it in at
   least one slice; the rows that do are collected.
3. Their remaining local scores are added exactly, and each block passes on its k best that reach the cutoff.

Queries and candidates are dealt into blocks of about ``BLOCK`` components, and each pair of blocks is one task's
group, whatever the vectors hold: memory is bounded, no key can be hot, and at most k rows per query leave a group.

Defined results: components are scaled to whole numbers (``vectors``), so scores and ties are exact; ties go to the
smaller id. Vectors that are null, hold null, non-finite or too large components, or have no id take no part. Vectors
are compared only with those of equal length, and never with rows of their own id. A repeated candidate is listed each
time; a query id that occurs twice is asked once, with the smaller vector. An empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermend.llm.storage import checkpointed
from ledgermend.llm.vectors import measurable, scaled

TOP = 5
SLICES = 2
BLOCK = 1 << 19
QUERY_STEP = 50
_CELLS = 1 << 20  # scores, or components, held at a time
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length, as floats if these hold every score exactly."""
    x = np.concatenate([np.asarray(c.flatten()) for c in column.chunks]).reshape(len(column), -1)
    largest = int(np.abs(x).max(initial=0))
    return x.astype(np.float64) if largest * largest * x.shape[1] < 1 << 51 else x


def _products(q: np.ndarray, x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole scores of the pairs of rows ``a`` of ``q`` and ``b`` of ``x``."""
    step = max(_CELLS // max(x.shape[1], 1), 1)
    found = [np.einsum("ij,ij->i", q[a[at: at + step]], x[b[at: at + step]]) for at in range(0, len(a), step)]
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


def _best(a: np.ndarray, b: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Which pairs are among the ``top`` of their query ``a``: high scores first, then small ids."""
    order = np.lexsort((ids[b], -score, a))
    starts = np.flatnonzero(np.diff(a[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < top]


def _searcher(top: int, slices: int, with_cutoff: bool):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The best pairs of two blocks among those whose local scores qualify."""
        if not queries.num_rows or not rows.num_rows:
            return _FOUND.empty_table()
        q, x = _matrix(queries["vector"]), _matrix(rows["vector"])
        query_ids, ids = np.asarray(queries["vec_id"]), np.asarray(rows["vec_id"])
        size = x.shape[1]
        cuts = [size * k // slices for k in range(slices + 1)]
        if with_cutoff:
            cutoff = np.asarray(queries["cutoff"])
            share = -(-cutoff // slices)
        found = []
        step = max(_CELLS // len(ids), 1)
        for at in range(0, len(q), step):
            part = q[at: at + step]
            qualified = np.zeros((len(part), len(ids)), dtype=bool)
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                local = part[:, low:high] @ x[:, low:high].T
                if with_cutoff:
                    qualified |= local >= share[at: at + step, None]
                elif len(ids) > top + 1:  # one more, as a query may find itself
                    places = np.argpartition(local, -top - 1, axis=1)[:, -top - 1:]
                    np.put_along_axis(qualified, places, True, axis=1)
                else:
                    qualified[:] = True
            qualified &= query_ids[at: at + step, None] != ids
            a, b = np.nonzero(qualified)
            score = _products(part, x, a, b)
            if with_cutoff:
                reached = score >= cutoff[at: at + step][a]
                a, b, score = a[reached], b[reached], score[reached]
            best = _best(a, b, score, ids, top)
            found.append(pa.table([query_ids[at + a[best]], ids[b[best]], score[best]], schema=_FOUND))
        return pa.concat_tables(found)

    return search


def _blocks(rows: DataFrame) -> int:
    total = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    return max(-(-total // BLOCK), 1)


def search_top(vectors: DataFrame, is_query: Column, top: int = TOP, slices: int = SLICES) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``top`` rows for every row of ``vectors`` (``vec_id, embedding``) that is a query."""
    rows = checkpointed(
        vectors.where(measurable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding")).alias("vector"),
                F.coalesce(is_query, F.lit(False)).alias("asks"))
        .withColumn("size", F.size("vector")).withColumn("deal", F.monotonically_increasing_id()))
    queries = checkpointed(rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn(
        "size", F.size("vector")))
    row_blocks, query_blocks = _blocks(rows), _blocks(queries)
    keys = ["size", "row_block", "query_block"]
    candidates = rows.select(
        "vec_id", "vector", "size", F.pmod("deal", F.lit(row_blocks)).alias("row_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block")).groupBy(*keys)

    def search(asked: DataFrame, with_cutoff: bool) -> DataFrame:
        dealt = asked.select(
            "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long"))).alias("row_block"),
            F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"))
        found = dealt.groupBy(*keys).cogroup(candidates).applyInArrow(
            _searcher(top, slices, with_cutoff), "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # With fewer rows than asked for, the lowest score found is a cutoff that all of them reach.
    cutoffs = search(queries, with_cutoff=False).groupBy("query_id").agg(F.min("score").alias("cutoff"))
    asked = checkpointed(queries.join(cutoffs, F.col("vec_id") == F.col("query_id")).drop("query_id"))
    return search(asked, with_cutoff=True).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The nearest rows of every embedding whose id is a multiple of ``QUERY_STEP``."""
    return search_top(spark.read.parquet(f"{source}/embeddings.parquet"), F.col("vec_id") % QUERY_STEP == 0)
