"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are trained on all vectors by Lloyd's rounds: every part is assigned to its nearest entry, then every
entry moves to the mean of its parts. A vector keeps its entries and their exact distances from one round to the
next. Where a part's entry has stayed in place, all other entries that stayed are still no nearer, so only the
entries that moved are compared with the stored distance; only parts whose own entry moved are compared with the
whole codebook. Components are whole numbers, which makes distances, means and ties exact and independent of the
order of rows.

Each round reads one table and writes the next in the shared folder, row by row in Arrow batches. Nothing moves
between tasks but one partial sum per codebook entry and task, so a label or vector that fills a third of the rows
is no hot key, and what the driver holds is the codebooks alone.

Defined results: vectors that are null, hold null or non-finite components, or components beyond
``vectors.LARGEST``, are left out; shorter vectors count as if filled up with zeros; repeated rows count each time;
rows without an id come last when the first entries are chosen, and equal ids are ordered by their vectors; an empty
table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, ShortType, StructField, StructType

from ledgermend.llm.storage import join_lookup, new_folder
from ledgermend.llm.vectors import measurable, scaled

PARTS = 16
ENTRIES = 64
ROUNDS = 2
_SLICE = 4096  # vectors compared at a time


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = matrix.shape
    offsets = pa.array(np.arange(rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), kind))


def _nearest(x: np.ndarray, codebook: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry ``among`` those given, in rising order, and its squared distance."""
    gaps = np.zeros((len(x), len(among)), dtype=np.int64)
    for place in range(x.shape[1]):
        gaps += (x[:, place, None] - codebook[among, place]) ** 2
    first = gaps.argmin(axis=1)
    return among[first], gaps[np.arange(len(x)), first]


def reassign(x: np.ndarray, codebook: np.ndarray, moved: np.ndarray, entry: np.ndarray, gap: np.ndarray) -> None:
    """Bring one part's ``entry`` and ``gap`` of each vector up to date after some entries have ``moved``."""
    lost = moved[entry]
    active = np.flatnonzero(moved)
    kept = np.flatnonzero(~lost)
    if len(active) and len(kept):
        number, distance = _nearest(x[kept], codebook, active)
        better = (distance < gap[kept]) | ((distance == gap[kept]) & (number < entry[kept]))
        entry[kept[better]], gap[kept[better]] = number[better], distance[better]
    if lost.any():
        entry[lost], gap[lost] = _nearest(x[lost], codebook, np.arange(len(codebook)))


def _assigner(codebooks: np.ndarray, moved: np.ndarray):
    """Assigns the parts of each row; ``codebooks`` is indexed by part, entry and place."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                parts, _, width = codebooks.shape
                x = _matrix(batch["vector"], width).reshape(-1, parts, width)
                entry, gap = _matrix(batch["entry"], parts).astype(np.int64), _matrix(batch["gap"], parts).copy()
                for part, codebook in enumerate(codebooks):
                    reassign(x[:, part], codebook, moved[part], entry[:, part], gap[:, part])
                columns = {name: batch[name] for name in batch.schema.names}
                columns |= {"entry": _lists(entry, pa.int16()), "gap": _lists(gap, pa.int64())}
                yield pa.RecordBatch.from_pydict(columns)

    return assign


def _summer(shape: tuple[int, int, int]):
    """One partial sum per part, entry and place from each task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = shape
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            x = _matrix(batch["vector"], width)
            cell = (_matrix(batch["entry"], parts) + np.arange(parts) * entries).ravel()
            count += np.bincount(cell, minlength=len(count))
            np.add.at(total, cell, x)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({
            "cell": np.repeat(used, width), "place": np.tile(np.arange(width), len(used)),
            "n": np.repeat(count[used], width), "total": total[used].ravel()})

    return rows


def _means(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's parts averaged and rounded down; an entry without parts stays."""
    parts, entries, width = codebooks.shape
    sums = (assigned.select("vector", "entry")
            .mapInArrow(_summer(codebooks.shape), "cell long, place long, n long, total long")
            .groupBy("cell", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    means = codebooks.reshape(parts * entries, width).copy()
    for row in sums.collect():  # one row per component of the codebooks
        means[row["cell"], row["place"]] = row["total"] // row["n"]
    return means.reshape(codebooks.shape)


def _digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def _hex(entries: pa.Array) -> pa.Array:
    return pa.array([bytes(row).hex() for row in entries.to_pylist()], pa.string())


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` per usable row of ``vectors`` (``vec_id, embedding, label``).

    ``code`` has two hexadecimal digits per part, so ``entries`` may be 256 at most. ``label_error`` is null if the
    sum over a label leaves 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.where(measurable(F.col("embedding"))).select("vec_id", "label", scaled(F.col("embedding")).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    size = -(-longest // parts) * parts
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    start = np.array([row["vector"] for row in first] or [[0] * size], np.int64)
    codebooks = start.reshape(-1, parts, size // parts).swapaxes(0, 1)

    # At first every part counts as held by an entry that has moved, and so is compared with all of them.
    moved = np.ones(codebooks.shape[:2], dtype=bool)
    table = rows.select("*", F.array_repeat(F.lit(0).cast("short"), parts).alias("entry"),
                        F.array_repeat(F.lit(0).cast("long"), parts).alias("gap"))
    schema = StructType([*table.schema.fields[:2], StructField("vector", ArrayType(LongType())),
                         StructField("entry", ArrayType(ShortType())), StructField("gap", ArrayType(LongType()))])
    folder = new_folder(spark, "vector-codes")
    for number in range(rounds + 1):
        path = f"{folder}/{number}"
        table.mapInArrow(_assigner(codebooks, moved), schema).write.parquet(path)
        table = spark.read.schema(schema).parquet(path)
        if number < rounds:
            means = _means(table, codebooks)
            moved = (means != codebooks).any(axis=2)
            codebooks = means

    found = table.select("vec_id", "label", F.arrow_udf(_hex, returnType="string")("entry").alias("code"),
                         F.aggregate("gap", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    errors = found.groupBy(F.col("label").alias("of")).agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("sum"))
    return join_lookup(found, errors, found["label"].eqNullSafe(errors["of"])).select(
        "vec_id", "code", "error", F.col("sum").try_cast("long").alias("label_error"),
        F.lit(_digest(codebooks)).alias("codebooks_sha256"))


def encode_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Codes of all embeddings."""
    return encode_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
