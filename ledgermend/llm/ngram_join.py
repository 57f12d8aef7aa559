"""Near-duplicate documents by exact Jaccard similarity of their five-word shingles.

Documents and shingles form a sparse incidence matrix; its product with its own transpose holds the overlap
of every pair. Most of that product is never formed. Shingles are put in one global order, commonest last. Two
sets that are similar enough must meet within the first entries of both, so only these columns are multiplied,
one block of columns per task, and pairs whose sizes or accumulated overlaps are below the bound that
similarity ``PERCENT`` needs are discarded, as are those whose bitmaps differ too much. What is left is compared
whole.

Copies have equal sets and are compared as one. In a large group of near copies, documents are first linked to
a common hub; only pairs that hubs leave apart are then multiplied out. So no group is expanded into all its
pairs, yet no link between different components is missed. The common shingles that set the order come from
counts over all documents; the order affects speed alone.

Defined results: null and empty texts have no shingles and are linked with nothing; shorter texts than five
words have one shingle, the whole sequence; repeated rows are copies of each other; an empty table gives an
empty table; other columns do not matter. Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.llm.components import components, with_smallest
from ledgermend.llm.storage import checkpointed, free_name
from ledgermend.llm.words import Texts, chunks, mix, windows

WIDTH = 5
PERCENT = 80
CELL_BITS = 20
_CELLS = np.uint64(64 - CELL_BITS)
BATCH_ROWS = 50_000
_SUMMARY = ["doc_id", "n_shingles", "set_id", "bits", "cell", "hits"]


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, A-Z folded."""
    hashes, owner = texts.hashes(lower=True), texts.owner
    runs, first = windows(hashes, owner, WIDTH)
    bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1))
    ends = np.cumsum(texts.n_words)
    for i, words in enumerate(texts.n_words):
        if words >= WIDTH:
            yield np.unique(runs[bounds[i]: bounds[i + 1]])
        elif words:
            at = slice(ends[i] - words, ends[i])
            yield windows(hashes[at], owner[at], words)[0] ^ np.uint64(words)
        else:
            yield np.empty(0, dtype=np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id that equal sets share."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with a bit set for each shingle; it has at least twice as many bits as the set has entries."""
    bits = np.zeros(1 << max(6, (2 * len(shingles) - 1).bit_length()), dtype=bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.int64)


def _prefix_length(n):
    """First entries of a set of ``n`` in which a similar enough set must have one too."""
    return n - (PERCENT * n + 99) // 100 + 1


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, then the cells of hashed shingles that are far fuller than the rest."""
    cells = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for batch in batches:
        sizes, sets, bits = [], [], []
        for _, _, texts in chunks(batch.column(1)):
            for shingles in shingle_sets(texts):
                sizes.append(len(shingles))
                sets.append(set_id(shingles))
                bits.append(signature(shingles))
                np.add.at(cells, (shingles >> _CELLS).astype(np.int64), 1)
        empty = pa.nulls(len(sizes), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
             pa.array(bits, pa.list_(pa.int64())), empty, empty], names=_SUMMARY)
    full = np.flatnonzero(cells > max(8, 4 * cells.mean()))
    empty = pa.nulls(len(full), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [empty, empty, empty, pa.nulls(len(full), pa.list_(pa.int64())), pa.array(full), pa.array(cells[full])],
        names=_SUMMARY)


def _entries(commonness: np.ndarray):
    """Rows of the incidence matrix, cut to the entries in which similar sets must meet."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets, sizes, held = [], [], [], 0
            for _, _, texts in chunks(batch.column(1)):
                for shingles in shingle_sets(texts):
                    n = len(shingles)
                    if not n:
                        continue
                    # The column's rank in the global order doubles as its name.
                    order = commonness[(shingles >> _CELLS).astype(np.int64)] | (shingles >> np.uint64(6))
                    order.sort()
                    keys.append(order[: _prefix_length(n)])
                    sets.append(set_id(shingles))
                    sizes.append(n)
                    held += len(keys[-1])
                    if held > BATCH_ROWS:
                        yield _entry_batch(keys, sets, sizes)
                        keys, sets, sizes, held = [], [], [], 0
            if keys:
                yield _entry_batch(keys, sets, sizes)

    return rows


def _entry_batch(keys: list, sets: list, sizes: list) -> pa.RecordBatch:
    lengths = [len(k) for k in keys]
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(sets, dtype=np.int64), lengths)),
        pa.array(np.repeat(np.array(sizes, dtype=np.int64), lengths))], names=["shingle", "id", "n"])


def _wanted_sets(wanted: np.ndarray):
    """Whole sets of the documents whose id falls in a wanted cell."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, texts in chunks(batch.column(1)):
                ids, sets = [], []
                for shingles in shingle_sets(texts):
                    name = set_id(shingles) if len(shingles) else None
                    if name is not None and wanted[(name & (2**64 - 1)) >> int(_CELLS)] and name not in seen:
                        seen.add(name)
                        ids.append(name)
                        sets.append(shingles.view(np.int64))
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int32)
                values = np.concatenate(sets) if sets else np.empty(0, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    names=["id", "shingles"])

    return rows


def _size_fits(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _entries_needed(n_a: Column, n_b: Column) -> Column:
    """Leading entries that two sets must share at least: the overlap needed less what can follow them."""

    def after_prefix(n: Column) -> Column:
        return F.ceil(PERCENT * n / 100.0 - 1e-9) - 1

    overlap = F.ceil(PERCENT * (n_a + n_b) / (100.0 + PERCENT) - 1e-9)
    return overlap - F.greatest(after_prefix(n_a), after_prefix(n_b))


def _plausible(pairs: DataFrame, summaries: DataFrame) -> DataFrame:
    """``pairs`` (of fitting sizes) without those whose bitmaps prove that too few entries are shared.

    A bit that only one set has stands for an entry, or more, that the other lacks. Bitmaps take a small part of
    the sets' bytes, so that few whole sets are moved in vain.
    """
    bits = summaries.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles"), F.first("bits"))
    both = pairs.join(bits.toDF("a", "n_a", "bits_a").hint("merge"), "a").join(
        bits.toDF("b", "n_b", "bits_b").hint("merge"), "b")

    def folded(x: str, y: str) -> Column:
        """``x`` at the length of ``y``, if it is twice as long."""
        half = F.size(y)
        return F.when(F.size(x) > half, F.zip_with(
            F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseOR(q))).otherwise(F.col(x))

    def lacking(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0),
                           lambda total, n: total + n)

    common = F.least(F.col("n_a") - lacking("x", "y"), F.col("n_b") - lacking("y", "x"))
    return (
        both.select("a", "b", "n_a", "n_b", folded("bits_a", "bits_b").alias("x"), folded("bits_b", "bits_a").alias("y"))
        .where(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")
    )


def _similar(docs: DataFrame, summaries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b`` as set ids) whose whole sets are similar enough."""
    pairs = checkpointed(_plausible(pairs, summaries))
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    # A fixed-size filter: cells of the ids, at most 2 ** CELL_BITS of them, whatever the input.
    cells = ids.select(F.shiftrightunsigned("id", int(_CELLS)).alias("cell")).distinct().toArrow()["cell"]
    wanted = np.zeros(1 << CELL_BITS, dtype=bool)
    wanted[np.asarray(cells)] = True
    sets = docs.mapInArrow(_wanted_sets(wanted), "id long, shingles array<long>").groupBy("id").agg(
        F.first("shingles").alias("shingles"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    # Merge joins, so that both read the sets from one exchange.
    return (
        pairs.join(sets.toDF("a", "of_a").hint("merge"), "a").join(sets.toDF("b", "of_b").hint("merge"), "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .where(100 * F.col("common") >= PERCENT * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``)."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summaries = checkpointed(docs.mapInArrow(
        _summaries, "doc_id long, n_shingles long, set_id long, bits array<long>, cell long, hits long"))
    full = summaries.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("hits").alias("hits")).toArrow()
    commonness = np.zeros(1 << CELL_BITS, dtype=np.uint64)
    commonness[np.asarray(full["cell"])] = np.log2(np.asarray(full["hits"]) + 1.0).astype(np.uint64) << np.uint64(58)

    column = "PARTITION BY shingle"
    entries = (
        docs.mapInArrow(_entries(commonness), "shingle long, id long, n long")
        .selectExpr("*", f"count(*) OVER ({column}) AS fill", f"min(id) OVER ({column}) <> max(id) OVER ({column}) AS shared")
        .where("shared").select("shingle", "id", "n", "fill").distinct()
    )

    # The hub of a column is the set that has most in common with others: a group's original rather than a copy
    # with many changes. Columns with one hub form a block.
    blocks = checkpointed(
        entries.selectExpr("shingle", "id", "n", "sum(fill) OVER (PARTITION BY id) / n AS support")
        .selectExpr("shingle", "id", "n", f"max(struct(support, id, n)) OVER ({column}) AS hub")
        .groupBy(F.col("hub")["id"].alias("block"), F.col("hub")["n"].alias("hub_n"), "id", "n")
        .agg(F.collect_list("shingle").alias("own"))
    )

    # A hub is worth a comparison if the entries shared with it could reach the bound; else the next step decides.
    to_compare = checkpointed(
        blocks.where("id <> block").where(_size_fits(F.col("n"), F.col("hub_n")))
        .where(F.size("own") >= _entries_needed(F.col("n"), F.col("hub_n")))
        .groupBy(F.col("id").alias("a")).agg(F.max(F.struct(F.size("own"), "block"))["block"].alias("b"))
    )
    to_hubs = checkpointed(_similar(docs, summaries, to_compare))
    groups = components(to_hubs)

    # The product of a block's rows adds up the overlap of each pair at once. Blocks of one group need none.
    root = F.coalesce("root", "id").alias("root")
    main = (
        blocks.select("block", "id").join(groups, F.col("id") == groups["node"], "left")
        .groupBy("block", root).agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("block").agg(F.max(F.struct("rows", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("block", "main")
    )
    placed = blocks.join(main, "block").join(groups, F.col("id") == groups["node"], "left").select(
        "block", "main", "id", "n", root, "own")
    # ``beyond`` counts the entries that a set could share with another group outside the block.
    apart = checkpointed(placed.selectExpr("*", "sum(size(own)) OVER (PARTITION BY id) - size(own) AS beyond"))
    fields = ("id", "n", "root", "own", "beyond")
    left = apart.where("root <> main").select("block", *[F.col(c).alias(f"{c}_a") for c in fields])
    right = apart.select("block", "main", *[F.col(c).alias(f"{c}_b") for c in fields])
    needed = _entries_needed(F.col("n_a"), F.col("n_b"))
    met = F.size(F.array_intersect("own_a", "own_b"))
    rest = (
        left.join(right, "block")
        .where(F.col("root_a") != F.col("root_b")).where(_size_fits(F.col("n_a"), F.col("n_b")))
        .where((F.col("root_b") == F.col("main")) | (F.col("id_a") < F.col("id_b")))
        .where(met >= F.greatest(F.lit(1), needed - F.least("beyond_a", "beyond_b")))
        .groupBy(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
        .agg(F.sum(met).alias("met"), F.first(needed).alias("needed"))
        .where("met >= needed").select("a", "b")
    )
    compared = to_compare.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = rest.join(compared, ["a", "b"], "left_anti")
    groups = components(to_hubs.union(_similar(docs, summaries, rest)))

    rows = summaries.where("cell IS NULL").select("doc_id", "n_shingles", "set_id")
    rows = rows.join(groups, rows["set_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root"))
    return with_smallest(checkpointed(rows), "doc_id").select("doc_id", "n_shingles", "component_id")


def join_documents(spark: SparkSession, source: str) -> DataFrame:
    """Component of every document."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component one document stays, chosen by a hash.

    A document is told by its id and text together, so rows that share an id but not their text are judged
    each on its own. Of rows that repeat both, one stays.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    found = checkpointed(near_duplicates(docs.select(key.alias("doc_id"), "text")))
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped")).distinct()
    kept = docs.join(dropped, key == dropped["dropped"], "left_anti")
    if found.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    name = free_name(docs, "key")
    return kept.withColumn(name, key).dropDuplicates([name]).drop(name)
