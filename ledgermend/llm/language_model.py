"""N-gram language model kept as an Elias-Fano trie in memory-mapped files.

The first level holds all words of the training texts, sorted by hash. Each further level holds, for every
n-gram of the level above, the words that follow it: monotone pointers mark where a parent's successors lie,
and the successors are stored relative to the last one of the parent before, so that the whole level is one
sorted sequence. With each n-gram goes its discounted probability, and with each parent the share that it
leaves to shorter contexts, both as 16-bit logarithms.

Counting spreads over tasks by ranges of n-grams; each range becomes one file in the shared folder. To score
a text a task maps those files and searches only among the successors of the current context. Every n-gram
counts, also one seen once; what the discount takes from its probability goes to the shorter context, so
probabilities always sum to one.

Defined results: null and empty texts are just an end; repeated rows are counted and scored each time; an
empty table, or one without training texts, gives a model that knows no word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgermend.llm.elias_fano import EliasFano
from ledgermend.llm.labels import remainder
from ledgermend.llm.storage import checkpointed, create_file, map_file, new_folder
from ledgermend.llm.words import Texts, chunks

ORDER = 3
DISCOUNT = 0.75
HELD_OUT_FOLD = (5, 1)
END = np.uint64(0x1D8AF066E0A2C5B7)  # stands for the end of a text among the word hashes
CHUNK = 1 << 20  # bytes of text hashed at a time
LOOKUP_TOKENS = 1 << 19  # tokens looked up at a time, as each time reads through the whole model
FLUSH_ROWS = 4_000_000
_STEPS = 4096.0  # of the stored logarithms, per power of ten
_SHARES = 10.0 ** (np.arange(1 << 16) / -_STEPS)  # the share that each stored logarithm stands for
_COUNTS = pa.schema([("part", pa.int32()), ("keys", pa.large_binary()), ("counts", pa.large_binary())])
_FILES = pa.schema([("part", pa.int32()), ("path", pa.string()), ("size", pa.int64()), ("total", pa.int64())])


def _quantise(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(np.maximum(share, 1e-15)) * _STEPS), 65535).astype(np.uint16)


@dataclass
class _Level:
    """One level of the trie. A worker maps one part at a time, so its memory does not grow with the model."""

    paths: list[str]
    firsts: list[int]  # index of each part's first n-gram
    bounds: list[int]  # first key of each part: a word hash, or a parent
    opened: dict[int, list] = field(default_factory=dict)

    def __getstate__(self):
        return {"paths": self.paths, "firsts": self.firsts, "bounds": self.bounds, "opened": {}}

    def part(self, i: int) -> list:
        if i not in self.opened:
            self.opened.clear()
            batch = pa.ipc.open_file(map_file(self.paths[i])).get_batch(0)
            parts = [column[0].as_buffer() for column in batch.columns]
            sequences = [EliasFano.load(parts[k: k + 5]) for k in range(0, len(parts) - 2, 5)]
            self.opened[i] = [*sequences, *parts[-2:]]
        return self.opened[i]

    def pieces(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Parts that sorted ``keys`` fall in, each with its slice of the keys."""
        cuts = np.append(np.searchsorted(keys, np.array(self.bounds, dtype=keys.dtype)), len(keys))
        for i in np.flatnonzero(np.diff(cuts)):
            yield int(i), slice(cuts[i], cuts[i + 1])


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and the text of each token."""
    n = np.arange(len(texts))
    ends = np.cumsum(texts.n_words) + n
    hashes = np.full(len(texts.starts) + len(n), END, dtype=np.uint64)
    words = np.ones(len(hashes), dtype=bool)
    words[ends] = False
    hashes[words] = texts.hashes(lower=True)
    return hashes, np.repeat(n, texts.n_words + 1)


def _token_batches(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Tokens of whole texts, about ``LOOKUP_TOKENS`` at a time: hashes, the text of each, and how many texts."""
    hashes, owners, held, n = [], [], 0, 0
    for _, _, texts in chunks(column, CHUNK):
        own, owner = _tokens(texts)
        hashes.append(own)
        owners.append(owner + n)
        held += len(own)
        n += len(texts)
        if held >= LOOKUP_TOKENS:
            batch = np.concatenate(hashes), np.concatenate(owners), n
            hashes, owners, held, n = [], [], 0, 0
            yield batch
    if n:
        yield np.concatenate(hashes), np.concatenate(owners), n


@dataclass
class Trie:
    """The levels built so far; ``n_tokens`` and ``n_known`` are the training tokens, all and distinct."""

    levels: list[_Level] = field(default_factory=list)
    n_tokens: int = 0
    n_known: int = 0

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word number (-1 if unknown) and training count of each hash."""
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(distinct), -1), np.zeros(len(distinct), dtype=np.int64)
        for i, at in self.levels[0].pieces(distinct):
            sequence, counts, _ = self.levels[0].part(i)
            wanted = distinct[at] - np.uint64(self.levels[0].bounds[i])
            found = sequence.find(wanted, np.zeros(len(wanted), np.int64), np.full(len(wanted), sequence.size))
            number[at] = np.where(found >= 0, found + self.levels[0].firsts[i], -1)
            count[at] = np.where(found >= 0, np.frombuffer(counts, np.int64)[np.maximum(found, 0)], 0)
        return number[back], count[back]

    def follow(self, depth: int, parents: np.ndarray, words: np.ndarray, chance: np.ndarray | None = None) -> np.ndarray:
        """Number of each n-gram, -1 if unknown.

        A given ``chance`` of the words after a shorter context becomes that after the parents, in place.
        """
        level = self.levels[depth]
        # Each distinct pair is looked up once; an unknown word has no pair but its parent's rest.
        keys, back = np.unique(parents * (self.n_known + 1) + words + 1, return_inverse=True)
        parents = keys // (self.n_known + 1)
        words = keys - parents * (self.n_known + 1) - 1
        number, share, rest = np.full(len(keys), -1), np.zeros(len(keys)), np.ones(len(keys))
        for i, at in level.pieces(parents):
            pointers, successors, shares, rests = level.part(i)
            # Parents stand in order, so each one's successors are located once for all its pairs.
            first = np.append(True, parents[at][1:] != parents[at][:-1])
            pair = np.cumsum(first) - 1
            own = parents[at][first] - level.bounds[i]
            inside = own < pointers.size - 1  # a part in which nothing follows any parent has no file
            own = np.minimum(own, pointers.size - 2)
            begin, end = pointers.get(own).astype(np.int64), pointers.get(own + 1).astype(np.int64)
            before = np.zeros(len(own), dtype=np.uint64)
            inner = begin > 0
            before[inner] = successors.get(begin[inner] - 1)
            found = successors.find(before[pair] + np.maximum(words[at], 0).astype(np.uint64), begin[pair], end[pair])
            found[(words[at] < 0) | ~inside[pair]] = -1
            number[at] = np.where(found >= 0, found + level.firsts[i], -1)
            if chance is not None:
                if successors.size:
                    share[at] = np.where(found >= 0, _SHARES[np.frombuffer(shares, np.uint16)[np.maximum(found, 0)]], 0.0)
                rest[at] = np.where(inside, _SHARES[np.frombuffer(rests, np.uint16)[own]], 1.0)[pair]
        if chance is not None:
            chance *= rest[back]
            chance += share[back]
        return number[back]

    def walk(self, owner: np.ndarray, words: np.ndarray, chance: np.ndarray | None = None) -> np.ndarray:
        """For each token the deepest level's n-gram that ends in it, or -1.

        ``chance`` starts as the tokens' own probabilities and is refined in place, level by level.
        """
        nodes = words
        for depth in range(1, len(self.levels)):
            context = np.flatnonzero((owner[1:] == owner[:-1]) & (nodes[:-1] >= 0)) + 1
            refined = None if chance is None else chance[context]
            number = self.follow(depth, nodes[context - 1], words[context], refined)
            nodes = np.full(len(words), -1)
            nodes[context] = number
            if chance is not None:
                chance[context] = refined
        return nodes


def _packed(keys: np.ndarray, counts: np.ndarray, limits: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and counts cut at ``limits``; gaps are stored byte by byte, so that zeros compress."""
    cuts = [0, *np.searchsorted(keys, limits[1:]), len(keys)]
    rows = {"part": [], "keys": [], "counts": []}
    for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if low < high:
            gaps = np.diff(keys[low:high], prepend=np.uint64(0))
            rows["part"].append(part)
            rows["keys"].append(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes())
            rows["counts"].append(np.ascontiguousarray(
                counts[low:high].astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes())
    return pa.RecordBatch.from_pydict(rows, schema=_COUNTS)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = [], []
    for k, c in zip(table["keys"], table["counts"], strict=True):
        gaps = np.ascontiguousarray(np.frombuffer(k.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
        keys.append(np.cumsum(gaps, dtype=np.uint64))
        counts.append(np.ascontiguousarray(np.frombuffer(c.as_buffer(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel())
    return _summed(keys, counts)


def _summed(keys: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts. Empties both lists, so that they take no memory meanwhile."""
    all_keys, all_counts = np.concatenate(keys), np.concatenate(counts)
    keys.clear()
    counts.clear()
    order = np.argsort(all_keys)
    all_keys, all_counts = all_keys[order], all_counts[order]
    del order
    if not len(all_keys):
        return all_keys, all_counts.astype(np.int64)
    first = np.flatnonzero(np.append(True, all_keys[1:] != all_keys[:-1]))
    return all_keys[first], np.add.reduceat(all_counts, first, dtype=np.int64)


def _counter(trie: Trie, limits: np.ndarray):
    """Counts the n-grams one longer than the trie holds, with partial sums inside each task."""

    def keys_of(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        if not trie.levels:
            return hashes
        words, _ = trie.words(hashes)
        nodes = trie.walk(owner, words)
        context = np.flatnonzero((owner[1:] == owner[:-1]) & (nodes[:-1] >= 0))
        return nodes[context].astype(np.uint64) * np.uint64(trie.n_known) + words[context + 1].astype(np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for hashes, owner, _ in _token_batches(batch.column(0)):
                own, number = np.unique(keys_of(hashes, owner), return_counts=True)
                keys.append(own)
                counts.append(number.astype(np.uint32))
                held += len(own)
                if held > FLUSH_ROWS:
                    merged = _summed(keys, counts)
                    keys, counts, held = [merged[0]], [merged[1]], len(merged[0])
                    if held > FLUSH_ROWS // 2:
                        yield _packed(*merged, limits)
                        keys, counts, held = [], [], 0
        if held:
            yield _packed(*_summed(keys, counts), limits)

    return rows


def _write_part(folder: str, part: int, buffers: list[bytes], size: int, total: int) -> pa.Table:
    path = f"{folder}/{part}-{uuid.uuid4().hex}.arrow"
    batch = pa.RecordBatch.from_arrays([pa.array([b], pa.large_binary()) for b in buffers],
                                       names=[str(i) for i in range(len(buffers))])
    with create_file(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.Table.from_pydict({"part": [part], "path": [path], "size": [size], "total": [total]}, schema=_FILES)


def _word_builder(folder: str, limits: np.ndarray):
    def build(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = _unpacked(table)
        buffers = [*EliasFano.encode(keys - limits[part]).buffers(), counts.tobytes(), b""]
        return _write_part(folder, part, buffers, len(keys), int(counts.sum()))

    return build


def _successor_builder(folder: str, bounds: list[int], end: int, n_known: int):
    """Builds the part of a level whose parents run from one bound up to the next."""

    def build(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        first, last = bounds[part], [*bounds, end][part + 1]
        keys, counts = _unpacked(table)
        parents, words = np.divmod(keys.astype(np.int64), n_known)
        parents -= first
        totals = np.bincount(parents, weights=counts, minlength=last - first)
        share = (counts - DISCOUNT) / totals[parents]
        rest = 1.0 - np.bincount(parents, weights=share, minlength=last - first)
        pointers = np.concatenate([[0], np.cumsum(np.bincount(parents, minlength=last - first))])
        # Each parent's successors start from the last value of the parent before it.
        closing = np.append(parents[1:] != parents[:-1], True) if len(parents) else np.empty(0, bool)
        lasts = np.cumsum(words[closing])
        before = np.concatenate([[0], lasts])[np.cumsum(np.append(0, closing[:-1]))] if len(parents) else words
        buffers = [*EliasFano.encode(pointers).buffers(), *EliasFano.encode(words + before).buffers(),
                   _quantise(share).tobytes(), _quantise(rest).tobytes()]
        return _write_part(folder, part, buffers, len(words), int(counts.sum()))

    return build


def _files(counted: DataFrame, build) -> list:
    # Kept as a written table: the model's files must not be written again by a later action.
    built = checkpointed(counted.groupBy("part").applyInArrow(build, "part int, path string, size long, total long"))
    return sorted(built.collect(), key=lambda row: row["part"])


def train(texts: DataFrame, order: int = ORDER) -> Trie:
    """Learn from the single string column of ``texts``."""
    folder = new_folder(texts.sparkSession, "language-model")
    parts = max(16, texts.rdd.getNumPartitions())
    schema = "part int, keys binary, counts binary"
    limits = np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64)
    trie = Trie()
    files = _files(texts.mapInArrow(_counter(trie, limits), schema), _word_builder(folder, limits))
    size = np.cumsum([0, *[f["size"] for f in files]])
    level = _Level([f["path"] for f in files], [int(s) for s in size[:-1]], [int(limits[f["part"]]) for f in files])
    trie = Trie([level], sum(f["total"] for f in files), int(size[-1]))
    parents = trie.n_known
    for depth in range(2, order + 1):
        if not parents:
            break
        bounds = sorted({parents * k // parts for k in range(parts)})
        limits = np.array(bounds, dtype=np.uint64) * np.uint64(trie.n_known)
        counted = texts.mapInArrow(_counter(trie, limits), schema)
        files = _files(counted, _successor_builder(f"{folder}/{depth}", bounds, parents, trie.n_known))
        if not files:
            break
        size = np.cumsum([0, *[f["size"] for f in files]])
        trie.levels.append(_Level([f["path"] for f in files], [int(s) for s in size[:-1]], [bounds[f["part"]] for f in files]))
        parents = int(size[-1])
    return trie


_SCORES = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                      StructField("base_score", DoubleType()), StructField("score", DoubleType())])


def scores(text: pa.Array, trie: Trie) -> pa.Array:
    """Tokens, known tokens, and log10 probability by single words and by the whole model."""
    result = [[] for _ in _SCORES.fields]
    for hashes, owner, n in _token_batches(text):
        words, count = trie.words(hashes)
        chance = (count + 0.5) / (trie.n_tokens + 0.5 * (trie.n_known + 1))
        result[0].append(np.bincount(owner, minlength=n))
        result[1].append(np.bincount(owner, weights=count > 0, minlength=n).astype(np.int64))
        result[2].append(np.bincount(owner, weights=np.log10(chance), minlength=n))
        trie.walk(owner, words, chance)
        result[3].append(np.bincount(owner, weights=np.log10(chance), minlength=n))
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
    columns = [pa.array(np.concatenate(r) if r else [], type=kind) for r, kind in zip(result, kinds, strict=True)]
    return pa.StructArray.from_arrays(columns, names=[f.name for f in _SCORES.fields])


def score_documents(spark: SparkSession, source: str, order: int = ORDER) -> DataFrame:
    """Score every document with a model of those outside the held-out fold."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", F.col("text").cast("string").alias("text"))
    divisor, fold = HELD_OUT_FOLD
    held_out = remainder(F.col("doc_id"), divisor) == fold
    trie = train(docs.where(~held_out).select("text"), order)

    def rows(text: pa.Array) -> pa.Array:
        return scores(text, trie)

    scored = docs.select("doc_id", held_out.alias("held_out"),
                         F.arrow_udf(rows, returnType=_SCORES).asNondeterministic()("text").alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(trie.n_tokens).cast("long").alias("train_tokens"),
                         "s.base_score", "s.score")
