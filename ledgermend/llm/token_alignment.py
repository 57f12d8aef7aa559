"""How the tokens of two tokenizers lie over the same texts, and how usual each pairing is in the whole corpus.

Each text is encoded by a byte-level BPE (A) and by a SentencePiece model (B). The places where tokens of both end
cut the text into groups. Most groups hold one token of each, so the ends of both stay alike at one shift between
their numbers for long stretches: probes at doubling distances find how far that goes, and the stretch is jumped. Only
where a group is irregular is it followed token by token, which gives the next shift.

The last tokens of a group are linked. Links are counted over the corpus, and each text is told how usual its links
are. The most frequent pairs, ``LOOKUP_PAIRS`` at most, are looked up in the tasks that read the texts; the rest, none
of which can be a hot key then, are joined by shuffle.

Defined results: null and empty texts have no tokens, nor have those that a tokenizer does not give back byte for byte
(for example texts with U+2581, which stands for a space in SentencePiece); strings of special tokens are plain text;
repeated rows count each time; an empty table gives an empty table.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.llm.storage import new_folder

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
LOOKUP_PAIRS = 1 << 18
STRIDE = 256
SLICE = 4 << 20

# How a byte-level BPE splits a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE read from its JSON file; an entry's id is also its rank among the merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = _byte_of_letter()
        special = {token["id"] for token in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): i for entry, i in described["model"]["vocab"].items() if i not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.entries = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.entries[i] = entry

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())


class PieceTokenizer:
    """A SentencePiece model, which itself puts a space before each text."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.entries = [self._bytes(i) for i in range(self._model.vocab_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _stretches(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How far the ends from each ``a[i]`` and ``b[j]`` on stay alike, up to the last probe that found them alike."""
    length = np.zeros(len(i), np.int64)
    probing, width = np.arange(len(i)), 1
    while len(probing):
        probing = probing[room[probing] >= width]
        probing = probing[a[i[probing] + width - 1] == b[j[probing] + width - 1]]
        length[probing] = width
        width *= 2
    # A group of two and one may be made up for by one of one and two, so all ends between the probes must agree.
    far = np.flatnonzero(length > 2)
    if len(far):
        steps = length[far]
        differ = a[_ranges(i[far], steps)] != b[_ranges(j[far], steps)]
        place = np.where(differ, _ranges(np.zeros_like(steps), steps), np.repeat(steps, steps))
        length[far] = np.minimum.reduceat(place, np.cumsum(steps) - steps)
    return length


def shared_ends(a: np.ndarray, b: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens that end together, pair by pair. ``a`` and ``b`` rise to the same last end.

    The search runs side by side from several places, about ``stride`` tokens apart, where tokens end together.
    """
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    i = np.arange(stride - 1, len(a) - 1, stride)
    j = np.searchsorted(b, a[i])
    same = b[j] == a[i]
    i, j = np.append(0, i[same] + 1), np.append(0, j[same] + 1)
    stop_a, stop_b = np.append(i[1:], len(a)), np.append(j[1:], len(b))
    found = []
    while len(i):
        length = _stretches(a, b, i, j, np.minimum(stop_a - i, stop_b - j))
        alike = length > 0
        found.append((i[alike], j[alike], length[alike]))
        i, j = i + length, j + length
        irregular = np.flatnonzero(~alike)
        while len(irregular):
            end_a, end_b = a[i[irregular]], b[j[irregular]]
            i[irregular] += end_a < end_b
            j[irregular] += end_b < end_a
            irregular = irregular[end_a != end_b]
        open_ = i < stop_a
        i, j, stop_a, stop_b = i[open_], j[open_], stop_a[open_], stop_b[open_]
    i, j, length = (np.concatenate(parts) for parts in zip(*found, strict=True))
    order = np.argsort(i)
    return _ranges(i[order], length[order]), _ranges(j[order], length[order])


class Aligner:
    """Both tokenizers, with what is needed to line up their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str) -> None:
        self.a, self.b = ByteLevelTokenizer(byte_level_path), PieceTokenizer(piece_path)
        self._sizes = [np.array([len(e) for e in t.entries], np.int64) for t in (self.a, self.b)]
        # Each id as text with what may follow it.
        most = max(len(self.a.entries), len(self.b.entries))
        self._inside, self._last_a, self._last_b = (
            np.array([f"{i}{mark}" for i in range(most)], dtype=object) for mark in ",|;")

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, or none if the text is empty or does not come back whole.

        A byte-level BPE gives back every text, so only B's bytes need a look.
        """
        if text:
            b = self.b.encode(text)
            if b"".join(map(self.b.entries.__getitem__, b)) == b" " + text.encode():
                return self.a.encode(" " + text), np.array(b, np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """Both tokenizers' ids as text, group by group: ``a1,a2|b1;a3|b2,b3;``."""
        pieces = np.empty(len(a) + len(b), dtype=object)
        # A token stands behind all tokens of earlier groups, and those of B behind the group's own of A.
        at_a = np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))
        at_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        pieces[at_a], pieces[at_b] = self._inside[a], self._inside[b]
        pieces[at_a[last_a]], pieces[at_b[last_b]] = self._last_a[a[last_a]], self._last_b[b[last_b]]
        return pieces

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Counts, digest and distinct links of each text. The texts are lined up as one, since all end together."""
        tokens = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(pair[k]) for pair in tokens], np.int64) for k in (0, 1))
        a, b = (np.concatenate([np.empty(0, np.int64), *[pair[k] for pair in tokens]]).astype(np.int64) for k in (0, 1))
        last_a, last_b = shared_ends(np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b]))
        digests = [""] * len(texts)
        if len(a):
            pieces = self._groups(a, b, last_a, last_b)
            ends = np.cumsum(n_a + n_b)
            for k in np.flatnonzero(n_a):
                groups = "".join(pieces[ends[k] - n_a[k] - n_b[k]: ends[k]].tolist())[:-1]
                digests[k] = hashlib.sha256(groups.encode()).hexdigest()
        owner = np.repeat(np.arange(len(texts)), n_a)[last_a]
        width = len(self.b.entries)
        span = len(self.a.entries) * width
        links, times = np.unique(owner * span + a[last_a] * width + b[last_b], return_counts=True)
        offsets = pa.array(np.searchsorted(links, np.arange(len(texts) + 1) * span), pa.int32())
        lists = {"a": links % span // width, "b": links % width, "times": times}
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.bincount(owner, minlength=len(texts))),
                "groups_sha256": pa.array(digests, pa.string())} | {
            name: pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for name, values in lists.items()}


@functools.cache
def _aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """One per worker process."""
    return Aligner(byte_level_path, piece_path)


def _align(folder: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
        for whole in batches:
            # About ``SLICE`` bytes of text at a time, and whole texts.
            size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(whole["text"]), 0), np.int64))
            cuts = np.append(np.flatnonzero(np.diff(size // SLICE, prepend=0)) + 1, whole.num_rows)
            for start, end in zip(np.append(0, cuts[:-1]), cuts, strict=True):
                batch = whole.slice(start, end - start)
                if batch.num_rows:
                    yield pa.RecordBatch.from_pydict({"row": batch["row"], "doc_id": batch["doc_id"]}
                                                     | aligner.align(batch["text"].to_pylist()))

    return rows


def _frequent_from(counts: DataFrame) -> int:
    """The lowest power of two such that at most ``LOOKUP_PAIRS`` pairs are counted so often."""
    power = F.length(F.bin("count")) - 1
    room = LOOKUP_PAIRS
    sizes = {row["power"]: row["pairs"] for row in counts.groupBy(power.alias("power")).agg(F.count("*").alias("pairs")).collect()}
    for p in sorted(sizes, reverse=True):
        room -= sizes[p]
        if room < 0:
            return 1 << (p + 1)
    return 1


def align_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Token, group and link counts per row of ``docs`` (``doc_id, text``), with how usual its links are.

    ``tokenizers`` is the folder of both vocabulary files on every executor, by default the environment's
    ``TOKENIZER_DIR``. ``n_best`` counts links whose pair is the most frequent one of its B token, ``count_sum`` adds
    up the links' counts, and ``groups_sha256`` is a digest of the groups' ids.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "token-alignment")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                 F.col("text").cast("string").alias("text"))
     .mapInArrow(_align(tokenizers or os.environ["TOKENIZER_DIR"]), _ALIGNED).write.parquet(path))
    aligned = spark.read.schema(_ALIGNED).parquet(path)
    links = aligned.select("row", F.inline(F.arrays_zip("a", "b", "times")))

    counts_path = new_folder(spark, "token-links")
    links.groupBy("a", "b").agg(F.sum("times").alias("count")).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    # One row per entry of B's vocabulary at most.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(F.broadcast(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    least = _frequent_from(counts)
    frequent, rare = F.broadcast(known.where(F.col("count") >= least)), known.where(F.col("count") < least)

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    sums = summed(links.join(frequent, ["a", "b"]))
    if least > 1:
        others = summed(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
        sums = sums.union(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def align_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Alignment of both tokenizers over all documents."""
    return align_documents(spark.read.parquet(f"{source}/documents.parquet"))
