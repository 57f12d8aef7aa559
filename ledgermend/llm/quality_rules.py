"""Quality rules: fixed limits on counts, then a calibrated logistic regression on hashed n-grams.

The regression sees each text as two histograms, one of hashed single words and word pairs, one of
hashed runs of characters (four UTF-8 bytes). It is trained on a bounded sample of labelled documents
(``sample_rows``, half of each label as far as there are enough) and its probabilities are calibrated
on a fifth of that sample which the weights never saw. All documents are then scored in Arrow batches.

Defined results: a null or empty text has no words and fails the base rules; repeated rows are judged
alike; an empty table gives an empty table; further columns do not matter. Without labels of both
classes every document that passes the base rules is kept.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from ledgermend.llm.labels import quality_labels
from ledgermend.llm.storage import free_name
from ledgermend.llm.text_statistics import base_counts
from ledgermend.llm.words import Texts, chunks, windows

BUCKETS = 4096  # of each histogram
SAMPLE_ROWS = 3000
KEEP_PROBABILITY = 0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHIFT = np.uint64(64 - 12)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _grams(texts: Texts, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind of n-gram: its buckets, the text that each belongs to, and n-grams per text (1 at least)."""
    owner, n = texts.owner, len(texts)
    pairs, first = windows(hashes, owner, 2)
    word_owner = np.concatenate([owner, owner[first]])
    word_bucket = (np.concatenate([hashes, pairs]) * _SPREAD >> _SHIFT).astype(np.int64)
    data = texts.data.astype(np.uint32)
    size = len(data) - 3
    if size > 0:
        runs = data[:size] | data[1: size + 1] << 8 | data[2: size + 2] << 16 | data[3:] << 24
        byte_owner = np.repeat(np.arange(n), np.diff(texts.bounds))
        whole = byte_owner[:size] == byte_owner[3:]
        char_bucket = (runs[whole].astype(np.uint64) * _SPREAD >> _SHIFT).astype(np.int64)
        char_owner = byte_owner[:size][whole]
    else:
        char_bucket = char_owner = np.empty(0, dtype=np.int64)
    return [
        (bucket, who, np.maximum(np.bincount(who, minlength=n), 1))
        for bucket, who in ((word_bucket, word_owner), (char_bucket, char_owner))
    ]


def _histograms(text: pa.Array) -> pa.Array:
    """Both histograms of each text as compressed half-precision shares."""
    rows = []
    for _, _, texts in chunks(text, limit=1 << 18):
        parts = []
        for bucket, who, total in _grams(texts, texts.hashes()):
            counts = np.bincount(who * BUCKETS + bucket, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)
            parts.append((counts / total[:, None] * 64).astype(np.float16))
        rows += [zlib.compress(row.tobytes(), 1) for row in np.concatenate(parts, axis=1)]
    return pa.array(rows, type=pa.binary())


@dataclass
class NgramModel:
    """Weight per bucket, for shares of n-grams, and the intercept; gives calibrated log-odds."""

    weights: np.ndarray  # of shape (2, BUCKETS)
    intercept: float

    def margins(self, texts: Texts, hashes: np.ndarray) -> np.ndarray:
        result = np.full(len(texts), self.intercept)
        for weights, (bucket, who, total) in zip(self.weights, _grams(texts, hashes), strict=True):
            result += np.bincount(who, weights=weights[bucket], minlength=len(texts)) / total
        return result


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, steps: int) -> tuple[np.ndarray, float]:
    """Weighted logistic regression by accelerated gradient steps; columns have unit scale."""
    w, b = np.zeros(x.shape[1], dtype=np.float32), 0.0
    past_w, past_b = w, b
    # The largest eigenvalue of the weighted Gram matrix bounds the curvature.
    v = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(12):
        v = x.T @ (weight * (x @ v))
        top = float(np.linalg.norm(v))
        v /= max(top, 1e-12)
    rate = 1.0 / (0.25 * (top + 1.0) + ridge)
    for step in range(steps):
        speed = step / (step + 3.0)
        at_w, at_b = w + speed * (w - past_w), b + speed * (b - past_b)
        error = weight * (1.0 / (1.0 + np.exp(-np.clip(x @ at_w + at_b, -30, 30))) - y)
        past_w, past_b = w, b
        w = at_w - rate * (x.T @ error + ridge * at_w)
        b = float(at_b - rate * error.sum())
    return w, b


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NgramModel | None:
    """Train on at most ``sample_rows`` labelled documents; None without both labels."""
    known = quality_labels(labels)
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2) for k in (0, 1)]
    sample = docs.select(F.col("doc_id").cast(LongType()).alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
    histogram = F.arrow_udf(_histograms, returnType=BinaryType())
    rows = sample.select("label", (F.xxhash64("doc_id", F.lit(5)) % 5 == 0).alias("aside"),
                         histogram("text").alias("shares")).toArrow()
    if not rows.num_rows:
        return None
    y = np.asarray(rows["label"], dtype=np.float32)
    aside = np.asarray(rows["aside"])
    x = np.empty((len(y), 2 * BUCKETS), dtype=np.float32)
    for i, shares in enumerate(rows["shares"]):
        x[i] = np.frombuffer(zlib.decompress(shares.as_py()), dtype=np.float16)
    del rows
    # The sample holds the labels in equal parts; weights restore their true shares.
    drawn = np.bincount(y.astype(int), minlength=2)
    if drawn.min() < 2:
        return None
    weight = np.array([sizes[0] / drawn[0], sizes[1] / drawn[1]])[y.astype(int)]
    weight = (weight / weight.sum()).astype(np.float32)
    if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
        aside = np.zeros(len(y), dtype=bool)
    # In equal parts the weights learn the difference; the calibration below learns the shares.
    even = (0.5 / drawn)[y.astype(int)].astype(np.float32)
    scale = 1.0 / (x.std(axis=0) + 0.05)
    x *= scale
    w, b = _fit_logistic(x[~aside], y[~aside], even[~aside], ridge=0.02, steps=150)
    check = aside if aside.any() else ~aside
    margin = (x[check] @ w + b)[:, None].astype(np.float32)
    spread = float(margin.std()) or 1.0
    slope, shift = _fit_logistic(margin / spread, y[check], weight[check] / weight[check].sum(), ridge=0.001, steps=400)
    factor = max(float(slope[0]), 0.0) / spread
    return NgramModel((w * scale * 64 * factor).reshape(2, BUCKETS), b * factor + shift)


_VERDICT = StructType([StructField(name, LongType()) for name in COUNT_NAMES] + [StructField("probability", DoubleType())])


def judged(text: Column, model: NgramModel | None) -> Column:
    """A struct of the base counts and the probability of good quality (1 without a model)."""

    def rows(text: pa.Array) -> pa.Array:
        parts = []
        for _, _, texts in chunks(text):
            hashes = texts.hashes()
            part = base_counts(texts, hashes)
            margin = model.margins(texts, hashes) if model else np.full(len(texts), 30.0)
            part["probability"] = 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30)))
            parts.append(part)
        kinds = [pa.int64()] * len(COUNT_NAMES) + [pa.float64()]
        columns = [pa.array(np.concatenate([p[f.name] for p in parts]) if parts else [], type=kind)
                   for f, kind in zip(_VERDICT.fields, kinds, strict=True)]
        return pa.StructArray.from_arrays(columns, names=[f.name for f in _VERDICT.fields])

    return F.arrow_udf(rows, returnType=_VERDICT).asNondeterministic()(text)


def base_failed(verdict: Column) -> Column:
    """Fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` of them in repeated windows."""
    return (verdict["n_words"] < MIN_WORDS) | (
        100 * verdict["n_repeat_words"] > MAX_REPEAT_PERCENT * verdict["n_words"])


def judge_quality(spark: SparkSession, source: str) -> DataFrame:
    """The counts and the verdict of every document, with the probability behind it."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{source}/labels.parquet"))
    verdict = F.col("verdict")
    return (
        docs.select("doc_id", judged(F.col("text").cast("string"), model).alias("verdict"))
        .select("doc_id", *[verdict[name].alias(name) for name in COUNT_NAMES],
                base_failed(verdict).alias("base_failed"),
                (~base_failed(verdict) & (verdict["probability"] >= KEEP_PROBABILITY)).alias("kept"),
                verdict["probability"].alias("probability"))
    )


def keep_good(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The documents that pass the rules, with all their columns.

    ``examples`` holds the labelled texts to learn from; it is needed where ``docs`` was filtered by quality before.
    """
    name = free_name(docs, "verdict")
    model = learn(docs if examples is None else examples, labels)
    scored = docs.withColumn(name, judged(F.col("text").cast("string"), model))
    return scored.where(~base_failed(F.col(name)) & (F.col(name)["probability"] >= KEEP_PROBABILITY)).drop(name)
