"""Counts per text that quality filters decide on, computed for whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgermend.llm.words import Texts, chunks, mix, windows

REPEAT_WINDOW = 5


def _flags(chars: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[[ord(c) for c in chars]] = True
    return flags


SYMBOLS = _flags("#*$%&|<>")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _flags("0123456789")
_STOP = _flags(".!?")
_MARK = _flags("!|{}[]_=+~^\\/@;:()\"'")
_LINE = _flags("\n")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # every byte that begins a UTF-8 character
_FIRST_BYTE_IN_WORD = _FIRST_BYTE & ~_flags(" \t\n\x0b\x0c\r")


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes per owner."""
    # The owner is folded into the key, so equal keys belong to one text.
    keys = hashes ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount(owner[order][new], minlength=n)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of the same text."""
    data, n = texts.data, len(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(n, dtype=np.int64)
    ends = np.append(starts[1:], len(data))
    words = np.searchsorted(texts.starts, ends) - np.searchsorted(texts.starts, starts)
    # The line feed itself is left out, so that a last line can equal an earlier one.
    ends = ends - (data[ends - 1] == 10)
    filled = words > 0
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(texts.bounds, starts, side="right") - 1
    hashes = texts.spans(starts, ends)
    return np.bincount(owner, minlength=n) - _distinct(owner, hashes, n)


def repeated_words(texts: Texts, hashes: np.ndarray, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words per text that lie in a window of ``width`` words found twice or more in that text."""
    owner, n = texts.owner, len(texts)
    runs, first = windows(hashes, owner, width)
    if not len(runs):
        return np.zeros(n, dtype=np.int64)
    keys = runs ^ mix(owner[first].astype(np.uint64))
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    depth = np.zeros(len(hashes) + 1, dtype=np.int64)
    at = first[repeated]
    depth[at] += 1  # each run has its own first word, so no index comes twice
    depth[at + width] -= 1
    return np.bincount(owner[np.cumsum(depth[:-1]) > 0], minlength=n)


def base_counts(texts: Texts, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts behind the fixed quality rules."""
    return {
        "n_words": texts.n_words,
        "word_chars": texts.count(_FIRST_BYTE_IN_WORD),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(texts, hashes),
    }


def ratios(texts: Texts) -> dict[str, np.ndarray]:
    """Scale-free statistics of each text for a quality classifier; an empty text has zeros."""
    hashes = texts.hashes()
    counts = base_counts(texts, hashes)
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    n = len(texts)
    return {
        "log_words": np.log1p(counts["n_words"]),
        "word_length": counts["word_chars"] / words,
        "symbol_share": counts["n_symbols"] / chars,
        "upper_share": texts.count(_UPPER) / chars,
        "digit_share": texts.count(_DIGIT) / chars,
        "mark_share": texts.count(_MARK) / chars,
        "stop_share": texts.count(_STOP) / words,
        "line_share": texts.count(_LINE) / words,
        "repeated_line_share": counts["n_dup_lines"] / np.maximum(texts.count(_LINE) + 1, 1),
        "repeated_word_share": counts["n_repeat_words"] / words,
        # Logarithms, because the plain share of distinct words falls with the length of any text.
        "vocabulary": np.log1p(_distinct(texts.owner, hashes, n)) / np.log1p(words),
    }


RATIO_NAMES = (
    "log_words", "word_length", "symbol_share", "upper_share", "digit_share", "mark_share", "stop_share",
    "line_share", "repeated_line_share", "repeated_word_share", "vocabulary",
)


_RATIO_TYPE = StructType([StructField(name, DoubleType()) for name in RATIO_NAMES])


def _ratio_rows(text: pa.Array) -> pa.Array:
    parts = [ratios(texts) for _, _, texts in chunks(text)]
    columns = [
        pa.array(np.concatenate([p[name] for p in parts]) if parts else np.empty(0), type=pa.float64())
        for name in RATIO_NAMES
    ]
    return pa.StructArray.from_arrays(columns, names=list(RATIO_NAMES))


def ratio_column(text: Column) -> Column:
    """A struct column of ``RATIO_NAMES`` for a text column; null counts as an empty text."""
    # Marked so that Spark keeps one evaluation per row instead of repeating it in pushed filters.
    return F.arrow_udf(_ratio_rows, returnType=_RATIO_TYPE).asNondeterministic()(text)
