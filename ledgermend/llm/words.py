"""Words of many texts at once: positions and 64-bit hashes as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. These are single bytes in UTF-8, so words are found in the encoded text without decoding it.
Texts are taken in chunks of about ``CHUNK_BYTES``, which bounds the memory of a task however many
rows an Arrow batch holds; a text longer than that is a chunk of its own and stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if length <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """A chunk of texts as bytes; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~_SPACE[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        first[filled] = inside[filled]
        ends = filled[1:] - 1
        last[ends] = inside[ends]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._edges[1]

    @cached_property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def n_words(self) -> np.ndarray:
        """Words per text."""
        return np.diff(np.searchsorted(self.starts, self.bounds))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` folds A-Z first."""
        return self.spans(self.starts, self.ends, lower)

    def spans(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes from each start up to its end."""
        data = _LOWER[self.data] if lower else self.data
        size = len(data) + 1
        running = np.zeros(size, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * _power_table(_BASE, size)[: size - 1], out=running[1:])
        back = _power_table(pow(_BASE, -1, 1 << 64), size)
        return mix((running[ends] - running[starts]) * back[starts])

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Bytes per text whose value is flagged in the 256-entry table ``flags``."""
        running = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags[self.data], out=running[1:])
        return np.diff(running[self.bounds])


def windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the index of each run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    whole = np.flatnonzero(owner[:n] == owner[width - 1:])
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k: k + n]
    return mix(total[whole]), whole


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Yield (first row, row after the last, texts) over a string column; a null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, side="right")) - 1)
        yield low, high, Texts(data[bounds[low]: bounds[high]], bounds[low: high + 1] - bounds[low])
        low = high
