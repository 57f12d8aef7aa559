"""Elias-Fano coding of sorted integers, with reads and searches of many values at once.

Each value is split into low bits, stored as they are, and a high part, stored in unary: about two bits more
than the logarithm of the mean gap. Everything lies in plain byte buffers that can be memory-mapped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
# _PLACE[8 * byte + k] is the place of the k-th set bit of a byte.
_PLACE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint64).ravel()
_MAX_LOW = 56  # so that a value's low bits lie within eight bytes from any bit on
_EACH_BYTE = 0x0101010101010101
_TOP_BITS = 0x8080808080808080


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Place of the set bit number ``rank`` in each 64-bit word."""
    rank = rank.astype(np.uint64)
    ones = words - ((words >> 1) & 0x5555555555555555)
    ones = (ones & 0x3333333333333333) + ((ones >> 2) & 0x3333333333333333)
    ones = ((ones + (ones >> 4)) & 0x0F0F0F0F0F0F0F0F) * _EACH_BYTE  # each byte: set bits up to its end
    passed = ((rank * _EACH_BYTE | _TOP_BITS) - ones) & _TOP_BITS  # marks the bytes that end before the bit
    start = np.bitwise_count(passed).astype(np.uint64) << 3
    rank -= ((ones << 8) >> start) & 0xFF
    return (start + _PLACE[((words >> start) & 0xFF) << 3 | rank]).astype(np.int64)


def _from_each_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each byte on as a number, without a copy."""
    return np.ndarray(data.nbytes - 7, dtype="<u8", buffer=data, strides=(1,))


@dataclass
class EliasFano:
    """``size`` values that never fall, as low bits and a unary bit vector.

    With the vector go the set and the clear bits before each of its words, so that a read or search costs no pass
    over the sequence.
    """

    size: int
    width: int
    low: np.ndarray  # bytes
    high: np.ndarray  # 64-bit words
    before: np.ndarray  # set bits before each word
    clear: np.ndarray  # clear bits before each word

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = min(max((top // max(n, 1)).bit_length() - 1, 0), _MAX_LOW)
        shifts = np.arange(width, dtype=np.uint64)
        packed = [np.empty(0, dtype=np.uint8)]
        step = 1 << 16  # a multiple of eight, so every part ends on a whole byte
        for at in range(0, n if width else 0, step):
            bits = (values[at: at + step, None] >> shifts) & np.uint64(1)
            packed.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"))
        low = np.concatenate([*packed, np.zeros(8, dtype=np.uint8)])
        flags = np.zeros(((n + (top >> width) + 2) // 64 + 2) * 64, dtype=np.uint8)
        flags[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(flags, bitorder="little").view(np.uint64)
        before = np.concatenate([[0], np.cumsum(flags.reshape(-1, 64).sum(axis=1, dtype=np.int64))[:-1]])
        clear = np.arange(len(before)) * 64 - before
        return EliasFano(n, width, low, high, before.astype(np.uint32), clear.astype(np.uint32))

    def buffers(self) -> list[bytes]:
        head = np.array([self.size, self.width], dtype=np.int64)
        return [part.tobytes() for part in (head, self.low, self.high, self.before, self.clear)]

    @staticmethod
    def load(parts: list) -> EliasFano:
        """Open the ``buffers`` of an encoded sequence without copying them."""
        size, width = np.frombuffer(parts[0], dtype=np.int64)
        kinds = (np.uint8, np.uint64, np.uint32, np.uint32)
        return EliasFano(int(size), int(width), *[np.frombuffer(p, dtype=k) for p, k in zip(parts[1:], kinds, strict=True)])

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(index), dtype=np.uint64)
        bit = index * self.width
        return (_from_each_byte(self.low)[bit >> 3] >> (bit & 7).astype(np.uint64)) & ((1 << self.width) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """Values at ``index``."""
        # Searched in its own type: another one would copy the whole array each time.
        word = np.searchsorted(self.before, index.astype(np.uint32), side="right") - 1
        place = word * 64 + _select(self.high[word], index - self.before[word])
        return (place - index).astype(np.uint64) << self.width | self._low(index)

    def _first_from(self, part: np.ndarray) -> np.ndarray:
        """Index of the first value whose high part is at least ``part``."""
        total = len(self.high) * 64 - self.size
        zero = np.clip(part - 1, 0, total - 1)  # the values follow this clear bit
        word = np.searchsorted(self.clear, zero.astype(np.uint32), side="right") - 1
        place = word * 64 + _select(~self.high[word], zero - self.clear[word])
        return np.where(part > 0, np.minimum(place + 1 - part, self.size), 0)

    def _run(self, part: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Index after the last value with high part ``part``, where ``first`` is that of the first from it on."""
        bit = np.minimum(first + part, len(self.high) * 64 - 64)
        bits = _from_each_byte(self.high)[bit >> 3] >> (bit & 7).astype(np.uint64)
        length = np.bitwise_count(bits ^ (bits + 1)).astype(np.int64) - 1
        after = first + length
        long = np.flatnonzero(length > 56)  # the run may go on after the bits that were read
        after[long] = self._first_from(part[long] + 1)
        return after

    def find(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Index of each value within its own range from ``begin`` up to ``end``, or -1."""
        part = np.minimum(values >> np.uint64(self.width), np.uint64(len(self.high) * 64)).astype(np.int64)
        rest = values & np.uint64((1 << self.width) - 1)
        first = self._first_from(part)
        low, stop = np.maximum(first, begin), np.minimum(self._run(part, first), end)
        # Values with one high part stand together, ordered by their low bits; only the last one left is compared.
        open_ = np.flatnonzero(low < stop - 1)
        left, right, wanted = low[open_], stop[open_] - 1, rest[open_]
        while len(open_):
            middle = (left + right) >> 1
            less = self._low(middle) < wanted
            left, right = np.where(less, middle + 1, left), np.where(less, right, middle)
            low[open_] = left
            more = left < right
            open_, left, right, wanted = open_[more], left[more], right[more], wanted[more]
        found = low < stop
        found[found] = self._low(low[found]) == rest[found]
        return np.where(found, low, -1)
