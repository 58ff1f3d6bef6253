"""Sorted numbers in little more room than they need, searchable without unpacking.

Elias-Fano coding keeps the low bits of each number as they are and writes the
high bits as a bit string: a one for each number, a zero for each step of the high part.
All methods take arrays of queries.
"""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 18


class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit numbers."""

    def __init__(self, n: int, low_bytes: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.n, self.low_bytes, self.low, self.high, self.ones = n, low_bytes, low, high, ones
        self.zeros = np.arange(len(ones), dtype=np.int64) * 64 - ones
        self.places: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bytes = min(7, max(0, -(-max(0, (top // max(n, 1)).bit_length() - 1) // 8)))
        low = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes]
        steps = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
        bits = np.zeros(-(-(n + (int(steps[-1]) if n else 0) + 2) // 64) * 64, np.uint8)
        bits[steps + np.arange(n)] = 1
        high = np.packbits(bits).reshape(-1, 8)
        ones = np.concatenate(([0], np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))))
        return cls(n, low_bytes, np.ascontiguousarray(low), high, ones)

    def parts(self) -> tuple[bytes, bytes, bytes, bytes]:
        return np.array([self.n, self.low_bytes]).tobytes(), self.low.tobytes(), self.high.tobytes(), self.ones.tobytes()

    @classmethod
    def from_parts(cls, head, low, high, ones) -> EliasFano:
        """Views of the given buffers, such as memory-mapped ones."""
        n, low_bytes = np.frombuffer(head, np.int64).tolist()
        return cls(n, low_bytes, np.frombuffer(low, np.uint8).reshape(n, low_bytes), np.frombuffer(high, np.uint8).reshape(-1, 8), np.frombuffer(ones, np.int64))

    def unpacked(self) -> EliasFano:
        """The same numbers with the places of all high bits listed: much faster for very many queries, for 16 bytes a number."""
        bits = np.unpackbits(self.high.ravel())
        self.places = np.flatnonzero(bits == 0), np.flatnonzero(bits)
        return self

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the k-th one or zero of the high bits is; past the end for too large a k."""
        if self.places:
            places = self.places[bit]
            if not len(places):
                return np.full(len(k), len(self.high) * 64)
            return np.where(k < len(places), places[np.minimum(k, len(places) - 1)], len(self.high) * 64)
        before, found = (self.ones if bit else self.zeros), np.empty(len(k), np.int64)
        for at in range(0, len(k), CHUNK):
            part = k[at : at + CHUNK]
            word = np.minimum(np.searchsorted(before, part, "right") - 1, len(self.high) - 1)
            bits = np.unpackbits(self.high[word], axis=1)
            counts = np.cumsum(bits if bit else 1 - bits, 1, dtype=np.uint8)
            wanted = (part - before[word] + 1)[:, None]
            found[at : at + CHUNK] = np.where(part < before[-1], word * 64 + (counts >= wanted).argmax(1), len(self.high) * 64)
        return found

    def lows(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, : self.low_bytes] = self.low[at]
        return wide.view("<u8")[:, 0]

    def get(self, at: np.ndarray) -> np.ndarray:
        at = np.asarray(at, np.int64)
        return ((self._select(at, 1) - at).astype(np.uint64) << np.uint64(8 * self.low_bytes)) | self.lows(at)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that isn't smaller than each value, and whether they are equal."""
        values = np.asarray(values, np.uint64)
        step = values >> np.uint64(8 * self.low_bytes)
        low = values & np.uint64((1 << (8 * self.low_bytes)) - 1)
        beyond = step >= np.uint64(self.zeros[-1])
        step = np.where(beyond, np.uint64(0), step).astype(np.int64)
        end = np.where(beyond, self.n, np.minimum(self._select(step, 0) - step, self.n))
        at = np.where(step > 0, self._select(np.maximum(step - 1, 0), 0) - (step - 1), 0)
        at = np.where(beyond, self.n, np.minimum(at, self.n))
        stop, live = end.copy(), np.flatnonzero(at < end)
        while len(live):  # halve the places that are left among the numbers of one step
            middle = (at[live] + stop[live]) >> 1
            smaller = self.lows(middle) < low[live]
            at[live[smaller]] = middle[smaller] + 1
            stop[live[~smaller]] = middle[~smaller]
            live = live[at[live] < stop[live]]
        equal = at < end
        equal[equal] = self.lows(at[equal]) == low[equal]
        return at, equal
