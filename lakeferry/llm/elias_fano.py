"""Elias-Fano coding: a rising list of numbers in near-minimal space, each readable on its own."""

from __future__ import annotations

import struct

import numpy as np

_SAMPLE = 256
_HEAD = struct.Struct("<QQB")


class EliasFano:
    """A non-decreasing list of non-negative integers.

    The low bits of each number lie side by side.  The high parts are a bit
    vector in which the k-th one stands at high part + k; the position of every
    256th one is kept, so that a single number is found by a short scan.
    """

    def __init__(self, n: int, top: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.top, self.low_bits, self.low, self.high, self.samples = n, top, low_bits, low, high, samples

    @staticmethod
    def _sizes(n: int, top: int, low_bits: int) -> tuple[int, int, int]:
        return -(-n * low_bits // 8), -(-(n + (top >> low_bits) + 1) // 8), -(-n // _SAMPLE)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(n + (top >> low_bits) + 1, dtype=np.uint8)
        high[ones] = 1
        return cls(n, top, low_bits, np.packbits(low.astype(np.uint8).ravel()), np.packbits(high), ones[::_SAMPLE].astype("<u4"))

    def tobytes(self) -> bytes:
        return _HEAD.pack(self.n, self.top, self.low_bits) + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def frombytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """Read a list from the start of `data`; also returns how many bytes it took."""
        n, top, low_bits = _HEAD.unpack_from(data)
        low, high, samples = cls._sizes(n, top, low_bits)
        at = _HEAD.size
        raw = np.frombuffer(data, np.uint8, low + high, at)
        picked = np.frombuffer(data, "<u4", samples, at + low + high)
        return cls(n, top, low_bits, raw[:low], raw[low:], picked), at + low + high + 4 * samples

    def _lows(self, first: int, last: int) -> np.ndarray:
        bits = np.unpackbits(self.low[first * self.low_bits // 8 : -(-last * self.low_bits // 8)])
        skip = first * self.low_bits % 8
        own = bits[skip : skip + (last - first) * self.low_bits].reshape(last - first, self.low_bits).astype(np.uint64)
        return (own << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def __getitem__(self, k: int) -> int:
        """The k-th number: select the k-th one of the high bits, and add its low bits."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        at, before = int(self.samples[k // _SAMPLE]), k % _SAMPLE
        byte, size = at // 8, 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + size])) + 8 * byte
            ones = ones[ones >= at]
            if len(ones) > before:
                return (int(ones[before]) - k << self.low_bits) + int(self._lows(k, k + 1)[0])
            size *= 4

    def decode(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))[: self.n]
        return ((ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)) + self._lows(0, self.n)
