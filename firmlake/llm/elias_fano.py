"""Encode sorted integers in about ``2 + log2(mean gap)`` bits each, with random access.

The low bits of each value are stored verbatim. The high bits are stored in unary: value ``i`` sets
bit ``high + i`` of a bit vector, so a lookup is a *select* of the ``i``-th set bit. The position of
every 256th set bit is stored, so only a short scan is needed (Elias, 1974; Fano, 1971;
Vigna, "Quasi-succinct indices", 2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256

# Header fields: value count, number of low bits, and size of the high bit vector in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    select_samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of 1 to 2**30 unsigned 64-bit integers."""
        values = values.astype("<u8")
        if not 0 < len(values) <= 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError("need from 1 to 2**30 numbers in ascending order")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), 1, low_bits, bitorder="little"
        )
        set_bits = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(set_bits[-1] + 1, np.uint8)
        highs[set_bits] = 1
        lows, highs = (
            np.packbits(vector, bitorder="little") for vector in (bits, highs)
        )
        return cls(
            len(values), low_bits, lows, highs, set_bits[::SELECT_STEP].astype("<u4")
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no numbers {start} to {stop} among {self.count}")
        start_bit = int(self.select_samples[start // SELECT_STEP])
        next_samples = self.select_samples[(stop - 1) // SELECT_STEP + 1 :]
        stop_bit = int(next_samples[0]) if len(next_samples) else 8 * len(self.highs)
        set_bits = start_bit + np.flatnonzero(
            _read_bits(self.highs, start_bit, stop_bit)
        )
        highs = set_bits[start % SELECT_STEP :][: stop - start] - np.arange(start, stop)

        bits = _read_bits(self.lows, start * self.low_bits, stop * self.low_bits)
        bit_weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        lows = bits.reshape(stop - start, self.low_bits) @ bit_weights
        return highs.astype(np.uint64) << self.low_bits | lows

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.highs))
        return b"".join([header, self.lows, self.highs, self.select_samples])

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialize the sequence at byte ``offset`` and return it with its end offset."""
        count, low_bits, high_bytes = _HEADER.unpack_from(data, offset)
        offset += _HEADER.size
        low_bytes = (count * low_bits + 7) // 8
        num_samples = (count - 1) // SELECT_STEP + 1
        arrays = []
        for dtype, size in (
            ("u1", low_bytes),
            ("u1", high_bytes),
            ("<u4", num_samples),
        ):
            arrays.append(np.frombuffer(data, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(count, low_bits, *arrays), offset


def _read_bits(vector: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(vector[start // 8 : (stop + 7) // 8], bitorder="little")
    return bits[start % 8 :][: stop - start]
