"""Elias-Fano encoding: n non-decreasing integers up to u in about 2 + log2(u / n) bits each."""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

# Sampling interval for set-bit positions in the select index, which costs 0.25 bits per value.
SELECT_STEP = 256

_HEADER = struct.Struct("<QQB")


def _bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded integer sequence.

    Value i stores its `width` low bits in `low` and sets bit i + (value >> width) of `high`.
    """

    count: int
    width: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(width) & 1).astype(bool)
        set_bit_positions = (values >> width) + np.arange(len(values))
        high = np.zeros(set_bit_positions[-1] + 1, bool)
        high[set_bit_positions] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (high, low))
        return cls(
            len(values), width, set_bit_positions[::SELECT_STEP].astype("<i8"), *packed
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        """Return the value at `index` without decoding the rest of the sequence."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        byte, bit = divmod(index * self.width, 8)
        low = int.from_bytes(self.low[byte : byte + 9].tobytes(), "little") >> bit
        return (self._select(index) - index) << self.width | low % (1 << self.width)

    def _select(self, index: int) -> int:
        """Locate the `index`-th set bit of `high`, scanning only between the adjacent samples."""
        sample_index, local_rank = divmod(index, SELECT_STEP)
        start_bit = int(self.samples[sample_index])
        stop_byte = (
            self.samples[sample_index + 1] // 8 + 1
            if sample_index + 1 < len(self.samples)
            else None
        )
        bits = _bits(self.high[start_bit // 8 : stop_byte])[start_bit % 8 :]
        return start_bit + int(np.flatnonzero(bits)[local_rank])

    def to_bytes(self) -> bytes:
        """Serialize a header (count, size of `high`, width), then `samples`, `high` and `low`."""
        parts = (part.tobytes() for part in (self.samples, self.high, self.low))
        return _HEADER.pack(self.count, len(self.high), self.width) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize the output of `to_bytes`."""
        count, high_size, width = _HEADER.unpack_from(data)
        samples = np.frombuffer(data, "<i8", -(-count // SELECT_STEP), _HEADER.size)
        packed = np.frombuffer(data, np.uint8, offset=_HEADER.size + samples.nbytes)
        return cls(count, width, samples, packed[:high_size], packed[high_size:])
