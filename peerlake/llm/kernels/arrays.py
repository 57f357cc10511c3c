"""Ragged arrays stored as flat values plus offsets: list i is `flat[offsets[i]:offsets[i + 1]]`."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to cumulative offsets, starting at 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every sliding window of `length` elements that fits within one list."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of True, split at list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of positions covered by the half-open spans, which may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def distinct(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode values, returning the dictionary (in first-seen order) and the indices."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    encoded = array.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def sliding_64bit_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a strided view whose element i is the eight bytes at offset i, zero-padded."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix another column of values into 64-bit hashes. The high bits are the best distributed."""
    mixed = hashes ^ (hashes >> 29)
    return (mixed + values.astype(np.uint64, copy=False)) * np.uint64(
        0x9E3779B97F4A7C15
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each list's maximal runs of True as (start, end) spans relative to that list."""
    starts, ends = runs(mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    base = offsets[parent_indices(span_offsets)]
    return list_array(span_offsets, struct_array(start=starts - base, end=ends - base))


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table mapping bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in a contiguous buffer, with their offsets in `bounds`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from an Arrow array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def select(self, indexer: np.ndarray, sizes: np.ndarray) -> "Texts":
        """Select bytes by mask or indices and group them into texts of the given sizes."""
        return Texts(
            np.frombuffer(self.data, np.uint8)[indexer].tobytes(),
            sizes_to_offsets(sizes),
        )

    def split(self, byte_table: bytes = NOT_SPACE) -> tuple[pa.Array, np.ndarray]:
        """Return the words (maximal runs of a `byte_class`) and each text's word offsets."""
        mask = self.flags(byte_table)
        starts, ends = runs(mask, self.bounds)
        return self.select(mask, ends - starts).to_arrow(), np.searchsorted(
            starts, self.bounds
        )
