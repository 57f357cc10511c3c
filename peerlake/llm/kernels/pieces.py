"""Split texts into pieces so that identical byte windows always go to the same bucket.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the
smallest hash. Adjacent windows usually share an anchor and are shuffled together as one piece.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from peerlake.llm.kernels.arrays import (
    Texts,
    sizes_to_offsets,
    sliding_64bit_view,
    combine_hashes,
    concat_ranges,
    duplicate_mask,
    window_starts,
)

# A piece's provenance: its source row, its offset in the text, and its anchor's offset in the piece.
ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<u4"), ("anchor", "<u2")]
)
_SIZE_DTYPE = np.dtype("<u2")


def choose_anchor_length(window: int) -> int:
    """Return the anchor length. Shorter anchors give fewer pieces but more chance collisions."""
    return min(16, window // 3)


def _hash_substrings(
    data: bytes, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the `length` bytes starting at each position."""
    words = sliding_64bit_view(data + bytes(length))
    hashes = np.uint64(1)
    for offset in range(0, length, 8):
        word = words[offset:][positions]
        excess_bytes = offset + 8 - length
        hashes = combine_hashes(
            hashes,
            word & (2 ** (64 - 8 * excess_bytes) - 1) if excess_bytes > 0 else word,
        )
    return hashes


class Cuts(NamedTuple):
    """Runs of consecutive windows. Each has a start offset, a window count, an anchor position and
    a routing key: a hash of bytes common to all its windows, which determines its bucket.
    """

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    routes: np.ndarray

    def where(self, mask: np.ndarray) -> "Cuts":
        """Filter the runs by a boolean mask."""
        return Cuts(*(column[mask] for column in self))


def split_window_runs(texts: Texts, window: int, hot_keys: np.ndarray) -> Cuts:
    """Assign every window to exactly one run. `hot_keys` is a sorted array of skewed routing keys.

    A run with a hot key is split in two and rekeyed on twice as many bytes. If the new key is also
    hot, each window is routed individually. Only identical windows then share a key, and those
    are combined map-side.
    """
    runs = split_by_anchor(texts, window)
    finalized_runs = []
    for refine in (halves, _split_single_windows):
        is_hot = _isin_sorted(runs.routes, hot_keys)
        finalized_runs.append(runs.where(~is_hot))
        runs = refine(texts, window, runs.where(is_hot))
    return Cuts(*map(np.concatenate, zip(*finalized_runs, runs, strict=True)))


def split_by_anchor(texts: Texts, window: int) -> Cuts:
    """Group windows into maximal runs that share an anchor. Hash ties go to the leftmost anchor."""
    starts = window_starts(texts.bounds, window)
    anchor_len = choose_anchor_length(window)
    size = len(texts.data)
    minimizers = _hash_substrings(
        texts.data, slice(size), anchor_len
    ) >> 32 << 32 | np.arange(size, dtype=np.uint64)
    span, num_candidates = 1, window - anchor_len + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    anchors = minimizers.astype(np.int32)[starts]
    run_offsets = np.flatnonzero(np.diff(anchors, prepend=np.int32(-1)) != 0)
    anchors = anchors[run_offsets]
    counts = np.diff(run_offsets, append=len(starts))
    return Cuts(
        starts[run_offsets],
        counts,
        anchors,
        _compute_routing_keys(texts, anchors, anchor_len),
    )


def halves(texts: Texts, window: int, runs: Cuts) -> Cuts:
    """Split each run in two, by whether a window lies mostly before or mostly after its anchor."""
    anchor_len = choose_anchor_length(window)
    flank_len = (window - anchor_len) // 2
    left_counts = np.clip(runs.anchors - flank_len - runs.starts + 1, 0, runs.counts)
    counts = np.append(left_counts, runs.counts - left_counts)
    starts = np.append(runs.starts, runs.starts + left_counts)[counts > 0]
    key_starts = np.append(runs.anchors - flank_len, runs.anchors)[counts > 0]
    anchors = np.tile(runs.anchors, 2)[counts > 0]
    return Cuts(
        starts,
        counts[counts > 0],
        anchors,
        _compute_routing_keys(texts, key_starts, anchor_len + flank_len),
    )


def _split_single_windows(texts: Texts, window: int, runs: Cuts) -> Cuts:
    starts = concat_ranges(runs.starts, runs.counts)
    anchors = np.repeat(runs.anchors, runs.counts)
    return Cuts(
        starts,
        np.ones_like(starts),
        anchors,
        _compute_routing_keys(texts, starts, window),
    )


def _compute_routing_keys(
    texts: Texts, positions: np.ndarray, length: int
) -> np.ndarray:
    return (_hash_substrings(texts.data, positions, length) >> 16).astype(np.int64)


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values) != np.searchsorted(
        sorted_keys, values, "right"
    )


def extract_substrings(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy short, possibly overlapping substrings of `data` into an Arrow array."""
    max_size = int(sizes.max(initial=1))
    rows = sliding_window_view(
        np.frombuffer(data + bytes(max_size), np.uint8), max_size
    )[starts]
    in_bounds = (
        np.arange(max_size, dtype=_SIZE_DTYPE) < sizes.astype(_SIZE_DTYPE)[:, None]
    )
    return Texts(rows[in_bounds].tobytes(), sizes_to_offsets(sizes)).to_arrow()


@dataclass(frozen=True)
class Pieces:
    """A batch of text pieces, each with an `ORIGIN_DTYPE` provenance record."""

    texts: pa.Array
    origins: np.ndarray

    @classmethod
    def join(cls, batches: Sequence[Self]) -> Self:
        """Concatenate one or more batches of pieces."""
        texts = pa.concat_arrays([batch.texts for batch in batches])
        return cls(texts, np.concatenate([batch.origins for batch in batches]))

    def take(self, indices: np.ndarray) -> "Pieces":
        """Return the pieces at the given indices."""
        return Pieces(self.texts.take(indices), self.origins.take(indices))

    def pack(self) -> bytes:
        """Serialise as compressed columns, about half the size of Spark's shuffle format for text."""
        texts = Texts.of(self.texts)
        columns = [
            np.diff(texts.bounds).astype(_SIZE_DTYPE),
            *(self.origins[name] for name in ORIGIN_DTYPE.names),
        ]
        metadata = zstandard.compress(
            b"".join(column.tobytes() for column in columns), 1
        )
        return len(metadata).to_bytes(4) + metadata + zstandard.compress(texts.data, 3)

    @classmethod
    def unpack(cls, payload: bytes) -> Self:
        """Deserialise a payload produced by `pack`."""
        metadata_end = 4 + int.from_bytes(payload[:4])
        metadata = zstandard.decompress(payload[4:metadata_end])
        origins = np.empty(
            len(metadata) // (_SIZE_DTYPE.itemsize + ORIGIN_DTYPE.itemsize),
            ORIGIN_DTYPE,
        )
        sizes = np.frombuffer(metadata, _SIZE_DTYPE, len(origins))
        for name, (dtype, field_offset) in ORIGIN_DTYPE.fields.items():
            column_offset = (_SIZE_DTYPE.itemsize + field_offset) * len(sizes)
            origins[name] = np.frombuffer(metadata, dtype, len(sizes), column_offset)
        texts = Texts(
            zstandard.decompress(payload[metadata_end:]), sizes_to_offsets(sizes)
        )
        return cls(texts.to_arrow(), origins)

    def without_loners(self, window: int) -> "Pieces":
        """Drop pieces that provably share no window with another piece.

        At least half of a window's non-anchor bytes lie on one side of the anchor. Pieces that
        share a window must therefore match on a substring that starts or ends with the anchor.
        """
        texts = Texts.of(self.texts)
        anchor_len = choose_anchor_length(window)
        flank_len = (window - anchor_len) // 2
        probe_starts = self.origins["anchor"].astype(np.int64)[:, None] - (flank_len, 0)
        in_bounds = (probe_starts >= 0) & (
            probe_starts + anchor_len + flank_len <= np.diff(texts.bounds)[:, None]
        )
        piece_ids = np.nonzero(in_bounds)[0]
        hashes = _hash_substrings(
            texts.data,
            texts.bounds[piece_ids] + probe_starts[in_bounds],
            anchor_len + flank_len,
        )
        return self.take(np.flatnonzero(np.bincount(piece_ids[duplicate_mask(hashes)])))
