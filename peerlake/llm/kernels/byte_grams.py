"""Byte n-grams packed into integers, and a language model stored in sorted hash arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerlake.llm.kernels.arrays import Texts, distinct, sliding_64bit_view

# Sentinel bytes that never occur in valid UTF-8.
BEGIN, END = 0xFE, 0xFF
ALPHABET_SIZE = 256
MAX_ORDER = 6
# An entry's code packs its bytes under a high-byte tag: the n-gram order, plus CONTEXT for contexts.
TAG_SHIFT, CONTEXT = 56, 8

# XXH64 prime constants.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def extract_byte_ngrams(order: int, texts: pa.Array) -> np.ndarray:
    """Extract packed n-grams, padding each text with `order - 1` leading BEGINs and a final END."""
    padding = bytes([BEGIN]) * (order - 1)
    padded = Texts.of(
        pc.binary_join_element_wise(padding, texts.cast("binary"), bytes([END]), b"")
    )
    ngrams = (sliding_64bit_view(padded.data, ">u8") >> (64 - 8 * order)).view(np.int64)
    return np.delete(ngrams, (padded.bounds[1:, None] - np.arange(1, order)).ravel())


def hash_entry_keys(seed: int, codes: np.ndarray) -> np.ndarray:
    """Reproduce Spark's `xxhash64(lang, code)`, given `xxhash64(lang)` as the seed."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    hashes = (rotate_left(codes.view(np.uint64) * _P2, 31) * _P1) ^ (
        (seed + _P5 + 8) % 2**64
    )
    hashes = rotate_left(hashes, 27) * _P1 + _P4
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return (hashes ^ hashes >> 32).view(np.int64)


@dataclass(frozen=True)
class HashArrays:
    """N-gram models for all languages, stored as sorted keys and values (12 bytes per entry)."""

    keys: np.ndarray
    values: np.ndarray

    def probabilities(self, seed: int, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the interpolated probability of each n-gram's last byte in one language."""
        if order == 0:
            return np.full(len(ngrams), 1 / ALPHABET_SIZE)
        unique_ngrams, inverse = distinct(ngrams)
        ngrams = unique_ngrams.to_numpy()
        lower_order_probs = self.probabilities(
            seed, ngrams % ALPHABET_SIZE ** (order - 1), order - 1
        )
        backoff = self._look_up(
            hash_entry_keys(seed, ngrams >> 8 | (order + CONTEXT) << TAG_SHIFT), 1
        )
        return (self.shares(seed, ngrams, order) + backoff * lower_order_probs)[inverse]

    def shares(self, seed: int, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return each n-gram's discounted conditional probability, or 0 if it is not stored."""
        return self._look_up(hash_entry_keys(seed, ngrams | order << TAG_SHIFT), 0)

    def _look_up(self, keys: np.ndarray, default: float) -> np.ndarray:
        # Searching in key order keeps the upper levels of the binary search in the CPU cache.
        order = np.argsort(keys)
        positions = np.searchsorted(self.keys, keys[order])
        order = order[positions < len(self.keys)]
        positions = positions[positions < len(self.keys)]
        found = self.keys[positions] == keys[order]
        values = np.full(len(keys), default, np.float64)
        values[order[found]] = self.values[positions[found]]
        return values
