"""Hyperdimensional text encoding (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1, stored as bits. A trigram is encoded by
rotating each letter's vector according to its position and binding the results by element-wise
multiplication (XOR on bits). A text is encoded as the bundle, or weighted sum, of its trigrams.
"""

import hashlib
import unicodedata

import numpy as np
import pyarrow as pa

from peerlake.llm.kernels.arrays import (
    sizes_to_offsets,
    distinct,
    segment_sums,
    window_starts,
)

DIMENSIONS = 2048

_GRAM_LETTERS, _LETTER_BITS = 3, 21
_GRAMS_PER_STEP = 256
_SPACE = ord(" ")


def extract_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character trigrams of UTF-8 texts as packed integers, with per-text offsets.

    Texts are lowercased and separators between words collapse to a single space. A text with no
    letters yields no trigrams.
    """
    decoded = (text.decode(errors="replace") for text in column.to_pylist())
    texts = [
        (
            unicodedata.normalize("NFC", f" {text.lower()} ")
            if any(map(str.isalpha, text))
            else " "
        )
        for text in decoded
    ]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    offsets = sizes_to_offsets([len(text) for text in texts])
    symbol_table = np.bincount(codes)
    for code in np.flatnonzero(symbol_table):
        symbol_table[code] = (
            code if unicodedata.category(chr(code))[0] in "LM" else _SPACE
        )
    codes = symbol_table[codes]

    keep_mask = (codes != _SPACE) | np.roll(codes != _SPACE, 1)
    keep_mask[offsets[:-1]] = True
    codes = codes[keep_mask]
    offsets = sizes_to_offsets(segment_sums(keep_mask, offsets))
    trigrams = codes[:-2] << 2 * _LETTER_BITS | codes[1:-1] << _LETTER_BITS | codes[2:]
    starts = window_starts(offsets, _GRAM_LETTERS)
    return trigrams[starts], np.searchsorted(starts, offsets)


def bind(trigrams: np.ndarray) -> np.ndarray:
    """Return the hypervector of each trigram as packed bits."""
    codes = (
        trigrams[:, None] >> _LETTER_BITS * np.arange(_GRAM_LETTERS)
        & (1 << _LETTER_BITS) - 1
    )
    letters, letter_ids = np.unique(codes, return_inverse=True)
    digests = (
        hashlib.shake_128(b"%d" % letter).digest(DIMENSIONS // 8) for letter in letters
    )
    letter_vectors = np.frombuffer(b"".join(digests), np.uint8).reshape(
        -1, DIMENSIONS // 8
    )
    trigram_vectors = np.zeros((len(trigrams), DIMENSIONS // 8), np.uint8)
    for position, column in enumerate(letter_ids.reshape(codes.shape).T):
        trigram_vectors ^= np.roll(letter_vectors, position, axis=1)[column]
    return trigram_vectors


def bundle(
    num_rows: int,
    row_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    dtype: type = np.float32,
) -> np.ndarray:
    """Sum weighted trigram hypervectors into `num_rows` vectors, given per-row trigram counts.

    Each (row, trigram) pair must be unique. A trigram is weighted by the square root of its count
    so that a few frequent trigrams do not dominate. Weights are rounded to integers, which makes
    the sums independent of how rows are batched.
    """
    unique_trigrams, trigram_ids = distinct(trigrams)
    order = np.argsort(trigram_ids, kind="stable")
    row_ids = row_ids[order]
    trigram_ids = trigram_ids[order]
    weights = np.rint(4 * np.sqrt(counts[order]))
    vectors = bind(unique_trigrams.to_numpy())
    sums = np.zeros((num_rows, DIMENSIONS), dtype)
    for start in range(0, len(vectors), _GRAMS_PER_STEP):
        bits = np.unpackbits(vectors[start : start + _GRAMS_PER_STEP], axis=1).astype(
            dtype
        )
        chunk = slice(*np.searchsorted(trigram_ids, (start, start + _GRAMS_PER_STEP)))
        weight_matrix = np.zeros((num_rows, len(bits)), dtype)
        weight_matrix[row_ids[chunk], trigram_ids[chunk] - start] = weights[chunk]
        sums += weight_matrix @ bits
    return np.bincount(row_ids, weights, num_rows)[:, None] - 2 * sums
