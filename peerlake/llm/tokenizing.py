"""Encode batches of text as token ids using the `tokenizers` library."""

import itertools
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from peerlake.llm.kernels.arrays import (
    Texts,
    sizes_to_offsets,
    byte_class,
    distinct,
    concat_ranges,
    segment_sums,
)

# Approximate memory limit of the word-to-token-ids cache in each Python worker.
WORD_MEMORY_BYTES = 128 << 20
_ENTRY_OVERHEAD_BYTES = 120
_WORDS_PER_CALL = 128
_LETTER, _MARK = byte_class(rb"[A-Za-z]"), byte_class(rb'[!"#$%&()*,./:;?]')


@dataclass
class Encoder:
    """Text encoder built from a tokenizer's JSON definition and an end-of-document token id.

    Set `by_word` only if the tokenizer discards whitespace and always splits both on whitespace
    and between a letter and a following punctuation mark. Token ids are then cached per distinct
    word, which produces the same output many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False
    _known: dict[bytes, bytes] = field(default_factory=dict, init=False, repr=False)
    _known_bytes: int = field(default=0, init=False, repr=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        max_id = max(self.end_id, *self._tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as concatenated token ids and per-text counts, including `end_id`."""
        ids, counts = self._by_word(texts) if self.by_word else self._whole(texts)
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        id_arrays = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(id_arrays), np.array([len(ids) for ids in id_arrays])

    def _by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(column)
        punct_offsets = (
            np.flatnonzero(texts.flags(_LETTER)[:-1] & texts.flags(_MARK)[1:]) + 1
        )
        segments = Texts(texts.data, np.sort(np.append(texts.bounds, punct_offsets)))
        words, segment_bounds = segments.split()
        word_bounds = segment_bounds[np.searchsorted(segments.bounds, texts.bounds)]
        unique_words, inverse = distinct(words)
        encoded = self._look_up(unique_words.to_numpy(zero_copy_only=False).tolist())
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.id_type.itemsize
        )
        ids = np.frombuffer(b"".join(encoded), self.id_type)
        return ids[
            concat_ranges(sizes_to_offsets(sizes)[inverse], sizes[inverse])
        ], segment_sums(sizes[inverse], word_bounds)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids for a list of distinct words, encoding any cache misses."""
        if self._known_bytes > WORD_MEMORY_BYTES:
            self._forget()
        encoded = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            indices = miss_indices[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._learn([words[i] for i in indices]), strict=True
            ):
                encoded[index] = ids
        return encoded

    def _learn(self, words: list[bytes]) -> list[bytes]:
        joined = b" ".join(words)
        decoded = joined.decode(errors="replace").split(" ")
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * self.id_type.itemsize
        )
        encoded = [
            ids[start:end] for start, end in itertools.pairwise(offsets.tolist())
        ]
        self._known.update(zip(words, encoded, strict=True))
        self._known_bytes += len(joined) + len(ids) + _ENTRY_OVERHEAD_BYTES * len(words)
        return encoded

    def _forget(self) -> None:
        """Shrink the cache to 75% of its limit, evicting the newest (usually rarest) words."""
        while self._known and self._known_bytes > 0.75 * WORD_MEMORY_BYTES:
            word, ids = self._known.popitem()
            self._known_bytes -= len(word) + 1 + len(ids) + _ENTRY_OVERHEAD_BYTES
