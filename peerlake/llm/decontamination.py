"""Benchmark contamination detection using word-level Wu-Manber search.

The corpus is scanned map-side. The benchmark is compiled into search tables in blocks of bounded
size, with one corpus scan per block. A typical suite fits in one block and needs no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from peerlake.llm.batches import make_text_udf
from peerlake.llm.columns import (
    SPANS_TYPE,
    ascii_lower,
    unpack,
    encode_utf8,
    with_struct_fields,
)
from peerlake.llm.kernels import arrays
from peerlake.llm.kernels.arrays import Texts
from peerlake.llm.kernels.wu_manber import WuManber
from peerlake.operators.frames import union_all
from peerlake.operators.joins import join_lookup
from peerlake.runtime import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

# Digits, lowercase ASCII letters, and all non-ASCII characters.
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTES = arrays.byte_class(WORD_CHAR_PATTERN.encode())
_WINDOWS_PER_PASSAGE = 1000
_PREVIOUS_MATCHES_TYPE = f"struct<hits: {SPANS_TYPE}, item_ids: array<string>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find word spans in `documents` (text) that match a window from `benchmark` (item_id, text).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Adds or replaces the columns `n_words`, `n_hit`,
    `hits` (maximal half-open spans of word indices) and `item_ids` (sorted strings).

    Null or empty text has no words, in either input. Item IDs are deduplicated; an item with a
    null item_id produces hits but is omitted from `item_ids`. Duplicate documents are evaluated
    independently, and an empty benchmark produces no hits.
    """
    blocks = _iter_blocks(_split_passages(benchmark, window_words), block_bytes)
    first_block = _BenchmarkBlock(next(blocks), window_words)
    other_hits = [
        _find_hits_by_text(documents, _BenchmarkBlock(rows, window_words))
        for rows in blocks
    ]
    if not other_hits:
        return with_struct_fields(
            documents, _search(documents, first_block, encode_utf8())
        )

    hits_by_digest = union_all(other_hits).groupBy("digest")
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "item_ids")
    ]
    previous_matches = hits_by_digest.agg(F.struct(*agg_exprs).alias("earlier"))
    packed = documents.select(F.struct("*").alias("row"), _text_digest())
    salted = packed.withColumn("salt", F.xxhash64(F.col("row").cast("string")))
    joined = join_lookup(salted, previous_matches, "digest", "salt")
    matches = with_struct_fields(
        joined,
        _search(documents, first_block, encode_utf8("row.text"), F.col("earlier")),
    )
    return unpack(matches, "n_words", "n_hit", "hits", "item_ids")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows flagged by `find_contamination` and return the rest unchanged."""
    packed = documents.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(packed, benchmark, window_words)
        .where("n_hit = 0")
        .select("row.*")
    )


def _split_passages(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into passages of space-separated words, overlapping so no window is lost."""
    words = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(f"{WORD_CHAR_PATTERN}+"), 0
    )
    items = benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
    max_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = F.sequence(F.lit(1), max_start, F.lit(_WINDOWS_PER_PASSAGE))
    passage = F.array_join(
        F.slice("words", F.col("first"), _WINDOWS_PER_PASSAGE + window_words - 1), " "
    )
    exploded = items.where(F.size("words") > 0).withColumn("first", F.explode(starts))
    return exploded.select("item_id", passage.cast("binary").alias("text")).distinct()


def _iter_blocks(passages: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield at least one block of passages, each within `block_bytes` or a single passage."""
    row_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    block, size = [], 0
    for row in materialize(
        passages.withColumn("size", row_bytes), "passages"
    ).toLocalIterator():
        if block and size + row["size"] > block_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += row["size"]
    yield block


class _WindowIndex:
    """An index from a block's distinct windows of one length to the items containing them."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        pairs = np.unique(np.column_stack([windows, item_indices]), axis=0)
        is_new_window = np.append(True, (pairs[1:, :-1] != pairs[:-1, :-1]).any(axis=1))
        self._search = WuManber(pairs[is_new_window, :-1])
        self._items = pairs[:, -1].copy()
        self._item_bounds = np.append(np.flatnonzero(is_new_window), len(pairs))

    def find(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of matched words and the matching (document, item) index pairs."""
        starts, window_ids = self._search.search(word_ids)
        ends = starts + self._search.length
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        within_doc = ends <= offsets[doc_indices + 1]
        doc_indices, window_ids = np.unique(
            np.stack([doc_indices, window_ids])[:, within_doc], axis=1
        )
        counts = self._item_bounds[window_ids + 1] - self._item_bounds[window_ids]
        item_indices = self._items[
            arrays.concat_ranges(self._item_bounds[window_ids], counts)
        ]
        hit_mask = arrays.span_mask(len(word_ids), starts[within_doc], ends[within_doc])
        return hit_mask, np.column_stack([np.repeat(doc_indices, counts), item_indices])


class _BenchmarkBlock:
    """Compiled search tables for one benchmark block. Each window length has its own tables,
    since a single one-word item would otherwise limit every Wu-Manber shift to one."""

    def __init__(self, passages: Sequence[Row], window_words: int):
        words, offsets = Texts.of(
            pa.array([row.text for row in passages], pa.binary())
        ).split()
        self._vocabulary, word_ids = arrays.distinct(words)
        item_ids = pa.array([row.item_id for row in passages], pa.string())
        self._item_ids, item_indices = arrays.distinct(item_ids)
        lengths = np.minimum(np.diff(offsets), window_words)
        self._by_length = []
        for length in np.unique(lengths):
            counts = np.where(lengths == length, np.diff(offsets) - length + 1, 0)
            starts = arrays.concat_ranges(offsets[:-1], counts)
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            self._by_length.append(
                _WindowIndex(windows, np.repeat(item_indices, counts))
            )

    def search(self, column: pa.Array, previous_matches: pa.Array) -> pa.Array:
        """Search a chunk of texts and merge in the matches from other blocks."""
        texts = Texts.of(column)
        words, offsets = Texts(texts.data.lower(), texts.bounds).split(_WORD_BYTES)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        hit_mask = np.zeros(len(word_ids), bool)
        item_ids = [set() for _ in range(len(column))]
        for window_index in self._by_length:
            window_mask, pairs = window_index.find(word_ids, offsets)
            hit_mask |= window_mask
            matched_ids = self._item_ids.take(pairs[:, 1]).to_pylist()
            for doc_index, item_id in zip(
                pairs[:, 0].tolist(), matched_ids, strict=True
            ):
                item_ids[doc_index].add(item_id)
        for doc_index in pc.indices_nonzero(previous_matches.is_valid()).to_pylist():
            matches = previous_matches[doc_index].as_py()
            item_ids[doc_index].update(matches["item_ids"])
            for span in matches["hits"]:
                hit_mask[offsets[doc_index] :][span["start"] : span["end"]] = True
        return arrays.struct_array(
            n_words=np.diff(offsets),
            n_hit=arrays.segment_sums(hit_mask, offsets),
            hits=arrays.mask_to_spans(hit_mask, offsets),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )


def _search(
    documents: DataFrame,
    block: _BenchmarkBlock,
    text: Column,
    previous_matches: Column | None = None,
) -> Column:
    spark = documents.sparkSession
    broadcast_block = spark.sparkContext.broadcast(block)
    search_udf = make_text_udf(
        spark, lambda *columns: broadcast_block.value.search(*columns), _RESULT_SCHEMA
    )
    return search_udf(
        text,
        (
            F.lit(None).cast(_PREVIOUS_MATCHES_TYPE)
            if previous_matches is None
            else previous_matches
        ),
    )


def _text_digest() -> Column:
    return F.sha2(encode_utf8(), 256).alias("digest")


def _find_hits_by_text(documents: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    """Return a block's hits, with one row per distinct matching text."""
    matches = with_struct_fields(
        documents.select("text"), _search(documents, block, encode_utf8())
    )
    hits = matches.where("n_hit > 0").select(_text_digest(), "hits", "item_ids")
    return materialize(hits.distinct(), "benchmark-hits")
