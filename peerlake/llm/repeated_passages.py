"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide suffix array does not fit on one machine, but only suffixes with a common prefix need
to be co-located. Suffixes are therefore partitioned into size-bounded buckets by a substring of
their first `min_bytes` bytes (`kernels.pieces`), and each bucket is sorted independently with
deep-shallow sorting. Among suffixes that share a `min_bytes`-byte prefix, those with the smallest
doc_id are kept.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.batches import iter_chunks, groups, map_batches, make_text_udf
from peerlake.llm.columns import SPANS_TYPE, unpack, encode_utf8, with_struct_fields
from peerlake.llm.kernels import arrays
from peerlake.llm.kernels.arrays import Texts
from peerlake.llm.kernels.deep_shallow import DIGIT_BYTES, sort_suffixes
from peerlake.llm.kernels.pieces import (
    ORIGIN_DTYPE,
    Pieces,
    split_by_anchor,
    split_window_runs,
    extract_substrings,
    halves,
)
from peerlake.operators.checks import find_duplicate_keys
from peerlake.runtime import cached, freeing_shuffles, materialize

MIN_MATCH_BYTES = 50
MAX_WINDOW_BYTES = 10_000

# Texts are split into sections and chunks of this size so that a long text cannot overload a task.
SECTION_BYTES = 1 << 17
# Bytes of pieces a task buffers before flushing to the shuffle, and the target size of a bucket.
SHUFFLE_BUFFER_BYTES = 32 << 20
BUCKET_BYTES = 24 << 20
# Sample one in this many sections to estimate the corpus size and detect hot anchors. As with a
# range partitioner, the sample only affects partitioning, never the results.
LAYOUT_SAMPLING = 64
HOT_ROUTE_PIECES = 1 << 16
MAX_HOT_KEYS = 4_000_000

_REPEAT_SPAN_SCHEMA = "doc_id long, text_key long, start long, end long"
_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "pieces": pa.binary(), "repeats": pa.binary()}
)


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_MATCH_BYTES
) -> DataFrame:
    """Remove every `min_bytes`-byte substring that also occurs in a text with a smaller doc_id.

    Returns each row of `documents` (doc_id, text) with `removed`, the maximal removed ranges as
    half-open UTF-8 byte spans, and `kept`, the remaining bytes. These replace input columns with
    the same names. `kept` is binary because a removal may split a multi-byte character. Matching
    uses the original texts, before any removal.

    Null text is treated as empty. Rows with the same doc_id are not deduplicated against each
    other, and rows with a null doc_id are excluded from matching. Empty input yields empty output.
    """
    if not DIGIT_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must lie between {DIGIT_BYTES} and {MAX_WINDOW_BYTES}"
        )
    # A hash distinguishes texts sharing a doc_id. It is shuffled with every piece, so use it only if needed.
    text_key = (
        F.lit(0)
        if find_duplicate_keys(documents, ["doc_id"]).isEmpty()
        else F.xxhash64(encode_utf8())
    )
    join_keys = [F.col("doc_id").cast("long"), text_key.cast("long").alias("text_key")]
    repeats_df = _find_repeats(
        documents.select(*join_keys, encode_utf8().alias("text")), min_bytes
    )
    spans_df = repeats_df.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    with freeing_shuffles(documents.sparkSession):
        spans_df = materialize(spans_df, "repeats")

    remove_spans_udf = make_text_udf(
        documents.sparkSession, _remove_spans, f"removed {SPANS_TYPE}, kept binary"
    )
    packed_df = documents.select(*join_keys, F.struct("*").alias("row"))
    joined_df = packed_df.join(spans_df, ["doc_id", "text_key"], "left")
    return unpack(
        with_struct_fields(
            joined_df, remove_spans_udf(encode_utf8("row.text"), "spans")
        ),
        "removed",
        "kept",
    )


def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Return the byte spans to remove. Spans may overlap."""
    last_start = F.length("text") - window
    sections = (
        texts.where(F.col("doc_id").isNotNull() & (last_start >= 0))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(SECTION_BYTES)))
        )
        .withColumn(
            "text", F.substring("text", F.col("start") + 1, SECTION_BYTES + window - 1)
        )
    )
    spark = texts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    piece_bytes, hot_keys = _estimate_size_and_skew(sections, window)
    num_buckets = num_partitions * max(
        1, math.ceil(piece_bytes / BUCKET_BYTES / num_partitions)
    )
    emit_batches = partial(
        _emit_shuffle_batches,
        window,
        spark.sparkContext.broadcast(hot_keys),
        num_buckets,
    )

    def process_bucket(bucket_rows: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(bucket_rows, window)

    bucketed_df = map_batches(
        sections, emit_batches, "bucket int, pieces binary, repeats binary"
    )
    return (
        bucketed_df.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, _REPEAT_SPAN_SCHEMA)
    )


def _estimate_size_and_skew(sections: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """Estimate the total bytes of pieces and find hot routing keys that would skew a bucket."""

    def emit_routing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], SECTION_BYTES):
                texts = Texts.of(batch["text"][chunk])
                runs = split_by_anchor(texts, window)
                yield pa.record_batch(
                    {"route": runs.routes, "size": runs.counts + window - 1}
                )
                fallback_keys = halves(texts, window, runs).routes
                yield pa.record_batch(
                    {"route": fallback_keys, "size": np.zeros_like(fallback_keys)}
                )

    is_sampled = F.pmod(F.xxhash64("doc_id", "text_key", "start"), LAYOUT_SAMPLING) == 0
    sample_df = map_batches(
        sections.where(is_sampled).select("text"),
        emit_routing_keys,
        "route long, size long",
    )
    key_stats_df = sample_df.groupBy("route").agg(
        F.count("*").alias("pieces"), F.sum("size").alias("size")
    )
    with cached(key_stats_df):
        (sampled_bytes,) = key_stats_df.agg(F.sum("size")).first()
        hot_keys_df = key_stats_df.where(
            F.col("pieces") * LAYOUT_SAMPLING >= HOT_ROUTE_PIECES
        )
        top_keys = (
            hot_keys_df.orderBy(F.desc("pieces"))
            .select("route")
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
    return (sampled_bytes or 0) * LAYOUT_SAMPLING, np.sort(top_keys["route"].to_numpy())


def _emit_shuffle_batches(
    window: int, hot: Broadcast, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_pieces = []
    bucket_ids = []
    buffered_bytes = 0
    for batch in batches:
        for chunk in iter_chunks(batch["text"], SECTION_BYTES):
            pieces, routing_keys = _extract_pieces(batch[chunk], window, hot.value)
            buffered_pieces.append(pieces)
            bucket_ids.append(routing_keys % buckets)
            buffered_bytes += pieces.texts.nbytes
            if buffered_bytes >= SHUFFLE_BUFFER_BYTES:
                yield _build_shuffle_batch(
                    Pieces.join(buffered_pieces), np.concatenate(bucket_ids)
                )
                buffered_pieces = []
                bucket_ids = []
                buffered_bytes = 0
    if buffered_pieces:
        yield _build_shuffle_batch(
            Pieces.join(buffered_pieces), np.concatenate(bucket_ids)
        )


def _extract_pieces(
    sections: pa.RecordBatch, window: int, hot: np.ndarray
) -> tuple[Pieces, np.ndarray]:
    texts = Texts.of(sections["text"])
    starts, window_counts, anchors, routing_keys = split_window_runs(texts, window, hot)
    section_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    origins = np.empty(len(starts), ORIGIN_DTYPE)
    origins["doc_id"] = sections["doc_id"].to_numpy()[section_idx]
    origins["text_key"] = sections["text_key"].to_numpy()[section_idx]
    origins["start"] = (
        sections["start"].to_numpy()[section_idx] + starts - texts.bounds[section_idx]
    )
    origins["anchor"] = anchors - starts
    return (
        Pieces(
            extract_substrings(texts.data, starts, window_counts + window - 1), origins
        ),
        routing_keys,
    )


def _build_shuffle_batch(pieces: Pieces, buckets: np.ndarray) -> pa.RecordBatch:
    """Build one shuffle row per bucket, deduplicating identical pieces on the map side.

    Only the copies with the smallest doc_id are sent as text. The rest are known duplicates
    regardless of the remaining corpus, so only their spans are sent, distributed by doc_id. This
    avoids bucket skew even when a passage appears in a large fraction of the documents.
    """
    _, text_ids, min_doc_ids = _find_first_occurrences(pieces)
    is_duplicate = pieces.origins["doc_id"] > min_doc_ids[text_ids]
    rows_by_bucket = {
        bucket.as_py(): {
            "bucket": bucket.as_py(),
            "pieces": pieces.take(indices[~is_duplicate[indices]]).pack(),
        }
        for bucket, indices in groups(buckets)
    }
    spans = _merge_overlapping_spans(
        _to_document_spans(
            pieces.origins, 0, pc.binary_length(pieces.texts).to_numpy()
        )[is_duplicate]
    )
    span_buckets = buckets[spans[:, 0] % len(buckets)]
    for bucket, indices in groups(span_buckets):
        rows_by_bucket[bucket.as_py()]["repeats"] = spans[indices].tobytes()
    return pa.RecordBatch.from_pylist(list(rows_by_bucket.values()), _SHUFFLE_SCHEMA)


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it starts within that span in the same text."""
    previous = spans[:-1]
    current = spans[1:]
    is_group_start = np.ones(len(spans), bool)
    overlaps = (previous[:, 2] <= current[:, 2]) & (current[:, 2] <= previous[:, 3])
    is_group_start[1:] = ~overlaps | (previous[:, :2] != current[:, :2]).any(axis=1)
    ends = np.maximum.reduceat(spans[:, 3], np.flatnonzero(is_group_start))
    return np.column_stack([spans[is_group_start, :3], ends])


def _find_first_occurrences(pieces: Pieces) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each piece's index into them, and the smallest doc_id per text."""
    distinct_texts, text_ids = arrays.distinct(pieces.texts)
    min_doc_ids = np.full(len(distinct_texts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, pieces.origins["doc_id"].copy())
    return distinct_texts, text_ids, min_doc_ids


def _find_repeats_in_bucket(bucket_rows: pa.Table, window: int) -> pa.Table:
    pieces = Pieces.join(
        [Pieces.unpack(payload.as_py()) for payload in bucket_rows["pieces"]]
    )
    map_side_spans = np.frombuffer(
        b"".join(bucket_rows["repeats"].drop_null().to_pylist()), np.int64
    )
    reduce_side_spans = _find_repeats_by_suffix_sort(
        pieces.without_loners(window), window
    )
    spans = np.concatenate([map_side_spans.reshape(-1, 4), reduce_side_spans])
    return pa.table(list(spans.T), ["doc_id", "text_key", "start", "end"])


def _find_repeats_by_suffix_sort(pieces: Pieces, window: int) -> np.ndarray:
    """Sort the pieces' suffixes to find byte windows that also occur under a smaller doc_id."""
    distinct_texts, text_ids, min_doc_ids = _find_first_occurrences(pieces)
    texts = Texts.of(distinct_texts)
    window_starts = arrays.window_starts(texts.bounds, window)
    suffixes, is_run_start = sort_suffixes(texts.data, window_starts, window)
    min_doc_by_offset = np.repeat(min_doc_ids, np.diff(texts.bounds))
    min_doc_by_run = np.minimum.reduceat(
        min_doc_by_offset[suffixes], np.flatnonzero(is_run_start)
    )
    min_doc_by_offset[suffixes] = min_doc_by_run[np.cumsum(is_run_start) - 1]

    window_counts = np.diff(texts.bounds)[text_ids] - window + 1
    min_doc_by_window = min_doc_by_offset[
        arrays.concat_ranges(texts.bounds[text_ids], window_counts)
    ]
    offsets = arrays.sizes_to_offsets(window_counts)
    starts, ends = arrays.runs(
        min_doc_by_window < np.repeat(pieces.origins["doc_id"], window_counts), offsets
    )
    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    return _to_document_spans(
        pieces.origins[piece_idx],
        starts - offsets[piece_idx],
        ends - offsets[piece_idx] + window - 1,
    )


def _to_document_spans(
    origins: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
) -> np.ndarray:
    """Convert piece-relative offsets to document spans (doc_id, text_key, start, end)."""
    piece_offsets = origins["start"].astype(np.int64)
    return np.column_stack(
        [
            origins["doc_id"],
            origins["text_key"],
            piece_offsets + starts,
            piece_offsets + ends,
        ]
    )


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    flat_spans = spans.flatten()
    text_offsets = np.repeat(
        texts.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        text_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = arrays.span_mask(len(texts.data), starts, ends)
    remaining_bytes = (
        texts.select(~is_removed, arrays.segment_sums(~is_removed, texts.bounds))
        .to_arrow()
        .cast(pa.binary())
    )
    return arrays.struct_array(
        removed=arrays.mask_to_spans(is_removed, texts.bounds), kept=remaining_bytes
    )
