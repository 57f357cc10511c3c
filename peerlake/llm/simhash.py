"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani
and Fleet, 2012).

Texts are read once to compute fingerprints. The search runs on distinct fingerprints, so any
number of exact duplicates collapses to a single graph node.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.llm.batches import make_text_udf
from peerlake.llm.columns import row_key, encode_utf8
from peerlake.llm.components import find_connected_components
from peerlake.llm.kernels.arrays import sizes_to_offsets, parent_indices
from peerlake.operators.joins import join_lookup
from peerlake.runtime import materialize, work_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Skip pairwise comparison within buckets where more than this many fingerprints share a segment.
MAX_BUCKET_SIZE = 32

_SEGMENTS, _SEGMENT_BITS = 2, 32
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `documents` (doc_id, text).

    Documents are linked when their fingerprints are within Hamming distance `max_distance`, and
    component_id is the smallest doc_id in the connected component. A text with fewer than
    `shingle_words` words forms one shingle. Null or blank text has fingerprint 0 and is linked as
    usual. Duplicate rows are preserved, and component_id is null if all doc_ids in the component
    are null. Other columns are ignored. Empty input yields empty output.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    with work_scope() as keep:
        labelled_df = _label_components(fingerprints, F.min("doc_id"), max_distance)
        component_ids = labelled_df.groupBy("label").agg(
            F.min("first").alias("component_id")
        )
        components = labelled_df.join(materialize(component_ids, "least"), "label")
        components = keep(components.select("fingerprint", "component_id"), "groups")
    joined_df = join_lookup(fingerprints, components, "fingerprint", salt_by="doc_id")
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component, as defined by `group_near_duplicates`.

    The row with the smallest doc_id is kept, with nulls sorting last and ties broken by row hash.
    """
    doc_id = F.col("doc_id")
    row_id = row_key(documents).alias("identity")
    sort_key = F.struct(doc_id.isNull().alias("unnamed"), doc_id, row_id).alias("rank")
    with work_scope() as keep:
        fingerprints = _fingerprint_documents(documents, shingle_words, sort_key)
        components = _label_components(
            fingerprints, F.min("rank"), max_distance
        ).groupBy("label")
        representative_ids = keep(
            components.agg(F.min("first")["identity"].alias("identity")), "kept"
        )
    packed_df = documents.select(F.struct("*").alias("row"), row_id)
    # Avoid a semi join: Spark would push it below the aggregate and shuffle the texts twice.
    return (
        packed_df.dropDuplicates(["identity"])
        .join(representative_ids, "identity")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return enough edges (a, b) within `max_distance` bits to preserve all connected components.

    `fingerprints` must be unique on `fingerprint`. Fingerprints in buckets larger than
    `max_bucket_size` still probe the index but are not stored in it, and are linked to each other
    by `_link_hot_buckets`. This bounds the matches per probe without splitting any component.
    """
    entries = fingerprints.select(
        "fingerprint", F.explode(_segment_keys()).alias("key")
    )
    hot_keys = (
        entries.groupBy("key")
        .count()
        .where(F.col("count") > max_bucket_size)
        .select("key")
    )
    hot_entries = entries.join(materialize(hot_keys, "buckets"), "key", "semi")
    hot_df = materialize(hot_entries.select("fingerprint").distinct(), "crowded")
    regular_df = fingerprints.join(hot_df, "fingerprint", "anti")

    def build_probes(df: DataFrame) -> DataFrame:
        exploded_df = df.select("*", F.inline(_segment_probes(max_distance)))
        segment_key = _segment_keys()[F.col("segment")]
        probe_key = segment_key.bitwiseXOR(F.col("flips"))
        return exploded_df.select(
            F.col("fingerprint").alias("a"),
            segment_key.alias("own"),
            probe_key.alias("key"),
        )

    # When both fingerprints are indexed, probing in one direction is enough.
    probes = (
        build_probes(regular_df)
        .where("key <= own")
        .union(build_probes(hot_df))
        .drop("own")
    )
    index_df = regular_df.select(
        F.col("fingerprint").alias("b"), F.explode(_segment_keys()).alias("key")
    )
    matches = probes.join(index_df, "key").select("a", "b")
    hamming_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    candidates = matches.union(_link_hot_buckets(hot_df, max_distance))
    return candidates.where(hamming_distance.between(1, max_distance))


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks with at most `radius` of the low `bits` bits set, as signed 64-bit integers."""
    bit_combinations = (
        itertools.combinations(range(bits), count) for count in range(radius + 1)
    )
    masks = (
        sum(1 << bit for bit in set_bits)
        for set_bits in itertools.chain.from_iterable(bit_combinations)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _segment_keys() -> Column:
    """Build one join key per fingerprint segment, with the segment index in the high bits."""
    shifted = (
        F.shiftrightunsigned("fingerprint", _SEGMENT_BITS * i) for i in range(_SEGMENTS)
    )
    segments = (value.bitwiseAND((1 << _SEGMENT_BITS) - 1) for value in shifted)
    return F.array(*(value + (i << _SEGMENT_BITS) for i, value in enumerate(segments)))


def _segment_probes(max_distance: int) -> Column:
    """Return the (segment, flips) pairs to probe.

    No match is missed: exceeding every segment's radius takes at least `max_distance` + 1 bit flips.
    """
    probes = [
        f"named_struct('segment', {segment}, 'flips', {mask}L)"
        for segment in range(_SEGMENTS)
        for mask in _hamming_ball_masks(
            _SEGMENT_BITS, (max_distance - segment) // _SEGMENTS
        )
    ]
    return F.expr(f"array({', '.join(probes)})")


def _link_hot_buckets(hot_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints from hot buckets at a cost linear in the number of fingerprints.

    Two fingerprints match if and only if their Hamming balls of radius ceil(max_distance / 2) and
    floor(max_distance / 2) intersect. At each point, all fingerprints within the larger radius are
    linked to one within the smaller radius. The number of fingerprints per point is bounded by the
    size of the ball.
    """
    masks = ", ".join(
        f"{mask}L" for mask in _hamming_ball_masks(64, (max_distance + 1) // 2)
    )
    exploded_df = hot_df.select(
        "fingerprint", F.explode(F.expr(f"array({masks})")).alias("flips")
    )
    point_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flips")))
    inner_fingerprint = F.when(
        F.bit_count("flips") <= max_distance // 2, F.col("fingerprint")
    )
    return exploded_df.select(
        F.col("fingerprint").alias("a"),
        F.min(inner_fingerprint).over(point_window).alias("b"),
    )


def _label_components(df: DataFrame, agg_expr: Column, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its component label and `agg_expr` as `first`."""
    nodes = materialize(
        df.groupBy("fingerprint").agg(agg_expr.alias("first")), "fingerprints"
    )
    labels = find_connected_components(
        link_fingerprints(nodes.select("fingerprint"), max_distance)
    )
    joined_df = nodes.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("label", F.coalesce("label", "fingerprint"))


def _fingerprint_documents(
    documents: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    simhash_udf = make_text_udf(
        documents.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    fingerprints = documents.select(
        "doc_id", simhash_udf(encode_utf8()).alias("fingerprint"), *extra_cols
    )
    return materialize(fingerprints, "simhash")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingle_hashes = [_hash_shingles(text, shingle_words) for text in texts.to_pylist()]
    shingle_counts = np.array([len(hashes) for hashes in shingle_hashes])
    bin_offsets = 256 * parent_indices(sizes_to_offsets(shingle_counts))
    # Deriving bit counts from per-text byte histograms is faster than counting bits directly.
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in np.concatenate(shingle_hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
