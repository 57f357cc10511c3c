"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998).

The models operate on UTF-8 bytes. This needs no tokenizer, supports scripts without spaces, and
lets tasks pre-aggregate n-gram counts before the shuffle, which is ineffective for word n-grams
because most are unique. Spark counts over all documents and estimates every order from those counts.
"""

import itertools
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.llm.batches import count_ngrams, groups, make_text_udf
from peerlake.llm.columns import unpack, encode_utf8, with_struct_fields
from peerlake.llm.kernels import byte_grams as coding
from peerlake.llm.kernels.arrays import (
    sizes_to_offsets,
    distinct,
    list_array,
    struct_array,
    segment_sums,
)
from peerlake.llm.kernels.byte_grams import (
    ALPHABET_SIZE,
    HashArrays,
    extract_byte_ngrams,
)
from peerlake.operators.frames import union_all
from peerlake.operators.joins import broadcast_if_small, join_null_safe, join_lookup
from peerlake.runtime import materialize, work_scope

ORDER = 5
MAX_BROADCAST_ENTRIES = 4_000_000

# Surprisal is summed in fixed-point units so that scores do not depend on summation order.
_UNITS_PER_BIT = 1 << 16
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Per n-gram: its occurrence count, and the min and max checksum of the texts that contain it.
_NGRAM_AGGREGATIONS = {"count": "sum", "least_text": "min", "greatest_text": "max"}
_SCORE_SCHEMA = "units long, rare array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored as a (key, value, tier) table, sorted by key.

    A value is either an n-gram's discounted probability given its context, or a context's backoff
    weight. The tier is the log of the count, so it never decreases as an n-gram is shortened.
    """

    entries: DataFrame
    order: int = ORDER

    def score(
        self,
        documents: DataFrame,
        max_broadcast: int = MAX_BROADCAST_ENTRIES,
        **extra_columns: Column,
    ) -> DataFrame:
        """Replace `text` with `surprisal`, its total surprisal in bits under the model for its `lang`.

        Null text is treated as empty, and an unknown language scores 8 bits per byte.
        `extra_columns` adds other expressions over the text, which share the scorer's Python worker.

        The highest tiers are broadcast, up to `max_broadcast` entries. If the whole model does not
        fit, the remaining n-grams are looked up with a join. These are the rare n-grams, so the
        join is small and has no hot keys. The scores are the same either way.
        """
        spark = documents.sparkSession
        frequent_entries, is_whole = self._highest_tiers(max_broadcast)
        kernel = partial(
            _compute_surprisals,
            spark.sparkContext.broadcast(frequent_entries),
            self.order,
            is_whole,
        )
        lang = F.col("lang").cast("string")
        broadcast_score = make_text_udf(spark, kernel, _SCORE_SCHEMA, 2 << 20)(
            encode_utf8(), F.xxhash64(lang)
        )
        results = F.struct(
            broadcast_score.alias("found"),
            *(col.alias(name) for name, col in extra_columns.items()),
        )
        packed = documents.select(
            F.struct("*").dropFields("text").alias("row"), lang, "text"
        )
        scored = with_struct_fields(packed, results).drop("text")
        units = F.col("found.units")
        if not is_whole:
            scored = materialize(
                scored.withColumn("id", F.monotonically_increasing_id()), "scores"
            )
            occurrences = scored.select(
                "id", "lang", F.explode("found.rare").alias("gram")
            )
            rare_scores = self._units_by_join(occurrences)
            scored = scored.join(rare_scores, "id", "left")
            units = units + F.coalesce("more", F.lit(0))
        return unpack(
            scored, (units / _UNITS_PER_BIT).alias("surprisal"), *extra_columns
        )

    def _highest_tiers(self, max_entries: int) -> tuple[HashArrays, bool]:
        tiers = sorted(self.entries.groupBy("tier").count().collect(), reverse=True)
        cumulative_sizes = itertools.accumulate(size for _, size in tiers)
        selected_tiers = [
            tier
            for (tier, _), n in zip(tiers, cumulative_sizes, strict=True)
            if n <= max_entries
        ]
        table = (
            self.entries.where(F.col("tier").isin(selected_tiers))
            .toArrow()
            .sort_by("key")
        )
        lookup = HashArrays(table["key"].to_numpy(), table["value"].to_numpy())
        return lookup, len(selected_tiers) == len(tiers)

    def _units_by_join(self, occurrences: DataFrame) -> DataFrame:
        """Join `occurrences` (id, lang, gram) to the model and sum surprisal units per id as `more`."""
        ngrams = (
            occurrences.select("lang", "gram")
            .distinct()
            .withColumn("p", F.lit(1 / ALPHABET_SIZE))
        )
        for order in range(1, self.order + 1):
            keys = _keys(F.col("gram") % ALPHABET_SIZE**order, F.lit(order))
            for name, key in zip(("share", "backoff"), keys, strict=True):
                lookup = self.entries.select("key", F.col("value").alias(name))
                ngrams = ngrams.withColumn("key", key).join(lookup, "key", "left")
            probability = F.coalesce("share", F.lit(0.0)) + F.coalesce(
                "backoff", F.lit(1.0)
            ) * F.col("p")
            ngrams = ngrams.select("lang", "gram", probability.alias("p"))
        joined = join_null_safe(
            occurrences, materialize(ngrams, "probabilities"), ["lang", "gram"], "inner"
        )
        units = F.rint(-F.log2("p") * _UNITS_PER_BIT).cast("long")
        return joined.groupBy("id").agg(F.sum(units).alias("more"))


def train_model(
    documents: DataFrame, order: int = ORDER, prune: bool = True
) -> LanguageModel:
    """Train a model per `lang` on the full text of all documents. Null is a separate language.

    With `prune`, an n-gram found in only one distinct text is counted but not stored, and its
    probability mass goes to the lower orders. Otherwise a noisy text would score well on its own n-grams.
    """
    if not 1 <= order <= coding.MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {coding.MAX_ORDER}")
    with work_scope() as retain:
        counts = _compute_adjusted_counts(
            count_ngrams(
                documents, partial(_count_chunk_ngrams, order), **_NGRAM_AGGREGATIONS
            ),
            order,
        )
        discounts = broadcast_if_small(
            materialize(_estimate_discounts(counts), "discounts")
        )
        discount = F.element_at("discounts", F.least("adjusted", F.lit(3)).cast("int"))
        in_multiple_texts = F.col("least_text") < F.col("greatest_text")
        discounted_count = F.when(
            in_multiple_texts | (not prune), F.col("adjusted") - discount
        )
        # Window partitions stay small: a context has at most one n-gram per byte value.
        context_window = Window.partitionBy("lang", "order", F.shiftright("gram", 8))
        context_total = F.sum("adjusted").over(context_window)
        backoff_mass = context_total - F.sum(discounted_count).over(context_window)
        estimates = join_null_safe(
            counts, discounts, ["lang", "order"], "inner"
        ).select(
            "lang",
            "order",
            "gram",
            _build_entry(discounted_count / context_total, F.col("count")).alias("own"),
            _build_entry(
                backoff_mass / context_total, F.sum("count").over(context_window)
            ).alias("context"),
        )
        estimates = materialize(estimates.where("own.value > 0"), "shares")
        ngram_key, context_key = _keys(F.col("gram"), F.col("order"))
        context_entries = estimates.select(context_key, "context.*").distinct()
        entries = estimates.select(ngram_key.alias("key"), "own.*").union(
            context_entries
        )
        return LanguageModel(retain(entries.orderBy("key"), "model"), order)


def _build_entry(value: Column, count: Column) -> Column:
    return F.struct(
        value.cast("float").alias("value"), F.log2(count).cast("byte").alias("tier")
    )


def _keys(ngram: Column, order: Column) -> tuple[Column, Column]:
    """Return the lookup keys for an n-gram and its context."""
    tag = order.cast("long") * (1 << coding.TAG_SHIFT)
    context = F.shiftright(ngram, 8) + (coding.CONTEXT << coding.TAG_SHIFT)
    return F.xxhash64("lang", tag + ngram), F.xxhash64("lang", tag + context)


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Compute n-gram counts for every order. Below the highest, `adjusted` is the continuation
    count (distinct preceding bytes), except that n-grams starting a text keep their raw count.
    """
    highest_order = counts.withColumns(
        {"adjusted": F.col("count"), "order": F.lit(order)}
    )
    levels = [materialize(highest_order, "counts")]
    for n in range(order - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "lang", (F.col("gram") % ALPHABET_SIZE**n).alias("gram")
        )
        agg_exprs = (
            F.expr(f"{agg_func}({name})").alias(name)
            for name, agg_func in _NGRAM_AGGREGATIONS.items()
        )
        level = by_suffix.agg(*agg_exprs, F.count("*").alias("adjusted"))
        is_text_start = F.shiftright("gram", 8 * (n - 1)) == coding.BEGIN
        adjusted = F.when(is_text_start, F.col("count")).otherwise(F.col("adjusted"))
        levels.append(level.withColumns({"adjusted": adjusted, "order": F.lit(n)}))
    return materialize(union_all(levels), "counts")


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the counts of counts 1 to 4."""
    count_freqs = {k: F.count_if(F.col("adjusted") == k) for k in range(1, 5)}
    scale = F.try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    discounts = []
    for k, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_freqs[k + 1], count_freqs[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    return counts.groupBy("lang", "order").agg(F.array(*discounts).alias("discounts"))


def _ngram_offsets(texts: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)


def _count_chunk_ngrams(order: int, texts: pa.Array) -> dict[str, np.ndarray]:
    checksum_bits = 63 - 8 * order
    checksums = np.array(
        [zlib.crc32(text) % (1 << checksum_bits) for text in texts.to_pylist()]
    )
    packed = extract_byte_ngrams(order, texts) << checksum_bits | checksums.repeat(
        np.diff(_ngram_offsets(texts))
    )
    packed.sort()
    offsets = np.flatnonzero(
        np.diff(packed >> checksum_bits, prepend=-1, append=-1) != 0
    )
    ngrams, min_checksums = np.divmod(packed[offsets[:-1]], 1 << checksum_bits)
    max_checksums = packed[offsets[1:] - 1] % (1 << checksum_bits)
    return {
        "gram": ngrams,
        "count": np.diff(offsets),
        "least_text": min_checksums,
        "greatest_text": max_checksums,
    }


def _compute_surprisals(
    model: Broadcast, order: int, is_whole: bool, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    """Per text, sum the surprisal units of n-grams the broadcast model resolves and list the rest."""
    group_results, group_indices = [], []
    for seed, indices in groups(seeds):
        group_texts = texts.take(indices)
        seed = seed.as_py()
        ngrams = extract_byte_ngrams(order, group_texts)
        offsets = _ngram_offsets(group_texts)
        unique_ngrams, ngram_ids = distinct(ngrams)
        probs = model.value.probabilities(seed, unique_ngrams.to_numpy(), order)
        is_resolved = (
            probs > 0
            if is_whole
            else model.value.shares(seed, unique_ngrams.to_numpy(), order) > 0
        )
        units = np.rint(np.log2(probs) * -_UNITS_PER_BIT).astype(np.int64) * is_resolved
        rare_positions = np.flatnonzero((~is_resolved)[ngram_ids])
        rare_ngrams = list_array(
            np.searchsorted(rare_positions, offsets), ngrams[rare_positions]
        )
        group_results.append(
            struct_array(
                units=segment_sums(units[ngram_ids], offsets), rare=rare_ngrams
            )
        )
        group_indices.append(indices)
    return pa.concat_arrays(group_results).take(
        np.argsort(np.concatenate(group_indices))
    )
