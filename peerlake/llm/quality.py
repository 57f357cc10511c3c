"""Quality filters: length and repetition heuristics, followed by per-language perplexity bands."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.batches import make_text_udf
from peerlake.llm.columns import encode_utf8, with_struct_fields
from peerlake.llm.kernels import arrays
from peerlake.llm.kernels.arrays import NOT_SPACE, Texts, byte_class
from peerlake.llm.kneser_ney import LanguageModel, train_model
from peerlake.operators.joins import broadcast_if_small, join_null_safe
from peerlake.runtime import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW_WORDS = 8

_SYMBOL_BYTES = byte_class(rb"[#*$%&|<>]")
_LINE_BYTES = byte_class(rb"[^\n]")
_WORD_CHAR_START_BYTES = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_TERM_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Bands are in bits per term (log2 of perplexity)."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Half-width of the band around the language's median, in median absolute deviations. It is at
    # least `min_band`, so that large numbers of near-duplicates cannot collapse the band.
    band_deviations: float = 6.0
    min_band: float = 1.5
    # Allowance for sampling error: a mean over n terms may deviate by up to `noise` / sqrt(n) bits.
    noise: float = 25.0


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add or overwrite the `METRIC_COLUMNS` for each text. Null text is treated as empty.

    Words are separated by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    the characters # * $ % & | < >, `n_dup_lines` the non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words inside any 8-word window that occurs more than once in the text.
    Also adds `n_terms`, the number of runs of digits, ASCII letters and non-ASCII characters.
    """
    return with_struct_fields(documents, _metrics_column(documents.sparkSession))


def evaluate_quality(
    documents: DataFrame,
    model: LanguageModel | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each row of `documents` (doc_id, text, lang) against `rules`, ignoring other columns.

    Returns doc_id, lang, the `METRIC_COLUMNS`, `base_failed` (too short or too repetitive),
    `perplexity`, the band limits `min_perplexity` and `max_perplexity`, and `kept`. Perplexity is
    per term, so symbols add to a text's surprisal but not to its length. Perplexity above the band
    indicates noise or markup; below it, filler. If `model` is None, one is trained on all documents.

    Null text is treated as empty and fails the base rules. A null lang is a separate language, and
    a language has no band if all its documents fail the base rules. Duplicate rows get identical
    results and count once towards a band. Empty input yields empty output.
    """
    texts = documents.select("doc_id", "text", F.col("lang").cast("string"))
    scored = (model or train_model(texts)).score(
        texts, measures=_metrics_column(texts.sparkSession)
    )
    scored = scored.select("doc_id", "lang", "surprisal", "measures.*")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    bits_per_term = F.col("surprisal") / (F.col("n_terms") + 1)
    scored = scored.withColumns({"base_failed": base_failed, "bits": bits_per_term})
    scored = materialize(scored, "quality")

    bands = broadcast_if_small(
        materialize(_compute_perplexity_bands(scored, rules), "bands")
    )
    tolerance = F.hypot("band", rules.noise / F.sqrt(F.col("n_terms") + 1))
    in_band = F.abs(F.col("bits") - F.col("median")) <= tolerance
    return join_null_safe(scored, bands, ["lang"], "left").select(
        "doc_id",
        "lang",
        *METRIC_COLUMNS,
        "base_failed",
        F.pow(2, "bits").alias("perplexity"),
        F.pow(2, F.col("median") - tolerance).alias("min_perplexity"),
        F.pow(2, F.col("median") + tolerance).alias("max_perplexity"),
        (~F.col("base_failed") & in_band).alias("kept"),
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's median and band half-width from scores rounded to 0.01 bits.

    `median` counts each distinct value before the shuffle, so rounding bounds the cardinality.
    """
    distinct_scores = (
        scored.where("NOT base_failed").select("lang", "bits", "n_terms").distinct()
    )
    rounded = distinct_scores.withColumn("bits", F.round("bits", 2))
    medians = materialize(
        rounded.groupBy("lang").agg(F.median("bits").alias("median")), "medians"
    )
    with_medians = join_null_safe(
        rounded, broadcast_if_small(medians), ["lang"], "inner"
    )
    median_abs_deviation = F.median(F.abs(F.col("bits") - F.col("median")))
    half_width = F.greatest(
        rules.band_deviations * median_abs_deviation, F.lit(rules.min_band)
    )
    return with_medians.groupBy("lang", "median").agg(half_width.alias("band"))


def _metrics_column(spark: SparkSession) -> Column:
    schema = ", ".join(f"{name} long" for name in (*METRIC_COLUMNS, "n_terms"))
    return make_text_udf(spark, _compute_metrics, schema)(encode_utf8())


def _compute_metrics(column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    words, word_offsets = texts.split()
    term_starts, _ = arrays.runs(texts.flags(_TERM_BYTES), texts.bounds)
    return arrays.struct_array(
        n_words=np.diff(word_offsets),
        word_chars=arrays.segment_sums(
            texts.flags(_WORD_CHAR_START_BYTES), texts.bounds
        ),
        n_symbols=arrays.segment_sums(texts.flags(_SYMBOL_BYTES), texts.bounds),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(arrays.distinct(words)[1], word_offsets),
        n_terms=np.diff(np.searchsorted(term_starts, texts.bounds)),
    )


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    column, offsets = texts.split(_LINE_BYTES)
    lines = Texts.of(column)
    is_duplicate = arrays.segment_sums(lines.flags(NOT_SPACE), lines.bounds) > 0
    keys = arrays.parent_indices(offsets) << 32 | arrays.distinct(column)[1]
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return arrays.segment_sums(is_duplicate, offsets)


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated windows, finding candidates by hash and verifying exactly."""
    window_size = REPEAT_WINDOW_WORDS
    text_ids = arrays.parent_indices(offsets)
    windows = sliding_window_view(np.pad(word_ids, (0, window_size)), window_size)[:-1]
    hashes = text_ids.astype(np.uint64) << 32
    for column in windows.T:
        hashes = arrays.combine_hashes(hashes, column)
    starts = arrays.window_starts(offsets, window_size)
    starts = starts[arrays.duplicate_mask(hashes[starts])]
    candidates = np.column_stack(
        [text_ids[starts].astype(word_ids.dtype), windows[starts]]
    )
    starts = starts[
        arrays.duplicate_mask(
            candidates.view(f"V{(window_size + 1) * word_ids.itemsize}").ravel()
        )
    ]
    return arrays.segment_sums(
        arrays.span_mask(len(word_ids), starts, starts + window_size), offsets
    )
