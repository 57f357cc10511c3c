"""Language identification with hyperdimensional profiles, learned from labelled documents."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.batches import count_ngrams, groups, map_batches, make_text_udf
from peerlake.llm.columns import encode_utf8, with_struct_fields
from peerlake.llm.kernels import arrays
from peerlake.llm.kernels.hypervectors import DIMENSIONS, bundle, extract_trigrams

UNDETERMINED = "und"
# Exceeds the number of ISO 639-3 codes, and caps the broadcast prototypes at 64 MB.
MAX_LANGUAGES = 8192
# Three standard deviations of the cosine similarity between unrelated vectors.
MIN_SCORE = 3 / DIMENSIONS**0.5

_CHUNK_BYTES = 1 << 18
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class Prototypes:
    """Language labels and their prototypes, each the L2-normalised bundle of a language's texts."""

    languages: tuple[str, ...]
    directions: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the nearest language and its cosine similarity for each UTF-8 text."""
        trigrams, offsets = extract_trigrams(texts)
        unique_trigrams, trigram_ids = arrays.distinct(trigrams)
        pair_keys = trigram_ids.astype(np.int64) * len(texts) + arrays.parent_indices(
            offsets
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        trigram_ids, text_ids = np.divmod(pair_keys, len(texts))
        profiles = bundle(
            len(texts), text_ids, unique_trigrams.to_numpy()[trigram_ids], counts
        )

        similarities = (_l2_normalize(profiles) @ self.directions.T).round(6)
        undetermined_scores = np.where(np.diff(offsets) == 0, np.inf, -np.inf)
        label_ids = np.column_stack([similarities, undetermined_scores]).argmax(axis=1)
        return arrays.struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_ids),
            score=similarities.max(axis=1, initial=0).clip(max=1),
        )


def train_prototypes(documents: DataFrame) -> Prototypes:
    """Train a prototype per `lang` on full texts, ignoring rows with a null lang or no letters.

    Bundling is linear, so Spark counts the trigrams first and each distinct one is bound only once.
    """
    labelled = documents.where(F.col("lang").isNotNull())
    counts = count_ngrams(labelled, _count_chunk_trigrams, count="sum")
    partial_vectors = map_batches(
        counts, _bundle_counts, "lang string, vector array<double>"
    )
    sums = (
        partial_vectors.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    components = F.sort_array(
        F.collect_list(F.struct("pos", F.col("sum(col)").alias("value")))
    )
    vectors = sums.groupBy("lang").agg(components["value"].alias("vector"))
    table = vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    matrix = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    )
    return Prototypes(
        tuple(table["lang"].to_pylist()), _l2_normalize(matrix).astype(np.float32)
    )


def identify_language(documents: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add or overwrite `lang_pred` and `score`, a cosine similarity between 0 and 1.

    Each row is classified independently, using only its full text. Null texts and texts with no
    letters get `und` with score 0, as do all texts if there are no prototypes. Ties go to the
    first language.
    """
    spark = documents.sparkSession
    broadcast_prototypes = spark.sparkContext.broadcast(prototypes)
    classify_udf = make_text_udf(
        spark,
        lambda texts: broadcast_prototypes.value.classify(texts),
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )
    return with_struct_fields(documents, classify_udf(encode_utf8()))


def drop_unidentified(
    documents: DataFrame,
    prototypes: Prototypes,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of `languages` with at least `min_score`.

    The defaults accept any trained language with a score above chance level.
    """
    predictions = identify_language(
        documents.select(F.struct("*").alias("row"), "text"), prototypes
    )
    is_allowed = F.col("lang_pred").isin(
        list(prototypes.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (F.col("score") >= min_score)).select("row.*")


def _count_chunk_trigrams(texts: pa.Array) -> dict[str, np.ndarray]:
    trigrams, counts = np.unique(extract_trigrams(texts)[0], return_counts=True)
    return {"gram": trigrams, "count": counts}


def _bundle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trigrams = batch["gram"].to_numpy()
        counts = batch["count"].to_numpy()
        for lang, indices in groups(batch["lang"]):
            vectors = bundle(
                1,
                np.zeros_like(indices),
                trigrams[indices],
                counts[indices],
                np.float64,
            )
            yield pa.record_batch({"lang": [lang.as_py()], "vector": list(vectors)})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
