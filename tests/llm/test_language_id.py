"""Tests for hyperdimensional language identification: vector operations and unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from peerlake.llm import language_id
from peerlake.llm.kernels.hypervectors import bind, bundle, extract_trigrams
from peerlake.llm.language_id import (
    drop_unidentified,
    identify_language,
    train_prototypes,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_rows(first_seed: int, num_words: int) -> list[tuple]:
    languages = enumerate([*SYLLABLES] * 20, first_seed)
    return [
        (seed, generate_text(seed, num_words, lang), lang) for seed, lang in languages
    ]


@pytest.fixture(scope="module")
def prototypes(spark):
    return train_prototypes(
        documents(spark, make_labelled_rows(100, 80) + edge_case_rows())
    )


def test_trigrams_ignore_case_digits_punctuation_and_unicode_composition():
    trigrams, offsets = extract_trigrams(
        pa.array(["Ab,  É1!", "ab e\u0301", "12 ?", ""], pa.binary())
    )

    assert list(np.diff(offsets)) == [4, 4, 0, 0] and list(trigrams[:4]) == list(
        trigrams[4:]
    )


def test_bundle_is_weighted_sum_of_order_sensitive_trigram_vectors():
    trigrams = np.unique(
        extract_trigrams(pa.array([generate_text(1, 500) + " abc cba"], pa.binary()))[0]
    )
    vectors = 1 - 2 * np.unpackbits(bind(trigrams), axis=1).astype(float)
    counts = np.arange(1, len(trigrams) + 1) ** 2

    (bundled,) = bundle(1, np.zeros(len(trigrams), int), trigrams, counts)

    cosines = vectors @ vectors.T / vectors.shape[1] - np.eye(len(trigrams))
    assert (bundled == 4 * np.sqrt(counts) @ vectors).all() and np.abs(
        cosines
    ).max() < 0.15


def test_identifies_language_of_short_unseen_texts(spark, prototypes):
    predictions = identify_language(
        documents(spark, make_labelled_rows(500, 6)), prototypes
    ).collect()

    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, prototypes):
    df = documents(
        spark,
        [(1, generate_text(1, 300, "aa") + " " + generate_text(2, 60_000, "bb"), "aa")],
    )

    assert identify_language(df, prototypes).first().lang_pred == "bb"


def test_handles_edge_cases_and_conflicting_columns(spark, prototypes):
    df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (9, "12 + 3 = 😀")]), "score", "lang_pred"
    )

    predictions = identify_language(df, prototypes).collect()

    assert len(predictions) == 14 and {row["a.b"] for row in predictions} == {"mine"}
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_drops_unknown_scripts_and_unselected_languages(spark, prototypes):
    rows = [
        (1, generate_text(1, 20)),
        (2, generate_text(2, 20, "bb")),
        (3, "これは日本語の文章です"),
        (4, None),
    ]
    df = with_conflicting_columns(documents(spark, rows), "score")

    actual = drop_unidentified(df, prototypes).collect()

    assert sort_rows(actual) == sort_rows(df.where("doc_id <= 2").collect())
    assert [
        row.doc_id for row in drop_unidentified(df, prototypes, ["bb"]).collect()
    ] == [2]


def test_handles_empty_training_set_and_empty_input(spark, prototypes):
    empty_prototypes = train_prototypes(documents(spark, []))

    assert (
        identify_language(documents(spark, [(1, "words")]), empty_prototypes)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), prototypes).collect() == []


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)

    with pytest.raises(ValueError, match="more than 2"):
        train_prototypes(documents(spark, make_labelled_rows(0, 3)))
