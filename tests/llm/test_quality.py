"""Test quality rules and the Kneser-Ney model against Python references and labelled documents."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlake.llm.kernels.byte_grams import HashArrays
from peerlake.llm.kneser_ney import train_model
from peerlake.llm.quality import METRIC_COLUMNS, evaluate_quality, with_text_metrics
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        n + k
        for n, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_ngrams(text: str | None, order: int) -> list[bytes]:
    data = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [data[n : n + order] for n in range(len(data) - order + 1)]


def reference_model(texts, order: int):
    """Return a probability function using the standard Kneser-Ney recursion, without pruning."""
    counts = {
        order: Counter(
            ngram for text in texts for ngram in reference_ngrams(text, order)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for ngram, count in counts[n + 1].items():
            counts[n][ngram[1:]] += count if ngram[1] == 0xFE else 1
    discounts = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        discounts[n] = [0, 0.5, 1.0, 1.5]
        for k in (k for k in (1, 2, 3) if count_of_counts[k] and count_of_counts[1]):
            estimate = (
                k
                - (k + 1)
                * count_of_counts[1]
                / (count_of_counts[1] + 2 * count_of_counts[2])
                * count_of_counts[k + 1]
                / count_of_counts[k]
            )
            discounts[n][k] = estimate if 0 < estimate < k else discounts[n][k]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            (count - discount[min(count, 3)] + backoff_mass * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


def test_text_metrics_match_reference(spark):
    texts = [
        "a\n \na\n \n\na \na\r\nb",
        "<é> #1 | 50% & $*",
        "a " * 8,
        "a " * 9,
        "a b c " * 3,
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 20)]

    metrics_df = with_text_metrics(
        with_conflicting_columns(documents(spark, rows), "n_words")
    )

    expected = ((row[0], *reference_metrics(row[1])) for row in rows)
    assert sort_rows(
        metrics_df.select("doc_id", *METRIC_COLUMNS).collect()
    ) == sort_rows(expected)


def test_broadcast_and_join_scores_match_reference_model(spark):
    rows = [
        (n, generate_text(n, 30, lang or "cc"), lang)
        for n, lang in enumerate(["aa", None] * 8)
    ]
    unseen_rows = [
        (50, "zebra the", "aa"),
        (50, "zebra the", "aa"),
        (51, None, None),
        (52, "a", "zz"),
    ]
    model = train_model(documents(spark, rows), order=3, prune=False)
    reference_models = {
        lang: reference_model([row[1] for row in rows if row[2] == lang], 3)
        for lang in ("aa", None, "zz")
    }
    df = with_conflicting_columns(
        documents(spark, rows + unseen_rows), "units", "id", "rare"
    )

    broadcast_scores, hybrid_scores, join_scores = (
        model.score(df, n).collect() for n in (10**6, 400, 0)
    )

    assert (
        sort_rows(broadcast_scores)
        == sort_rows(hybrid_scores)
        == sort_rows(join_scores)
    )
    assert len(join_scores) == 20 and model.entries.count() > 400
    ngrams_by_id = {
        doc_id: reference_ngrams(text, 3) for doc_id, text, _ in rows + unseen_rows
    }
    for row in broadcast_scores:
        expected_bits = -sum(
            math.log2(reference_models[row.lang](ngram))
            for ngram in ngrams_by_id[row.doc_id]
        )
        assert row.surprisal == pytest.approx(expected_bits, abs=0.01)


def test_probabilities_sum_to_one_after_pruning(spark):
    model = train_model(
        documents(spark, [(n, generate_text(n, 40), "aa") for n in range(20)])
    )
    table = model.entries.toArrow().sort_by("key")
    (seed,) = spark.sql("SELECT xxhash64('aa')").first()
    arrays = HashArrays(table["key"].to_numpy(), table["value"].to_numpy())

    for context in (b" the", b"lywh", b"zzer", b"????", b"\xfe" * 4):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert arrays.probabilities(seed, ngrams, 5).sum() == pytest.approx(1, abs=1e-5)


def test_applies_per_language_perplexity_bounds_and_handles_edge_cases(spark):
    clean_rows = [
        (100 + n, generate_text(100 + n, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    rng = random.Random(1)
    # Synthetic low-quality text: random letters, filler with no repeated window, wrong language.
    noise = " ".join(
        "".join(rng.choices(string.ascii_letters, k=6)) for _ in range(150)
    )
    filler = " ".join(rng.choices("the and ing er on st".split(), k=150))
    low_quality_rows = [
        (300, noise, "aa"),
        (301, filler, "aa"),
        (302, generate_text(302, 150, "bb"), "aa"),
    ]
    df = with_conflicting_columns(
        documents(spark, clean_rows + low_quality_rows + edge_case_rows()),
        "kept",
        "bits",
        "median",
    )

    results = evaluate_quality(df).collect()

    by_id = {row.doc_id: row for row in results}
    assert len(results) == df.count() and all(row.kept is not None for row in results)
    assert all(by_id[row[0]].kept for row in clean_rows)
    assert [
        by_id[n] for n in (300, 301, 302) if by_id[n].kept or by_id[n].base_failed
    ] == []
    assert by_id[301].perplexity < by_id[301].min_perplexity
    assert all(by_id[n].base_failed and not by_id[n].kept for n in (2, 3, 4, 7, 2**62))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_filter_agrees_with_quality_labels(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    quality_df = evaluate_quality(
        spark.read.parquet(str(data_dir / "documents.parquet"))
    )
    labelled_df = quality_df.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )

    pass_rate = F.avg(F.col("kept").cast("int"))
    pass_rate_by_label = dict(
        labelled_df.where("NOT base_failed").groupBy("quality").agg(pass_rate).collect()
    )

    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.25
