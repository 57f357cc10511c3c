"""Test suffix-array deduplication against a brute-force dictionary of all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from peerlake.llm import repeated_passages
from peerlake.llm.kernels.arrays import Texts
from peerlake.llm.kernels.deep_shallow import sort_suffixes
from peerlake.llm.kernels.pieces import split_by_anchor, split_window_runs, halves
from peerlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_repeated_passages,
    generate_text,
    with_conflicting_columns,
)


def collect_results(result_df) -> list[tuple]:
    rows = result_df.select("doc_id", "removed", "kept").collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


def make_overlapping_documents(count: int) -> list[tuple]:
    """Build documents sharing passages above and below the length threshold, in shuffled ID order."""
    rng = random.Random(5)
    shared_text = generate_text(0, 300, "bb")

    def sample_passage() -> str:
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.randint(30, 120)] + generate_text(
            rng.random(), 3
        )

    return [
        (n, "".join(sample_passage() for _ in range(6)))
        for n in rng.sample(range(count), count)
    ]


@pytest.mark.parametrize("depth", [8, 13, 32, 50, 90])
def test_deep_shallow_sort_matches_builtin_sort(depth):
    rng = random.Random(depth)
    data = bytes(rng.choices(b"\x00a\xff", (1, 40, 1), k=3000)) + b"ab" * 200
    starts = np.arange(len(data) - depth + 1)

    suffixes, is_new_key = sort_suffixes(data, starts, depth)

    keys = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts) and keys == sorted(keys)
    assert list(is_new_key) == [
        a != b for a, b in zip([None, *keys], keys, strict=False)
    ]


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    shared = generate_text(9, 30)[:50]
    rows = [
        (1, f"<{shared}>"),
        (2, f"[{shared}]"),
        (3, f"({shared[:49]})"),
        (4, shared[25:]),
    ]

    assert collect_results(remove_repeated_passages(documents(spark, rows))) == [
        (1, [], f"<{shared}>".encode()),
        (2, [(1, 51)], b"[]"),
        (3, [], f"({shared[:49]})".encode()),
        (4, [], shared[25:].encode()),
    ]


@pytest.mark.parametrize("min_bytes", [9, 50, 77])
def test_overlapping_passage_removal_matches_reference(spark, min_bytes):
    rows = make_overlapping_documents(150)

    result_df = remove_repeated_passages(documents(spark, rows), min_bytes)

    assert collect_results(result_df) == reference_repeated_passages(rows, min_bytes)


def test_sections_buckets_and_hot_anchors_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SECTION_BYTES", 97)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "LAYOUT_SAMPLING", 2)
    monkeypatch.setattr(repeated_passages, "HOT_ROUTE_PIECES", 12)
    rows = make_overlapping_documents(150)

    assert collect_results(
        remove_repeated_passages(documents(spark, rows))
    ) == reference_repeated_passages(rows)


@pytest.mark.parametrize(
    "phrase", ["is one of the most common", generate_text(0.25, 20)]
)
def test_splitting_hot_routes_reduces_skew_from_common_phrases(phrase):
    texts = Texts.of(
        pa.array(
            [
                generate_text(n, 9) + phrase + generate_text(n + 0.5, 9)
                for n in range(300)
            ]
        )
    )
    runs = split_by_anchor(texts, 50)
    route_counts = Counter([*runs.routes, *halves(texts, 50, runs).routes])

    def max_chunks_per_route(hot_routes: list[int]) -> int:
        window_runs = zip(
            *split_window_runs(texts, 50, np.array(sorted(hot_routes), int)),
            strict=True,
        )
        chunks = {
            (route, texts.data[start : start + n + 49])
            for start, n, _, route in window_runs
        }
        return max(Counter(route for route, _ in chunks).values())

    assert max_chunks_per_route([]) > 50
    assert (
        max_chunks_per_route([route for route, n in route_counts.items() if n > 20])
        <= 20
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "kept", "spans", "text_key"
    )

    result_df = remove_repeated_passages(df)

    assert collect_results(result_df) == reference_repeated_passages(edge_case_rows())
    assert result_df.columns == [*df.columns, "removed"]
    assert result_df.select("row", "spans", "text_key").distinct().collect() == [
        ("mine",) * 3
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
