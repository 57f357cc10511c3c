"""Test Wu-Manber decontamination against a brute-force n-gram search."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from peerlake.llm.decontamination import drop_contaminated, find_contamination
from peerlake.llm.kernels.wu_manber import WuManber
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_contamination,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_results(result_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.hits)), row.item_ids)
        for row in result_df.collect()
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 3, 5000)
    windows = sliding_window_view(symbols, length)
    patterns = np.unique(windows[rng.integers(0, len(windows), 2 * length)], axis=0)

    matches = sorted(zip(*WuManber(patterns).search(symbols), strict=True))

    assert matches == list(
        map(tuple, np.argwhere((windows[:, None] == patterns).all(axis=2)))
    )


def test_shift_table_skips_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 10)))

    assert (
        len(matcher.stops(sliding_window_view(rng.integers(0, 1000, 100_000), 10)))
        < 500
    )


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item_text = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, "Zero: ONE, two-three four_five six seven\neight nine (ten) twelve"),
        (2, "one two three four five"),
        (3, "six seven eight nine ten eleven"),
    ]
    benchmark_df = benchmark(spark, [(9, item_text), (10, item_text)])

    result_df = find_contamination(documents(spark, rows, 1), benchmark_df)

    assert collect_results(result_df) == [
        (1, 12, 10, [(1, 11)], ["10", "9"]),
        (2, 5, 0, [], []),
        (3, 6, 0, [], []),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_edge_cases_match_reference_across_block_sizes(spark, block_bytes):
    items = [
        (1, generate_text(1, 25)),
        (1, generate_text(1, 25)),
        (2, " ".join(generate_text(1, 40).split()[20:])),
        (3, "12, 34"),
        (None, "IT"),
        (4, None),
        (5, "?!"),
        (6, generate_text(4, 2500, "cc")),
        (7, generate_text(3, 30, "bb")),
    ]
    documents_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "hits", "digest", "earlier"
    )

    result_df = find_contamination(
        documents_df, benchmark(spark, items), block_bytes=block_bytes
    )

    assert collect_results(result_df) == reference_contamination(
        edge_case_rows(), items
    )
    assert result_df.select("row", "digest", "earlier").distinct().collect() == [
        ("mine",) * 3
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    documents_df = with_conflicting_columns(documents(spark, edge_case_rows()), "n_hit")

    result_df = drop_contaminated(
        documents_df, benchmark(spark, [(1, generate_text(1, 12))])
    )

    expected_rows = [
        row
        for row in documents_df.collect()
        if generate_text(1, 12) not in (row.text or "")
    ]
    assert (
        sort_rows(result_df.collect()) == sort_rows(expected_rows)
        and len(expected_rows) == 9
    )


def test_handles_empty_inputs(spark):
    empty_benchmark_df = benchmark(spark, [])
    benchmark_df = benchmark(spark, [(1, "a")])

    assert collect_results(
        find_contamination(documents(spark, [(1, "a")]), empty_benchmark_df)
    ) == [(1, 1, 0, [], [])]
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
