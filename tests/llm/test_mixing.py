"""Test that mixing meets its targets and the splitting tree assigns blocks like a global shuffle."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from peerlake.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from peerlake.llm.splitting_tree import split_quotas
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SMALL_RECIPE = MixConfig(block_words=40, min_shards=5)


def make_corpus() -> list[tuple]:
    sources = ["web"] * 6 + ["books", "code", "code", "Zines", None]
    return [
        (100 + n, generate_text(n, 5 + n % 23), "aa", sources[n % 11])
        for n in range(660)
    ]


def reference_targets(rows) -> dict:
    """Allocate per-source word targets by weight, cap them and redistribute the excess."""
    word_counts = Counter()
    for row in rows:
        word_counts[row[3]] += len(split_words(row[1]))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = 1.5 * sum(word_counts.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * word_counts[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            del weights[source]


def split(spark, quotas: list[int], num_shards: int) -> list:
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_no int, quota long"
    )
    return split_quotas(quotas_df, num_shards, seed=1).collect()


@pytest.mark.parametrize(
    "quotas", [[3_000_000_000, 0, 7, 123_456], [5] * 512, [n % 9 for n in range(700)]]
)
def test_split_quotas_assigns_each_draw_once_and_balances_shards(spark, quotas):
    leaves = split(spark, quotas, 11)

    source_totals, shard_totals = Counter(), Counter()
    for leaf in sorted(leaves, key=lambda leaf: leaf.first):
        assert leaf.first == source_totals[leaf.source_no]
        source_totals[leaf.source_no] += leaf["count"]
        shard_totals[leaf.shard] += leaf["count"]
    assert [source_totals[source_no] for source_no in range(len(quotas))] == quotas
    assert (
        sorted(shard_totals) == list(range(11))
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_shard_counts_follow_hypergeometric_distribution(spark):
    num_shards, shard_size, quota = 2000, 10, 6000
    counts = np.zeros(num_shards, int)
    for leaf in split(spark, [9000, quota, 5000], num_shards):
        counts[leaf.shard] += leaf["count"] * (leaf.source_no == 1)

    combinations = [
        math.comb(quota, k) * math.comb(num_shards * shard_size - quota, shard_size - k)
        for k in range(8)
    ]
    expected = num_shards * np.array(
        [
            count / math.comb(num_shards * shard_size, shard_size)
            for count in combinations
        ]
    )
    assert (
        (np.bincount(counts, minlength=8)[:8] - expected) ** 2 / expected
    ).sum() < 25


def test_sources_are_within_half_a_document_of_target_with_edge_cases(spark):
    rows = make_corpus() + edge_case_rows()
    df = with_conflicting_columns(documents(spark, rows), "identity", "shard", "target")

    mixed = (
        mix(df, assign_cyclic_weights(df, (5, 2, 1)), SMALL_RECIPE)
        .drop("shard")
        .collect()
    )

    input_counts = Counter(df.drop("shard").collect())
    doc_lengths = defaultdict(list)
    assert all(count <= 2 * input_counts[row] for row, count in Counter(mixed).items())
    for row in rows:
        doc_lengths[row[3]].append(len(split_words(row[1])))
    for source, target in reference_targets(rows).items():
        sampled_words = sum(
            len(split_words(row.text)) for row in mixed if row.source == source
        )
        assert abs(sampled_words - target) <= max(doc_lengths[source]) / 2


def test_every_shard_is_a_shuffled_sample_of_the_mix(spark):
    df = documents(spark, make_corpus())

    mixed = mix(df, assign_cyclic_weights(df, (5, 2, 1)), SMALL_RECIPE).collect()

    web_fraction = np.mean([row.source == "web" for row in mixed])
    for shard in range(5):
        is_web = np.array([row.source == "web" for row in mixed if row.shard == shard])
        assert len(is_web) == pytest.approx(len(mixed) / 5, rel=0.15)
        assert abs(is_web.mean() - web_fraction) < 0.2 and np.diff(is_web).mean() > 0.35


def test_plan_includes_every_row_and_ignores_input_order(spark):
    rows = make_corpus() + edge_case_rows()
    dfs = [documents(spark, rows), documents(spark, rows[::-1], 7)]

    plans = [
        plan_mix(
            df, assign_cyclic_weights(df, (5, 2, 1)), SMALL_RECIPE
        ).placements.collect()
        for df in dfs
    ]

    targets = reference_targets(rows)
    source_by_id = {row[0]: row[3] for row in rows}
    assert sort_rows(plans[0]) == sort_rows(plans[1]) and len(plans[0]) == len(rows)
    for row in (row for row in plans[0] if row.doc_id is not None):
        assert row.target == pytest.approx(targets[source_by_id[row.doc_id]])


def test_excludes_sources_without_a_weight(spark):
    weights_df = spark.createDataFrame(
        [("books", 1.0), ("absent", 9.0)], ["source", "weight"]
    )

    mixed = mix(documents(spark, make_corpus()), weights_df, SMALL_RECIPE).collect()

    assert Counter(row.source for row in mixed) == {"books": 120}


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])

    assert mix(df, assign_cyclic_weights(df, (1,))).collect() == []
