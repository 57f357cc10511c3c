"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import pyarrow as pa
import pytest

from peerlake.llm.components import find_connected_components
from peerlake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    reference_components,
    reference_near_duplicates,
    generate_text,
    with_conflicting_columns,
)


def make_near_duplicates() -> list[tuple]:
    """Build ten variants of each of four texts, replacing one word per variant."""
    rows = []
    for i in range(40):
        words = generate_text(100 + i % 4, 900).split()
        words[i * 7] = "edited"
        rows.append((100 + i, " ".join(words)))
    return rows


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    rows = [
        *edge_case_rows(),
        *make_near_duplicates(),
        (50, "One"),
        (51, "one two"),
        (None, "alone"),
    ]

    actual = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    ).collect()

    expected = reference_near_duplicates(rows)
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        )
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(1, 3), (2, 1000), (2, 3), (3, 3)]
)
def test_fingerprint_components_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(12):
        cluster = [rng.getrandbits(64)]
        for _ in range(25):
            flipped_bits = rng.sample(range(rng.choice((0, 32)), 64), rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(cluster)
    signed = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))

    edges = link_fingerprints(fingerprints_df, max_distance, max_bucket).collect()

    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in ((a % 2**64, b % 2**64) for a, b in edges):
        assert (a ^ b).bit_count() <= max_distance
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    assert components == reference_components(fingerprints, max_distance)


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    chain_df = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 1500).selectExpr("id AS a", "1000L AS b")

    component_sizes = (
        find_connected_components(chain_df.union(star_df))
        .groupBy("label")
        .count()
        .collect()
    )

    assert sorted(row["count"] for row in component_sizes) == [201, 500]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *edge_case_rows(),
        *make_near_duplicates(),
        (None, "alone"),
        (None, "alone"),
    ]
    df = with_conflicting_columns(documents(spark, rows), "identity", "fingerprint")

    deduplicated = drop_near_duplicates(df).collect()

    groups = reference_near_duplicates(rows)
    components = set(reference_components(row[1] for row in groups).values())
    assert set(deduplicated) <= set(df.collect()) and len(deduplicated) == len(
        components
    )
    assert {row.doc_id for row in deduplicated} == {row[2] for row in groups}


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
