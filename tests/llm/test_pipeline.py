"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    document_table,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(900, 14)


def write_inputs(data_dir, rows) -> str:
    pq.write_table(document_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 120), "aa", f"source{n % 4}") for n in range(100, 140)
    ]
    bad_rows = [
        (200, "1234 5678 ???", "aa", "web"),
        (201, generate_text(100, 120).upper().replace(" ", "\n"), "aa", "web"),
        (
            202,
            f"{generate_text(202, 50)} {QUESTION} {generate_text(203, 50)}",
            "aa",
            "web",
        ),
    ]
    data_dir = write_inputs(tmp_path, clean_rows + bad_rows + edge_case_rows())
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = input_df = with_conflicting_columns(
        input_df, "score", "identity", "n_hit", "shard", "rest", "ids"
    )
    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.columns == input_df.columns and docs_df.subtract(input_df).isEmpty()
        )
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_id_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    assert [
        sorted(id_counts.keys() & {200, 201, 202}) for id_counts in stage_id_counts[:3]
    ] == [[201, 202], [202], []]
    assert all(stage_id_counts[2][row[0]] == 1 for row in clean_rows)
    assert (
        stage_id_counts[3].keys() <= stage_id_counts[2].keys()
        and stage_id_counts[3][100] == 2
        and stage_id_counts[4] == stage_id_counts[3]
    )


def test_run_writes_contiguous_token_files_in_shuffled_order(spark, sample_data):
    rows = (
        corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
        .orderBy("start")
        .collect()
    )

    assert len(rows) > 200 and rows[0].start == 0
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    id_deltas = [next_row.doc_id - row.doc_id for row, next_row in pairwise(rows)]
    assert (
        sum(delta < 0 for delta in id_deltas) > len(rows) / 3
        and id_deltas.count(0) < len(rows) / 20
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [])).collect() == []
