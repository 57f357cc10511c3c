"""Tests for the built-in report queries on the smallest sample dataset, and for the CLI."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from peerlake.llm import queries
from peerlake.llm.__main__ import PROGRAM
from peerlake.llm.token_files import read_tokens
from tests.llm import support
from tests.llm.support import sort_rows, generate_text


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def read_sorted_rows(folder: str, filename: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in pq.read_table(f"{folder}/{filename}").to_pylist()
    )


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def rows(folder) -> list[tuple]:
    return read_sorted_rows(folder, "documents.parquet")


def test_benchmark_contamination(spark, folder, rows):
    hits = support.reference_contamination(
        rows, read_sorted_rows(folder, "benchmark.parquet")
    )

    assert sort_rows(
        queries.benchmark_contamination(spark, folder).collect()
    ) == sort_rows(
        (
            doc_id,
            word_count,
            hit_count,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            hit_count > 0,
        )
        for doc_id, word_count, hit_count, _, item_ids in hits
    )


def test_repeated_passages(spark, folder, rows):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text, *_ in rows}

    assert sort_rows(queries.repeated_passages(spark, folder).collect()) == sort_rows(
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for doc_id, spans, deduplicated in support.reference_repeated_passages(rows)
    )


def test_near_duplicate_groups(spark, folder, rows):
    assert sort_rows(
        queries.near_duplicate_groups(spark, folder).collect()
    ) == sort_rows(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in support.reference_near_duplicates(rows)
    )


def test_token_offsets(spark, folder, rows):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected, offset = [], 0
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)

    assert sorted(queries.token_offsets(spark, folder).collect()) == expected


def test_language_predictions_on_held_out_documents(spark, folder, rows):
    held_out_labels = {
        row[0]: row[2] for row in rows if zlib.crc32(b"%d" % row[0]) % 4 == 2
    }

    predictions = (
        queries.language_predictions(spark, folder).where("held_out").collect()
    )

    assert {row.doc_id for row in predictions} == held_out_labels.keys()
    assert (
        np.mean([row.lang_pred == held_out_labels[row.doc_id] for row in predictions])
        > 0.97
    )


def test_hilbert_shards_contain_each_document_once(spark, folder, rows):
    actual = queries.hilbert_shards(spark, folder).collect()

    texts = ((doc_id, text.encode()) for doc_id, text, *_ in rows)
    assert sorted(row[:3] for row in actual) == [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in texts
    ]
    assert set(Counter(row.shard for row in actual).values()) == {8, 9}


def test_cli_converts_documents_to_token_files(spark, tmp_path):
    input_rows = [
        (n, generate_text(n % 10, 50), "aa", "web" if n % 2 else "spam")
        for n in range(20)
    ]
    pq.write_table(support.document_table(input_rows), tmp_path / "raw")
    (tmp_path / "weights.csv").write_text("source,weight\nweb,1\n")
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"

    for command in (
        "near-copies --documents @/raw --to @/unique",
        "mix --documents @/unique --weights @/weights.csv --to @/mixed",
        f"tokenize --documents @/mixed --tokenizer {tokenizer_path} --end-id 50256 --to @/tokens",
    ):
        PROGRAM.run(command.replace("@", str(tmp_path)).split())

    token_rows = read_tokens(spark, str(tmp_path / "tokens")).collect()
    assert Counter(row.doc_id for row in token_rows) == dict.fromkeys(
        range(1, 10, 2), 2
    )
