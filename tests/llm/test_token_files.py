"""Test that token files round-trip the tokenizer's exact output for each full text."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from peerlake.llm import tokenizing
from peerlake.llm.kernels.elias_fano import EliasFano
from peerlake.llm.token_files import TokenFile, read_tokens, write_tokens
from peerlake.llm.tokenizing import Encoder
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_encoder(filename: str = "word_bpe_49k.json", end_id: int = 1) -> Encoder:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
    return Encoder(tokenizer_json, end_id, by_word=filename.startswith("word"))


def reference_token_ids(encoder: Encoder, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


@pytest.mark.parametrize(
    "gaps",
    [[0], [0, 0, 0], [7], [1] * 513, [0, 2**45, 1, 1], [3] * 300 + [10**7] + [2] * 300],
)
def test_elias_fano_round_trip(gaps):
    values = np.cumsum(gaps)

    deserialized = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())

    assert list(deserialized) == list(values)


def test_elias_fano_bits_per_value_is_close_to_gap_bit_width():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2048, 20_000))

    assert 8 * len(EliasFano.encode(values).to_bytes()) / len(values) < 12.5


def test_per_word_encoding_matches_reference_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "WORD_MEMORY_BYTES", 1000)
    fragments = [
        *"aAsIΣé1'.,!(/<=\u0301\u0338 \n\x0b\x1c\x85\u00a0\u2003",
        "ll",
        "<|endoftext|>",
    ]
    rng, encoder = random.Random(0), make_encoder()
    texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(3000)]

    for _ in range(2):
        token_ids, counts = encoder.encode(pa.array(texts, pa.binary()))
        actual = [
            chunk.tolist() for chunk in np.split(token_ids, np.cumsum(counts)[:-1])
        ]
        assert actual == reference_token_ids(encoder, texts)


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_cases_round_trip_in_id_order_with_contiguous_offsets(
    spark, tmp_path, name, end_id
):
    encoder = make_encoder(name, end_id)
    rows = edge_case_rows()
    output_dir = str(tmp_path / "my corpus")

    write_tokens(
        with_conflicting_columns(documents(spark, rows), "ids", "file"),
        output_dir,
        encoder,
    )
    token_rows = read_tokens(spark, output_dir).orderBy("start").collect()

    doc_ids, texts, *_ = zip(*rows, strict=True)
    expected = zip(doc_ids, reference_token_ids(encoder, texts), strict=True)
    assert sort_rows((row.doc_id, row.ids) for row in token_rows) == sort_rows(expected)
    assert [row.doc_id for row in token_rows] == [
        -5,
        1,
        1,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in token_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in token_rows])[:-1],
    ]


def test_keep_order_preserves_input_order(spark, tmp_path):
    encoder, rows = make_encoder(), edge_case_rows()
    random.Random(3).shuffle(rows)
    df = documents(spark, rows)

    write_tokens(df, str(tmp_path), encoder, keep_order=True)
    token_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    doc_ids, texts = zip(*df.select("doc_id", "text").collect(), strict=True)
    assert [row.doc_id for row in token_rows] == list(doc_ids)
    assert [row.ids for row in token_rows] == reference_token_ids(encoder, texts)


def test_files_roll_over_at_token_limit_and_support_random_access(spark, tmp_path):
    encoder = make_encoder()
    text = generate_text(1, 500) + " "
    rows = [(n, text * 300 + str(n)) for n in range(12)]
    write_tokens(documents(spark, rows), str(tmp_path), encoder, tokens_per_file=1)
    manifest = spark.read.parquet(str(tmp_path / "manifest")).orderBy("start").collect()

    with pa.memory_map(str(tmp_path / manifest[-1].file)) as mapped_file:
        token_file = TokenFile(mapped_file)
        last_doc_tokens = token_file[len(token_file) - 1].tolist()

    assert len(manifest) > 3 and sum(row.n_documents for row in manifest) == 12
    assert last_doc_tokens == reference_token_ids(encoder, [rows[-1][1]])[0]


def test_ignores_orphan_files_and_refuses_to_overwrite_corpus(spark, tmp_path):
    df = documents(spark, [(1, "one"), (2, "two")])
    # Simulate a truncated file left by a lost executor.
    (tmp_path / "00000000-000000-lost.tokens").write_bytes(b"\x01\x00")

    write_tokens(df, str(tmp_path), make_encoder())

    assert read_tokens(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write_tokens(df, str(tmp_path), make_encoder())


@pytest.mark.parametrize("keep_order", [False, True])
def test_empty_input_writes_empty_corpus(spark, tmp_path, keep_order):
    write_tokens(
        documents(spark, []), str(tmp_path), make_encoder(), keep_order=keep_order
    )

    assert read_tokens(spark, str(tmp_path)).collect() == []
