"""Test report queries against their reference SQL on sample data and edge cases."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peerlake.llm import queries
from peerlake.llm.statements import BENCHMARK_CONTAMINATION_SQL, URL_VERDICTS_SQL
from tests.llm.support import document_table, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows

EDGE_CASE_ITEMS = [
    (9, generate_text(1, 14).upper()),
    (9, generate_text(1, 14).upper()),
    (10, generate_text(1, 3)),
    (11, "A B, 😀!"),
    (12, ""),
    (13, None),
    (None, generate_text(2, 10)),
]
# Synthetic URLs.
EDGE_CASE_URLS = [
    "https://Blog.EXAMPLE.net/en/a?b=/de/#c",
    "https://example.net/EN/",
    "https://badexample.net/en/",
    "https://example.net",
    "https://example.com/de/",
    "https://example.com/de/",
    "https://example.com:8080/de/",
    "https://example.com?next=https://example.net/",
    "ftp://É.example.org/fr/é",
    "example.net/en/",
    "",
    None,
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory) -> Path:
    if request.param == "sample":
        return request.getfixturevalue("sample_data") / "sf0.01"
    tables = {
        "documents": document_table(edge_case_rows()),
        "benchmark": pa.Table.from_pylist(
            [{"item_id": n, "text": text} for n, text in EDGE_CASE_ITEMS]
        ),
        "pages": pa.table(
            {
                "page_id": [n // 2 for n in range(len(EDGE_CASE_URLS))],
                "url": EDGE_CASE_URLS,
            }
        ),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name, table in tables.items():
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
    return edge_case_dir


def run_reference_sql(statement: str, data_dir: Path) -> list[dict]:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def test_benchmark_contamination_matches_reference_sql(spark, folder):
    expected = run_reference_sql(BENCHMARK_CONTAMINATION_SQL, folder)

    assert_same_rows(queries.benchmark_contamination(spark, str(folder)), expected)
    assert {row["contaminated"] for row in expected} == {True, False}


def test_url_verdicts_match_reference_sql(spark, folder):
    expected = run_reference_sql(URL_VERDICTS_SQL, folder)

    assert_same_rows(queries.url_verdicts(spark, str(folder)), expected)
    assert {row["verdict"] for row in expected} == {"allow", "block"}
