"""Tests for exports, database extracts, text files, Kafka topics and the checkpoint directory."""

from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from peerlake import runtime
from peerlake.plans.history import export_range, resolve_ranges
from peerlake.plans.review_loads import parse_uploaded_comments
from peerlake.schemas import TRADE_COLUMNS
from peerlake.sources.envelopes import parse_trade_messages
from peerlake.sources.files import Location
from peerlake.sources.relational import (
    RelationalSource,
    JdbcPartitioning,
    save_catalog_table,
)
from peerlake.sources.text_files import read_csv_records, read_json_lines
from peerlake.sources.topic import parse_kafka_records
from tests.support import rows
from tests.support.compare import values
from tests.support.stops import Stopped


@pytest.fixture
def pages(spark):
    start_ms = rows.local_ms("2025-01-10")
    trades = [
        rows.trade(f"{n:02d}", create_time=start_ms + n) for n in reversed(range(12))
    ]
    return rows.input_frame(spark, "fetch_pages", rows.page(1, *trades))


def read_exported_lines(export_dir: str) -> list[list[str]]:
    files = sorted(Path(export_dir).glob("part-*"))
    return [path.read_text(encoding="utf-8").splitlines() for path in files]


def test_csv_export_is_named_by_date_range_and_sorted_by_time(pages, tmp_path):
    path = export_range(pages, "2025-01-01", "2025-01-31", ["CSV"], str(tmp_path))[
        "csv"
    ]

    files = read_exported_lines(path)
    assert Path(path).name == "trade_history_20250101_to_20250131.csv"
    assert {lines[0] for lines in files} == {",".join(TRADE_COLUMNS)}
    assert [line[:2] for lines in files for line in lines[1:]] == [
        f"{n:02d}" for n in range(12)
    ]


def test_json_export_does_not_escape_unicode_or_overwrite_output(pages, tmp_path):
    path = export_range(pages, "2025-01-10", "2025-01-10", ["json"], str(tmp_path))[
        "json"
    ]

    assert '"fiat_symbol":"₫"' in read_exported_lines(path)[0][0]
    with pytest.raises(FileExistsError):
        export_range(pages, "2025-01-10", "2025-01-10", ["json"], str(tmp_path))
    assert list(tmp_path.iterdir()) == [Path(path)]


@pytest.mark.parametrize(
    ("start", "end", "file_format", "problem"),
    [
        ("2025-01-01", "2025-02-01", "csv", "too_long"),
        ("2025-02-01", "2025-02-30", "csv", "bad_date"),
        ("2025-01-01", "2025-01-02", "xlsx", "format"),
    ],
)
def test_export_rejects_invalid_requests(
    pages, tmp_path, start, end, file_format, problem
):
    with pytest.raises(ValueError, match=problem):
        export_range(pages, start, end, [file_format], str(tmp_path))


def test_date_ranges_resolve_in_local_timezone(spark):
    local_monday_midnight = datetime(2024, 12, 29, 17, tzinfo=timezone.utc)

    ranges = resolve_ranges(
        spark, ["latest_week", "prev_week", "PREV_MONTH"], local_monday_midnight
    )

    assert ranges == {
        "latest_week": (rows.local_ms("2024-12-30"), rows.local_ms("2024-12-30")),
        "prev_week": (rows.local_ms("2024-12-23"), rows.local_ms("2024-12-30") - 1),
        "PREV_MONTH": (rows.local_ms("2024-11-01"), rows.local_ms("2024-12-01") - 1),
    }
    with pytest.raises(ValueError, match="unsupported_mode"):
        resolve_ranges(spark, ["fortnight"], local_monday_midnight)


def test_jdbc_query_uses_partitioned_read_options():
    # The URL and password are dummy test values.
    source = RelationalSource(
        "jdbc:postgresql://db.invalid/desk",
        query="SELECT * FROM {table} WHERE amount > 0",
        stripes=JdbcPartitioning("create_time", 0, 1000, 8),
        connection={"password": "not-a-password"},
    )

    options = source.jdbc_options()

    assert options["dbtable"] == "(SELECT * FROM trades WHERE amount > 0) picked"
    assert (options["partitionColumn"], options["numPartitions"]) == (
        "create_time",
        "8",
    )
    assert options["password"] not in repr(source)


def test_catalog_table_overwrite_backs_up_previous_files(spark, tmp_path):
    table_path = str(tmp_path / "extract")
    for mode, partition_value in [("error", 1), ("overwrite", 2), ("append", 3)]:
        df = rows.table(spark, "text string, part int", [("row", partition_value)])
        save_catalog_table(df, "named_extract", table_path, mode, ["part"])

    assert values(spark.table("named_extract"), "part") == [2, 3]
    assert values(spark.read.parquet(table_path), "part") == [2, 3]
    assert len(list(tmp_path.glob("_replaced-*/part=1/*.parquet"))) == 1


def test_failed_overwrite_leaves_catalog_table_unchanged(spark, tmp_path, stops):
    table_path = str(tmp_path / "it's")
    initial_df = spark.range(2)
    save_catalog_table(initial_df, "refreshed", table_path, "overwrite")
    failing_df = initial_df.selectExpr(
        "bigint(raise_error('the source went away')) AS id"
    )

    with pytest.raises(Exception, match="went away"):
        save_catalog_table(failing_df, "refreshed", table_path, "overwrite")
    stops.before(table_path)
    with pytest.raises(Stopped):
        save_catalog_table(spark.range(5), "refreshed", table_path, "overwrite")

    assert values(spark.table("refreshed"), "id") == [0, 1]
    assert list(tmp_path.iterdir()) == [Path(table_path)]


def with_base_file_name(df):
    return df.withColumn("file_name", F.substring_index("file_name", "/", -1))


def test_json_line_ids_follow_file_and_line_order(spark, tmp_path):
    (tmp_path / "b.jsonl").write_text("third\n")
    (tmp_path / "a.jsonl").write_text("first\nsecond")

    lines_df = with_base_file_name(read_json_lines(spark, tmp_path))

    actual = values(lines_df, "line_id", "file_name", "payload")
    assert actual == [
        (1, "a.jsonl", "first"),
        (2, "a.jsonl", "second"),
        (3, "b.jsonl", "third"),
    ]


def test_csv_parsing_preserves_special_characters_and_malformed_records(
    spark, tmp_path
):
    text = 'comment,label\n" two\nlines, ""é"" \\",POS\nalone\n,NEG\n'
    (tmp_path / "a.csv").write_text(text, encoding="utf-8")
    (tmp_path / "b.csv").write_bytes(b"comment,label\r\nfine,\r\n")

    comments_df = parse_uploaded_comments(
        with_base_file_name(read_csv_records(spark, tmp_path))
    )

    assert values(comments_df, "file_name", "line_no", "review", "sentiment") == [
        ("a.csv", 1, ' two\nlines, "é" \\', "POS"),
        ("a.csv", 2, None, None),
        ("a.csv", 3, None, "NEG"),
        ("b.csv", 1, "fine", None),
    ]


def test_csv_reader_preserves_raw_records_across_input_splits(spark, tmp_path):
    samples = [
        '"a\n,""b\r\n""\nc",POS',
        'stray " quote,NEG',
        '"a"b,"\n"',
        '",\n",",\n"',
        "",
        "x,",
    ]
    records = [samples[i % len(samples)] for i in range(300)] + ['ok,"cut\noff']
    (tmp_path / "big.csv").write_bytes("\r\n".join(records).encode())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        actual = values(read_csv_records(spark, tmp_path), "line_no", "csv_record")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert actual == list(enumerate(records))


def test_message_parser_rejects_json_wrapper_injection(spark):
    # Synthetic payloads that try to close the parser's JSON wrapper early.
    event = '{"op":"c","after":{"order_number":"a"}}'
    suffixes = ["", '],"complete":true} junk', ',{"_seal":0}]} junk', '],"more":[1']
    suffixes += [f'],"items":[{{}},{event}']
    messages = [rows.message(i, event + suffix) for i, suffix in enumerate(suffixes)]

    parsed_df = parse_trade_messages(
        rows.input_frame(spark, "trade_changes", *messages)
    )

    assert values(parsed_df, "defect") == [None, *["not_json_object"] * 4]


def test_work_scope_deletes_intermediate_tables_and_keeps_results_for_outer_scope(
    spark,
):
    with runtime.work_scope():
        with runtime.work_scope() as keep_result:
            materialize_task = partial(runtime.materialize, spark.range(3), "step")
            (step_df,) = runtime.run_concurrently(spark, materialize_task)
            files = [
                df.inputFiles()[0] for df in (step_df, keep_result(step_df, "result"))
            ]
        assert [Location(spark, path).exists() for path in files] == [False, True]
    assert not Location(spark, files[1]).exists()


def test_kafka_record_ids_are_unique_and_increase_within_partition(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
    records_df = rows.table(
        spark,
        "partition int, offset long, timestamp timestamp, key binary, value binary",
        [
            (1, 0, sent_at, b"k", "₫".encode()),
            (0, 0, sent_at, None, None),
            (0, 1, sent_at, None, b"next"),
        ],
    )

    messages = sorted(parse_kafka_records(records_df).collect())

    assert [message.payload for message in messages] == [None, "₫", "next"]
    assert messages[0].arrived_at == datetime(2025, 3, 9, 2, 30)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = runtime.materialize(spark.range(1, numPartitions=1), "rows").inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
