"""Tests that stream results do not depend on arrival order, micro-batch boundaries or restarts."""

import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from peerlake.functions.clock import DAY_MS, MINUTE_MS
from peerlake.models.sentiment import make_scorer, label_scorer
from peerlake.queries.sql import render_sql
from peerlake.schemas import TOPIC_MESSAGE
from peerlake.sources.inputs import input_path, read_input
from peerlake.sources.table import Table
from peerlake.sources.topic import read_file_topic
from peerlake.streaming.alerts import NegativeReviewAlerts, TradeAlerts
from peerlake.streaming.change_log import ChangeLog, DeadLetters, DistinctChanges
from peerlake.streaming.job import StreamJob, TableJob, append_once
from peerlake.streaming.metrics import DailyMetrics, HourlyVolume
from peerlake.streaming.monitors import OrderCompletions, PriceDeviations, StalledOrders
from peerlake.streaming.replicas import LedgerReplica, ReviewReplica, SilverState
from peerlake.streaming.sessions import CounterpartySessions
from tests.support import rows
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.stops import Stopped, CommitFaultInjector

JOBS = {
    "counterparty_session_stream": CounterpartySessions,
    "hourly_volume_stream": HourlyVolume,
    "daily_metrics_stream": DailyMetrics,
    "stalled_order_stream": StalledOrders,
    "order_completion_stream": OrderCompletions,
    "price_deviation_stream": PriceDeviations,
    "silver_state_stream": SilverState,
    "ledger_replica_stream": LedgerReplica,
    "review_replica_stream": ReviewReplica,
    "change_dedup_stream": DistinctChanges,
    "trade_alert_stream": TradeAlerts,
    "negative_review_alert_stream": partial(NegativeReviewAlerts, scorer=label_scorer),
    "change_parse_stream": ChangeLog,
    "change_dead_letter_stream": DeadLetters,
}


def deliver(job: StreamJob, messages) -> None:
    """Write messages to a new file in the job's topic and run the job until it catches up."""
    topic_dir = Path(f"{job.location}-topic")
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(messages, topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet")
    resume(job)


def resume(job: StreamJob) -> None:
    job.start(read_file_topic(job.spark, f"{job.location}-topic")).awaitTermination()


def send(job: StreamJob, *messages: dict) -> None:
    deliver(job, rows.arrow_table(TOPIC_MESSAGE, messages))


def deliver_with_commit_failures(
    job: TableJob, messages, injector: CommitFaultInjector
) -> None:
    """Fail just before the result commit, then just after it but before Spark checkpoints it."""
    original_store = job.store

    def store_then_fail(*args):
        original_store(*args)
        raise Stopped

    injector.before_commit(job.result)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        deliver(job, messages)
    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        resume(job)
    job.store = original_store


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_data, tmp_path_factory):
    """Run the selected jobs concurrently on the shuffled topic in three batches; return futures."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_job(name: str, injector: CommitFaultInjector) -> StreamJob:
        job = JOBS[name](spark, base_dir / name)
        is_review_job = "review" in name
        if hasattr(job, "load"):
            snapshot_name = "product_reviews" if is_review_job else "trade_ledger"
            job.load(read_input(spark, awkward_data, snapshot_name))
        topic = "review_changes" if is_review_job else "trade_changes"
        messages = pq.read_table(input_path(awkward_data, topic))
        batch_size = len(messages) // 3
        deliver(job, messages[:batch_size])
        if isinstance(job, TableJob):
            job.compact_every, job.max_folders = 2, 1
            deliver_with_commit_failures(
                job, messages[batch_size : 2 * batch_size], injector
            )
        else:
            deliver(job, messages[batch_size : 2 * batch_size])
        deliver(job, messages[2 * batch_size :])
        return job

    selected_tests = [
        test for test in request.session.items if "interrupted" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        injector = CommitFaultInjector(monkeypatch)
        return {name: pool.submit(run_job, name, injector) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_stream_matches_reference_sql(name, interrupted, awkward_data):
    expected = run_sql(render_sql(name), awkward_data)

    assert_same_rows(interrupted[name].result().read().select(*expected[0]), expected)


def test_checkpoint_reset_is_not_treated_as_batch_replay(spark, tmp_path):
    table = Table(spark, tmp_path)
    append_once(table, spark.range(1), batch_id=5)

    with pytest.raises(RuntimeError, match="checkpoint"):
        append_once(table, spark.range(1), batch_id=0)


def test_stream_periodically_compacts_small_files(spark, tmp_path):
    job = DistinctChanges(spark, tmp_path / "job")
    job.compact_every, job.max_folders = 2, 1

    for lsn in (1, 2):
        send(job, rows.change_event(lsn, "u", rows.trade("a")))

    assert len(job.result.snapshot().folders) == 1
    assert values(job.read(), "lsn") == [1, 2]


@pytest.mark.parametrize("name", list(JOBS)[:9])
def test_micro_batch_reads_only_affected_day_partitions(
    spark, tmp_path, folders_read, name
):
    def make_insert_event(lsn: int, key: str, day: int) -> dict:
        ts_ms = rows.local_ms(f"2025-01-{day:02d} 12:00")
        row = rows.trade(key, create_time=ts_ms) | {
            "review_id": key,
            "created_at": ts_ms * 1000,
        }
        return rows.change_event(lsn, "c", row, ts_ms=ts_ms)

    job = JOBS[name](spark, tmp_path / "job")
    if isinstance(job, PriceDeviations):
        job.load(rows.input_frame(spark, "trade_ledger"))
    send(job, *(make_insert_event(day, str(day), day) for day in range(1, 21)))
    folders_read.clear()

    send(job, make_insert_event(30, "20", 21), make_insert_event(31, "new", 21))

    days_read = {
        int(path.rpartition("=")[2]) for path in folders_read if "day=" in path
    }
    assert 20 in days_read and days_read <= {19, 20, 21}


def test_replica_finds_seeded_row_when_event_changes_its_partition(
    spark, tmp_path, folders_read
):
    times = {str(day): rows.local_ms(f"2025-01-0{day}") for day in range(1, 6)}
    seed = [
        rows.ledger_trade(key, "TRADING", create_time=ts_ms)
        for key, ts_ms in times.items()
    ]
    job = LedgerReplica(spark, tmp_path / "job")
    job.load(rows.input_frame(spark, "trade_ledger", *seed))

    send(job, rows.change_event(1, "u", rows.trade("1", create_time=times["2"])))
    send(job, rows.change_event(2, "d", {"order_number": "3"}))

    assert {path[-1] for path in folders_read} == {"1", "2", "3"}
    actual = values(job.read(), "order_number", "create_time")
    assert actual == [("1", times["2"]), *((key, times[key]) for key in "245")]


def test_multi_day_session_extends_and_splits(spark, tmp_path):
    def make_insert_event(lsn, order_number, day):
        return rows.change_event(lsn, "c", rows.trade(order_number), ts_ms=day * DAY_MS)

    job = CounterpartySessions(spark, tmp_path / "job", gap_ms=DAY_MS)
    send(job, *(make_insert_event(10 + day, str(day), day) for day in (*range(9), 30)))
    send(job, make_insert_event(50, "9", 9))
    send(job, make_insert_event(1, "4", 29))

    expected = [
        (0, 3 * DAY_MS, 4),
        (5 * DAY_MS, 9 * DAY_MS, 5),
        (29 * DAY_MS, 30 * DAY_MS, 2),
    ]
    assert values(job.read(), "start_ms", "end_ms", "order_count") == expected


def test_late_arriving_order_merges_two_sessions(spark, tmp_path):
    def make_insert_event(lsn, minute):
        return rows.change_event(
            lsn, "c", rows.trade(str(lsn)), ts_ms=minute * MINUTE_MS
        )

    job = CounterpartySessions(spark, tmp_path / "job")
    send(job, make_insert_event(1, 0), make_insert_event(2, 60))
    assert job.read().count() == 2

    send(job, make_insert_event(3, 30))
    assert values(job.read(), "start_ms", "end_ms", "order_count") == [
        (0, 60 * MINUTE_MS, 3)
    ]


def test_stalled_order_is_cleared_on_update(spark, tmp_path):
    def make_update(lsn, order_number, ts_ms):
        return rows.change_event(
            lsn, "u", rows.trade(order_number, "TRADING"), ts_ms=ts_ms
        )

    job = StalledOrders(spark, tmp_path / "job")
    send(
        job,
        make_update(1, "a", 0),
        make_update(2, "b", 1),
        make_update(3, "c", DAY_MS + 1),
    )
    assert values(job.read(), "order_number", "idle_ms") == [("a", DAY_MS + 1)]

    send(job, make_update(4, "a", DAY_MS))
    assert job.read().isEmpty()


def test_deleting_last_order_removes_aggregate_and_stale_update_is_ignored(
    spark, tmp_path
):
    job = DailyMetrics(spark, tmp_path / "job")
    send(job, rows.change_event(1, "c", rows.trade("a")))
    assert values(job.read(), "buy_volume") == [10]

    send(job, rows.change_event(3, "d", {"order_number": "a"}))
    send(job, rows.change_event(4, "u", rows.trade("a"), lsn=2))
    assert job.read().isEmpty()


def test_review_alerts_skip_scoring_failures_and_write_negative_reviews_as_json(
    spark, tmp_path
):
    reviews = [
        rows.review("r1", "awful", "POS"),
        rows.review("r2", "unheard of", "NEG"),
    ]
    scorer = make_scorer({"awful": "NEG"}.__getitem__)
    job = NegativeReviewAlerts(spark, tmp_path / "job", scorer)

    send(job, *(rows.change_event(n, "c", review) for n, review in enumerate(reviews)))

    (json_file,) = (tmp_path / "job/negative_reviews").glob("*/*.json")
    assert (
        json.loads(json_file.read_text()).items()
        >= {"review": "awful", "sentiment": "NEG"}.items()
    )
    assert values(job.read(), "review_id") == ["r1"]
