"""Tests for alert delivery, retries and handling of undelivered alerts."""

import json
import time
import urllib.error
import urllib.request
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from peerlake.sources.chat import NOT_SENT, OUTCOME, Delivery, WebhookSender
from peerlake.streaming.alerts import TradeAlerts
from tests.support import rows
from tests.support.compare import values
from tests.support.stops import Stopped


@pytest.mark.parametrize(
    ("answers", "delivered", "status_code", "error"),
    [
        ([200], True, 200, None),
        ([429, 503, TimeoutError(), 204], True, 204, None),
        ([500, 502, 504, 429], False, 429, None),
        ([400], False, 400, None),
        ([ConnectionError("address with a token")] * 4, False, None, "ConnectionError"),
        ([KeyError("a bug in the sender")], False, None, "KeyError"),
    ],
)
def test_transient_failures_are_retried_three_times_with_exponential_backoff(
    monkeypatch, answers, delivered, status_code, error
):
    delays, responses = [], iter(answers)
    monkeypatch.setattr(time, "sleep", delays.append)

    def fake_send(message_id, text):
        response = next(responses)
        if isinstance(response, Exception):
            raise response
        return response

    outcome = Delivery(fake_send).send(1, "text")

    assert tuple(outcome.values()) == (delivered, len(answers), status_code, error)
    assert delays == [1, 2, 4][: len(answers) - 1]


def test_rate_limited_delivery_sleeps_before_each_alert(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)

    assert Delivery(lambda message_id, text: 200, pace_seconds=0.5).send(1, "text")[
        "delivered"
    ]
    assert delays == [0.5]


def test_webhook_posts_json_and_returns_status_code(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) > 1:
            raise urllib.error.HTTPError(request.full_url, 429, "slow down", {}, None)
        return nullcontext(SimpleNamespace(status=200))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Dummy URL and token for testing.
    sender = WebhookSender("https://chat.invalid/made-up-token", "desk")

    assert [sender(7, "₫ 5"), sender(8, "again")] == [200, 429]
    assert json.loads(requests[0].data) == {"chat_id": "desk", "text": "₫ 5"}
    assert "token" not in repr(sender)


def test_failed_alerts_are_stored_and_can_be_redelivered(spark, tmp_path):
    changes = [
        rows.change_event(message_id, "c", rows.trade(str(message_id)))
        for message_id in (1, 2)
    ]
    failing_delivery = Delivery(
        lambda message_id, text: 503 if message_id == 2 else 200, first_pause_seconds=0
    )
    job = TradeAlerts(spark, tmp_path, failing_delivery)

    job.store(
        job.transform(rows.input_frame(spark, "trade_changes", *changes)), batch_id=0
    )
    assert values(job.undelivered(), "message_id", "attempts", "status_code") == [
        (2, 4, 503)
    ]

    assert (
        TradeAlerts(spark, tmp_path, Delivery(lambda *alert: 200, tasks=1)).redeliver()
        == 1
    )
    assert values(job.read(), "message_id", "delivered", "attempts") == [
        (1, True, 1),
        (2, True, 5),
    ]


def test_dry_run_stores_alerts_as_not_sent_for_later_delivery(spark, tmp_path):
    changes_df = rows.input_frame(
        spark, "trade_changes", rows.change_event(1, "c", rows.trade("a"))
    )
    job = TradeAlerts(spark, tmp_path)

    job.store(job.transform(changes_df), batch_id=0)
    assert values(job.read(), *OUTCOME.fieldNames()) == [(False, 0, None, NOT_SENT)]
    assert not (tmp_path / "outbox").exists()

    assert TradeAlerts(spark, tmp_path, Delivery(lambda *alert: 200)).redeliver() == 1
    assert values(job.read(), *OUTCOME.fieldNames()) == [(True, 1, 200, None)]


@pytest.mark.parametrize("restarted", [Delivery(lambda *alert: 202), Delivery()])
def test_restart_after_failed_commit_does_not_resend_alerts(
    spark, tmp_path, stops, restarted
):
    changes_df = rows.input_frame(
        spark, "trade_changes", rows.change_event(1, "c", rows.trade("a"))
    )
    first_job = TradeAlerts(spark, tmp_path, Delivery(lambda *alert: 201))
    restarted_job = TradeAlerts(spark, tmp_path, restarted)
    stops.before_commit(first_job.result)

    with pytest.raises(Stopped):
        first_job.store(first_job.transform(changes_df), batch_id=0)
    restarted_job.store(restarted_job.transform(changes_df), batch_id=0)

    assert values(restarted_job.read(), "status_code", "attempts") == [(201, 1)]
