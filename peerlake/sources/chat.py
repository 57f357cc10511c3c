"""Delivering alerts to a chat service from the executors, with retries."""

import json
import logging
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, IntegerType

from peerlake.schemas import TEXT, build_struct

# Sent along with the tasks, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an alert's message_id and text, and returns the HTTP status, or None if it sent nothing.
Sender = Callable[[int, str], int | None]

# Answers that are worth another try: the rate limit and passing server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)

# The error of an alert that a dry run held back.
NOT_SENT = "not_sent"

OUTCOME = build_struct(
    delivered=BooleanType(),
    attempts=IntegerType(),
    status_code=IntegerType(),
    error=TEXT,
)


def log_sender(message_id: int, text: str) -> None:
    """A sender for dry runs, which only writes to the executor's log."""
    logging.getLogger("peerlake.alerts").info("alert %d:\n%s", message_id, text)


@dataclass(frozen=True)
class WebhookSender:
    """Posts each alert to a chat bot's URL as JSON with chat_id and text."""

    url: str = field(repr=False)
    chat_id: str
    timeout_seconds: float = 10

    def __call__(self, message_id: int, text: str) -> int:
        request = urllib.request.Request(
            self.url,
            data=json.dumps({"chat_id": self.chat_id, "text": text}).encode(),
            headers={
                "Content-Type": "application/json",
                "Idempotency-Key": str(message_id),
            },
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status
        except urllib.error.HTTPError as refusal:
            return refusal.code


@dataclass(frozen=True)
class Delivery:
    """A sender, how often it is retried, and from how many tasks at once it is called.

    Each task waits `pace_seconds` before every alert, to stay below the service's rate limit.
    A task that is lost is run again, so an alert can be sent more than once. The sender gets the
    message_id to let the receiving side drop the repeat.
    """

    sender: Sender = log_sender
    retries: int = 3
    first_pause_seconds: float = 1.0
    tasks: int | None = None
    pace_seconds: float = 0

    @property
    def is_dry_run(self) -> bool:
        """Whether no alert reaches a service, so that delivering one twice does no harm."""
        return self.sender is log_sender

    def send(self, message_id: int, text: str) -> dict[str, object]:
        """Send one alert, doubling the pause before each retry; returns the OUTCOME fields."""
        if self.pace_seconds:
            time.sleep(self.pace_seconds)
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                status = self.sender(message_id, text)
                error, retry = (
                    NOT_SENT if status is None else None
                ), status in RETRY_STATUSES
            except Exception as failure:
                # Only the kind is kept: the text of a connection error can hold the bot's token.
                status, error = None, type(failure).__name__
                retry = isinstance(failure, OSError)
            if not retry:
                break
        return {
            "delivered": status is not None and not 400 <= status < 600,
            "attempts": attempt + (error != NOT_SENT),
            "status_code": status,
            "error": error,
        }

    def deliver(self, alerts: DataFrame) -> DataFrame:
        """Rows with message_id and message, plus their outcome. Every action sends them anew.

        Rows that have an outcome already get the new one, with the attempts of both.
        """
        return _with_delivery_outcome(
            self._spread(alerts), self.send, "message_id", "message"
        )

    def _spread(self, alerts: DataFrame) -> DataFrame:
        return alerts.repartition(self.tasks, "message_id") if self.tasks else alerts


@dataclass(frozen=True, kw_only=True)
class RecordedDelivery(Delivery):
    """Tries the retry rules against recorded `answers` (message_id, attempt, status_code).

    Attempts count on from one pass to the next. One without a row or a code gets no answer.
    """

    answers: DataFrame
    first_pause_seconds: float = 0

    def deliver(self, alerts: DataFrame) -> DataFrame:
        rules = Delivery(
            retries=self.retries, first_pause_seconds=self.first_pause_seconds
        )

        def play(
            message_id: int, text: str, codes: list[int | None]
        ) -> dict[str, object]:
            def answer(message_id: int, text: str) -> int:
                if (code := codes.pop(0)) is None:
                    raise TimeoutError
                return code

            return replace(rules, sender=answer).send(message_id, text)

        by_attempt = F.map_from_entries(
            F.collect_set(F.struct("attempt", "status_code"))
        )
        recorded = self.answers.groupBy("message_id").agg(by_attempt.alias("_answers"))
        attempts = (_previous_attempts(alerts) + n for n in range(1, self.retries + 2))
        codes = F.array(*(F.col("_answers")[attempt] for attempt in attempts))
        joined = self._spread(alerts.join(recorded, "message_id", "left"))
        return _with_delivery_outcome(
            joined, play, "message_id", "message", codes
        ).drop("_answers")


def _previous_attempts(alerts: DataFrame) -> Column:
    return F.col("attempts") if "attempts" in alerts.columns else F.lit(0)


def _with_delivery_outcome(
    alerts: DataFrame, send: Callable[..., dict], *inputs: str | Column
) -> DataFrame:
    def send_batch(*columns: pa.Array) -> pa.Array:
        outcomes = map(send, *(column.to_pylist() for column in columns))
        return pa.array(list(outcomes), to_arrow_type(OUTCOME))

    send_once = F.arrow_udf(send_batch, OUTCOME).asNondeterministic()
    sent = alerts.withColumn("_sent", send_once(*inputs))
    outcome = {name: F.col("_sent")[name] for name in OUTCOME.fieldNames()}
    outcome["attempts"] += _previous_attempts(alerts)
    return sent.withColumns(outcome).drop("_sent")
