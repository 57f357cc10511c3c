"""Helpers for declaring subcommands, and shared CLI options."""

import os
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from peerlake.schemas import FETCH_PAGE, FETCH_RUN
from peerlake.sources.chat import Delivery, WebhookSender

# The chat bot URL contains its token, so it is not accepted on the command line.
CHAT_URL_VARIABLE = "PEERLAKE_CHAT_URL"

Option = tuple[str, dict[str, Any]]
Job = Callable[[SparkSession, Namespace], object]


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required option; `kwargs` are passed to argparse."""
    return option(flag, help_text, required=True, **kwargs)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an optional or positional argument; `kwargs` are passed to argparse."""
    return flag, {"help": help_text, **kwargs}


@dataclass(frozen=True)
class Command:
    """A subcommand that uses its job function's name, and its docstring as help text."""

    job: Job
    options: tuple[Option, ...]

    def add_to(self, subparsers: Any) -> None:
        """Register this command with the result of ArgumentParser.add_subparsers."""
        name = self.job.__name__.replace("_", "-")
        summary = self.job.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.job)


def command(*options: Option) -> Callable[[Job], Command]:
    """Return a decorator that turns a (spark, options) function into a subcommand."""
    return lambda job: Command(job, options)


PAGES_OPTION = required_option("--pages", "Parquet of the exchange's response pages")
FETCH_OPTIONS = (required_option("--runs", "Parquet of the fetch runs"), PAGES_OPTION)
CHAT_OPTIONS = (
    option(
        "--chat-id",
        f"send alerts to this chat at ${CHAT_URL_VARIABLE}, else only store them",
    ),
    option("--senders", "the most tasks that send at once", type=int),
    option(
        "--pace",
        "the seconds that each waits between two alerts",
        type=float,
        default=0,
    ),
)


def read_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the response pages from the --pages path."""
    return spark.read.schema(FETCH_PAGE).parquet(options.pages)


def read_runs_and_pages(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Read the fetch runs and response pages from the --runs and --pages paths."""
    return spark.read.schema(FETCH_RUN).parquet(options.runs), read_pages(
        spark, options
    )


def build_chat_delivery(options: Namespace) -> Delivery:
    """Build the alert delivery configuration from the parsed CHAT_OPTIONS."""
    if not options.chat_id:
        return Delivery()
    if CHAT_URL_VARIABLE not in os.environ:
        raise ValueError(f"--chat-id needs the bot's URL in {CHAT_URL_VARIABLE}")
    sender = WebhookSender(os.environ[CHAT_URL_VARIABLE], options.chat_id)
    return Delivery(sender, tasks=options.senders, pace_seconds=options.pace)
