"""A CLI whose subcommands each run one Spark job."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from peerlake.cli.commands import Command
from peerlake.runtime import work_scope
from peerlake.session import build_session


@dataclass(frozen=True)
class Program:
    """A CLI application with a name, a description and subcommands."""

    name: str
    description: str
    commands: Sequence[Command]

    def parser(self) -> argparse.ArgumentParser:
        """Build the argument parser with all subcommands registered."""
        parser = argparse.ArgumentParser(prog=self.name, description=self.description)
        parser.add_argument(
            "--master", help="such as local[8]; leave it out under spark-submit"
        )
        parser.add_argument(
            "--conf", help="NAME=VALUE for Spark", action="append", default=[]
        )
        subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
        for command in self.commands:
            command.add_to(subparsers)
        return parser

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run one job, remove its intermediate tables, and print its report.

        Exceptions propagate, so a failed job exits with a non-zero status.
        """
        options = self.parser().parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("peerlake").setLevel(logging.INFO)
        spark_conf = dict(setting.split("=", 1) for setting in options.conf)
        spark = SparkSession.getActiveSession() or build_session(
            options.master, spark_conf
        )
        with work_scope():
            report = options.run(spark, options)
        if report is not None:
            print(report)
