"""Subcommands for queries, reports, extracts and table maintenance."""

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from peerlake.cli.commands import command, option, required_option
from peerlake.operators.checks import require_no_nulls, require_unique
from peerlake.plans.daily_run import Lake
from peerlake.queries import all_queries
from peerlake.reports.stored import REPORTS
from peerlake.sources.files import Location
from peerlake.sources.relational import (
    RelationalSource,
    JdbcPartitioning,
    save_catalog_table,
)
from peerlake.sources.table import Table

# Database credentials come from the environment to keep them out of process lists and logs.
CREDENTIAL_VARIABLES = {"user": "PEERLAKE_DB_USER", "password": "PEERLAKE_DB_PASSWORD"}

_TABLE_OPTION = option("table", "the table's folder")
_OUTPUT_OPTION = option(
    "--to", "a new folder for the result as Parquet, else its first rows are shown"
)


@command(
    option("name", "one of: %(choices)s", choices=list(all_queries()), metavar="NAME"),
    required_option("--data", "the folder of input tables"),
    _OUTPUT_OPTION,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    _write_or_show(all_queries()[options.name](spark, options.data), options.to)


@command(
    option("name", "one of: %(choices)s", choices=list(REPORTS), metavar="NAME"),
    required_option("--lake", "the folder of landing, bronze, silver and gold"),
    _OUTPUT_OPTION,
)
def report(spark: SparkSession, options: Namespace) -> None:
    """Run a read-only report or audit on an existing lake."""
    if not Location(spark, options.lake).exists():
        raise FileNotFoundError(f"there is no lake at {options.lake}")
    _write_or_show(REPORTS[options.name](Lake(spark, options.lake)), options.to)


@command(
    required_option("--source", "a JDBC URL, or a Parquet dump of the table"),
    option("--table", "the table in the database", default="trades"),
    option("--query", "a SELECT in which {table} stands for the table"),
    option(
        "--stripes",
        "split a JDBC read",
        nargs=4,
        metavar=("COLUMN", "LOW", "HIGH", "TASKS"),
    ),
    required_option("--name", "the name in the catalog"),
    required_option("--folder", "where the files go"),
    option(
        "--mode",
        "if it exists",
        choices=["error", "append", "overwrite"],
        default="error",
    ),
    option("--partition-by", "the partition columns", nargs="+", default=[]),
)
def extract(spark: SparkSession, options: Namespace) -> None:
    """Save a relational table, or a query over it, as a Parquet table in the catalog."""
    partitioning = options.stripes and JdbcPartitioning(
        options.stripes[0], *map(int, options.stripes[1:])
    )
    credentials = {
        name: os.environ[var]
        for name, var in CREDENTIAL_VARIABLES.items()
        if var in os.environ
    }
    source = RelationalSource(
        options.source, options.table, options.query, partitioning, credentials
    )
    df = source.read(spark)
    save_catalog_table(
        df, options.name, options.folder, options.mode, options.partition_by
    )


@command(
    _TABLE_OPTION,
    option("--unique", "the columns of its key", nargs="+"),
    option("--not-null", "columns that must be filled", nargs="+"),
)
def check(spark: SparkSession, options: Namespace) -> None:
    """Fail if a table has duplicate keys or nulls in required columns."""
    df = Table(spark, options.table).read()
    if options.unique:
        require_unique(df, options.unique)
    if options.not_null:
        require_no_nulls(df, options.not_null)


@command(
    _TABLE_OPTION,
    option("--keep-versions", "how many stay readable", type=int, default=10),
)
def compact(spark: SparkSession, options: Namespace) -> object:
    """Compact a table's fragmented partitions and list the folders that can be expired."""
    table = Table(spark, options.table)
    table.compact()
    return "\n".join(table.unused_folders(options.keep_versions))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


COMMANDS = (query, report, extract, check, compact)
