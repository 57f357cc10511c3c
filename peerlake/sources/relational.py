"""Read relational tables or queries, and save DataFrames as catalog tables."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from peerlake.sources.files import Location, staging_folder


class JdbcPartitioning(NamedTuple):
    """Partitioning options for a parallel JDBC read. Rows outside the bounds are still read."""

    column: str
    lower: int
    upper: int
    tasks: int


@dataclass(frozen=True)
class RelationalSource:
    """A table in a database (`url` begins with jdbc:), or a Parquet dump of it at `url`.

    `query`, if set, is a SELECT statement with a {table} placeholder.
    """

    url: str
    table: str = "trades"
    query: str | None = None
    stripes: JdbcPartitioning | None = None
    connection: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, or the query result if a query is set."""
        if self.url.startswith("jdbc:"):
            return spark.read.format("jdbc").options(**self.jdbc_options()).load()
        dump_df = spark.read.parquet(self.url)
        return spark.sql(self.query, table=dump_df) if self.query else dump_df

    def jdbc_options(self) -> dict[str, str]:
        """Build the JDBC reader options. A query becomes a subquery to allow partitioned reads."""
        relation = (
            f"({self.query.format(table=self.table)}) picked"
            if self.query
            else self.table
        )
        options = {"url": self.url, "dbtable": relation, "fetchsize": "10000"}
        if self.stripes:
            option_names = (
                "partitionColumn",
                "lowerBound",
                "upperBound",
                "numPartitions",
            )
            options |= dict(zip(option_names, map(str, self.stripes), strict=True))
        return options | dict(self.connection)


def save_catalog_table(
    df: DataFrame,
    name: str,
    folder: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
) -> None:
    """Save a DataFrame as plain Parquet in `folder` and register it in the catalog as `name`.

    `mode` is a Spark save mode. `overwrite` stages the new files first, so a failed write leaves
    the table unchanged. It never deletes data: the previous directory is kept as a sibling named
    `_replaced-<id>`, and managed tables are rejected.
    """
    spark = df.sparkSession
    location = Location(spark, folder)
    catalog = spark.catalog
    rebalanced_df = df.hint("rebalance", *partition_by)
    writer = rebalanced_df.write.format("parquet").partitionBy(*partition_by)
    if mode.lower() != "overwrite":
        writer.mode(mode).option("path", location.qualified()).saveAsTable(name)
        return
    if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table")

    with staging_folder(location.sibling("_staging")) as staging:
        writer.save((staging / "rows").uri)
        _replace_directory(staging / "rows", location)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    table_ddl = f"({df.schema.toDDL()}) USING parquet"
    if partition_by:
        table_ddl += f" PARTITIONED BY (`{'`, `'.join(partition_by)}`)"
    sql_args = {"name": name, "folder": location.qualified()}
    spark.sql(f"CREATE TABLE IDENTIFIER(:name) {table_ddl} LOCATION :folder", sql_args)
    if partition_by:
        catalog.recoverPartitions(name)


def _replace_directory(source: Location, target: Location) -> None:
    backup = target.sibling(f"_replaced-{uuid.uuid4().hex}")
    if target.exists():
        target.move_to(backup)
    try:
        source.move_to(target)
    except BaseException:
        if backup.exists() and not target.exists():
            backup.move_to(target)
        raise
