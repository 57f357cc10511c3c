"""Read and write exports for other tools, using formats that round-trip values losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlake.schemas import TRADE_SCHEMA
from peerlake.sources.files import Location

# Spark's CSV defaults trim values and escape with backslashes; these options follow RFC 4180.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV = CSV_DIALECT | {"header": True, "lineSep": "\n"}
_WRITE_OPTIONS = {"csv": _CSV, "json": {"ignoreNullFields": False}, "parquet": {}}
_READ_OPTIONS = {"csv": _CSV | {"multiLine": True}, "json": {}, "parquet": {}}

EXPORT_FORMATS = tuple(_WRITE_OPTIONS)


def write_export(rows: DataFrame, folder: str, file_format: str) -> None:
    """Atomically write rows to a new directory. File name order preserves the row order."""
    writer = rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    Location(rows.sparkSession, folder).create_folder(writer)


def read_export(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType = TRADE_SCHEMA,
) -> DataFrame:
    """Read an export. CSV cannot distinguish empty strings from nulls and reads both as null."""
    reader = spark.read.format(file_format).schema(schema)
    return reader.options(**_READ_OPTIONS[file_format]).load(folder)
