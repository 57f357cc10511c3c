"""Helpers for running vectorized kernels over text in chunks to limit task memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.columns import encode_utf8
from peerlake.llm.kernels.arrays import sizes_to_offsets, distinct
from peerlake.runtime import ship_package

CHUNK_BYTES = 1 << 20


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over row slices of roughly `chunk_bytes` of text. A single text is never split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def groups(labels: pa.Array) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """Return a (label, row indices) pair for each distinct label, including null."""
    unique_labels, codes = distinct(labels)
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    return zip(unique_labels, row_indices[:-1], strict=True)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` in chunks. Its first argument must be text."""
    ship_package(spark.sparkContext)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[chunk] for column in columns))
            for chunk in iter_chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def count_ngrams(
    documents: DataFrame,
    count_chunk: Callable[[pa.Array], dict[str, np.ndarray]],
    **agg_funcs: str,
) -> DataFrame:
    """Count n-grams over all texts, returning one row per lang and gram (an integer-packed n-gram).

    For a chunk of texts, `count_chunk` returns a `gram` array and one array per key of `agg_funcs`,
    which maps column names to sum, min or max. Each Arrow batch is pre-aggregated map-side, so
    frequent n-grams do not become hot keys.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, row_indices in groups(batch["lang"]):
                texts = batch["text"].take(row_indices)
                counts = pa.concat_tables(
                    pa.table(count_chunk(texts[chunk])) for chunk in iter_chunks(texts)
                )
                aggregated = counts.group_by("gram", use_threads=False).aggregate(
                    list(agg_funcs.items())
                )
                aggregated = aggregated.rename_columns(["gram", *agg_funcs])
                yield from aggregated.append_column(
                    "lang", pa.repeat(lang, len(aggregated))
                ).to_batches()

    texts = documents.select(F.col("lang").cast("string"), encode_utf8().alias("text"))
    schema = "".join(f"{name} long, " for name in ("gram", *agg_funcs)) + "lang string"
    agg_exprs = [
        F.expr(f"{func}({name})").alias(name) for name, func in agg_funcs.items()
    ]
    return (
        map_batches(texts, pre_aggregate, schema)
        .groupBy("lang", "gram")
        .agg(*agg_exprs)
    )
