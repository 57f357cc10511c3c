"""`python -m peerlake.llm`: prepare training data step by step, from Parquet to Parquet."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from peerlake.cli.commands import command, option, required_option
from peerlake.cli.program import Program
from peerlake.llm import (
    decontamination,
    language_id,
    mixing,
    repeated_passages,
    simhash,
)
from peerlake.llm.quality import evaluate_quality
from peerlake.llm.secret_scan import (
    list_candidates,
    scan_secrets,
    train_secret_classifier,
)
from peerlake.llm.sharding import assign_shards, write_shards
from peerlake.llm.token_files import write_tokens
from peerlake.llm.tokenizing import Encoder
from peerlake.llm.url_filter import apply_url_rules

_OUTPUT_OPTION = required_option("--to", "a new folder for the result")
_IO_OPTIONS = (
    required_option("--documents", "Parquet with doc_id, text, lang and source"),
    _OUTPUT_OPTION,
)


@command(
    *_IO_OPTIONS, option("--keep", "the wanted languages; by default all", nargs="+")
)
def languages(spark: SparkSession, options: Namespace) -> None:
    """Filter documents by language, using a model trained on the labelled documents."""
    documents = _read_documents(spark, options)
    prototypes = language_id.train_prototypes(documents)
    language_id.drop_unidentified(documents, prototypes, options.keep).write.parquet(
        options.to
    )


@command(*_IO_OPTIONS)
def quality(spark: SparkSession, options: Namespace) -> None:
    """Write each document's quality metrics, perplexity and verdict."""
    evaluate_quality(_read_documents(spark, options)).write.parquet(options.to)


@command(
    *_IO_OPTIONS, option("--findings", "Parquet of candidates with is_secret filled in")
)
def secrets(spark: SparkSession, options: Namespace) -> None:
    """Redact credentials; without labelled findings, list the candidates to label."""
    documents = _read_documents(spark, options)
    if options.findings:
        scanned = scan_secrets(
            documents, train_secret_classifier(spark.read.parquet(options.findings))
        )
        result = scanned.withColumn("text", scanned.redacted).drop("redacted")
    else:
        result = list_candidates(documents)
    result.write.parquet(options.to)


@command(
    *_IO_OPTIONS,
    option("--bits", "that may differ", type=int, default=simhash.MAX_DISTANCE),
)
def near_copies(spark: SparkSession, options: Namespace) -> None:
    """Remove near-duplicates, keeping one document per cluster."""
    deduplicated = simhash.drop_near_duplicates(
        _read_documents(spark, options), max_distance=options.bits
    )
    deduplicated.write.parquet(options.to)


@command(
    *_IO_OPTIONS,
    option(
        "--min-bytes",
        "of a passage",
        type=int,
        default=repeated_passages.MIN_MATCH_BYTES,
    ),
)
def passages(spark: SparkSession, options: Namespace) -> None:
    """Add a deduplicated text column that omits passages found in earlier documents."""
    deduplicated = repeated_passages.remove_repeated_passages(
        _read_documents(spark, options), options.min_bytes
    )
    deduplicated.write.parquet(options.to)


@command(*_IO_OPTIONS, required_option("--benchmark", "Parquet with item_id and text"))
def decontaminate(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that contain a passage from a benchmark item."""
    benchmark = spark.read.parquet(options.benchmark)
    decontamination.drop_contaminated(
        _read_documents(spark, options), benchmark
    ).write.parquet(options.to)


@command(
    required_option("--pages", "Parquet with page_id and url"),
    required_option("--rules", "CSV with the header host,path,verdict"),
    _OUTPUT_OPTION,
)
def urls(spark: SparkSession, options: Namespace) -> None:
    """Write each page's URL filter verdict and the matching rule."""
    rules = spark.read.csv(options.rules, header=True)
    apply_url_rules(spark.read.parquet(options.pages), rules).write.parquet(options.to)


@command(
    *_IO_OPTIONS,
    required_option("--weights", "CSV with the header source,weight"),
    option("--share", "of the corpus's words to take", type=float, default=1.0),
    option(
        "--max-epochs", "of any source", type=float, default=mixing.MixConfig.max_epochs
    ),
)
def mix(spark: SparkSession, options: Namespace) -> None:
    """Mix sources according to their weights and write shuffled shards."""
    weights = spark.read.csv(
        options.weights, "source string, weight double", header=True
    )
    config = mixing.MixConfig(options.share, options.max_epochs)
    mixing.mix(_read_documents(spark, options), weights, config).write.parquet(
        options.to
    )


@command(
    *_IO_OPTIONS,
    required_option("--by", "the columns that readers filter on", nargs="+"),
    required_option("--shards", "how many", type=int),
)
def shard(spark: SparkSession, options: Namespace) -> None:
    """Write shards with equal row counts, clustered along a Hilbert curve."""
    write_shards(
        assign_shards(_read_documents(spark, options), options.by, options.shards),
        options.to,
    )


@command(
    *_IO_OPTIONS,
    required_option("--tokenizer", "a JSON file of the tokenizers library", type=Path),
    required_option("--end-id", "the id that ends each document", type=int),
    option("--by-word", "the tokenizer treats every word alone", action="store_true"),
    option(
        "--keep-order",
        "leave a mix shuffled; do not sort by doc_id",
        action="store_true",
    ),
)
def tokenize(spark: SparkSession, options: Namespace) -> None:
    """Write binary token files and their manifest."""
    encoder = Encoder(
        options.tokenizer.read_text("utf-8"), options.end_id, options.by_word
    )
    write_tokens(
        _read_documents(spark, options),
        options.to,
        encoder,
        keep_order=options.keep_order,
    )


def _read_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.parquet(options.documents)


PROGRAM = Program(
    "python -m peerlake.llm",
    __doc__,
    (
        languages,
        quality,
        secrets,
        near_copies,
        passages,
        decontaminate,
        urls,
        mix,
        shard,
        tokenize,
    ),
)

if __name__ == "__main__":
    PROGRAM.run()
