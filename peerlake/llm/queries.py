"""Predefined queries that each run one operator on a table directory and summarize its output."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from peerlake.llm.columns import encode_utf8
from peerlake.llm.decontamination import find_contamination
from peerlake.llm.language_id import identify_language, train_prototypes
from peerlake.llm.mixing import assign_cyclic_weights, plan_mix
from peerlake.llm.quality import METRIC_COLUMNS, evaluate_quality
from peerlake.llm.repeated_passages import remove_repeated_passages
from peerlake.llm.sharding import assign_shards, write_shards
from peerlake.llm.simhash import group_near_duplicates
from peerlake.llm.token_files import checksum_tokens, write_tokens
from peerlake.llm.tokenizing import Encoder
from peerlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from peerlake.operators.frames import create_literal_df
from peerlake.runtime import new_work_folder, work_scope

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contaminated word count and summarize the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document against the base quality rules and its language's perplexity range."""
    verdicts = evaluate_quality(read_table(spark, sf_dir, "documents"))
    perplexity_cols = ("perplexity", "min_perplexity", "max_perplexity")
    return verdicts.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *perplexity_cols
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much exact substring deduplication removes from each document."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.length(encode_utf8()).cast("long").alias("n_bytes"),
        (F.length(encode_utf8()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = identify_language(
        documents, train_prototypes(documents.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the corpus size."""
    documents = read_table(spark, sf_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.size("shards")).alias("taken")
    return plan.placements.select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def token_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the documents and read their offsets back from the token files."""
    return tokenize_and_verify(read_table(spark, sf_dir, "documents"))


def tokenize_and_verify(
    documents: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write token files and read back each document's start offset, length and checksum.

    `folder` defaults to a new work folder, and `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    folder = folder or new_work_folder(spark, "tokens")
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder = Encoder(tokenizer_path.read_text("utf-8"), EOS_TOKEN_ID, by_word=True)
    write_tokens(documents, folder, encoder, keep_order=keep_order)
    return checksum_tokens(spark, folder)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and matching rule. Unmatched pages are allowed."""
    schema = StructType(
        [StructField(name, StringType()) for name in ("host", "path", "verdict")]
    )
    return apply_url_rules(
        read_table(spark, sf_dir, "pages"), create_literal_df(spark, schema, URL_RULES)
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write Hilbert shards balanced by row count and read back each document's shard and slot."""
    documents = read_table(spark, sf_dir, "documents")
    folder = new_work_folder(spark, "shards")
    with work_scope():
        sharded_df = write_shards(
            assign_shards(documents, SHARD_DIMENSIONS, SHARDS), folder
        )
    return sharded_df.select(
        "doc_id",
        (F.length(encode_utf8()).cast("long") + 8).alias("size"),
        F.crc32(encode_utf8()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
