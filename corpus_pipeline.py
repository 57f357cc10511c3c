"""Corpus pipeline: language ID, near-deduplication, decontamination, mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return input rows unchanged, preserving every column regardless of its name.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.decontamination import drop_contaminated
from peerlake.llm.language_id import drop_unidentified, train_prototypes
from peerlake.llm.mixing import assign_cyclic_weights, mix
from peerlake.llm.queries import SOURCE_WEIGHTS, read_table, tokenize_and_verify
from peerlake.llm.simhash import drop_near_duplicates
from peerlake.runtime import freeing_shuffles, work_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Null and empty texts are dropped. Rows without lang are classified like any other, but if no
    row is labelled, all rows are dropped. Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_prototypes(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of SimHash near-duplicates.

    Null and blank texts form one cluster. Exactly one row is kept among duplicates and ties.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null counts as a source, texts without words are dropped, and duplicate rows count separately.
    """
    packed = docs.select(
        "doc_id", "text", "source", F.struct("*").dropFields("text").alias("rest")
    )
    mixed = mix(packed, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("rest.*", "text").to(docs.schema)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files to the shared folder and return each document's location in them.

    The shuffled order from mixing is preserved to keep copies of a document apart. Null text is
    treated as empty. Every row is written, including duplicates and rows without a doc_id.
    """
    return tokenize_and_verify(docs, keep_order=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with work_scope() as materialize_result, freeing_shuffles(spark):
        for name, stage in STAGES:
            with work_scope() as materialize:
                docs = materialize(stage(spark, docs, sf_dir), name)
        return materialize_result(docs, "corpus")
