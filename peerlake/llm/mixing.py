"""Mix sources by target weight into shuffled shards that each reflect those weights.

Each source's documents are randomly ordered and repeated per epoch to form a stream of words. The
stream is truncated at the source's target and split into blocks. `splitting_tree` allocates each
source's block quota across shards, the shards draw their blocks from a permutation, and each shard
is shuffled independently. Planning uses only document sizes; the texts are joined in at the end.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.llm.columns import row_key, unpack, word_count
from peerlake.llm.splitting_tree import split_quotas
from peerlake.operators.joins import join_null_safe
from peerlake.operators.ordered import running_total, slice_groups
from peerlake.runtime import materialize, work_scope

# The source count is capped because the per-source table is sorted in one task and broadcast.
MAX_SOURCES = 100_000
# Larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_PRIME = 6364136223846793061


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and shard layout for a mix. Sizes are in words."""

    share_of_corpus: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_words: int = 1 << 24
    min_shards: int = 32
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Shard assignments, one row per document: doc_id, size, source_size, target and `shards`."""

    placements: DataFrame
    shards: int


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    return documents.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Assign each row of `documents` (doc_id, text, source) to zero or more shards.

    The budget, `share_of_corpus` times the total word count, is divided among the sources by
    `weights` (source, weight). Each target is capped at `max_epochs` times the source's size, and
    the excess is redistributed by weight. Documents are never split, so a source misses its target
    by at most half a document.

    Null is a separate source. Sources with no weight and texts with no words are not sampled.
    Duplicate rows count as separate documents. The plan is deterministic for given rows and seed,
    regardless of row order or partitioning. Empty input yields an empty plan.
    """
    with work_scope() as retain:
        columns = [
            "doc_id",
            _row_key_column(documents),
            "source",
            word_count().alias("size"),
        ]
        sizes = materialize(documents.select(*columns), "sizes")
        sources = materialize(
            _compute_source_targets(sizes, weights, config), "sources"
        )
        (total_words,) = sources.agg(F.sum(F.ceil("target"))).first()
        num_shards = max(
            config.min_shards, math.ceil((total_words or 0) / config.shard_words)
        )

        rows = join_null_safe(sizes, F.broadcast(sources), ["source"], "inner").drop(
            "source"
        )
        rows = rows.withColumn("rank", F.xxhash64(F.lit(config.seed), "identity"))
        streams = slice_groups(rows, ["source_no"], ["rank", "identity"]).scan(
            end=running_total(F.col("size"), "long"),
            place=running_total(F.lit(1), "long"),
        )
        document_blocks = streams.rows().withColumn(
            "block", F.explode_outer(_document_blocks(config))
        )
        block_shards = _assign_blocks_to_shards(sources, num_shards, config.seed)
        assignments = document_blocks.join(block_shards, ["source_no", "block"], "left")
        metadata_columns = ["doc_id", "identity", "size", "source_size", "target"]
        by_document = assignments.groupBy("source_no", "place", *metadata_columns)
        placements = by_document.agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        return MixPlan(
            retain(placements.select(*metadata_columns, "shards"), "mix-plan"),
            num_shards,
        )


def mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Apply `plan_mix`, emitting a row each time it is sampled, in one shuffled partition per shard.

    Adds or overwrites the `shard` column.
    """
    plan = plan_mix(documents, weights, config)
    assignments = plan.placements.select(
        "identity", F.posexplode("shards").alias("use", "shard")
    )
    packed = documents.select(_row_key_column(documents), F.struct("*").alias("row"))
    sampled = packed.dropDuplicates(["identity"]).join(assignments, "identity")
    sort_key = F.xxhash64("identity", "use", F.lit(config.seed))
    return unpack(
        sampled.repartitionById(plan.shards, "shard").sortWithinPartitions(sort_key),
        "shard",
    )


def _row_key_column(documents: DataFrame) -> Column:
    return row_key(documents).alias("identity")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's index, size, target in words and quota in blocks."""
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "totals"
    )
    if totals.count() > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = join_null_safe(totals, weights, ["source"], "left").fillna(0, "weight")

    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are
    # saturated gives a lower bound on words per unit weight, which is tight for the true saturated set.
    cap = config.max_epochs * F.col("source_size")
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    budget = config.share_of_corpus * F.sum("source_size").over(global_window)
    remaining_words = budget - (F.sum(cap).over(running_window) - cap)
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    with_levels = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(
        cap,
        F.col("weight") * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
    )
    source_index = F.row_number().over(Window.orderBy("source")) - 1
    return with_levels.select(
        "source", source_index.alias("source_no"), "source_size", target.alias("target")
    ).withColumn("quota", F.ceil(F.col("target") / config.block_words))


def _document_blocks(config: MixConfig) -> Column:
    """Return the source stream blocks that contain a document's midpoint, one per sampled epoch."""
    midpoint = F.col("end") - F.col("size") / 2
    epochs = range(math.ceil(config.max_epochs))
    positions = F.array(*(epoch * F.col("source_size") + midpoint for epoch in epochs))
    sampled_positions = F.filter(
        positions, lambda pos: (pos < F.col("target")) & (F.col("size") > 0)
    )
    return F.transform(sampled_positions, lambda pos: F.floor(pos / config.block_words))


def _assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign every block to a shard, using an affine permutation of each source's block indices."""
    quotas = sources.select("source_no", "quota")
    shard_ranges = materialize(split_quotas(quotas, num_shards, seed), "shard-quotas")
    draw_index = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    affine_index = F.col("draw").cast("decimal(18, 0)") * _PRIME + F.xxhash64(
        F.lit(seed), "source_no"
    )
    return (
        shard_ranges.repartitionById(num_shards, "shard")
        .join(F.broadcast(quotas), "source_no")
        .withColumn("draw", draw_index)
        .select(
            "source_no",
            F.pmod(affine_index, F.col("quota")).cast("long").alias("block"),
            "shard",
        )
    )
