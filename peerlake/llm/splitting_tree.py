"""Allocate blocks from multiple sources to shards as a global shuffle would, without running one.

If all blocks were shuffled and split in two, the per-source counts in the first part would follow
a multivariate hypergeometric distribution. Sampling those counts and splitting recursively down to
single shards gives each shard an unbiased sample while keeping every source's total exact
(Sanders et al., 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.columns import let

# Outcomes further from the mean have negligible probability at double precision.
_MAX_STDDEVS = 9
_LEVELS_PER_STAGE = 6
_CATEGORIES_PER_GROUP = 256


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Distribute `quotas` (source_no, quota) across shards. source_no must be consecutive from 0.

    Returns shard, source_no, `first` and `count`: the shard is assigned `count` of that source's
    draws, starting at index `first`. The ranges are disjoint, and shard totals differ by at most
    one. Each tree node is a single row with one count per source.
    """
    counts = F.sort_array(F.collect_list(F.struct("source_no", "quota")))["quota"]
    nodes = quotas.agg(counts.cast("array<long>").alias("counts")).select(
        F.lit(0).alias("shard"),
        F.lit(shards).alias("width"),
        "counts",
        F.array_repeat(F.lit(0).cast("long"), F.size("counts")).alias("firsts"),
    )
    children = _split_node(seed)
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).where("width > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
    ranges = F.posexplode(F.arrays_zip("firsts", "counts")).alias("source_no", "range")
    leaves = nodes.select("shard", ranges).select("shard", "source_no", "range.*")
    return leaves.toDF("shard", "source_no", "first", "count").where(F.col("count") > 0)


def _split_node(seed: int) -> Column:
    """Return the two children of a node covering `width` shards starting at `shard`."""
    shard = F.col("shard")
    width = F.col("width")
    left_width = F.shiftright("width", 1)
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda acc, x: acc + x)
    draws = F.call_function("div", total * left_width, width)
    left_counts = _sample_multivariate_hypergeometric(
        F.col("counts"), total, draws, F.xxhash64(F.lit(seed), shard, width)
    )

    def build_node(*values: Column) -> Column:
        names = ("shard", "width", "counts", "firsts")
        return F.struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    def build_children(left_counts: Column) -> Column:
        right_counts = F.zip_with(
            "counts", left_counts, lambda count, left_count: count - left_count
        )
        right_offsets = F.zip_with(
            "firsts", left_counts, lambda offset, left_count: offset + left_count
        )
        return F.array(
            build_node(shard, left_width, left_counts, F.col("firsts")),
            build_node(
                shard + left_width, width - left_width, right_counts, right_offsets
            ),
        )

    return let(left_counts, build_children)


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample each category's count in turn, for `draws` items drawn without replacement.

    Appending copies the array, so results are accumulated in small groups and then concatenated.
    """
    empty_counts = F.array().cast("array<long>")

    def build_state(total: Column, draws: Column, sampled_counts: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("draws"), sampled_counts.alias("drawn")
        )

    def sample_group(acc: Column, group_start: Column) -> Column:
        def sample_category(state: Column, count: Column) -> Column:
            def update_state(sampled_count: Column) -> Column:
                return build_state(
                    state.total - count,
                    state.draws - sampled_count,
                    F.array_append(state.drawn, sampled_count),
                )

            category_seed = F.xxhash64(seed, group_start + F.size(state.drawn))
            return let(
                _sample_hypergeometric(count, state.total, state.draws, category_seed),
                update_state,
            )

        return F.aggregate(
            F.slice(counts, group_start + 1, _CATEGORIES_PER_GROUP),
            build_state(acc.total, acc.draws, empty_counts),
            sample_category,
            lambda state: build_state(
                state.total, state.draws, F.concat(acc.drawn, state.drawn)
            ),
        )

    group_starts = F.sequence(F.lit(0), F.size(counts), F.lit(_CATEGORIES_PER_GROUP))
    return F.aggregate(
        group_starts, build_state(total, draws, empty_counts), sample_group
    )["drawn"]


def _sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of `successes` are among `draws` items drawn from `total` without replacement.

    Iterates over the outcomes, deriving each probability from the previous one, and selects one by
    weighted reservoir sampling. This avoids factorials and takes O(sqrt(mean)) steps.
    """
    mean = successes / F.greatest(total, F.lit(1)) * draws
    max_deviation = _MAX_STDDEVS * (F.sqrt(mean) + 1)
    lower_bound = F.greatest(
        F.floor(mean - max_deviation), draws + successes - total, F.lit(0)
    )
    upper_bound = F.least(F.ceil(mean + max_deviation), draws, successes)

    def build_state(weight: Column, total_weight: Column, selected: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total_weight.alias("mass"), selected.alias("pick")
        )

    def update_reservoir(state: Column, k: Column) -> Column:
        total_weight = state.mass + state.weight
        uniform = F.shiftrightunsigned(F.xxhash64(seed, k), 11) / 2.0**53
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        selected = F.when(uniform * total_weight < state.weight, k).otherwise(
            state.pick
        )
        return build_state(state.weight * pmf_ratio, total_weight, selected)

    initial_state = build_state(F.lit(1.0), F.lit(0.0), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["pick"]
