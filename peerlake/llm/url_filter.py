"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form an interval in sort order. These intervals are nested or disjoint, so a sweep over rules and
URLs in key order only needs a stack: push a rule at its interval's start and pop it at the end.
The first sweep matches each URL to rule hosts; the second matches its path to those hosts' rules.

Neither side is broadcast, so the number of rules is unbounded. Skew is handled too: a host with a
third of all URLs is split into evenly sized ranges like any other key range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.columns import ascii_lower, null_to_empty, unpack
from peerlake.operators.frames import union_all
from peerlake.operators.ordered import last_non_null, running_total, slice_groups
from peerlake.runtime import materialize, run_concurrently, work_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Sorts after every valid UTF-8 byte, so appending it to a prefix gives the interval's upper bound.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    carry: Sequence[str] = ("page_id",),
    default: str = ALLOW,
) -> DataFrame:
    """Return the `carry` columns, host, path, rule and verdict for each row of `pages` (url).

    A row of `rules` (host, path, verdict) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule (host + path) takes precedence; ties go to the
    longer host, then to block rules. An empty rule host matches all hosts, and a null rule path
    matches all paths. Rules with a null host or verdict are ignored. If no rule matches, rule is
    null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased; the path runs
    from there to `?` or `#`. Both are empty if the URL is null or has no `://`. Duplicate rows are
    preserved, output columns overwrite `carry` columns of the same name, and empty input produces
    an empty result.
    """
    url = null_to_empty("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    page = F.struct(
        F.struct(*carry).alias("row"), host.alias("host"), path.alias("path")
    )
    urls_df = pages.select(_reverse_host(host).alias("key"), page.alias("point"))

    with work_scope() as materialize_result:
        host_prefixes, path_prefixes = _build_prefixes(rules)
        host_boundaries, path_boundaries = run_concurrently(
            pages.sparkSession,
            lambda: _build_interval_boundaries(host_prefixes),
            lambda: _build_interval_boundaries(path_prefixes),
        )
        host_matches_df = materialize(
            _match_intervals(urls_df, host_boundaries), "hosted"
        )
        path_lookups_df = host_matches_df.select(
            "number", "point", F.explode("stack").alias("host_key")
        ).select(
            _path_key(F.col("host_key"), F.col("point.path")).alias("key"),
            F.struct("number", F.col("point").alias("page")).alias("point"),
        )
        longest_match = F.try_element_at("stack", F.lit(-1))
        best_matches_df = (
            _match_intervals(path_lookups_df, path_boundaries)
            .groupBy("point")
            .agg(F.max(longest_match).alias("best"))
        )
        unmatched_df = host_matches_df.where(F.size("stack") == 0).select("point.*")
        verdicts_df = materialize_result(
            union_all([best_matches_df.select("point.page.*", "best"), unmatched_df]),
            "verdicts",
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return unpack(
        verdicts_df, "host", "path", F.col("best.text").alias("rule"), verdict
    )


def _reverse_host(host: Column) -> Column:
    """Reverse the host's labels: `blog.example.com` becomes `com.example.blog.`"""
    reversed_host = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    )
    return F.when(host == "", "").otherwise(reversed_host).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(b"/"), path.cast("binary"))


def _build_prefixes(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated (key, entry) DataFrames for the rules' host and host + path prefixes."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_text = F.concat(host, path)
    entry = F.struct(
        F.length(rule_text).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule_text.alias("text"),
    )
    valid_rules_df = rules.dropna(subset=["host", "verdict"])
    hosts_df = valid_rules_df.select(_reverse_host(host).alias("key")).distinct()
    rules_by_path = valid_rules_df.groupBy(
        _path_key(_reverse_host(host), path).alias("key")
    )
    return hosts_df.withColumn("entry", F.col("key")), rules_by_path.agg(
        F.max(entry).alias("entry")
    )


def _build_interval_boundaries(prefixes: DataFrame) -> DataFrame:
    """Return each interval's start and end rows with its nesting `level`. Ends have null entry."""
    ends_df = prefixes.select(
        F.concat("key", F.lit(_UPPER_BOUND_SENTINEL)).alias("key")
    )
    boundaries = materialize(union_all([prefixes, ends_df]), "edges")
    is_end = F.col("entry").isNull().cast("int")
    depths_df = (
        slice_groups(boundaries, [], ["key"])
        .scan(depth=running_total(1 - 2 * is_end, "int"))
        .rows()
    )
    level = (F.col("depth") + is_end).alias("level")
    return materialize(depths_df.select("key", "entry", level), "edges")


def _match_intervals(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign each of `points` (key, point) a unique `number` and a `stack` of the entries whose
    intervals contain its key, outermost first. Each level is forward-filled across key ranges.
    """
    (max_level,) = boundaries.agg(F.max("level")).first()
    levels = {
        f"level_{level}": last_non_null(
            F.when(F.col("level") == level, F.struct("entry"))
        )
        for level in range(1, (max_level or 1) + 1)
    }
    # Boundaries sort before points with the same key; a hash salt spreads hot keys across ranges.
    salted_df = points.withColumn("tie", F.xxhash64(F.col("point").cast("string")))
    slices = slice_groups(union_all([boundaries, salted_df]), [], ["key", "tie"])
    filled_df = slices.scan(number=running_total(F.lit(1), "long"), **levels).rows()
    stack = F.array_compact(F.array(*(F.col(name)["entry"] for name in levels)))
    return filled_df.where(F.col("level").isNull()).select(
        "point", "number", stack.alias("stack")
    )
