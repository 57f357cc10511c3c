"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.runtime import materialize, work_scope


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node in `edges` (a, b) a `label`: the representative node of its component.

    Each iteration maps every node to the node with the smallest hash among itself and its
    neighbours, then continues on the contracted graph. Reseeding the hash shrinks any graph by a
    constant factor in expectation, so a chain of n nodes takes O(log n) iterations, and converged
    components need no further work. Edges of high-degree nodes are aggregated or joined, never
    collected into a list.
    """
    with work_scope() as materialize_result:
        edges, label_history = materialize(_normalize_edges(edges), "links"), []
        while not label_history or not edges.isEmpty():
            representatives = materialize(
                _select_representatives(edges, len(label_history)), "leaders"
            )
            label_history.append(representatives)
            for endpoint in ("a", "b"):
                labelled = edges.join(
                    representatives.withColumnRenamed("node", endpoint), endpoint
                )
                edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
            edges = materialize(_normalize_edges(edges), "links")

        labels = label_history.pop()
        for representatives in reversed(label_history):
            joined = representatives.join(
                labels.toDF("label", "later"), "label", "left"
            )
            labels = joined.select("node", F.coalesce("later", "label").alias("label"))
        return materialize_result(labels, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.where("a != b").select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("label"))
