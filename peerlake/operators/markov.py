"""Absorption probabilities of a Markov chain defined by weighted edges."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.runtime import materialize, work_scope

_PROBABILITY_EPSILON = 1e-15


def compute_absorption_probabilities(
    edges_df: DataFrame, outcomes: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return the total weight and outcome probabilities of each state with outgoing edges.

    `edges_df` has the columns state, next_state and weight. Each outcome is a named set of
    absorbing states. A walk that ends in another state, or never ends, counts toward no outcome.

    Each iteration self-joins the transitions, doubling the path length they represent, and removes
    self-loops. A cycle with a one-in-a-billion exit probability therefore converges within forty
    iterations, and a short cycle is eliminated immediately.
    """
    outcome_states = [state for states in outcomes.values() for state in states]
    with work_scope() as persist_result:
        edges_df = materialize(edges_df, "edges")
        transitions_df = _exit_probabilities(
            edges_df.withColumn("chance", F.col("weight").cast("double"))
        )
        while _can_reach_outcome(transitions_df, outcome_states):
            next_hop_df = transitions_df.toDF("next_state", "then", "then_chance")
            two_hop_df = transitions_df.join(next_hop_df, "next_state", "left").select(
                "state",
                F.coalesce("then", "next_state").alias("next_state"),
                (F.col("chance") * F.coalesce("then_chance", F.lit(1.0))).alias(
                    "chance"
                ),
            )
            transitions_df = _exit_probabilities(two_hop_df)
        probabilities_df = transitions_df.groupBy("state").agg(
            *(
                F.least(_outcome_probability(states), F.lit(1.0)).alias(name)
                for name, states in outcomes.items()
            )
        )
        weights_df = edges_df.groupBy("state").agg(F.sum("weight").alias("weight"))
        return persist_result(
            weights_df.join(probabilities_df, "state", "left").fillna(0), "odds"
        )


def _exit_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Remove self-loops and renormalize, which leaves absorption probabilities unchanged."""
    exits_df = transitions_df.where(F.col("state") != F.col("next_state"))
    aggregated_df = exits_df.groupBy("state", "next_state").agg(
        F.sum("chance").alias("chance")
    )
    total = F.sum("chance").over(Window.partitionBy("state"))
    normalized_df = aggregated_df.where("chance > 0").withColumn(
        "chance", F.col("chance") / total
    )
    return materialize(normalized_df, "steps")


def _outcome_probability(outcome_states: Collection[str]) -> Column:
    return F.sum(
        F.when(F.col("next_state").isin(*outcome_states), F.col("chance")).otherwise(
            0.0
        )
    )


def _can_reach_outcome(
    transitions_df: DataFrame, outcome_states: Collection[str]
) -> bool:
    """Return whether any non-negligible transition leads to a state that reaches an outcome."""
    absorbed_df = transitions_df.groupBy("state").agg(
        _outcome_probability(outcome_states).alias("ended")
    )
    predecessors_df = absorbed_df.where("ended > 0").select(
        F.col("state").alias("next_state")
    )
    pending_df = transitions_df.join(predecessors_df, "next_state", "left_semi").join(
        absorbed_df, "state"
    )
    return not pending_df.where(
        F.col("chance") > _PROBABILITY_EPSILON * F.col("ended")
    ).isEmpty()
