"""Failure probability model for distinguishing anomalous failures from routine ones.

Frequent feature combinations use their observed failure rate. Rare or unseen ones back off to a
one-dependence Bayes estimate: the action sets the base odds, and the program, schema and audit type
each contribute an odds ratio conditioned on that action. The model stores only counts, so it is trained
in one aggregation, and models from different periods can be merged by summing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.values import is_failure
from trailkeeper.operators.joins import join_null_safe, left_join_spread
from trailkeeper.workspace import stage

CONTEXT_COLUMNS = ("client_program_name", "object_schema", "audit_type")
FEATURE_COLUMNS = ("action_name", *CONTEXT_COLUMNS)


def train_failure_model(trail: DataFrame) -> DataFrame:
    """Count `events` and `failures` per feature combination, ignoring events with a null return code."""
    return (
        trail.filter(F.isnotnull("return_code"))
        .groupBy(*FEATURE_COLUMNS)
        .agg(F.count("*").alias("events"), F.count_if(is_failure()).alias("failures"))
    )


def score_failures(
    trail: DataFrame, model: DataFrame, prior_weight: float = 50.0
) -> DataFrame:
    """Add each event's failure `probability`. Pass a stored model so that Spark has size statistics for it.

    Each rate is smoothed toward its prior using `prior_weight` pseudo-counts. Only distinct feature
    combinations are scored, and the scores are joined back to the events once.
    """

    def with_smoothed_rate(
        df: DataFrame, keys: Sequence[str], prior: Column, output_col: str
    ) -> DataFrame:
        counts = model.groupBy(*keys).agg(
            F.sum("events").alias("_events"), F.sum("failures").alias("_failures")
        )
        rate = (F.zeroifnull("_failures") + prior_weight * prior) / (
            F.zeroifnull("_events") + prior_weight
        )
        return (
            join_null_safe(df, counts, keys, "left")
            .withColumn(output_col, rate)
            .drop("_events", "_failures")
        )

    def to_odds(probability_col: str) -> Column:
        return F.col(probability_col) / F.greatest(
            1 - F.col(probability_col), F.lit(1e-12)
        )

    global_rate = model.agg((F.sum("failures") + 1) / (F.sum("events") + 2)).scalar()
    distinct_features = trail.select(*FEATURE_COLUMNS).distinct()
    rates = with_smoothed_rate(
        distinct_features,
        ["action_name"],
        F.coalesce(global_rate, F.lit(0.5)),
        "_action",
    )
    odds = to_odds("_action")
    for name in CONTEXT_COLUMNS:
        rates = with_smoothed_rate(
            rates, ["action_name", name], F.col("_action"), f"_{name}"
        )
        odds *= to_odds(f"_{name}") / to_odds("_action")
    join_key = F.struct(*FEATURE_COLUMNS).alias("_kind")
    scores = with_smoothed_rate(
        rates, FEATURE_COLUMNS, 1 - 1 / (1 + odds), "probability"
    ).select(join_key, "probability")
    return left_join_spread(
        trail.select("*", join_key), stage(scores), ["_kind"]
    ).select(*trail.columns, "probability")
