"""Anomaly scoring for sessions and account-days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.functions.text import ascii_lower
from trailkeeper.functions.times import event_day
from trailkeeper.operators.history import get_legacy_only_events
from trailkeeper.operators.ordering import number_rows
from trailkeeper.operators.sequences import time_chunk, with_lag_columns
from trailkeeper.workspace import join_side, materialize, stage

FACETS = ("hour", "host", "action", "object", "schema")

# The legacy trail records only objects and the unified trail only their schemas, so these facets can start partway
# through an account's history. Their weight ramps up, reaching one half after this many days of data.
_PARTIAL_FACETS = ("object", "schema")
_WARM_UP_DAYS = 14

# Weight of the peer prior in an account's baseline, as a pseudo-count of events.
_PEER_WEIGHT = 20.0

# A day with this many events gets half weight, since an isolated event is weak evidence.
_EVIDENCE_HALF_SATURATION = 5.0


def score_session_rarity(trail: DataFrame) -> DataFrame:
    """Return the mean and maximum surprisal, -ln P, of each session's action transitions.

    P comes from a first-order Markov chain fitted on all sessions with add-one smoothing.
    """
    time_col = "event_timestamp_utc"
    events = trail.dropna(subset=["sessionid", time_col, "action_name"])
    events = events.select("sessionid", time_col, "entry_id", "action_name").distinct()
    order_by = [time_col, F.asc_nulls_last("entry_id"), "action_name"]
    lagged = with_lag_columns(
        events, ["sessionid"], order_by, time_chunk(time_col), before="action_name"
    )
    transitions = materialize(
        lagged.groupBy("sessionid", "before", "action_name").count()
    )

    transition_totals = materialize(
        transitions.groupBy("before", "action_name").agg(F.sum("count").alias("seen"))
    )
    num_actions = transition_totals.agg(F.count_distinct("action_name")).scalar()
    probability = (F.col("seen") + 1) / (
        F.sum("seen").over(Window.partitionBy("before")) + num_actions
    )
    surprisals = join_side(
        transition_totals.select(
            "before", "action_name", F.ln(1 / probability).alias("surprise")
        )
    )
    return (
        transitions.join(surprisals, ["before", "action_name"])
        .groupBy("sessionid")
        .agg(
            F.sum("count").alias("transition_count"),
            (F.sum(F.col("count") * F.col("surprise")) / F.sum("count")).alias(
                "rarity"
            ),
            F.max("surprise").alias("worst_step"),
        )
    )


def detect_unusual_account_days(trail: DataFrame, legacy: DataFrame) -> DataFrame:
    """Rank account-days by how far they deviate from the account's history and from other accounts.

    Each facet (hour, host, action, object, schema) is scored by the Kullback-Leibler divergence of the day's
    distribution from the account's historical one, smoothed with a peer prior. Values that are new to the account
    and rare among its peers therefore score highest. Scores are down-weighted when the day or the history has few
    events. `main_facet` and `main_value` identify the most overrepresented value.
    """
    history = trail.unionByName(
        get_legacy_only_events(trail, legacy), allowMissingColumns=True
    )
    usage = materialize(_daily_usage(history))
    count = F.col("count")
    is_facet = {name: F.col("facet") == name for name in FACETS}

    # The divergence sums ln(count / baseline) over a day's values; both are normalised by their totals later.
    baselines = usage.withColumn(
        "past", _sum_over_prior_days("count", "dbusername", "facet", "value")
    )
    log_ratio = F.ln(count / (F.col("past") + _PEER_WEIGHT * F.col("peer_share")))
    # Decimal sums are order-independent, which keeps the ranks deterministic across runs.
    kl_term = (count * log_ratio).cast("decimal(24, 9)")
    account_days = (
        baselines.join(_peer_shares(usage), ["facet", "value"])
        .groupBy("dbusername", "event_day")
        .agg(
            *(
                F.sum(F.when(is_facet[name], count)).alias(f"{name}_total")
                for name in FACETS
            ),
            *(
                F.sum(F.when(is_facet[name], kl_term))
                .cast("double")
                .alias(f"{name}_excess")
                for name in FACETS
            ),
            F.max(F.struct(log_ratio, "facet", "value")).alias("main"),
        )
    )
    scores = {f"{name}_score": _divergence(name) for name in FACETS}
    scored = account_days.select(
        "dbusername",
        "event_day",
        F.col("hour_total").alias("event_count"),
        _sum_over_prior_days("hour_total", "dbusername").alias("past_event_count"),
        *(score.alias(name) for name, score in scores.items()),
        F.col("main.facet").alias("main_facet"),
        F.col("main.value").alias("main_value"),
    ).withColumn("score", F.expr(" + ".join(scores)))
    return number_rows(
        scored, [F.desc("score"), F.asc("dbusername"), F.asc("event_day")], "day_rank"
    )


def _sum_over_prior_days(column: Column | str, *keys: str) -> Column:
    """Sum `column` over all prior days, partitioned by `keys`. Assumes one row per calendar day in each partition."""
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("event_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(prior_days), F.lit(0))


def _divergence(facet: str) -> Column:
    total = F.col(f"{facet}_total")
    past_total = _sum_over_prior_days(f"{facet}_total", "dbusername")
    divergence = F.col(f"{facet}_excess") / total + F.ln(
        (past_total + _PEER_WEIGHT) / total
    )
    weight = (
        total
        / (total + _EVIDENCE_HALF_SATURATION)
        * (past_total + 1)
        / (past_total + 1 + _EVIDENCE_HALF_SATURATION)
    )
    if facet in _PARTIAL_FACETS:
        observed_days = _sum_over_prior_days(
            total.isNotNull().cast("int"), "dbusername"
        )
        weight *= observed_days / (observed_days + _WARM_UP_DAYS)
    return F.coalesce(weight * divergence, F.lit(0.0))


def _daily_usage(history: DataFrame) -> DataFrame:
    events = history.select(
        "dbusername",
        event_day().alias("event_day"),
        F.hour("event_timestamp").cast("string").alias("hour"),
        ascii_lower("userhost").alias("host"),
        F.col("action_name").alias("action"),
        F.col("obj_name").alias("object"),
        F.col("object_schema").alias("schema"),
    )
    facet_values = events.unpivot(
        ["dbusername", "event_day"], list(FACETS), "facet", "value"
    ).dropna()
    return facet_values.groupBy(facet_values.columns).count()


def _peer_shares(usage: DataFrame) -> DataFrame:
    """Compute each value's share of its facet, counting distinct accounts so high-volume ones do not dominate."""
    user_counts = stage(
        usage.groupBy("facet", "value").agg(
            F.count_distinct("dbusername").alias("users")
        )
    )
    facet_totals = user_counts.groupBy("facet").agg(F.sum("users").alias("all_users"))
    # Safe to broadcast: there is only one row per facet.
    shares = user_counts.join(F.broadcast(facet_totals), "facet")
    return join_side(
        shares.selectExpr("facet", "value", "users / all_users AS peer_share")
    )
