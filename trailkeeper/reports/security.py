"""Security reports on failed logons, account locks, role grants and account-to-host relationships."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.functions.text import ascii_lower
from trailkeeper.functions.times import event_day, floor_time
from trailkeeper.functions.values import is_failure
from trailkeeper.operators.graphs import connected_components, shortest_paths
from trailkeeper.operators.sequences import (
    time_chunk,
    with_running_aggregates,
    with_lag_columns,
)
from trailkeeper.workspace import join_side, stage

_UTC_COLUMN = "event_timestamp_utc"
_GRANT_KEY = ("grantee", "role_name")


def failed_logon_bursts(
    trail_df: DataFrame,
    max_gap: timedelta = timedelta(minutes=5),
    min_failures: int = 5,
) -> DataFrame:
    """Find each account's bursts of failed logons and flag those followed by a success.

    A burst has at least `min_failures` failures, at most `max_gap` apart. Failures in a time bucket of length
    `max_gap` always share a burst, so bursts are built from per-bucket aggregates. This limits the window
    partition of an account under attack to one row per bucket.
    """
    event_time = F.col(_UTC_COLUMN)
    failed = is_failure()
    logons_df = trail_df.filter(F.col("action_name") == "LOGON").dropna(
        subset=["dbusername", "return_code", _UTC_COLUMN]
    )
    host_stats_df = (
        logons_df.filter(failed)
        .distinct()
        .union(logons_df.filter(~failed))
        .groupBy(
            "dbusername",
            floor_time(event_time, max_gap).alias("slot"),
            F.when(failed, F.col("userhost")).alias("host"),
        )
        .agg(
            F.count_if(failed).alias("failures"),
            F.min(F.when(failed, event_time)).alias("first_failure"),
            F.max(F.when(failed, event_time)).alias("last_failure"),
            F.min(F.when(~failed, event_time)).alias("first_success"),
            F.max(F.when(~failed, event_time)).alias("last_success"),
        )
        .transform(stage)
    )
    return (
        host_stats_df.filter("failures > 0")
        .join(_bursts_by_slot(host_stats_df, max_gap), ["dbusername", "slot"])
        .groupBy("dbusername", "started_at")
        .agg(
            F.max("last_failure").alias("ended_at"),
            F.sum("failures").alias("failure_count"),
            F.count_distinct("host").alias("host_count"),
            F.max_by("success_follows", "slot").alias("then_succeeded"),
        )
        .filter(F.col("failure_count") >= min_failures)
    )


def _bursts_by_slot(host_stats_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return each time bucket's burst start and whether a success follows its last failure within `max_gap`."""
    buckets_df = host_stats_df.groupBy("dbusername", "slot").agg(
        *(F.min(name).alias(name) for name in ("first_failure", "first_success")),
        *(F.max(name).alias(name) for name in ("last_failure", "last_success")),
    )
    account_window = Window.partitionBy("dbusername").orderBy("slot")
    first_failure = F.col("first_failure")
    last_failure = F.col("last_failure")
    continues_burst = F.coalesce(
        first_failure <= F.lag(last_failure).over(account_window) + max_gap,
        F.lit(False),
    )
    success_follows = (F.col("last_success") > last_failure) | (
        F.lead("first_success").over(account_window) <= last_failure + max_gap
    )
    return buckets_df.withColumns(
        {"start": F.when(~continues_burst, first_failure), "follows": success_follows}
    ).select(
        "dbusername",
        "slot",
        F.max("start").over(account_window).alias("started_at"),
        F.coalesce("follows", F.lit(False)).alias("success_follows"),
    )


def refusals_by_machine(trail_df: DataFrame, spraying_threshold: int = 3) -> DataFrame:
    """Count failed logons, targeted accounts and accounts with a later successful logon, per host and UTC day.

    `is_spraying` flags failures on at least `spraying_threshold` accounts, which per-account thresholds would miss.
    """
    event_time = F.col(_UTC_COLUMN)
    failed = is_failure()
    success_follows = F.max(F.when(F.col("return_code") == 0, event_time)) > F.min(
        F.when(failed, event_time)
    )
    return (
        trail_df.filter(F.col("action_name") == "LOGON")
        .dropna(subset=["userhost", "dbusername", _UTC_COLUMN])
        .groupBy(
            ascii_lower("userhost").alias("userhost"),
            event_day(event_time).alias("utc_day"),
            "dbusername",
        )
        .agg(F.count_if(failed).alias("failures"), success_follows.alias("entered"))
        .filter("failures > 0")
        .groupBy("userhost", "utc_day")
        .agg(
            F.count("*").alias("accounts_tried"),
            F.sum("failures").alias("failure_count"),
            F.count_if("entered").alias("accounts_entered"),
        )
        .withColumn("is_spraying", F.col("accounts_tried") >= spraying_threshold)
    )


def account_lock_periods(records_df: DataFrame, trail_df: DataFrame) -> DataFrame:
    """Return each account's lock periods and the number of logon attempts during each.

    Locks, unlocks and logons are merged into one timeline that is segmented at each unlock. A segment containing
    a lock yields a period starting at its first lock. On timestamp ties, a lock sorts before an unlock.
    """
    is_unlock = F.col("sql_text").rlike("(?i)ACCOUNT UNLOCK")
    is_lock = F.col("sql_text").rlike("(?i)ACCOUNT LOCK")
    changes_df = records_df.filter("return_code = 0").select(
        "target_user",
        _UTC_COLUMN,
        F.when(is_unlock, "unlock").when(is_lock, "lock").alias("kind"),
    )
    logons_df = trail_df.filter(F.col("action_name") == "LOGON").select(
        "dbusername", _UTC_COLUMN, F.lit("logon")
    )
    event_type = F.col("kind")
    event_time = F.col(_UTC_COLUMN)
    events_df = (
        changes_df.union(logons_df)
        .dropna()
        .groupBy("target_user", _UTC_COLUMN)
        .agg(
            F.max(F.when(event_type == "lock", event_time)).alias("lock"),
            F.max(F.when(event_type == "unlock", event_time)).alias("unlock"),
            F.count_if(event_type == "logon").alias("logons"),
        )
    )
    timeline_df = with_running_aggregates(
        events_df,
        ["target_user"],
        [_UTC_COLUMN],
        time_chunk(_UTC_COLUMN),
        last_lock=(F.max, F.col("lock")),
        last_unlock=(F.max, F.col("unlock")),
    )
    return (
        timeline_df.filter(
            "lock IS NOT NULL OR coalesce(last_lock > last_unlock, last_lock IS NOT NULL)"
        )
        .groupBy("target_user", "last_unlock")
        .agg(
            F.min("lock").alias("locked_at"),
            F.max("unlock").alias("unlocked_at"),
            F.sum(F.when(F.isnull("unlock"), F.col("logons")).otherwise(0)).alias(
                "logon_attempts"
            ),
        )
        .drop("last_unlock")
    )


def first_seen_user_hosts(
    trail_df: DataFrame, replica_df: DataFrame, legacy_df: DataFrame
) -> DataFrame:
    """Return the account-host pairs that appear in neither the replica nor the legacy trail."""
    known_pairs_df = replica_df.select("dbusername", "userhost").union(
        legacy_df.select("username", "userhost")
    )
    return (
        trail_df.select("dbusername", "userhost", "event_timestamp")
        .unionByName(
            known_pairs_df.withColumn("known", F.lit(True)), allowMissingColumns=True
        )
        .dropna(subset=["dbusername", "userhost"])
        .groupBy("dbusername", ascii_lower("userhost").alias("userhost"))
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.count("*").alias("event_count"),
            F.count("known").alias("known"),
        )
        .filter("known = 0")
        .drop("known")
    )


def dormant_account_wakeups(
    trail_df: DataFrame, legacy_df: DataFrame, idle_days: int = 14
) -> DataFrame:
    """Find the days on which an account became active after at least `idle_days` days with no event in either trail."""
    time_col = "event_timestamp"
    events_df = (
        trail_df.select("dbusername", time_col)
        .union(legacy_df.select("username", "extended_timestamp"))
        .dropna()
    )
    daily_df = events_df.groupBy("dbusername", event_day()).agg(
        F.min(time_col).alias("woke_at"), F.max(time_col).alias("last")
    )
    return (
        daily_df.withColumn(
            "last_active_at",
            F.lag("last").over(Window.partitionBy("dbusername").orderBy("woke_at")),
        )
        .withColumn(
            "idle_days",
            F.datediff(event_day("woke_at"), event_day("last_active_at")) - 1,
        )
        .filter(F.col("idle_days") >= idle_days)
        .select("dbusername", "last_active_at", "woke_at", "idle_days")
    )


def _role_changes(records_df: DataFrame) -> DataFrame:
    """Return the successful role grants and revokes."""
    return (
        records_df.filter("action_name IN ('GRANT', 'REVOKE') AND return_code = 0")
        .selectExpr(
            "target_user AS grantee",
            "role AS role_name",
            f"{_UTC_COLUMN} AS time",
            "action_name = 'GRANT' AS grants",
        )
        .dropna()
    )


def short_lived_grants(
    records_df: DataFrame, max_duration: timedelta = timedelta(days=1)
) -> DataFrame:
    """Find roles revoked within `max_duration` of their latest grant, which periodic checks would miss.

    Each revoke is paired with the preceding change. On timestamp ties, the grant sorts first.
    """
    changes_df = _role_changes(records_df).distinct()
    order_by = ["time", F.desc("grants")]
    lagged_df = with_lag_columns(
        changes_df,
        _GRANT_KEY,
        order_by,
        time_chunk("time"),
        granted_at="time",
        was_granted="grants",
    )
    return (
        lagged_df.filter("was_granted AND NOT grants")
        .select(*_GRANT_KEY, "granted_at", F.col("time").alias("revoked_at"))
        .filter(F.col("revoked_at") <= F.col("granted_at") + max_duration)
    )


def direct_roles(records_df: DataFrame) -> DataFrame:
    """Return the (`grantee`, `role_name`) pairs whose latest change is a grant. Revokes take precedence on ties."""
    return (
        _role_changes(records_df)
        .groupBy(*_GRANT_KEY)
        .agg(
            F.max("time").alias("changed_at"),
            F.max(F.when(~F.col("grants"), F.col("time"))).alias("revoked_at"),
        )
        .filter("NOT changed_at <=> revoked_at")
        .select(*_GRANT_KEY)
    )


def effective_roles(records_df: DataFrame) -> DataFrame:
    """Return each grantee's direct and inherited roles, with the length of the shortest grant path as `hops`."""
    return shortest_paths(direct_roles(records_df).toDF("source", "target")).toDF(
        "grantee", "role_name", "hops"
    )


def find_account_host_components(trail_df: DataFrame) -> DataFrame:
    """Find connected components of accounts and hosts linked by successful events, labelled by minimum account name."""
    successful_df = trail_df.filter("return_code = 0").dropna(
        subset=["dbusername", "userhost"]
    )
    # Prefix node IDs so that an account and a host with the same name do not collide.
    edges_df = successful_df.select(
        F.concat(F.lit("a"), "dbusername"),
        F.concat(F.lit("h"), ascii_lower("userhost")),
    )
    nodes_df = stage(connected_components(edges_df.toDF("source", "target")))
    is_account = F.col("node").startswith("a")
    node_name = F.substr("node", F.lit(2))
    components_df = nodes_df.groupBy("component").agg(
        F.min(F.when(is_account, node_name)).alias("group_name"),
        F.count_if(is_account).alias("account_count"),
        F.count_if(~is_account).alias("host_count"),
    )
    node_kind = F.when(is_account, "account").otherwise("host")
    members_df = nodes_df.select(
        node_kind.alias("node_kind"), node_name.alias("node_name"), "component"
    )
    return members_df.join(join_side(components_df), "component").drop("component")
