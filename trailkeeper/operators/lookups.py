"""Queries over stored rows: key lookups, latest records and distinct values."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.functions.times import (
    epoch_micros,
    parse_timestamp_12h,
    parse_timestamp_24h,
    time_literal,
)
from trailkeeper.layouts import SQL_TEXT_JOIN_KEY
from trailkeeper.operators.admission import high_water_mark
from trailkeeper.operators.enrich import select_sql_text
from trailkeeper.operators.joins import Reach, left_join_spread
from trailkeeper.operators.ordering import (
    first_row_per_key,
    newest_first,
    sort_newest_first,
    top_n_per_key,
)
from trailkeeper.operators.paging import PAGE_SIZE
from trailkeeper.workspace import join_side, create_small_dataframe

# Case- and accent-insensitive, matching the key-checked replica's database.
CI_AI_COLLATION = "UNICODE_CI_AI"

# Columns whose distinct values populate selection lists.
DISTINCT_VALUE_COLUMNS = ("os_username", "action_name")

LOOKUPS = ("session", "moment", "newest", "columns")


def list_columns(data_dictionary: DataFrame, table_name: str) -> DataFrame:
    """Return a table's column names, once for each owner that has the table."""
    return data_dictionary.filter(F.col("table_name") == table_name).select(
        "column_name"
    )


def distinct_values(
    replica: DataFrame, column: str, collation: str | None = None
) -> DataFrame:
    """Return the distinct values of `column`, including null. Among values equal under `collation`, keep the min."""
    values = replica.select(column).distinct()
    if collation is None:
        return values
    groups = values.groupBy(F.collate(column, collation).alias("_folded"))
    return groups.agg(F.min(column).alias(column)).drop("_folded")


def distinct_os_usernames(
    replica: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return the distinct operating system usernames in the replica."""
    return distinct_values(replica, "os_username", collation)


def distinct_action_names(
    replica: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return the distinct action names in the replica."""
    return distinct_values(replica, "action_name", collation)


def value_lists(replica: DataFrame, collation: str | None = None) -> DataFrame:
    """Return the distinct users and actions together as `list_name`, `list_value` rows."""
    users, actions = (
        distinct_values(replica, column, collation)
        .select(F.lit(column), column)
        .toDF("list_name", "list_value")
        for column in DISTINCT_VALUE_COLUMNS
    )
    return users.union(actions)


def latest_record(replica: DataFrame) -> DataFrame:
    """Return the first row in newest-first order, if any, with the `high_water_mark`, which ignores null timestamps."""
    timestamp = F.col("event_timestamp")
    watermark = time_literal(high_water_mark(replica))
    candidates = replica.filter(timestamp.isNull() | (timestamp == watermark))
    return (
        sort_newest_first(candidates).limit(1).withColumn("high_water_mark", watermark)
    )


def newest_per_user_action(replica: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the latest `size` events per user and action, with the rank within each group in `place`."""
    return top_n_per_key(
        replica, DISTINCT_VALUE_COLUMNS, newest_first(replica.columns), size, "place"
    )


def lookup_by_key(df: DataFrame, key: str, value: Any) -> DataFrame:
    """Return the latest row whose `key` equals `value`, if any. Pass timestamps as `time_literal(...)`."""
    return sort_newest_first(df.filter(F.col(key) == value)).limit(1)


def parse_request_times(requests: DataFrame) -> DataFrame:
    """Parse `event_time` into `parsed_time` and set `time_form` to `24h`, `12h`, `missing` or `invalid`."""
    raw_time = F.col("event_time")
    parsed = requests.withColumn(
        "parsed_time",
        F.coalesce(parse_timestamp_24h(raw_time), parse_timestamp_12h(raw_time)),
    )
    time_format = (
        F.when(raw_time.isNull(), "missing")
        .when(F.col("parsed_time").isNull(), "invalid")
        .when(raw_time.endswith("M"), "12h")
        .otherwise("24h")
    )
    return parsed.withColumn("time_form", time_format)


def get_request_timestamps(requests: DataFrame) -> DataFrame:
    """Return each request's ID, session and `event_timestamp`, which is null if the time is missing or invalid."""
    return parse_request_times(requests).selectExpr(
        "request_id", "sessionid", "parsed_time AS event_timestamp"
    )


def lookup_sql_text(base: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the user and SQL text of every base row matching a request's session and exact timestamp.

    A large store is first pruned to the requested timestamps, so little unmatched text is shuffled.
    """
    request_keys = get_request_timestamps(requests)
    sql_texts = select_sql_text(Reach(request_keys).at_times(base), "os_user")
    return request_keys.join(sql_texts, list(SQL_TEXT_JOIN_KEY)).select(
        "request_id", *sql_texts.columns
    )


def lookup_replica_rows(replica: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the latest replica row by session, by UUID and by timestamp: three lookups per request.

    The replica is first deduplicated to one row per requested key, which avoids join fan-out when many
    requests target a busy session.
    """
    request_keys = parse_request_times(requests).select(
        "request_id", _explode_lookup_keys("parsed_time")
    )
    replica_keys = replica.select(
        F.col("uuid").alias("stored_uuid"),
        F.col("event_timestamp").alias("stored_timestamp"),
        _explode_lookup_keys("event_timestamp"),
    )
    join_keys = ["probe", "key"]
    matches = replica_keys.join(
        join_side(request_keys.select(join_keys).distinct()), join_keys, "left_semi"
    )
    latest = first_row_per_key(
        matches, join_keys, [F.desc_nulls_first("stored_timestamp"), "stored_uuid"]
    )
    joined = left_join_spread(request_keys, join_side(latest), join_keys)
    return joined.select("request_id", "probe", "stored_uuid", "stored_timestamp")


def _explode_lookup_keys(time_column: str) -> Column:
    keys: Mapping[str, Column] = {
        "sessionid": F.col("sessionid"),
        "uuid": F.col("uuid"),
        "event_timestamp": epoch_micros(time_column),
    }
    pairs = [
        F.struct(F.lit(name).alias("probe"), key.cast("string").alias("key"))
        for name, key in keys.items()
    ]
    return F.inline(F.array(*pairs))


def look_up(
    name: str, replica: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Run one of `LOOKUPS` against a replica with either schema.

    `session` returns the latest row for each request's session, and `moment` every row matching its session and
    exact timestamp. `newest` returns the latest row overall, and `columns` lists each `column_name`.
    """
    order = newest_first(replica.columns, first=("sessionid", "entry_id", "sql_text"))
    if name == "columns":
        return create_small_dataframe(
            replica.sparkSession,
            [(column,) for column in replica.columns],
            "column_name string",
        )
    if name == "newest":
        return replica.orderBy(order).limit(1)
    if name not in LOOKUPS:
        raise ValueError(f"unknown lookup {name!r}; choose from {', '.join(LOOKUPS)}")
    if requests is None:
        raise ValueError(f"the lookup {name!r} needs requests")

    join_keys = ["sessionid"] if name == "session" else list(SQL_TEXT_JOIN_KEY)
    session_id = F.col("sessionid").cast(replica.schema["sessionid"].dataType)
    request_keys = (
        get_request_timestamps(requests)
        .withColumn("sessionid", session_id)
        .select("request_id", *join_keys)
    )
    matches = replica.join(
        join_side(request_keys.select(join_keys).distinct()), join_keys, "left_semi"
    )
    results = join_side(
        first_row_per_key(matches, join_keys, order) if name == "session" else matches,
        long_text=True,
    )
    return (
        left_join_spread(request_keys, results, join_keys)
        .filter("_matched")
        .select("request_id", *replica.columns)
    )
