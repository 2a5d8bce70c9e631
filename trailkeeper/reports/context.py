"""Context for an audit record: neighbouring events in its session, and its SQL bind values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.layouts import SQL_TEXT_JOIN_KEY
from trailkeeper.operators.enrich import min_sql_text_per_key
from trailkeeper.operators.joins import Reach, left_join_spread
from trailkeeper.operators.lookups import get_request_timestamps
from trailkeeper.operators.ordering import ascending
from trailkeeper.operators.sequences import time_chunk, with_running_aggregates
from trailkeeper.workspace import join_side, stage

_EVENT_COLUMNS = ("event_timestamp", "entry_id", "action_name", "return_code")
_RECORD_COLUMNS = (
    "sessionid",
    "entry_id",
    "event_timestamp",
    "dbusername",
    "action_name",
    "object_schema",
    "object_name",
)

# Matches the header before each bind value: its position and length in characters, e.g. ` #1(4):`.
_BIND_HEADER_PATTERN = r"\A *+#([0-9]{1,9})\(([0-9]{1,9})\):"


def events_around_requests(
    requests: DataFrame, trail: DataFrame, base: DataFrame, count: int = 5
) -> DataFrame:
    """Return the last `count` distinct session events before each request's timestamp, and the first `count` at or after it.

    `place` counts back from -1 and forward from 1. Requests and events are unioned into one timeline per session and
    numbered, so each request joins only to its neighbouring events, regardless of session length.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    request_times = get_request_timestamps(requests).dropna(
        subset=list(SQL_TEXT_JOIN_KEY)
    )
    events = (
        Reach(request_times)
        .by_key(trail, F.col("sessionid"))
        .dropna(subset=list(SQL_TEXT_JOIN_KEY))
    )
    timeline = (
        events.select("sessionid", *_EVENT_COLUMNS)
        .distinct()
        .withColumn("is_event", F.lit(1))
    )
    timeline = timeline.unionByName(
        request_times.withColumn("is_event", F.lit(0)), allowMissingColumns=True
    )
    sort_order = ascending(["is_event", *_EVENT_COLUMNS], first=["event_timestamp"])
    chunk = time_chunk("event_timestamp")
    numbered = with_running_aggregates(
        timeline, ["sessionid"], sort_order, chunk, number=(F.sum, F.col("is_event"))
    )
    numbered = stage(numbered.fillna({"number": 0}))

    lookup_keys = numbered.filter("is_event = 0").withColumn(
        "step", F.explode(F.sequence(F.lit(-count), F.lit(count - 1)))
    )
    lookup_keys = lookup_keys.selectExpr(
        "request_id",
        "step + int(step >= 0) AS place",
        "sessionid",
        "number + step AS number",
    )
    numbered_events = numbered.filter("is_event = 1").select(
        "sessionid", "number", *_EVENT_COLUMNS
    )
    matched = stage(
        left_join_spread(lookup_keys, numbered_events, ["number", "sessionid"])
        .filter("_matched")
        .drop("_matched")
    )
    texts = join_side(
        min_sql_text_per_key(Reach(matched).at_times(base)), long_text=True
    )
    return left_join_spread(matched, texts, SQL_TEXT_JOIN_KEY).select(
        "request_id", "place", "sessionid", *_EVENT_COLUMNS, "sql_text"
    )


def unpack_bind_values(records: DataFrame) -> DataFrame:
    """Explode the `sql_binds` of full audit records into one row per value, with `item_no` and `bind_position`.

    Values are length-prefixed and may contain text that looks like another header. A string that cannot be
    fully parsed produces a single row with `well_formed` set to false.
    """

    def parse_next_bind(state: Column, _: Column) -> Column:
        header, position, length = (
            F.regexp_extract(state["rest"], _BIND_HEADER_PATTERN, group)
            for group in range(3)
        )
        start = F.length(header) + 1
        length = length.try_cast("int")
        item = F.struct(
            position.try_cast("int").alias("position"),
            state["rest"].substr(start, length).alias("value"),
        )
        rest = F.substr(state["rest"], start + length)
        next_state = F.struct(
            rest.alias("rest"), F.array_append(state["items"], item).alias("items")
        )
        return F.when(
            start + length - 1 <= F.length(state["rest"]), next_state
        ).otherwise(state)

    empty_items = F.array().cast("array<struct<position: int, value: string>>")
    items = F.aggregate(
        F.array_repeat(F.lit(0), F.regexp_count("sql_binds", F.lit(r"\):"))),
        F.struct(F.col("sql_binds").alias("rest"), empty_items.alias("items")),
        parse_next_bind,
        lambda state: F.when(F.trim(state["rest"]) == "", state["items"]),
    )
    exploded = records.filter(F.col("sql_binds") != "").select(
        *_RECORD_COLUMNS, F.posexplode_outer(items).alias("n", "item")
    )
    return exploded.select(
        *_RECORD_COLUMNS,
        (F.col("n") + 1).alias("item_no"),
        F.col("item.position").alias("bind_position"),
        F.col("item.value").alias("bind_value"),
        F.isnotnull("n").alias("well_formed"),
    )
