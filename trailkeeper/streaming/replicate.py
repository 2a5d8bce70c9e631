"""Streaming replication. The policy is applied to every incoming row, not just the latest page."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailkeeper.functions.text import clean_text, text_prefix
from trailkeeper.layouts import MYSQL_REPLICA, SQL_TEXT_JOIN_KEY
from trailkeeper.operators.admission import millisecond_key, session_key
from trailkeeper.operators.enrich import attach_sql_text, select_sql_text
from trailkeeper.operators.joins import BUCKETED_JOIN_CONF, Reach
from trailkeeper.replication.policies import (
    CONCURRENT_WRITERS_CONF,
    build_routed_batch,
    sync_by_session,
    sync_by_timestamp,
    mark_unranked,
)
from trailkeeper.sources.table import WriteStep, Table
from trailkeeper.streaming.databases import JournaledReplica
from trailkeeper.streaming.periods import PeriodTable
from trailkeeper.streaming.runner import compact_appends, start_stream
from trailkeeper.workspace import is_broadcastable, materialize

# The base store, or a function that reloads it for each micro-batch to pick up new files.
BaseStore = DataFrame | Callable[[], DataFrame]

# A file-based or database replica with key checks.
Replica = Table | JournaledReplica


def stream_by_session(
    trail: DataFrame,
    base: BaseStore,
    target: Replica,
    quarantine: Table,
    interval: str | None = "5 minutes",
) -> StreamingQuery:
    """Replicate one event for each new session. See `sync_by_session`."""
    return _stream_policy(
        sync_by_session, session_key(), trail, base, target, quarantine, interval
    )


def stream_by_timestamp(
    trail: DataFrame,
    base: BaseStore,
    target: Replica,
    quarantine: Table,
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Replicate one event for each new millisecond timestamp. See `sync_by_timestamp`."""
    return _stream_policy(
        sync_by_timestamp, millisecond_key(), trail, base, target, quarantine, interval
    )


def _stream_policy(
    policy: Callable[[DataFrame, Replica, Table, Reach], DataFrame],
    key: Column,
    trail: DataFrame,
    base: BaseStore,
    target: Replica,
    quarantine: Table,
    interval: str | None,
) -> StreamingQuery:
    tables_to_compact = [quarantine]
    if isinstance(target, Table):
        target.layout = target.layout or MYSQL_REPLICA
        tables_to_compact.append(target)

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        # Micro-batches run in the stream's cloned session, so this does not affect the caller's configuration.
        batch_df.sparkSession.conf.set(*CONCURRENT_WRITERS_CONF)
        batch_scope = Reach(batch_df)
        ranked_df = build_routed_batch(
            batch_df, _get_candidate_sql_texts(batch_scope, base), key
        )
        policy(
            ranked_df,
            target.once(step),
            quarantine.once(step),
            batch_scope.over(ranked_df),
        )
        compact_appends(step, *tables_to_compact)

    return start_stream(trail, process_batch, target.create(), interval)


def stream_append_all(
    trail: DataFrame, base: BaseStore, target: Table, interval: str | None = "1 minute"
) -> StreamingQuery:
    """Append every incoming event exactly once, with cleaned SQL text, to a new table or a page-appended replica."""

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        events_df = attach_sql_text(
            batch_df, _get_join_candidates(Reach(batch_df), base)
        )
        target.once(step).append(
            mark_unranked(events_df).withColumn("sql_text", clean_text("sql_text"))
        )
        compact_appends(step, target)

    target.layout = (
        target.layout or trail.withColumn("sql_text", F.lit("")).schema.toNullable()
    )
    return start_stream(trail, process_batch, target.create(), interval)


def _get_join_candidates(batch_scope: Reach, other_side: BaseStore) -> DataFrame:
    """Prune the other side of the SQL text join to rows whose timestamps can match the micro-batch."""
    return batch_scope.at_times(
        other_side if isinstance(other_side, DataFrame) else other_side()
    )


def _get_candidate_sql_texts(batch_scope: Reach, base: BaseStore) -> DataFrame:
    """Return a micro-batch's join candidates from the base store.

    If they are too large to broadcast, they are materialized so hot key detection and the join share one scan.
    """
    candidates_df = _get_join_candidates(batch_scope, base)
    texts_df = select_sql_text(candidates_df)
    return candidates_df if is_broadcastable(texts_df) else materialize(texts_df)


def stream_attach_text(
    trail: DataFrame,
    base: DataFrame,
    target: PeriodTable,
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain `attach_sql_text` in `target` as a stream-stream join. Events and SQL texts may arrive in any order.

    Both streams are stored in a state table partitioned by period. Each micro-batch adds the join results that have
    a new row on either side. Matched rows are final; only unmatched rows, partitioned separately, are rewritten.
    A new event is shuffled only once: the join clusters its output by period, and the state write skips rebalancing.

    Every action on a micro-batch reads all columns of both streams. It is therefore read once, to write the state
    files, and the join reads only the side and columns it needs from those files.
    """
    event_time = "event_timestamp"
    join_key = list(SQL_TEXT_JOIN_KEY)
    texts_df = base.dropna(subset=join_key).select(
        *join_key, text_prefix("sql_text").alias("sql_text")
    )
    stream_df = trail.withColumn("is_event", F.lit(True)).unionByName(
        texts_df.withColumn("is_event", F.lit(False)), True
    )
    join_state = target.beside("arrived").create(stream_df, event_time)
    target.table.partition_by = ["period", "matched"]
    target.create(
        trail.withColumns({"sql_text": F.lit(""), "matched": F.lit(True)}), event_time
    )

    def split_events_and_texts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter("is_event").select(trail.columns), df.filter(
            "NOT is_event"
        ).select(texts_df.columns)

    def get_stored_candidates(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        # Materialize large inputs, or counting, sampling and joining the candidates would each repeat the scan.
        candidates_df = _get_join_candidates(Reach(new_df), stored_df)
        return (
            candidates_df if is_broadcastable(stored_df) else materialize(candidates_df)
        )

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        # Micro-batches run in the stream's cloned session, so this does not affect the caller's configuration.
        batch_df.sparkSession.conf.set(*BUCKETED_JOIN_CONF)
        state_table = Table(batch_df.sparkSession, join_state.table.path).once(step)
        if state_table.has_taken_step():
            return
        state_version = state_table.version()
        staged_folders = state_table.write(
            join_state.with_period(batch_df, event_time), gather=False
        )
        # Spark underestimates the size of the stored texts, so base the broadcast decision on their source.
        can_broadcast_texts = is_broadcastable(batch_df.select(texts_df.columns))

        def join_texts(
            events_df: DataFrame, candidates_df: DataFrame, row_counts: dict
        ) -> DataFrame:
            candidates_df = (
                candidates_df if can_broadcast_texts else candidates_df.hint("merge")
            )
            return attach_sql_text(
                events_df,
                candidates_df,
                flag_matches=True,
                bucket=target.bucket(row_counts, event_time, join_key),
            )

        new_df = state_table.read(staged_folders)
        row_counts = target.sizes_of(new_df, event_time)
        (new_events_df, new_texts_df), (stored_events_df, stored_texts_df) = (
            split_events_and_texts(new_df),
            split_events_and_texts(join_state.read(row_counts)),
        )
        unmatched_folders = target.table.folders(period=row_counts, matched=["false"])
        unmatched_df = target.table.read(unmatched_folders).select(
            *trail.columns, F.lit(True).alias("_waiting")
        )
        rejoin_df = (
            get_stored_candidates(new_texts_df, stored_events_df)
            .withColumn("_waiting", F.lit(False))
            .union(unmatched_df)
        )
        new_results_df = join_texts(
            new_events_df,
            new_texts_df.union(get_stored_candidates(new_events_df, stored_texts_df)),
            row_counts,
        )
        # Add new matches for stored events, and keep an unmatched row only if it still has no match.
        updated_results_df = join_texts(
            rejoin_df, new_texts_df, target.sizes_of(rejoin_df, event_time)
        ).filter("matched != _waiting")
        results_df = new_results_df.unionByName(updated_results_df.drop("_waiting"))
        # Commit the target first, so a retried micro-batch does not find its own rows in the join state.
        target.table.once(step).replace(
            target.with_period(results_df, event_time), unmatched_folders, gather=False
        )
        state_table.commit(add=staged_folders, after=state_version)

    return start_stream(stream_df, process_batch, target.table, interval)
