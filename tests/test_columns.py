import uuid

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import at, to_multiset, column, make_event, frame
from trailkeeper import layouts
from trailkeeper.operators import columns
from trailkeeper.sources.replicas import (
    append_by_name,
    append_columns,
    append_matching_columns,
    create_replica,
)


def test_project_core_ignores_column_case_and_order(spark):
    wide_df = frame(spark, layouts.WIDE, [make_event(1, at(), role="R")])
    uppercase_df = wide_df.select(wide_df.columns[::-1]).toDF(
        *(name.upper() for name in wide_df.columns[::-1])
    )
    core_df = columns.project_core(uppercase_df)
    assert core_df.schema == layouts.TRAIL
    assert to_multiset(core_df, "sessionid", "event_timestamp") == {(1, at()): 1}


def test_conform_casts_types_and_enforces_max_length(spark):
    def conform_event(host):
        df = frame(
            spark, layouts.PG_REPLICA, [make_event(12, at(), userhost=host, rnum=3)]
        )
        return columns.conform(
            columns.with_uuid(df), layouts.MYSQL_REPLICA, layouts.MYSQL_MAX_LENGTHS
        )

    assert to_multiset(conform_event("h" * 50), "sessionid", "rnum") == {("12", 3): 1}
    with pytest.raises(SparkRuntimeException, match="too long for column userhost"):
        conform_event("h" * 51).collect()


def test_with_uuid_generates_unique_v4_uuids(spark):
    uuids = column(columns.with_uuid(spark.range(0, 500, 1, 5)), "uuid")
    assert len(set(uuids)) == 500
    assert {uuid.UUID(value).version for value in uuids} == {4}


def test_appends_resolve_columns_by_name(spark, tmp_path):
    target = create_replica(spark, str(tmp_path), layouts.PG_REPLICA)
    df = spark.sql("SELECT 101L AS RN, 1L AS rnum, 'x' AS stray")
    assert to_multiset(
        append_columns(df, target, ["RN", "rnum"]), "rnum", "rn", "sessionid"
    ) == {(1, 101, None): 1}
    with pytest.raises(ValueError, match="no column stray"):
        append_by_name(df, target)
    with pytest.raises(ValueError, match="no column audit_type"):
        target.append(df)


def test_append_to_wide_archive_fills_missing_columns_with_nulls(spark, tmp_path):
    archive = create_replica(spark, str(tmp_path), layouts.WIDE)
    append_matching_columns(
        frame(
            spark, layouts.PG_REPLICA, [make_event(1, at(), sql_text="COMMIT", rn=1)]
        ),
        archive,
    )
    append_matching_columns(
        frame(spark, layouts.WIDE, [make_event(2, at(), current_user="ANA")]), archive
    )
    assert len(archive.read().columns) == 105
    assert set(
        to_multiset(archive.read(), "sessionid", "sql_text", "current_user")
    ) == {(1, "COMMIT", None), (2, None, "ANA")}
