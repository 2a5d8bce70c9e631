import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, column, make_event, frame, write_parquet
from trailkeeper import layouts
from trailkeeper.sources.json_lines import export_json
from trailkeeper.sources.table import WriteStep, Table
from trailkeeper.workspace import (
    new_workspace_path,
    get_shared_root,
    create_small_dataframe,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def reopen_table(table):
    return Table(table.spark, table.path)


def test_appends_accumulate_with_snapshot_isolation(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    assert column(table.append(spark.range(1, 3)), "id") == [1, 2]
    assert column(reopen_table(table).read(), "id") == [0, 1, 1, 2]
    assert column(snapshot_df, "id") == [0, 1]


def test_table_can_be_overwritten_from_itself(spark, table):
    table.append(spark.range(4))
    table.replace(table.read().filter("id > 1"))
    assert column(table.read(), "id") == [2, 3]
    assert len(table.unused_locations()) == 1


def test_failed_write_raises_and_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(0, 40, 1, 4).filter(
                F.assert_true(F.col("id") < 35, "broken row").isNull()
            )
        )
    assert column(reopen_table(table).read(), "id") == [0, 1]


def test_write_steps_are_idempotent(spark, table):
    for step in [
        WriteStep("a", 0),
        WriteStep("a", 0),
        WriteStep("a", 1),
        WriteStep("b", 0),
        WriteStep("a", 1),
    ]:
        reopen_table(table).once(step).append(spark.range(1))
    assert table.read().count() == 3


def test_commit_detects_concurrent_write(spark, table):
    table.append(spark.range(1))
    base_version = table.version()
    reopen_table(table).append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(drop=base_version.folders, after=base_version)
    assert table.read().count() == 2


def test_reopened_table_resolves_latest_version(spark, table):
    table.append(spark.range(1))
    for version_number in range(2, 23):
        table.commit(progress={"at": version_number})
        assert reopen_table(table).version().progress == {"at": version_number}


def test_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    first_day = date(2025, 10, 1)
    second_day = date(2025, 10, 2)
    table = Table(spark, str(tmp_path), partition_by=["day"])
    table.replace_partitions(
        create_small_dataframe(
            spark, [(first_day, 1), (second_day, 2), (None, 3)], "day date, n int"
        )
    )
    table.replace_partitions(
        create_small_dataframe(spark, [(second_day, 4), (None, 5)], "day date, n int")
    )
    assert to_multiset(reopen_table(table).read()) == {
        (first_day, 1): 1,
        (second_day, 4): 1,
        (None, 5): 1,
    }
    assert column(table.read(table.folders(day=[None, first_day])), "n") == [1, 5]


def test_seeded_table_does_not_modify_seed_file(spark, tmp_path):
    seed_path = Path(
        write_parquet(
            tmp_path / "seed" / "rows.parquet", layouts.TRAIL, [make_event(1, at())]
        )
    )
    original_bytes = seed_path.read_bytes()
    table = (
        Table(spark, str(tmp_path / "copy"), layouts.TRAIL)
        .create(str(seed_path))
        .create(str(seed_path))
    )
    assert table.read().count() == 1
    table.replace(frame(spark, layouts.TRAIL))
    assert table.read().count() == 0
    assert [path.read_bytes() for path in seed_path.parent.iterdir()] == [
        original_bytes
    ]


def test_create_rejects_directory_with_plain_parquet_files(spark, tmp_path):
    write_parquet(tmp_path / "rows.parquet", layouts.TRAIL, [make_event(1, at())])
    with pytest.raises(ValueError, match="plain files"):
        Table(spark, str(tmp_path), layouts.TRAIL).create()


def test_missing_table_or_schema_mismatch_raises(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="another layout"):
        Table(spark, table.path, layouts.TRAIL).create()


def test_export_includes_null_fields_and_overwrites_on_rerun(spark, tmp_path):
    export_json(
        frame(spark, layouts.PG_REPLICA, [make_event(1, at())] * 2), str(tmp_path)
    )
    row = make_event(2**63 - 1, at(), sql_text='"é"\0\r\n')
    export_json(frame(spark, layouts.PG_REPLICA, [row]), str(tmp_path))
    assert spark.read.json(str(tmp_path)).count() == 1
    [line] = [
        line
        for path in tmp_path.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    expected_timestamp = "2025-10-07T12:00:00.000000"
    assert json.loads(line) == dict.fromkeys(
        layouts.PG_REPLICA.names
    ) | row | make_event(2**63 - 1, expected_timestamp)


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.json").write_text("{}")
    with pytest.raises(FileExistsError):
        export_json(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.json"]


def test_vacuum_deletes_only_data_written_and_replaced_by_same_writer(spark, tmp_path):
    seed_path = write_parquet(
        tmp_path / "seed.parquet", layouts.TRAIL, [make_event(1, at())]
    )
    Table(spark, str(tmp_path / "copy"), layouts.TRAIL).create(seed_path).append(
        frame(spark, layouts.TRAIL, [{}])
    )
    table = Table(spark, str(tmp_path / "copy"))
    for _ in range(3):
        table.replace(table.read())
    assert (table.vacuum(), table.vacuum(), len(table.unused_locations())) == (2, 0, 1)
    assert table.read().count() == 2 and Path(seed_path).exists()


def test_workspace_paths_are_under_configured_checkpoint_dir(spark):
    assert new_workspace_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_root_does_not_fall_back_to_local_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
