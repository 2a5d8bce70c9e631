"""Tests for data skew, using tables in which a third of the rows are identical, including the id."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trailkeeper.llm import extraction, floods, jobs
from trailkeeper.llm.floods import SkewedKeys
from trailkeeper.llm.packing import pack_first_fit
from trailkeeper.llm.sharding import SlotMapStore, shard_records
from trailkeeper.workspace import create_small_dataframe


@pytest.fixture(scope="module")
def flooded():
    rng = random.Random(6)
    return [(i, generate_text(rng, 40)) for i in range(600)] + [
        (None, generate_text(rng, 40))
    ] * 300


def test_only_rows_with_skewed_keys_are_salted_or_deduplicated(spark):
    regular_rows = [(1, "a"), (2, "b"), (2, "b"), (3, None)]
    skewed_rows = [(None, None)] * 11 + [(4, "c")] * 2 + [(4, "d")] * 2
    docs_df = documents(spark, regular_rows + skewed_rows)
    skewed_keys = SkewedKeys(docs_df, ["doc_id"], most=3)
    salted_df = skewed_keys.salted("own")
    assert (
        skewed_keys.total == 19
        and salted_df.columns == [*docs_df.columns, "own"]
        and to_multiset(salted_df.drop("own")) == to_multiset(docs_df)
    )
    assert to_multiset(salted_df.filter("own IS NULL"), "doc_id", "text") == Counter(
        regular_rows
    )
    assert len(to_multiset(salted_df.filter("own IS NOT NULL"), "own")) == len(
        skewed_rows
    )
    assert to_multiset(
        SkewedKeys(docs_df.repartition(5), ["doc_id"], most=3).salted("own")
    ) == to_multiset(salted_df)
    assert to_multiset(skewed_keys.merged(), "doc_id", "text") == Counter(
        [*regular_rows, *set(skewed_rows)]
    )
    assert_native_plan(salted_df)


def test_single_large_row_is_not_skewed_and_skewed_key_count_is_capped(
    spark, monkeypatch
):
    monkeypatch.setattr(floods, "MOST_FLOODS", 4)
    docs_df = documents(
        spark,
        [
            (0, "x" * 50),
            *[(1, "x" * 20)] * 2,
            *[(i, "x") for i in range(2, 12)] * 2,
            (12, None),
        ],
    )
    salted_df = SkewedKeys(docs_df, ["doc_id"], 1, F.length("text")).salted("own")
    assert to_multiset(salted_df.filter("own IS NOT NULL"), "doc_id") == Counter(
        {(1,): 2}
    )


def test_packing_groups_are_balanced_under_skew(spark, flooded):
    packed_df = pack_first_fit(
        documents(spark, flooded),
        jobs.tokenizer_file(jobs.BYTE_TOKENIZER),
        1,
        group_bytes=30_000,
    )
    pieces = packed_df.select("doc_id", F.shiftright("sequence_id", 32)).collect()
    group_sizes = Counter(group for _, group in pieces)
    assert Counter(doc_id for doc_id, _ in pieces) == Counter(
        doc_id for doc_id, _ in flooded
    )
    assert len(group_sizes) >= 8 and max(group_sizes.values()) < 1.5 * len(
        flooded
    ) / len(group_sizes)


def test_shards_are_balanced_under_skew(spark, flooded, tmp_path):
    records_df = documents(spark, flooded).withColumn("bytes", F.octet_length("text"))
    sharded_df = shard_records(
        records_df, ["doc_id"], "bytes", 12, SlotMapStore(spark, str(tmp_path / "maps"))
    )
    shards = (
        sharded_df.groupBy("shard")
        .agg(F.sum("bytes"), F.collect_list("position"))
        .collect()
    )
    shard_sizes = [size for _, size, _ in shards]
    assert to_multiset(sharded_df, "doc_id", "text", "salt") == Counter(
        (*row, "extra") for row in flooded
    )
    assert len(shard_sizes) == 12 and max(shard_sizes) < 1.05 * min(shard_sizes)
    assert all(
        sorted(positions) == list(range(len(positions))) for *_, positions in shards
    )


def test_duplicate_pages_are_distributed_across_host_groups(
    as_if_large, flooded, monkeypatch
):
    rows = [
        (
            page_id,
            "https://example.org/",
            f"<div>Home</div><section><p>{text}</p></section>",
        )
        for page_id, text in flooded
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            as_if_large, rows, "page_id bigint, url string, html string"
        )
    )
    assert to_multiset(
        extraction.extract_main_text(pages_df), "page_id", "text"
    ) == Counter(flooded)

    def report_group_size(group):
        return group.select(["page_id", "url"])[:1].append_column(
            "text", [[str(len(group))]]
        )

    monkeypatch.setattr(extraction, "_extract_group", report_group_size)
    assert (
        max(int(row.text) for row in extraction.extract_main_text(pages_df).collect())
        < 100
    )
