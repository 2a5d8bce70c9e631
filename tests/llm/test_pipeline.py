"""Tests for the corpus pipeline. All documents, including the low-quality ones, are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, mutate_text, generate_text
from tests.support import to_multiset
from trailkeeper.llm import jobs
from trailkeeper.llm.__main__ import JOBS, main
from trailkeeper.workspace import create_small_dataframe, stage

RNG = random.Random(11)
ITEM = generate_text(RNG, 40)
LONG = generate_text(RNG, 30_000)
CLEAN_DOCS = [(n, generate_text(RNG, 200)) for n in range(80)]
CLEAN_DOCS += [
    (80, LONG),
    (81, f"{generate_text(RNG, 900)} {ITEM}"),
    (None, generate_text(RNG, 50)),
    (5, generate_text(RNG, 50)),
]

# Documents that each filter stage is expected to drop.
DROPPED_DOCS_BY_STAGE = {
    "language_id": [
        (100, None),
        (101, ""),
        (None, "12 34"),
        (103, "zxq wvb #$% qqq jjj"),
    ],
    "near_duplicates": [
        CLEAN_DOCS[0],
        CLEAN_DOCS[0],
        (None, CLEAN_DOCS[1][1]),
        (104, mutate_text(RNG, CLEAN_DOCS[2][1], 2)),
        (105, LONG),
    ],
    "decontamination": [
        (106, ITEM),
        (107, f"{generate_text(RNG, 300)} {ITEM} {generate_text(RNG, 300)}"),
    ],
}


@pytest.fixture
def corpus_at(spark, tmp_path):
    def write_corpus(docs, benchmark_items):
        labelled_df = documents(spark, docs).withColumn(
            "lang", F.when(F.col("doc_id") < 80, "ka")
        )
        labelled_df.write.parquet(str(tmp_path / "documents.parquet"))
        create_small_dataframe(
            spark, benchmark_items, "item_id bigint, text string"
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_corpus


def test_stages_drop_only_expected_documents_and_pack_the_rest_intact(spark, corpus_at):
    data_dir = corpus_at(
        sum(DROPPED_DOCS_BY_STAGE.values(), CLEAN_DOCS), [(1, ITEM), (None, None)]
    )
    docs_df = jobs.read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filter_stages:
        filtered_df = stage(apply_filter(spark, docs_df, data_dir))
        assert filtered_df.schema == docs_df.schema
        assert to_multiset(filtered_df, "doc_id", "text") + Counter(
            DROPPED_DOCS_BY_STAGE[name]
        ) == to_multiset(docs_df, "doc_id", "text")
        docs_df = filtered_df

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_TOKENIZER))
    pieces = sorted(
        pack(spark, docs_df, data_dir).collect(), key=lambda piece: piece.start
    )
    assert Counter(piece.doc_id for piece in pieces if not piece.start) == Counter(
        doc_id for doc_id, _ in CLEAN_DOCS
    )
    *ids, end_id = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 80), "<u4"
    ).tolist()
    assert (tokenizer.decode(ids), end_id) == (LONG, 1)


def test_pipeline_handles_empty_input(spark, corpus_at):
    assert corpus_pipeline.run(spark, corpus_at([], [])).isEmpty()


def test_cli_runs_job(spark, corpus_at, tmp_path):
    main(
        [
            "shard_documents",
            "--source",
            corpus_at(CLEAN_DOCS, []),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert len(JOBS) == 10 and spark.read.parquet(str(tmp_path / "out")).count() == len(
        CLEAN_DOCS
    )
