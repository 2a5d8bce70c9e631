import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    ascii_lower,
    assert_native_plan,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.sql import query_corpus
from tests.support import to_multiset, column
from trailkeeper.llm import jobs
from trailkeeper.llm.decontamination import drop_contaminated, measure_contamination
from trailkeeper.plans import get_equivalent_sql
from trailkeeper.workspace import create_small_dataframe

BENCHMARK_TEXT = " ".join(f"w{i}" for i in range(20))


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )


def brute_force_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[start : start + 13], set()).add(
                item_id
            )
    for doc_id, text in docs:
        doc_words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(doc_words) - size + 1):
                if doc_words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[doc_words[start : start + size]]
        yield doc_id, len(doc_words), len(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)


def collect_contamination(spark, docs, items, **options):
    rows = measure_contamination(
        documents(spark, docs), benchmark(spark, items), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 12_000}], ids=["at once", "in parts"]
)
def test_matches_brute_force(as_if_large, options):
    rng = random.Random(1)
    items = [
        (i, generate_text(rng, num_words))
        for i, num_words in enumerate([1, 2, 3, 5, 12, 13, 14, 30, 60, 60])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, BENCHMARK_TEXT),
        items[7],
        (22, items[8][1]),
        (23, "ha " * 15),
        (24, "ÉA"),
    ]
    docs = edge_case_documents(5000) + [
        (100, "ha " * 40),
        (101, "ha " * 12),
        (102, BENCHMARK_TEXT.upper().replace(" ", ",\n")),
    ]
    for i in range(60):
        item_words = rng.choice(items[:10])[1].split()
        start = rng.randrange(len(item_words)) * (i % 2)
        excerpt = " ".join(item_words[start : start + rng.randint(10, 25)])
        docs.append(
            (
                i,
                f"{generate_text(rng, rng.choice([0, 5, 300]))} {excerpt} {generate_text(rng, rng.choice([0, 5]))}",
            )
        )
    assert collect_contamination(as_if_large, docs, items, **options) == Counter(
        brute_force_contamination(docs, items)
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_TEXT + " z" * 380),
            (2, BENCHMARK_TEXT + " z" * 381),
            (3, None),
            (None, BENCHMARK_TEXT),
            (1, "clean"),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(7, BENCHMARK_TEXT)]))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == Counter(
        [(2, BENCHMARK_TEXT + " z" * 381), (3, None), (1, "clean")]
    )
    assert_native_plan(clean_df)


def test_spans_report_matched_ngram_positions(spark):
    benchmark_df = benchmark(spark, [(1, "a b c d"), (2, "x")])
    [row] = measure_contamination(
        documents(spark, [(1, "x: A b, c d; b c")]), benchmark_df, window_words=3
    ).collect()
    assert [tuple(span) for span in row.spans] == [(0, 1), (1, 3), (2, 3)]


def test_empty_tables(spark):
    assert collect_contamination(spark, [], [(1, BENCHMARK_TEXT)]) == Counter()
    assert column(
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_TEXT)]), benchmark(spark, [])
        ),
        "doc_id",
    ) == [1]


def test_job_matches_equivalent_sql(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    result_df = jobs.benchmark_contamination(spark, sf_dir)
    actual = result_df.toArrow()
    expected = query_corpus(get_equivalent_sql(jobs.benchmark_contamination), sf_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        to_multiset(actual) == to_multiset(expected)
        and to_multiset(actual, "contaminated")[True,]
    )
    assert_native_plan(result_df)
