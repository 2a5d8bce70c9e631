import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    WORDS,
    documents,
    edge_case_documents,
    split_words,
    generate_text,
)
from tests.support import to_multiset
from trailkeeper.llm import jobs, ngram_model
from trailkeeper.llm.lm_scoring import LanguageModel, score_texts, train_language_model
from trailkeeper.llm.ngram_trie import NgramTrie, Paths

END_TOKEN = " "


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram model, without sharding or quantisation."""

    def __init__(self, texts, order, least_common=1):
        self.order = order
        self.least_common = least_common
        self.seen = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.seen.elements())
        self.words = [ngram[0] for ngram in self.seen if len(ngram) == 1]
        self.tokens = self.contexts[()]

    def grams(self, text):
        padded = [END_TOKEN] * (self.order - 1) + split_words(text) + [END_TOKEN]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def base(self, word):
        return (self.seen[word,] + 0.5) / (self.tokens + 0.5 * (len(self.words) + 1))

    def probability(self, ngram):
        mass, total_mass = self.base(ngram[-1]), 1
        for start in range(self.order - 1):
            context_prob = math.prod(
                max(self.seen[word,], self.least_common) / self.tokens
                for word in ngram[start:-1]
            )
            prior_strength = ngram_model.PRIOR + self.tokens * context_prob
            mass = mass + self.seen[ngram[start:]] / prior_strength
            total_mass = total_mass + self.contexts[ngram[start:-1]] / prior_strength
        return mass / total_mass

    def assert_agrees(self, docs, rows):
        expected = []
        for doc_id, text in docs:
            ngrams = self.grams(text)
            num_known = sum(ngram[-1:] in self.seen for ngram in ngrams)
            base_score = sum(math.log10(self.base(ngram[-1])) for ngram in ngrams)
            expected.append(
                (
                    str(doc_id),
                    len(ngrams),
                    num_known,
                    base_score,
                    sum(map(math.log10, map(self.probability, ngrams))),
                )
            )
        actual = [
            (str(row.doc_id), row.n_tokens, row.n_known, row.base_score, row.score)
            for row in rows
        ]
        for actual_row, expected_row in zip(
            sorted(actual), sorted(expected), strict=True
        ):
            assert actual_row[:3] == expected_row[:3] and actual_row[
                3
            ] == pytest.approx(expected_row[3], rel=1e-9)
            assert actual_row[4] == pytest.approx(
                expected_row[4], abs=ngram_model.QUANTISATION_STEP * expected_row[1]
            )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(6)
    return [
        (i, f"{generate_text(rng, 50)} {'so on ' * 20}") for i in range(100)
    ] + edge_case_documents(3000)


def test_probabilities_sum_to_one_for_any_context(training):
    reference = ReferenceModel([text for _, text in training], 3, least_common=5)
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "ka"),
        ("so", "on"),
        ("ka", "ka"),
        ("unseen", "lo"),
        ("lo", "unseen"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "layout", "tasks"),
    [
        (2, {}, {}),
        (
            3,
            {"shard_tokens": 1500, "common_words": 40, "fan_out": 4},
            {"task_tokens": 2500, "fan_out": 4},
        ),
        (4, {"shard_tokens": 5000, "common_words": 2}, {}),
    ],
)
def test_matches_reference_model_regardless_of_partitioning(
    as_if_large, training, order, layout, tasks
):
    rng = random.Random(7)
    eval_docs = training + [
        (200 + i, generate_text(rng, 30, WORDS + ["new", "words"] * 90))
        for i in range(30)
    ]
    model = train_language_model(documents(as_if_large, training), order, **layout)
    assert len(model.vocabulary.counts) <= layout.get("common_words", math.inf)
    reference = ReferenceModel(
        [text for _, text in training], order, model.vocabulary.counts[-1]
    )
    reference.assert_agrees(
        eval_docs,
        score_texts(documents(as_if_large, eval_docs), model, **tasks).collect(),
    )


def test_reloaded_model_matches_original_and_prefers_training_word_order(
    spark, tmp_path
):
    model = train_language_model(
        documents(spark, [(i, f"{i} cats sat on the mat") for i in range(200)])
    )
    model.save(str(tmp_path / "model"))
    eval_df = documents(
        spark, [(1, "some cats sat on the mat"), (2, "mat the on sat cats some")]
    )
    scores_df = score_texts(eval_df, LanguageModel.load(spark, str(tmp_path / "model")))
    assert to_multiset(scores_df) == to_multiset(score_texts(eval_df, model))
    natural_row, reversed_row = sorted(scores_df.collect())
    assert (
        natural_row.base_score == reversed_row.base_score
        and natural_row.score > reversed_row.score + 5
    )


def test_file_backed_trie_returns_only_stored_ngrams(tmp_path):
    random_ngrams = np.random.default_rng(0).zipf(1.3, (2, 3, 20_000))
    stored_paths, query_paths = map(Paths.of, random_ngrams)
    (tmp_path / "trie").write_bytes(
        NgramTrie.encode(stored_paths, [[counts] for counts in stored_paths.totals()])
    )
    *_, (found, [counts]) = NgramTrie.open(str(tmp_path / "trie")).look_up(query_paths)
    stored_counts = Counter(map(tuple, random_ngrams[0].T))
    expected = {
        ngram: stored_counts[ngram]
        for ngram in map(tuple, random_ngrams[1].T)
        if ngram in stored_counts
    }
    assert dict(zip(map(tuple, query_paths.distinct().T[found]), counts)) == expected
    assert (tmp_path / "trie").stat().st_size < 10 * len(stored_counts)


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert to_multiset(score_texts(documents(spark, [(1, "a b")]), model)) == Counter(
        [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_job_trains_on_eighty_percent_split(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    docs = (
        jobs.read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in docs if doc_id not in held_out_ids], 3
    )
    rows = jobs.score_documents(spark, sf_dir).collect()
    reference.assert_agrees(docs, rows)
    assert all(
        (row.held_out, row.train_tokens)
        == (row.doc_id in held_out_ids, reference.tokens)
        for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
