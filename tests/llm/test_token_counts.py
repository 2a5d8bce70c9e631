import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_documents, generate_text
from trailkeeper.llm import jobs
from trailkeeper.llm.token_counts import (
    FALLBACK_PENALTY,
    WORD_START,
    ForwardTrie,
    count_tokens,
    load_piece_scores,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_scores(jobs.tokenizer_file(jobs.PIECE_TOKENIZER))


def enumerate_segmentations(word, scores):
    """Yield the score and negated token count of every segmentation of `word`."""
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        num_bytes = len(word[:end].encode())
        candidates = [(scores[word[:end]], 1)] if word[:end] in scores else []
        candidates += (
            [
                (
                    num_bytes * (min(scores.values(), default=0) - FALLBACK_PENALTY),
                    num_bytes,
                )
            ]
            if end == 1
            else []
        )
        for score, num_tokens in candidates:
            yield from (
                (score + suffix_score, neg_count - num_tokens)
                for suffix_score, neg_count in enumerate_segmentations(
                    word[end:], scores
                )
            )


def viterbi(word, scores, byte_score):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        num_bytes = len(word[end - 1].encode())
        starts = [
            start for start in range(max(end - 32, 0), end) if word[start:end] in scores
        ]
        candidates = [
            (best[start][0] + scores[word[start:end]], best[start][1] - 1)
            for start in starts
        ]
        best.append(
            max(
                [
                    (best[-1][0] + num_bytes * byte_score, best[-1][1] - num_bytes),
                    *candidates,
                ]
            )
        )
    return best[-1]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        max_size=12,
    ),
    st.lists(st.text("abé😀", max_size=7), max_size=12),
    st.sampled_from([5, 1000]),
)
def test_trie_finds_best_segmentation_and_breaks_ties_by_fewest_tokens(
    scores, words, max_nodes
):
    trie = ForwardTrie(scores, max_nodes)
    for word in words:
        score, neg_count = max(enumerate_segmentations(word, scores))
        assert trie.insert(word) == (-neg_count, score)


def test_trie_reuses_shared_prefixes():
    trie = ForwardTrie({"pack": -1.0}, 1000)
    for word in ["packing", "packed", "pack", "packing"]:
        trie.insert(word)
    assert len(trie) == 1 + len("packing") + len("ed")


def test_piece_ranks_convert_to_normalized_log_probabilities(vocabulary):
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    assert vocabulary["▁the"] > vocabulary["▁theory"] and not {"<s>", "<0x41>"} & set(
        vocabulary
    )


def test_token_counts_match_per_word_viterbi(spark, vocabulary):
    rng = random.Random(10)
    byte_score = min(vocabulary.values()) - FALLBACK_PENALTY
    docs = [(n, generate_text(rng, 40)) for n in range(30)] + edge_case_documents(5000)
    rows = count_tokens(documents(spark, docs), vocabulary, trie_nodes=300).collect()
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        docs, key=str
    )
    for row in rows:
        words = row.text.split(" ") if row.text else []
        segmentations = [
            viterbi(WORD_START + word, vocabulary, byte_score) for word in words
        ]
        assert (row.n_pretokens, row.n_tokens) == (
            len(segmentations),
            -sum(neg_count for _, neg_count in segmentations),
        )
        assert row.log_probability == pytest.approx(
            sum(score for score, _ in segmentations)
        )


def test_count_tokens_handles_empty_input(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_token_count_job_covers_every_document(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    counts_df = jobs.count_unigram_tokens(spark, data_dir).filter(
        "n_tokens >= n_pretokens"
    )
    assert counts_df.count() == jobs.read_table(spark, data_dir, "documents").count()
