"""Tests for language identification. The languages and noise samples defined here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    build_lexicon,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, column
from trailkeeper.llm import jobs
from trailkeeper.llm.kneser_ney import CharacterGrams, KneserNey
from trailkeeper.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_profiles,
)
from trailkeeper.workspace import create_small_dataframe

LEXICONS = {
    "ka": build_lexicon("ka lo mi ren tu"),
    "ak": build_lexicon("ak ol im ner ut"),
    "жи": build_lexicon("жи да но ру"),
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "lang string, text string")
    )


def generate_samples(seed, samples_per_lang):
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, rng.randint(8, 120), lexicon))
        for lang, lexicon in LEXICONS.items()
        for _ in range(samples_per_lang)
    ]


@pytest.fixture(scope="module")
def languages(spark):
    return train_language_profiles(
        make_labelled_df(
            spark,
            generate_samples(0, 200) + [(None, "qq"), ("ka", None), ("digits", "12")],
        )
    )


def test_bigram_probabilities_match_hand_calculation():
    model = KneserNey.fit(CharacterGrams.of(pa.array(["ab ab b"]), 2))
    # Bigram counts: " a" 2, "ab" 2, "b " 3, " b" 1, so the bigram discount is 1/5.
    # "b" ends two of the four distinct bigrams, and the unigram discount is 1/2.
    unigram_prob = (2 - 0.5) / 4 + 0.5 * 3 / 4 / 0x110000
    expected = [
        (2 - 0.2) / 2 + 0.2 / 2 * unigram_prob,
        0.2 / 3 * unigram_prob,
        unigram_prob,
    ]
    bigrams = np.array([[ord(prev_char), ord("b")] for prev_char in "abz"], np.uint32)
    assert np.exp2(model.log2_probabilities(bigrams)) == pytest.approx(expected)


@pytest.mark.parametrize("context", ["   ", " ka", "ren", "zzk", "zzz"])
def test_character_probabilities_sum_to_one(context):
    model = KneserNey.fit(
        CharacterGrams.of(pa.array([text for _, text in generate_samples(1, 5)]), 4)
    )
    ngrams = np.tile(np.array([*map(ord, context), 0], np.uint32), (0x110000, 1))
    ngrams[:, -1] = np.arange(0x110000)
    assert np.exp2(model.log2_probabilities(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_identifies_and_accepts_held_out_texts(spark, languages):
    held_out = generate_samples(2, 100)
    rows = identify_language(
        documents(spark, [(i, text) for i, (_, text) in enumerate(held_out)]), languages
    ).collect()
    assert set(languages) == set(LEXICONS)
    assert all(
        row.lang_pred == held_out[row.doc_id][0]
        and not row.rejected
        and 0.9 < row.score <= 1
        for row in rows
    )


def test_drops_unknown_languages_and_noise(spark, languages):
    texts = [
        "kalo mi TUREN",
        generate_text(random.Random(3), 30, build_lexicon("sch ei pf")),
        "a8#k 0x3f $$ @l1",
        "123",
        "",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    filtered_df = drop_unidentified(docs_df, languages)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df
    ) == to_multiset(docs_df.filter("doc_id = 0"))


def test_edge_case_rows(spark, languages):
    docs_df = documents(spark, edge_case_documents())
    predictions_df = identify_language(docs_df, languages)
    assert to_multiset(predictions_df, "doc_id", "text") == to_multiset(
        docs_df, "doc_id", "text"
    )
    for row in predictions_df.collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (0.5 if row.rejected else 1)


def test_ties_break_alphabetically_and_too_few_samples_disable_rejection(spark):
    identical_profiles = train_language_profiles(
        make_labelled_df(
            spark, [("b", "same text"), ("a", "same text"), ("a", "same text")]
        )
    )
    [row] = identify_language(
        documents(spark, [(1, "unlike")]), identical_profiles
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("a", pytest.approx(0.5), False)


def test_training_sample_size_is_bounded(spark):
    samples = [("x", chr(0x4E00 + i) * 10) for i in range(3000)]
    [profile] = train_language_profiles(
        make_labelled_df(spark, samples), sample_bytes=3000
    ).values()
    assert 50 < len(profile.model.orders[0].grams) <= 101


def test_calibrates_each_language_with_small_sample_budget(spark):
    profiles = train_language_profiles(
        make_labelled_df(spark, generate_samples(4, 60) * 3), sample_bytes=6000
    )
    texts = [text for _, text in generate_samples(5, 30)]
    filtered_df = drop_unidentified(
        documents(spark, enumerate([*texts, "αβγδε ζηθικ λμνξο " * 20])), profiles
    )
    assert all(np.isfinite(profile.excess) for profile in profiles.values())
    assert sorted(column(filtered_df, "text")) == sorted(texts)


@pytest.mark.parametrize("count", [1, 2, 9, 36])
def test_low_resource_language_rejects_noise_and_accepts_valid_texts(spark, count):
    low_resource_samples = [row for row in generate_samples(6, count) if row[0] == "жи"]
    profiles = train_language_profiles(
        make_labelled_df(
            spark,
            low_resource_samples
            + [row for row in generate_samples(7, 60) if row[0] != "жи"],
        )
    )
    texts = [text for lang, text in generate_samples(8, 50) if lang == "жи"]
    rows = identify_language(
        documents(spark, enumerate([*texts, "жида αβγδε ζηθικ " * 20])), profiles
    ).collect()
    assert all(
        (row.lang_pred, row.rejected) == ("жи", row.doc_id == len(texts))
        for row in rows
    )


def test_empty_tables(spark, languages):
    empty_profiles = train_language_profiles(make_labelled_df(spark, []))
    assert column(
        identify_language(documents(spark, [(1, "word")]), empty_profiles), "lang_pred"
    ) == ["und"]
    assert column(
        drop_unidentified(documents(spark, [(1, "word"), (2, None)]), empty_profiles),
        "doc_id",
    ) == [1]
    assert identify_language(documents(spark, []), languages).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions_df = jobs.identify_languages(spark, sf_dir).join(
        jobs.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    metrics = [
        F.avg(F.expr(f"int({condition})"))
        for condition in ("lang = lang_pred", "rejected")
    ]
    accuracy, rejection_rate = predictions_df.filter("held_out").select(metrics).first()
    assert accuracy > 0.97 and rejection_rate < 0.03
