"""Tests for the array helpers used in the operators' tasks."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from trailkeeper.llm.batches import ROW_BYTES, Words, iter_text_blocks
from trailkeeper.llm.elias_fano import EliasFano, PackedInts
from trailkeeper.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleBlockCodec

property_test_settings = settings(deadline=None, database=None)
non_negative_int_lists = st.lists(
    st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=200
)


@property_test_settings
@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aBé", max_size=12), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.large_string()))
    assert words.distinct.take(words.codes).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@property_test_settings
@given(
    st.lists(st.lists(st.none() | st.text("ab", max_size=300), max_size=9), max_size=5)
)
def test_blocks_preserve_texts_and_exceed_size_limit_by_at_most_one_row(batches):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    blocks = [texts.to_pylist() for _, texts in iter_text_blocks(record_batches, 200)]
    assert sum(blocks, []) == [text or "" for texts in batches for text in texts]
    assert all(
        block and sum(len(text) + ROW_BYTES for text in block[:-1]) < 200
        for block in blocks
    )


@property_test_settings
@given(st.lists(st.integers(-(2**61), 2**61), max_size=100))
def test_packed_ints_round_trip(values):
    packed = PackedInts(PackedInts.encode(np.array(values, np.int64)))
    assert packed.take(np.arange(len(values))).tolist() == values


@property_test_settings
@given(non_negative_int_lists, non_negative_int_lists)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano(EliasFano.encode(values))
    assert np.array_equal(encoded.take(np.arange(len(encoded))), values)
    indices, is_exact_match = encoded.successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_elias_fano_meets_space_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 1_000_000 << 8, 1_000_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 8 + 2.1


@pytest.mark.parametrize("fan_out", [256, 3])
def test_routes_every_record_to_its_group_regardless_of_fan_out(spark, fan_out):
    rng = np.random.default_rng(1)
    boundary_values = [
        0,
        254,
        255,
        256,
        65535,
        65536,
        2**32 - 1,
        2**32,
        2**63 - 1,
        -1,
        -(2**63),
    ]
    records = np.array(
        [
            np.sort(rng.integers(-9, 9, 3000)),
            rng.choice(boundary_values, 3000),
            np.arange(3000),
        ]
    )
    codec = ShuffleBlockCodec(3, steady=1, groups=20, fan_out=fan_out)
    packed = codec.pack(codec.group_of(records[2]), records)
    assert len(packed) <= fan_out

    routed = codec.route(spark.createDataFrame(packed, SHUFFLE_BLOCK_SCHEMA)).toArrow()
    unpacked = codec.unpack(routed)
    assert np.array_equal(unpacked[:, np.argsort(unpacked[2])], records)
    assert np.array_equal(
        codec.group_of(unpacked[2]), np.repeat(routed["group"], routed["records"])
    )
