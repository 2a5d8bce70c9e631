"""Tests for token encoding, first-fit and best-fit bin packing, and the sequence packing operators."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import to_multiset
from trailkeeper.llm import jobs, token_ids
from trailkeeper.llm.bins import best_fit, first_fit
from trailkeeper.llm.packing import pack_first_fit
from trailkeeper.llm.token_ids import Encoder
from trailkeeper.llm.token_matrices import (
    load_matrix,
    read_sequences,
    write_token_matrices,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u2028\u3000aZ9.'éßП你😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return jobs.tokenizer_file(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    return [
        (n, generate_text(rng, rng.randint(1, 90))) for n in range(400)
    ] + edge_case_documents(5000)


def expected_pieces(tokenizer, docs, length, end_id):
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in docs
    ]
    return Counter(
        (doc_id, i, tuple(ids[i : i + length]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), length)
    )


def assert_encodes_like(tokenizer, encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), counts.tolist()) == (sum(expected, []), [*map(len, expected)])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert_encodes_like(tokenizer, encoder, texts)


def test_full_cache_does_not_change_token_ids(tokenizer, encoder, corpus, monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 2000)
    for _, text in corpus[:20]:
        assert_encodes_like(tokenizer, encoder, [text])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    assert_encodes_like(
        word_tokenizer,
        Encoder(word_tokenizer.to_str()),
        ["Some  Words\nhere", "", "é 你"],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
@pytest.mark.parametrize("packer", [first_fit, best_fit])
def test_tree_based_packers_match_linear_scan(packer, sizes):
    loads = []
    for size, bin_id, offset in zip(sizes, *packer(sizes, 16), strict=True):
        candidates = [i for i, load in enumerate(loads) if load + size <= 16]
        if not candidates:
            candidates, loads = [len(loads)], [*loads, 0]
        assert bin_id in candidates and offset == loads[bin_id]
        assert (
            bin_id == candidates[0]
            if packer is first_fit
            else offset == max(loads[i] for i in candidates)
        )
        loads[bin_id] += size


def test_first_fit_packs_every_token_once_with_low_padding(
    spark, path, tokenizer, corpus
):
    packed_df = pack_first_fit(
        documents(spark, corpus),
        path,
        end_id=1,
        sequence_length=256,
        group_bytes=60_000,
    )
    pieces = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        pieces[row.doc_id, row.start, tuple(np.frombuffer(row.ids, "<u4"))] += 1
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.length == len(row.ids) // 4
        )
        sequence_lengths[row.sequence_id] += row.length
    assert pieces == expected_pieces(tokenizer, corpus, 256, 1)
    assert max(sequence_lengths.values()) <= 256 and sum(
        sequence_lengths.values()
    ) > 0.96 * 256 * len(sequence_lengths)
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 2


def test_packing_groups_depend_on_seed_but_not_row_order(spark, path, corpus):
    def pack(rows, seed):
        return to_multiset(
            pack_first_fit(
                documents(spark, rows), path, 1, 256, group_bytes=10_000, seed=seed
            )
        )

    assert pack(corpus[:100], 0) == pack(corpus[99::-1], 0) != pack(corpus[:100], 1)


def test_preserves_token_ids_wider_than_16_bits(spark, path):
    [row] = pack_first_fit(documents(spark, [(1, None)]), path, end_id=70_000).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [70_000]


def test_token_matrices_preserve_documents_and_boundaries(
    spark, path, tokenizer, corpus, tmp_path
):
    output_path = str(tmp_path / "matrices")
    pieces = Counter()
    sequences = Counter()
    token_capacity = 0
    write_token_matrices(
        documents(spark, corpus),
        output_path,
        path,
        50256,
        pad_id=7,
        sequence_length=256,
        matrix_rows=10,
    )
    for matrix in spark.read.parquet(output_path).collect():
        input_ids = load_matrix(matrix.input_ids)
        position_ids = load_matrix(matrix.position_ids)
        assert (
            input_ids.shape == position_ids.shape == (len(matrix.cu_seqlens), 256)
            and len(input_ids) <= 10
        )
        token_capacity += input_ids.size
        for row_index, ids in enumerate(input_ids):
            sequences[
                matrix.matrix_id,
                row_index,
                ids.tobytes(),
                position_ids[row_index].tobytes(),
            ] += 1
        for ids, positions, cu_seqlens, *segments in zip(
            input_ids, position_ids, *matrix[3:], strict=True
        ):
            assert (
                cu_seqlens[0] == 0
                and set(ids[cu_seqlens[-1] :]) <= {7}
                and not positions[cu_seqlens[-1] :].any()
            )
            for start, end, doc_id, doc_offset in zip(
                cu_seqlens[:-1], cu_seqlens[1:], *segments, strict=True
            ):
                assert positions[start:end].tolist() == list(range(end - start))
                pieces[doc_id, doc_offset, tuple(ids[start:end])] += 1
    assert pieces == expected_pieces(tokenizer, corpus, 256, 50256)
    assert sum(len(ids) for *_, ids in pieces.elements()) > 0.96 * token_capacity
    assert (
        to_multiset(
            read_sequences(spark, output_path),
            "matrix_id",
            "row",
            "input_ids",
            "position_ids",
        )
        == sequences
    )
    assert len(sequences) == token_capacity // 256


def test_packing_handles_empty_input(spark, path, tmp_path):
    assert pack_first_fit(documents(spark, []), path, end_id=1).isEmpty()
    write_token_matrices(
        documents(spark, []), str(tmp_path / "none"), path, end_id=1, pad_id=0
    )
    assert read_sequences(spark, str(tmp_path / "none")).isEmpty()


def test_packing_jobs_preserve_all_tokens(spark, tokenizer, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = (
        jobs.read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    pieces = expected_pieces(tokenizer, docs, 2048, 1)
    checksums = Counter(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in pieces
    )
    assert (
        to_multiset(
            jobs.pack_sequences(spark, data_dir),
            "doc_id",
            "start",
            "length",
            "ids_crc32",
        )
        == checksums
    )
    summary_rows = jobs.export_token_matrices(spark, data_dir).collect()
    assert sum(row.n_tokens for row in summary_rows) == sum(
        len(ids) for *_, ids in pieces
    )
