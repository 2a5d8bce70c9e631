"""Encode whole documents as token ids and split them losslessly into chunks that fit a training sequence."""

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trailkeeper.llm.batches import (
    encode_binary_runs,
    decode_binary_runs,
    run_offsets,
    run_ids,
    run_ranges,
    run_sums,
)

# The cache of encoded words is cleared when it exceeds this size.
MEMORY_BYTES = 48 << 20

_WORDS_PER_CALL = 4096


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` file to the executors. Its size is bounded by its vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this Python worker's shared encoder, so that later tasks reuse its word cache."""
    return Encoder(definition)


class Encoder:
    """Caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges a visible character with the whitespace after it. Texts are split into
    words at those boundaries, and only uncached words are passed to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_white_space(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all `texts` and the token count of each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return np.array(
                [id_ for enc in encodings for id_ in enc.ids], np.uint32
            ), np.array([*map(len, encodings)])
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > MEMORY_BYTES:
            self._forget()
        words, words_per_text = _split_before_white_space(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        return self._ids[run_ranges(starts[codes], lengths)], run_sums(
            lengths, words_per_text
        )

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any that are missing."""
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        new_ids: list[int] = []
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = (
                misses[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            new_ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(new_ids, np.uint32)
        last_tokens = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.cumsum(pc.binary_length(misses).to_numpy()),
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + last_tokens + 1])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.chunked_array([*self._words.chunks, misses])
        return cache_indices


def _splits_at_white_space(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_whitespace_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in definition.get("added_tokens", ())
    )
    return (
        is_plain_byte_level
        and not has_whitespace_tokens
        and not definition.get("normalizer")
    )


def _split_before_white_space(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` wherever a space or line feed follows a character that cannot be whitespace."""
    data, lengths = decode_binary_runs(texts, np.uint8)
    text_offsets = run_offsets(lengths)
    space_indices = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev1 = data[space_indices - 1]
    prev2 = data[space_indices - 2]
    prev3 = data[space_indices - 3]
    # Match the UTF-8 encodings of visible ASCII, U+00C0 to U+07FF, and U+4000 to U+FFFF.
    visible = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 >= 0xC3) & (prev2 <= 0xDF)
        | (prev3 >= 0xE4) & (prev3 <= 0xEF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[visible]] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return words, np.diff(np.searchsorted(offsets, text_offsets))


def select_id_dtype(encoder: Encoder, *special_ids: int) -> np.dtype:
    """Return uint16 if every token id fits in it, otherwise uint32."""
    return np.dtype("<u2" if max(encoder.size - 1, *special_ids) < 2**16 else "<u4")


def tokenise_into_pieces(
    rows: pa.Table,
    texts: pa.Array,
    encoder: Encoder,
    max_length: int,
    end_id: int,
    dtype: np.dtype,
) -> pa.Table:
    """Return one row per chunk: its document's columns from `rows`, `start`, `length`, `doc_tokens` and binary `ids`.

    `end_id` is appended to each document. Only those over `max_length` ids are split, into full chunks and a remainder.
    """
    ids, counts = encoder.encode(texts)
    ids = np.insert(ids.astype(dtype), np.cumsum(counts), end_id)
    doc_tokens = counts + 1
    chunk_counts = -(-doc_tokens // max_length)
    doc_indices = run_ids(chunk_counts)
    starts = run_ranges(0, chunk_counts) * max_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": encode_binary_runs(ids, lengths),
    }
    return pa.table(
        dict(zip(rows.column_names, rows.take(doc_indices).columns)) | columns
    )
