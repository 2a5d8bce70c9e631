"""Executor-side array helpers for size-bounded batching, tokenisation and ragged arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
BLOCK_BYTES = 6 << 20

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 64


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Table, pa.Array]]:
    """Rebatch rows into blocks of about `block_bytes` of `text`. Texts are never split, so a block may be larger.

    Yields each block as its non-text columns and its texts, with null texts replaced by empty strings.
    """
    pending: list[pa.RecordBatch] = []
    remaining_bytes = block_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES,
            dtype=np.int64,
        )
        first_row, consumed_bytes = 0, 0
        while (
            last_row := int(
                np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)
            )
        ) < len(end_offsets):
            yield _build_block([*pending, batch[first_row : last_row + 1]])
            pending = []
            remaining_bytes = block_bytes
            first_row = last_row + 1
            consumed_bytes = end_offsets[last_row]
        if first_row < len(end_offsets):
            pending.append(batch[first_row:])
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if pending:
        yield _build_block(pending)


def _build_block(batches: list[pa.RecordBatch]) -> tuple[pa.Table, pa.Array]:
    table = pa.Table.from_batches(batches)
    return table.drop_columns("text"), table["text"].cast(
        pa.large_string()
    ).combine_chunks().fill_null("")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: the `distinct` vocabulary, `codes` indexing into it, and word `counts` per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and tokenise on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if is_nonempty.all() else words.filter(is_nonempty)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            run_sums(is_nonempty, word_lists.value_lengths().to_numpy()),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each sequence hash. The constants are standard odd 64-bit multipliers."""
    mixed = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + values
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of `values`. Empty runs sum to zero."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in the sorted `keys`, and the index in `keys` of each match."""
    indices = np.searchsorted(keys, queries)
    found = (
        keys.take(indices, mode="clip") == queries
        if len(keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def encode_binary_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode consecutive runs of `values` as a binary column with one row per run."""
    offsets = run_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def decode_binary_runs(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into values and run lengths. Inverse of `encode_binary_runs`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize
