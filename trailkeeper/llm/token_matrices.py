"""Training-ready token matrices, built with best-fit decreasing bin packing."""

import io
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.llm.batches import (
    decode_binary_runs,
    run_offsets,
    run_ranges,
    iter_text_blocks,
)
from trailkeeper.llm.bins import best_fit
from trailkeeper.llm.runtime import select_id_and_text, map_tables
from trailkeeper.llm.token_ids import (
    tokenise_into_pieces,
    encoder_for,
    select_id_dtype,
    broadcast_tokenizer,
)

MATRIX_SCHEMA = (
    "matrix_id bigint, input_ids binary, position_ids binary, "
    "cu_seqlens array<array<int>>, doc_ids array<array<bigint>>, doc_starts array<array<bigint>>"
)

# Parquet's defaults assume small values and would make writers and readers buffer hundreds of matrices at once.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_matrices(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    pad_id: int,
    sequence_length: int = 2048,
    matrix_rows: int = 64,
) -> None:
    """Tokenise and pack `docs`, then write them to a new Parquet directory at `path`, one row per matrix.

    - `input_ids`: a NumPy `.npy` matrix of up to `matrix_rows` sequences, padded with `pad_id`.
    - `position_ids`: a matrix of the same shape that restarts at 0 with every segment, and is 0 in the padding.
    - `cu_seqlens`: per sequence, the cumulative segment lengths from 0, as variable-length attention expects.
    - `doc_ids`, `doc_starts`: per sequence and segment, the document id and the token offset within that document.

    Each task packs the text blocks it reads, so no shuffle is needed. Only documents longer than a sequence
    are split, and no tokens are dropped. Every document ends with `end_id`; a null or empty text produces only
    that id. Duplicate rows and null ids are written like any other, and equal-length chunks keep their input
    order. Other columns are ignored, and empty input produces an empty table.
    """
    if sequence_length < 1 or matrix_rows < 1:
        raise ValueError("sequence_length and matrix_rows must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        matrix_ids = count(TaskContext.get().partitionId() << 32)
        for rows, texts in iter_text_blocks(batches):
            encoder = encoder_for(tokenizer.value)
            pad_value = select_id_dtype(encoder, end_id, pad_id).type(pad_id)
            chunks = tokenise_into_pieces(
                rows, texts, encoder, sequence_length, end_id, pad_value.dtype
            )
            for segments in _fill_matrices(chunks, sequence_length, matrix_rows):
                yield _build_matrix(
                    next(matrix_ids), segments, sequence_length, pad_value
                )

    map_tables(select_id_and_text(docs), pack, MATRIX_SCHEMA).write.options(
        **_LARGE_VALUE_PARQUET_OPTIONS
    ).parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read the matrices at `path` as one row per sequence. Ids and positions are the raw bytes of the matrix `row`."""
    segments = F.arrays_zip("cu_seqlens", "doc_ids", "doc_starts")
    df = (
        spark.read.schema(MATRIX_SCHEMA)
        .parquet(path)
        .select("*", F.posexplode(segments).alias("row", "segments"))
    )
    return df.select(
        "matrix_id",
        "row",
        _matrix_row("input_ids"),
        _matrix_row("position_ids"),
        "segments.*",
    )


def load_matrix(content: bytes) -> np.ndarray:
    """Deserialise an `input_ids` or `position_ids` value into a NumPy matrix."""
    return np.load(io.BytesIO(content))


def _fill_matrices(
    chunks: pa.Table, sequence_length: int, matrix_rows: int
) -> Iterator[pa.Table]:
    """Bin-pack `chunks` and yield those of each matrix in row-major order, with their `row` and `offset`."""
    chunks = chunks.sort_by([("length", "descending")])
    bins, offsets = map(
        np.array, best_fit(chunks["length"].to_pylist(), sequence_length)
    )
    packed = chunks.append_column("row", [bins % matrix_rows]).append_column(
        "offset", [offsets]
    )
    packed = packed.take(np.argsort(bins, kind="stable"))
    matrix_offsets = run_offsets(np.bincount(bins // matrix_rows))
    for start, end in zip(matrix_offsets, matrix_offsets[1:]):
        yield packed[start:end]


def _build_matrix(
    matrix_id: int, segments: pa.Table, sequence_length: int, pad_value: np.generic
) -> pa.Table:
    rows, offsets, lengths = (
        segments[name].to_numpy() for name in ("row", "offset", "length")
    )
    shape = (rows[-1] + 1, sequence_length)
    flat_indices = run_ranges(rows * sequence_length + offsets, lengths)
    input_ids = np.full(shape, pad_value)
    input_ids.reshape(-1)[flat_indices] = decode_binary_runs(
        segments["ids"], pad_value.dtype
    )[0]
    position_ids = np.zeros(shape, "<u2" if sequence_length <= 2**16 else "<u4")
    position_ids.reshape(-1)[flat_indices] = run_ranges(0, lengths)

    row_offsets = run_offsets(np.bincount(rows))
    cu_seqlens = np.insert(offsets + lengths, row_offsets[:-1], 0).astype(np.int32)
    return pa.table(
        {
            "matrix_id": [matrix_id],
            "input_ids": [_to_npy_bytes(input_ids)],
            "position_ids": [_to_npy_bytes(position_ids)],
            "cu_seqlens": _nest_by_sequence(
                pa.array(cu_seqlens), row_offsets + np.arange(len(row_offsets))
            ),
            "doc_ids": _nest_by_sequence(
                segments["doc_id"].combine_chunks(), row_offsets
            ),
            "doc_starts": _nest_by_sequence(
                segments["start"].combine_chunks(), row_offsets
            ),
        }
    )


def _nest_by_sequence(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Nest `values` into a single-element array that holds one list per sequence."""
    return pa.ListArray.from_arrays(
        [0, len(offsets) - 1],
        pa.ListArray.from_arrays(offsets.astype(np.int32), values),
    )


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()


def _matrix_row(col_name: str) -> Column:
    """Slice one `row` from a `.npy` matrix. Data follows a 10-byte prefix and a short header (length in byte nine)."""
    data_offset = 10 + F.conv(F.hex(F.substring(col_name, 9, 1)), 16, 10).cast("int")
    row_bytes = ((F.octet_length(col_name) - data_offset) / F.size("cu_seqlens")).cast(
        "int"
    )
    return (
        F.col(col_name)
        .substr(data_offset + F.col("row") * row_bytes + 1, row_bytes)
        .alias(col_name)
    )
