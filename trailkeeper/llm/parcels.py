"""Shuffle one small integer record per word of a corpus, using a few bytes per record instead of a Spark row.

A task's records for one group are packed into a single compressed row, a shuffle block. A task writes at most
`fan_out` blocks at a time to avoid tiny blocks. If there are more groups than that, records go through
additional shuffles, each of which partitions them more finely.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from trailkeeper.llm.batches import find_equal_runs, extend_hash
from trailkeeper.llm.runtime import map_tables

SHUFFLE_BLOCK_SCHEMA = "group bigint, records bigint, content binary"

FAN_OUT = 256

# Target number of records to unpack per batch.
BATCH_RECORDS = 1 << 20

_UINT_DTYPES = [np.dtype(name) for name in ("<u1", "<u2", "<u4", "<u8")]


@dataclass(frozen=True)
class ShuffleBlockCodec:
    """Codec for records of `fields` integers, partitioned into `groups`. The first `steady` fields rarely change."""

    fields: int
    steady: int
    groups: int
    fan_out: int = FAN_OUT

    @property
    def shuffles(self) -> int:
        """The number of shuffles needed to route a record to its group."""
        return len(self._spans())

    def group_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash-partition integer keys and return the group id of each."""
        hashes = extend_hash(keys.astype(np.uint64), np.uint64(0))
        return (hashes % np.uint64(self.groups)).view(np.int64)

    def pack(self, group_ids: np.ndarray, fields: Sequence[np.ndarray]) -> pa.Table:
        """Pack records into `SHUFFLE_BLOCK_SCHEMA` rows. `group_ids` gives each record's destination group."""
        return self._pack(group_ids, fields, self._spans()[0])

    def route(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and repack the output of `pack` until each block contains only the records of its `group`."""
        for span in self._spans()[1:]:
            shuffled = blocks.hint("rebalance", "group").sortWithinPartitions("group")
            blocks = map_tables(
                shuffled, partial(self._repack, span=span), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks

    def unpack(self, blocks: pa.Table) -> np.ndarray:
        """Decode all records in the routed `blocks` into an array with one row per field."""
        return _decode_all(blocks, self.fields, self.steady)

    def unpack_in_batches(
        self, blocks: pa.Table, batch_size: int = BATCH_RECORDS
    ) -> Iterator[np.ndarray]:
        """Like `unpack`, for groups that may be too large to unpack at once."""
        for batch in _split_into_batches(blocks, batch_size):
            # Arrow's pool retains freed memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
            yield self.unpack(batch)

    def _spans(self) -> list[int]:
        """Return the number of groups per block for each shuffle."""
        spans = [1]
        while spans[0] * self.fan_out < self.groups:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(
        self, group_ids: np.ndarray, fields: Sequence[np.ndarray], span: int
    ) -> pa.Table:
        targets = group_ids // span
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.groups // span)), kind="stable"
        )
        fields = [*fields, group_ids % span] if span > 1 else fields
        starts, sizes = find_equal_runs(targets[order])
        # Sequential reads with writes scattered to a few hundred locations are far more cache-friendly than a gather.
        positions = np.empty_like(order)
        sorted_fields = np.empty((len(fields), len(order)), np.int64)
        positions[order] = np.arange(len(order))
        for row, field in zip(sorted_fields, fields):
            row[positions] = field
        compressor = zstandard.ZstdCompressor(level=1)
        contents = [
            _encode(sorted_fields[:, i : i + size], self.steady, compressor)
            for i, size in zip(starts, sizes)
        ]
        return pa.table(
            {
                "group": targets[order[starts]],
                "records": sizes,
                "content": pa.array(contents, pa.binary()),
            }
        )

    def _repack(
        self, batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.Table]:
        for batch in batches:
            for blocks in _split_into_batches(pa.table(batch), BATCH_RECORDS):
                *fields, group_offsets = _decode_all(
                    blocks, self.fields + 1, self.steady
                )
                base_groups = (
                    np.repeat(blocks["group"].to_numpy(), blocks["records"].to_numpy())
                    * span
                    * self.fan_out
                )
                yield self._pack(base_groups + group_offsets, fields, span)


def _split_into_batches(blocks: pa.Table, batch_size: int) -> Iterator[pa.Table]:
    """Split `blocks` evenly into batches of roughly `batch_size` records."""
    ends = np.cumsum(blocks["records"].to_numpy())
    if len(ends):
        num_batches = max(round(ends[-1] / batch_size), 1)
        for start, size in zip(*find_equal_runs((ends - 1) * num_batches // ends[-1])):
            yield blocks[start : start + size]


def _encode(
    fields: np.ndarray, num_delta_fields: int, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress `fields` as integers of 1, 2, 4 or 8 bytes. Each width's maximum value escapes to the next width.

    The first `num_delta_fields` fields are XOR-delta encoded. Bytes are grouped into byte planes for compression.
    """
    values = fields.copy().view(np.uint64)
    values[:num_delta_fields, 1:] ^= values[:num_delta_fields, :-1].copy()
    stream, output = compressor.compressobj(), []
    for dtype in _UINT_DTYPES:
        max_value = np.uint64(np.iinfo(dtype).max)
        stored = np.minimum(values, max_value).astype(dtype)
        for plane in (
            stored
            if dtype.itemsize == 1
            else stored.view(np.uint8).reshape(-1, dtype.itemsize).T
        ):
            output += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        values = np.compress((values >= max_value).reshape(-1), values)
    return b"".join([*output, stream.flush()])


def _decode_all(blocks: pa.Table, num_fields: int, num_delta_fields: int) -> np.ndarray:
    sizes = blocks["records"].to_numpy()
    decompressor = zstandard.ZstdDecompressor()
    records = np.empty((num_fields, sizes.sum()), np.int64)
    for content, size, end in zip(blocks["content"], sizes, np.cumsum(sizes)):
        data = np.frombuffer(
            decompressor.decompressobj().decompress(content.as_buffer()), np.uint8
        )
        values = (
            _decode_variable_width(data, num_fields * size, _UINT_DTYPES)
            .view(np.int64)
            .reshape(num_fields, size)
        )
        np.bitwise_xor.accumulate(
            values[:num_delta_fields], axis=1, out=values[:num_delta_fields]
        )
        records[:, end - size : end] = values
    return records


def _decode_variable_width(
    data: np.ndarray, count: int, dtypes: Sequence[np.dtype]
) -> np.ndarray:
    dtype, *wider_dtypes = dtypes
    planes, remaining = np.split(data, [count * dtype.itemsize])
    stored = (
        np.stack(planes.reshape(dtype.itemsize, count), axis=1).view(dtype).reshape(-1)
    )
    values = stored.astype(np.uint64)
    escaped = np.flatnonzero(stored == np.iinfo(dtype).max)
    if wider_dtypes and len(escaped):
        values[escaped] = _decode_variable_width(remaining, len(escaped), wider_dtypes)
    return values
