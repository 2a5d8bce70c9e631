"""Pack documents into training sequences using first-fit decreasing bin packing within random groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeeper.llm.batches import (
    ROW_BYTES,
    encode_binary_runs,
    decode_binary_runs,
    iter_text_blocks,
)
from trailkeeper.llm.bins import first_fit
from trailkeeper.llm.floods import SkewedKeys
from trailkeeper.llm.runtime import select_id_and_text, map_groups, map_tables
from trailkeeper.llm.token_ids import (
    tokenise_into_pieces,
    encoder_for,
    select_id_dtype,
    broadcast_tokenizer,
)

_PIECES_SCHEMA = "doc_id bigint, draw bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_PACKED_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_first_fit(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise `docs` and pack the resulting pieces into sequences of at most `sequence_length` tokens.

    Documents are hash-partitioned into groups of about `group_bytes` of text. Each group reflects the corpus's
    distribution of lengths and sources, so it can be packed independently with little padding. Token ids are
    shuffled only once.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id` (not contiguous across groups), `offset` in that sequence, and `ids` as little-endian uint32.

    `end_id` is appended to every document, so null or empty text yields only that token. Documents are split only
    if they exceed the sequence length. Duplicate rows and null ids are packed normally, and a row whose duplicates
    would overflow a group is salted across all groups. The result depends on the rows and `seed`, not on row order.
    Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1 or group_bytes < 1:
        raise ValueError("sequence_length and group_bytes must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    row_size = F.zeroifnull(F.octet_length("text")) + ROW_BYTES
    skewed_keys = SkewedKeys(
        select_id_and_text(docs), ["doc_id", "text"], group_bytes, row_size
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text", "salt").alias("draw")
    keyed_docs = skewed_keys.salted("salt").select("doc_id", "text", shuffle_key)
    num_groups = skewed_keys.total // group_bytes + 1

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for rows, texts in iter_text_blocks(batches):
            encoder = encoder_for(tokenizer.value)
            yield tokenise_into_pieces(
                rows,
                texts,
                encoder,
                sequence_length,
                end_id,
                select_id_dtype(encoder, end_id),
            )

    def pack_pieces(pieces: pa.Table) -> pa.Table:
        return _pack_group(pieces, sequence_length)

    pieces = map_tables(keyed_docs, tokenise_batches, _PIECES_SCHEMA).withColumn(
        "group", F.pmod("draw", F.lit(num_groups))
    )
    return map_groups(pieces.groupBy("group"), pack_pieces, _PACKED_SCHEMA)


def _pack_group(pieces: pa.Table, sequence_length: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), ("draw", "ascending"), ("start", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    bins, offsets = first_fit(lengths.tolist(), sequence_length)
    token_ids, _ = decode_binary_runs(pieces["ids"], np.uint8)
    token_ids = token_ids.view(f"<u{len(token_ids) // lengths.sum()}")
    return pa.table(
        {name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")}
        | {
            "sequence_id": (pieces["group"][0].as_py() << 32)
            + np.array(bins, np.int64),
            "offset": np.array(offsets, np.int64),
            "ids": encode_binary_runs(token_ids.astype("<u4"), lengths),
        }
    )
