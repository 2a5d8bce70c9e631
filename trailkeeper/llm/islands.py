"""Partition a corpus into candidate components such that no pair of similar documents spans two of them.

Unrelated texts all have Jaccard distance one from each other and from any pivot, so pivots alone cannot separate
them, and a metric join over a whole corpus compares every pair. Candidate components are its initial regions instead.

This uses prefix filtering. With all shingles in one global order, rarest first, sets that meet the threshold t share
a shingle in their prefixes: the first n - ceil(t n) + 1 shingles of a set of size n. Documents connected through
prefix shingles form a candidate component. Most documents share no prefix shingle and belong to no component.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.llm.batches import (
    find_equal_runs,
    find_sorted,
    run_ids,
    run_ranges,
    run_sums,
    iter_text_blocks,
)
from trailkeeper.llm.floods import SkewedKeys
from trailkeeper.llm.parcels import (
    BATCH_RECORDS,
    FAN_OUT,
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleBlockCodec,
)
from trailkeeper.llm.runtime import BYTES_PER_WORD, map_groups, map_tables, materialise
from trailkeeper.llm.shingle_sets import ShingleSets, label_connected_components
from trailkeeper.operators.graphs import connected_components

# Hot shingles, which would skew the shuffle, are detected in a sample of about this many words and sorted last
# without being counted. Any ordering gives the same matches, so the sample affects only performance.
SAMPLE_WORDS = 2_000_000
_HOT_IN_SAMPLE, _MOST_HOT = 4, SAMPLE_WORDS // 4

_UNCOUNTED_FREQUENCY = 1 << 40
_BITMAP_FILTER_BITS = 23


def find_candidate_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    group_shingles: int = BATCH_RECORDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `handle` and component id (`island`) for each row of `docs` (`handle`, `text`) that may have a match."""
    # All shingles of one handle go to the same task, so heavily duplicated rows must be deduplicated first.
    skewed_keys = SkewedKeys(
        docs.select("handle", "text"),
        ["handle"],
        group_shingles,
        F.octet_length("text"),
    )
    docs = skewed_keys.merged()
    total_words = skewed_keys.total // BYTES_PER_WORD
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(
        _sample_hot_shingles(docs, shingle_words, total_words)
    )
    n_groups = total_words // group_shingles + 1
    shingle_codec = ShuffleBlockCodec(4, 2, n_groups, fan_out)
    doc_codec = ShuffleBlockCodec(5, 3, n_groups, fan_out)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for block, texts in iter_text_blocks(batches):
            sets = ShingleSets.of_texts(texts, shingle_words)
            yield _emit_shingle_records(
                block["handle"].to_numpy(),
                sets,
                hot_broadcast.value,
                threshold,
                shingle_codec,
            )

    def count_shingles(blocks: pa.Table) -> pa.Table:
        repeated = _count_repeated_codes(shingle_codec.unpack_in_batches(blocks))
        group_id = blocks["group"][0].as_py()
        filtered = (
            _filter_shared_shingles(records, *repeated, group_id)
            for records in shingle_codec.unpack_in_batches(blocks)
        )
        return pa.concat_tables(
            doc_codec.pack(doc_codec.group_of(shared[0]), shared) for shared in filtered
        )

    def build_blocking_keys(blocks: pa.Table) -> pa.Table:
        return _build_prefix_blocking_keys(doc_codec.unpack(blocks))

    shingles = shingle_codec.route(
        map_tables(docs.select("handle", "text"), emit_shingles, SHUFFLE_BLOCK_SCHEMA)
    )
    shingle_counts = doc_codec.route(
        map_groups(shingles.groupBy("group"), count_shingles, SHUFFLE_BLOCK_SCHEMA)
    )
    blocking_keys = map_groups(
        shingle_counts.groupBy("group"),
        build_blocking_keys,
        "source bigint, bond bigint",
    )
    edges = blocking_keys.select(
        "source", F.min("source").over(Window.partitionBy("bond")).alias("target")
    )
    return connected_components(materialise(edges.filter("source <> target"))).toDF(
        "handle", "island"
    )


def _sample_hot_shingles(
    docs: DataFrame, shingle_words: int, total_words: int
) -> np.ndarray:
    """Return up to `_MOST_HOT` shingles shared by several sampled documents, in ascending order of frequency."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for _, texts in iter_text_blocks(batches):
            yield pa.table(
                {
                    "shingle": ShingleSets.of_texts(texts, shingle_words).hashes.view(
                        np.int64
                    )
                }
            )

    sample = docs.filter(
        F.pmod(F.xxhash64("handle"), F.lit(total_words + 1)) < SAMPLE_WORDS
    ).select("text")
    counts = (
        map_tables(sample, hash_shingles, "shingle bigint").groupBy("shingle").count()
    )
    hot_shingles = (
        counts.filter(F.col("count") >= _HOT_IN_SAMPLE)
        .orderBy(F.desc("count"), "shingle")
        .limit(_MOST_HOT)
    )
    return hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64)[::-1].copy()


def _lookup_hot_ranks(
    hashes: np.ndarray, hot_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hot `hashes` and their ranks in `hot_shingles`. A bitmap prefilter skips most lookups."""
    bitmap = np.zeros(1 << _BITMAP_FILTER_BITS, bool)
    shift = np.uint64(64 - _BITMAP_FILTER_BITS)
    bitmap[hot_shingles >> shift] = True
    candidates = np.flatnonzero(bitmap[hashes >> shift])
    hash_order = np.argsort(hot_shingles)
    found, positions = find_sorted(hot_shingles[hash_order], hashes[candidates])
    return candidates[found], hash_order[positions]


def _emit_shingle_records(
    doc_keys: np.ndarray,
    sets: ShingleSets,
    hot_shingles: np.ndarray,
    threshold: Fraction,
    codec: ShuffleBlockCodec,
) -> pa.Table:
    """Pack records of (document key, number of its records beyond the prefix, shingle code, hot flag).

    A shingle is partitioned by its hash and encoded as a truncated hash; collisions can only merge components. A hot
    shingle is emitted only if needed to fill the prefix, and is partitioned by document and encoded as its rank.
    """
    prefix_lengths = (
        sets.sizes + sets.sizes * -threshold.numerator // threshold.denominator + 1
    )
    doc_indices = run_ids(sets.sizes)
    hot_indices, ranks = _lookup_hot_ranks(sets.hashes, hot_shingles)
    is_hot = np.zeros(len(doc_indices), bool)
    is_hot[hot_indices] = True
    suffix_lengths = sets.sizes - run_sums(is_hot, sets.sizes) - prefix_lengths

    codes = (sets.hashes >> np.uint64(33)).view(np.int64)
    groups = codec.group_of(sets.hashes)
    codes[hot_indices], groups[hot_indices] = ranks, codec.group_of(
        doc_keys[doc_indices[hot_indices]]
    )
    rarest_first = hot_indices[np.lexsort((ranks, doc_indices[hot_indices]))]
    emit = ~is_hot
    emit[rarest_first] = (
        run_ranges(0, find_equal_runs(doc_indices[hot_indices])[1])
        < -suffix_lengths[doc_indices[hot_indices]]
    )
    source_docs = doc_indices[emit]
    return codec.pack(
        groups[emit],
        [
            doc_keys[source_docs],
            np.maximum(suffix_lengths, 0)[source_docs],
            codes[emit],
            is_hot[emit],
        ],
    )


def _count_repeated_codes(batches: Iterator[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Return a group's repeated non-hot codes and their counts, pre-aggregating each batch to limit memory use."""
    partial_counts = [
        np.unique(codes[is_hot == 0], return_counts=True)
        for *_, codes, is_hot in batches
    ]
    codes, counts = np.hstack(partial_counts)
    order = np.argsort(codes, kind="stable")
    starts, sizes = find_equal_runs(codes[order])
    totals = run_sums(counts[order], sizes)
    return pa.array(codes[order[starts[totals > 1]]]), totals[totals > 1]


def _filter_shared_shingles(
    records: np.ndarray, repeated_codes: pa.Array, counts: np.ndarray, group_id: int
) -> list[np.ndarray]:
    """Keep hot and repeated shingles, as records of (document key, suffix length, code namespace, code, frequency)."""
    positions = (
        pc.index_in(records[2], value_set=repeated_codes).fill_null(-1).to_numpy()
    )
    frequencies = np.where(
        records[3], _UNCOUNTED_FREQUENCY, np.append(counts, 1)[positions]
    )
    doc_keys, suffix_lengths, codes, is_hot = records[:, frequencies > 1]
    return [
        doc_keys,
        suffix_lengths,
        np.where(is_hot, 0, group_id + 1),
        codes,
        frequencies[frequencies > 1],
    ]


def _build_prefix_blocking_keys(records: np.ndarray) -> pa.Table:
    """Pair documents (`source`) with blocking keys (`bond`); documents that share one are in the same component.

    A document's prefix is what remains after dropping its suffix of most frequent shingles. Components are merged
    locally first, so each shingle is emitted only once, however many prefixes contain it.
    """
    doc_keys, suffix_lengths, namespaces, codes, frequencies = records
    shingles = namespaces << 31 | codes
    order = np.argsort(shingles)
    order = order[np.lexsort((frequencies[order], doc_keys[order]))][::-1]
    prefix_indices = order[
        run_ranges(0, find_equal_runs(doc_keys[order])[1]) >= suffix_lengths[order]
    ]

    unique_docs, doc_indices = np.unique(doc_keys[prefix_indices], return_inverse=True)
    blocking_keys, first_indices, inverse = np.unique(
        shingles[prefix_indices], return_index=True, return_inverse=True
    )
    roots = unique_docs[
        label_connected_components(
            len(unique_docs), doc_indices, doc_indices[first_indices][inverse]
        )
    ]
    return pa.table(
        {
            "source": np.append(unique_docs, roots[doc_indices[first_indices]]),
            "bond": np.append(~roots, blocking_keys),
        }
    )
