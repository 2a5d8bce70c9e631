"""Task-local operations on word shingle sets: construction, intersection and connected components."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from trailkeeper.llm.batches import (
    Words,
    encode_binary_runs,
    decode_binary_runs,
    find_equal_runs,
    extend_hash,
    find_sorted,
    run_offsets,
    run_ids,
    run_ranges,
    run_sums,
)

# Shingles shared by more than one in this many pairs are counted by matrix multiplication, rarer ones pair by pair.
_DENSE_PAIRS = 512
_COLUMNS_PER_PRODUCT = 1024
_PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """A batch of sets, stored as concatenated 64-bit shingle `hashes` (sorted within each set) and set `sizes`."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of `width`-word shingles. A shorter text has one shingle, or none if it has no words."""
        words = Words.of(texts)
        padded_offsets = run_offsets(words.counts + width)
        padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded_hashes[run_ranges(padded_offsets[:-1], words.counts)] = words.hashes()[
            words.codes
        ]
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(width):
            rolling_hashes = extend_hash(
                rolling_hashes, padded_hashes[step : step + len(rolling_hashes)]
            )

        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = rolling_hashes[run_ranges(padded_offsets[:-1], counts)]
        offsets = run_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], run_sums(is_first[:-1], counts))

    @classmethod
    def of_column(cls, column: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        return cls(*decode_binary_runs(column, np.uint64))

    def __len__(self) -> int:
        return len(self.sizes)

    def to_column(self) -> pa.Array:
        return encode_binary_runs(self.hashes, self.sizes)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[run_ranges(run_offsets(self.sizes)[indices], sizes)], sizes
        )

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        offsets = run_offsets(self.sizes).tolist()
        return pa.array(
            [
                xxhash.xxh3_128_digest(self.hashes[a:b])
                for a, b in zip(offsets, offsets[1:])
            ],
            pa.binary(),
        )

    def compare(self, other: "ShingleSets") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and those in `other`."""
        hash_order = np.argsort(other.hashes)
        right_ids = run_ids(other.sizes)[hash_order]
        starts, right_counts = find_equal_runs(other.hashes[hash_order])
        matched, shingles = find_sorted(other.hashes[hash_order[starts]], self.hashes)
        left_ids = run_ids(self.sizes)[matched]
        pair_counts = np.bincount(shingles, minlength=len(right_counts)) * right_counts
        is_dense = pair_counts > max(
            len(self) * len(other) // _DENSE_PAIRS, len(self) + len(other)
        )

        intersections = np.zeros((len(self), len(other)), np.int32)
        dense_shingles = np.flatnonzero(is_dense)
        columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)[shingles]
        for start in range(0, len(dense_shingles), _COLUMNS_PER_PRODUCT):
            block = dense_shingles[start : start + _COLUMNS_PER_PRODUCT]
            left = np.zeros((len(self), len(block)), "f4")
            right = np.zeros((len(block), len(other)), "f4")
            in_block = (columns >= start) & (columns < start + len(block))
            left[left_ids[in_block], columns[in_block] - start] = 1
            right[
                run_ids(right_counts[block]),
                right_ids[run_ranges(starts[block], right_counts[block])],
            ] = 1
            intersections += (left @ right).astype(np.int32)

        left_ids = left_ids[columns < 0]
        shingles = shingles[columns < 0]
        for start, size in zip(
            *find_equal_runs(np.cumsum(right_counts[shingles]) // _PAIRS_PER_STEP)
        ):
            batch = shingles[start : start + size]
            row_offsets = np.repeat(
                left_ids[start : start + size] * len(other), right_counts[batch]
            )
            np.add.at(
                intersections.reshape(-1),
                row_offsets + right_ids[run_ranges(starts[batch], right_counts[batch])],
                np.int32(1),
            )
        return (
            intersections,
            np.add.outer(self.sizes.astype(np.int32), other.sizes.astype(np.int32))
            - intersections,
        )


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given edges between `left` and `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
