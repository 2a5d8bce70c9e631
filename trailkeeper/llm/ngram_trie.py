"""An Elias-Fano encoded n-gram trie (Pibiri and Venturini, 2017), read from a memory map without deserialisation.

Paths store n-grams in reverse, starting from the last word. Each level below the first holds monotonic pointers
to each parent's first child, and the children's word ids, offset by the last value under the previous parent.
Each level is therefore a single increasing sequence, and a child is found by a successor search for its word id
plus the base offset of its context.
"""

import mmap
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from trailkeeper.llm.batches import find_equal_runs, run_offsets, run_ids
from trailkeeper.llm.elias_fano import EliasFano, PackedInts

# Word ids below this limit are assumed to be frequency ranks, which are dense.
_SMALL_ID_LIMIT = 1 << 20


@dataclass(frozen=True)
class Paths:
    """The distinct trie paths for a batch of n-grams, sorted and uncompressed.

    `words` holds the first-level nodes. Each entry in `levels` holds every node's parent and its index into
    `words`. `leaves` maps each input n-gram to its leaf node.
    """

    words: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray) -> "Paths":
        """Build paths from `ngrams`, which has one row per level and one column per n-gram."""
        word_ids, word_indices = _factorise_words(ngrams.reshape(-1))
        first_level, *deeper_levels = word_indices.reshape(ngrams.shape)
        levels = []
        nodes = first_level.astype(np.int64)
        word_bits = len(word_ids).bit_length()
        for codes in deeper_levels:
            pairs, nodes = _factorise_pairs(nodes << word_bits | codes)
            levels.append((pairs >> word_bits, pairs & (1 << word_bits) - 1))
        return cls(word_ids, levels, nodes)

    def distinct(self) -> np.ndarray:
        """Return the distinct n-grams in leaf order."""
        rows, nodes = [], slice(None)
        for parents, word_indices in reversed(self.levels):
            rows.append(self.words[word_indices[nodes]])
            nodes = parents[nodes]
        return np.array([self.words[nodes], *reversed(rows)])

    def totals(self, counts: np.ndarray | None = None) -> list[np.ndarray]:
        """Return the number of n-grams under each node, per level, optionally weighted by `counts`."""
        sums = [np.bincount(self.leaves, counts).astype(np.int64)]
        level_sizes = [
            len(self.words),
            *(len(parents) for parents, _ in self.levels[:-1]),
        ]
        for (parents, _), size in zip(reversed(self.levels), reversed(level_sizes)):
            sums.insert(0, np.bincount(parents, sums[0], size).astype(np.int64))
        return sums


class NgramTrie:
    """A read-only trie that stores integer values at each node."""

    def __init__(self, buffer: mmap.mmap):
        sections = _iter_sections(np.frombuffer(buffer, np.uint64))
        self._small_words = EliasFano(next(sections))
        self._large_words = EliasFano(next(sections))
        arrays_per_level = next(sections).tolist()
        self._values = [
            [PackedInts(next(sections)) for _ in range(num_arrays)]
            for num_arrays in arrays_per_level
        ]
        self._links = [
            (EliasFano(next(sections)), EliasFano(next(sections)))
            for _ in arrays_per_level[1:]
        ]

    @staticmethod
    def encode(paths: Paths, values: Sequence[Sequence[np.ndarray]]) -> bytes:
        """Serialise `paths` as a trie. For each level, `values` holds any number of arrays with one entry per node."""
        sections = [
            *map(EliasFano.encode, _split_by_magnitude(paths.words)),
            np.array([*map(len, values)], np.uint64),
        ]
        sections += [PackedInts.encode(array) for level in values for array in level]
        num_parents = len(paths.words)
        for parents, word_indices in paths.levels:
            pointers = run_offsets(np.bincount(parents, minlength=num_parents))
            increments = np.zeros(num_parents, np.int64)
            np.maximum.at(increments, parents, word_indices + 1)
            child_keys = np.concatenate(
                [[0], run_offsets(increments)[parents] + word_indices + 1]
            )
            sections += [EliasFano.encode(pointers), EliasFano.encode(child_keys)]
            num_parents = len(parents)
        return b"".join(
            np.uint64(len(section)).tobytes() + section.tobytes()
            for section in sections
        )

    @classmethod
    def open(cls, path: str) -> "NgramTrie":
        """Memory-map a serialised trie from a file."""
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    @classmethod
    def load(cls, trie_bytes: bytes | memoryview) -> "NgramTrie":
        """Load a trie from a binary column value. The memory map is anonymous, so executors need no local directory."""
        buffer = mmap.mmap(-1, len(trie_bytes))
        buffer.write(trie_bytes)
        return cls(buffer)

    def look_up(self, paths: Paths) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each level, yield the indices of the nodes in `paths` that exist in the trie, and their values."""
        small, large = map(
            EliasFano.successor,
            (self._small_words, self._large_words),
            _split_by_magnitude(paths.words),
        )
        local_ids = np.append(small[0], large[0] + len(self._small_words))
        is_known = np.append(small[1], large[1])
        nodes, matched = np.where(is_known, local_ids, -1), np.flatnonzero(is_known)
        yield matched, [stored.take(nodes[matched]) for stored in self._values[0]]
        for (parents, word_indices), (pointers, child_keys), values in zip(
            paths.levels, self._links, self._values[1:]
        ):
            bases, ends = np.full((2, len(nodes)), -1)
            bases[matched], ends[matched] = child_keys.take(
                pointers.take(nodes[matched])
            ), pointers.take(nodes[matched] + 1)
            candidates = np.flatnonzero((bases[parents] >= 0) & is_known[word_indices])
            positions, is_match = child_keys.successor(
                bases[parents[candidates]] + local_ids[word_indices[candidates]] + 1
            )
            is_match &= positions <= ends[parents[candidates]]
            nodes, matched = np.full(len(parents), -1), candidates[is_match]
            nodes[matched] = positions[is_match] - 1
            yield matched, [stored.take(nodes[matched]) for stored in values]


def _factorise_words(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique `word_ids` and their inverse indices. Small ids use a lookup table to avoid a sort."""
    capped_ids = np.minimum(word_ids, _SMALL_ID_LIMIT)
    is_present = np.zeros(_SMALL_ID_LIMIT + 1, bool)
    is_present[capped_ids] = True
    small_ids = np.flatnonzero(is_present[:-1])
    large_positions = np.flatnonzero(capped_ids == _SMALL_ID_LIMIT)
    lookup = np.zeros(_SMALL_ID_LIMIT + 1, np.int32)
    lookup[small_ids] = np.arange(len(small_ids))
    inverse = lookup[capped_ids]
    large_ids, large_inverse = np.unique(word_ids[large_positions], return_inverse=True)
    inverse[large_positions] = len(small_ids) + large_inverse
    return np.append(small_ids, large_ids), inverse


def _factorise_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique `pairs` and their inverse indices.

    If each value has enough spare bits to hold its index, use a plain sort, which is much faster than `np.unique`.
    """
    index_bits = len(pairs).bit_length()
    if int(pairs.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(pairs, return_inverse=True)
    packed = np.sort(pairs << index_bits | np.arange(len(pairs)))
    inverse = np.empty(len(pairs), np.int64)
    starts, lengths = find_equal_runs(packed >> index_bits)
    inverse[packed & (1 << index_bits) - 1] = run_ids(lengths)
    return packed[starts] >> index_bits, inverse


def _split_by_magnitude(word_ids: np.ndarray) -> list[np.ndarray]:
    """Split sorted ids into small (ranks) and large (hashes). Encoded together, ranks would cost as many bits as hashes."""
    return np.split(word_ids, [np.searchsorted(word_ids, _SMALL_ID_LIMIT)])


def _iter_sections(buffer: np.ndarray) -> Iterator[np.ndarray]:
    while len(buffer):
        section, buffer = np.split(buffer[1:], [int(buffer[0])])
        yield section
