"""Compressed integer sequences with vectorised random access. Each is stored as one array of 64-bit words."""

import numpy as np

_ONE, _BYTE = np.uint64(1), np.uint64(0xFF)
_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = _BYTE_LOW_BITS << np.uint64(7)

# Lookup table: entry 8 * b + r is the position of the set bit of rank r in byte b.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).reshape(-1)


class PackedInts:
    """Frame-of-reference encoded integers: offsets from the minimum, bit-packed at the smallest width that fits."""

    def __init__(self, words: np.ndarray):
        self._least, self._width = words[:2].view(np.int64).tolist()
        self._words = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        values = (values - min_value).astype(np.uint64)
        bit_width = int(values.max(initial=0)).bit_length()
        words = np.zeros(len(values) * bit_width // 64 + 2, np.uint64)
        word_index, bit_offset = _word_and_bit(np.arange(len(values)) * bit_width)
        np.add.at(words, word_index, values << bit_offset)
        np.add.at(words, word_index + 1, values >> _ONE >> (np.uint64(63) - bit_offset))
        return np.concatenate([np.array([min_value, bit_width]).view(np.uint64), words])

    def take(self, indices: np.ndarray) -> np.ndarray:
        word_index, bit_offset = _word_and_bit(indices * self._width)
        bits = self._words[word_index] >> bit_offset | self._words[
            word_index + 1
        ] << _ONE << (np.uint64(63) - bit_offset)
        return (bits & np.uint64((1 << self._width) - 1)).view(np.int64) + self._least


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits identify a bucket and are unary-coded in a bit vector,
    with a one for each value and a zero terminating each bucket.
    """

    def __init__(self, words: np.ndarray):
        self._size, self._low_bits, self._buckets, num_high_words = words[:4].tolist()
        self._high = words[4 : 4 + num_high_words]
        self._low = PackedInts(words[4 + num_high_words :])
        self._ones_before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._high), dtype=np.int64)]
        )
        self._zeros_before = 64 * np.arange(num_high_words + 1) - self._ones_before

    def __len__(self) -> int:
        return self._size

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        size = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 0)
        num_buckets = (max_value >> low_bits) + 2
        bits = np.zeros(-(-(size + num_buckets) // 64) * 64, bool)
        bits[(values >> low_bits) + np.arange(size)] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        header = np.array([size, low_bits, num_buckets, len(high)], np.uint64)
        return np.concatenate(
            [header, high, PackedInts.encode(values & (1 << low_bits) - 1)]
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        return np.concatenate([self._take(chunk) for chunk in _chunk_queries(indices)])

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value at or above each target, and whether it is an exact match."""
        indices, is_exact_match = zip(*map(self._successor, _chunk_queries(targets)))
        return np.concatenate(indices), np.concatenate(is_exact_match)

    def _take(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices
        ) << self._low_bits | self._low.take(indices)

    def _successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = np.minimum(targets >> self._low_bits, self._buckets - 1)
        target_low = targets & (1 << self._low_bits) - 1
        start = np.where(
            bucket > 0,
            self._select(np.maximum(bucket - 1, 0), ones=False) - bucket + 1,
            0,
        )
        end = self._select(bucket, ones=False) - bucket
        active = np.flatnonzero(end - start > 1)
        size = end[active] - start[active]
        while len(active):
            half = size >> 1
            below_target = self._low.take(start[active] + half - 1) < target_low[active]
            start[active] += half * below_target
            size -= half
            active, size = active[size > 1], size[size > 1]
        candidate = self._low.take(start)
        in_bucket = start < end
        return start + (in_bucket & (candidate < target_low)), in_bucket & (
            candidate == target_low
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one (or zero) bit of each rank, locating its word, then byte, then bit."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = self._high[word_index] if ones else ~self._high[word_index]
        rank = (ranks - prefix_counts[word_index]).view(np.uint64)
        byte_prefix_sums = (
            np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        byte_shift = np.bitwise_count(
            ((rank * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - byte_prefix_sums)
            & _BYTE_HIGH_BITS
        ) * np.uint64(8)
        rank -= byte_prefix_sums << np.uint64(8) >> byte_shift & _BYTE
        bit_in_byte = _SELECT_IN_BYTE[
            ((bits >> byte_shift & _BYTE) * np.uint64(8) + rank).view(np.int64)
        ]
        return 64 * word_index + byte_shift.view(np.int64) + bit_in_byte


def _chunk_queries(queries: np.ndarray) -> list[np.ndarray]:
    """Split queries into chunks small enough for their intermediate arrays to fit in the CPU cache."""
    return np.array_split(queries, len(queries) // 16384 + 1)


def _word_and_bit(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).astype(np.uint64)
