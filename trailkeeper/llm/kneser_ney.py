"""Character-level interpolated Kneser-Ney model (Chen and Goodman, 1998), stored in sorted hash arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailkeeper.llm.batches import (
    Words,
    extend_hash,
    find_sorted,
    run_offsets,
    run_ranges,
    run_sums,
)

# The lowest order is interpolated with the uniform distribution over all code points.
_UNIFORM_PROBABILITY = 1 / 0x110000


@dataclass(frozen=True)
class CharacterGrams:
    """Character n-grams for a batch of texts. Each word is lower-cased, left-padded and terminated by one space.

    N-grams never cross word boundaries, so each distinct word and n-gram is processed only once.
    """

    words: Words
    word_lengths: np.ndarray
    codes: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "CharacterGrams":
        words = Words.of(texts)
        lowercased = pc.utf8_lower(words.distinct)
        padding = " " * order
        padded = (
            padding + padding.join(lowercased.to_numpy(zero_copy_only=False)) + padding
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(padded.encode("utf-32-le"), "<u4"), order
        )
        lengths = pc.utf8_length(lowercased).to_numpy() + 1
        positions = run_ranges(run_offsets(lengths + order - 1)[:-1] + 1, lengths)
        hashes = np.zeros(len(positions), np.uint64)
        for column in windows.T:
            hashes = extend_hash(hashes, column[positions])
        encoded = pa.array(hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_positions = np.empty(len(encoded.dictionary), np.int64)
        distinct_positions[codes] = positions
        return cls(words, lengths, codes, windows[distinct_positions])

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each distinct n-gram."""
        word_counts = np.bincount(self.words.codes, minlength=len(self.word_lengths))
        return np.bincount(
            self.codes, np.repeat(word_counts, self.word_lengths), len(self.distinct)
        )

    def characters(self) -> np.ndarray:
        """Count the predicted characters in each text."""
        return run_sums(self.word_lengths[self.words.codes], self.words.counts)

    def totals(self, ngram_values: np.ndarray) -> np.ndarray:
        """Sum `ngram_values`, which holds one value per distinct n-gram, over the n-grams of each text."""
        return run_sums(
            run_sums(ngram_values[self.codes], self.word_lengths)[self.words.codes],
            self.words.counts,
        )


@dataclass(frozen=True)
class _NgramTable:
    """The interpolated log2 probability of each n-gram and the log2 backoff weight of each context."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class KneserNey:
    """A character language model with one n-gram table per order, lowest order first."""

    orders: tuple[_NgramTable, ...]

    @classmethod
    def fit(cls, ngrams: CharacterGrams) -> "KneserNey":
        """Fit the model, using raw counts for the highest order and continuation counts for the lower orders."""
        hashes = list(_suffix_hashes(ngrams.distinct))
        uniques = [
            np.unique(ngram_hashes, return_index=True, return_inverse=True)
            for ngram_hashes, _ in hashes
        ]
        tables = []
        lower_order_probs = np.full(len(ngrams.distinct), _UNIFORM_PROBABILITY)
        for n, (ngram_hashes, first_indices, ngram_ids) in enumerate(uniques):
            next_order_indices = uniques[n + 1][1] if n + 1 < len(uniques) else None
            counts = (
                ngrams.occurrences()[first_indices]
                if next_order_indices is None
                else np.bincount(ngram_ids[next_order_indices])
            )
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
            contexts, context_ids = np.unique(
                hashes[n][1][first_indices], return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            weights = discount * np.bincount(context_ids) / totals
            probs = (counts - discount) / totals[context_ids] + weights[
                context_ids
            ] * lower_order_probs[first_indices]
            tables.append(
                _NgramTable(
                    ngram_hashes,
                    np.log2(probs).astype("f4"),
                    contexts,
                    np.log2(weights).astype("f4"),
                )
            )
            lower_order_probs = probs[ngram_ids]
        return cls(tuple(tables))

    def log2_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log2 probability of the last code point in each row, given the preceding ones."""
        log_probs = np.full(len(ngrams), np.log2(_UNIFORM_PROBABILITY))
        for table, (ngram_hashes, context_hashes) in zip(
            self.orders, _suffix_hashes(ngrams)
        ):
            found, positions = find_sorted(table.contexts, context_hashes)
            log_probs[found] += table.weights[positions]
            found, positions = find_sorted(table.grams, ngram_hashes)
            log_probs[found] = table.probabilities[positions]
        return log_probs

    def bits(self, ngrams: CharacterGrams) -> np.ndarray:
        """Return the negative log-likelihood of each text, in bits."""
        return -ngrams.totals(self.log2_probabilities(ngrams.distinct))


def _suffix_hashes(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order n from 1, yield hashes of each row's last n characters and of their (n - 1)-character context."""
    context = np.zeros(len(ngrams), np.uint64)
    for n in range(1, ngrams.shape[1] + 1):
        if n > 1:
            context = extend_hash(context, ngrams[:, -n])
        yield extend_hash(context, ngrams[:, -1]), context
