"""Smoothing and scoring for a word n-gram model stored in a sharded trie.

Each context h adds its counts, divided by a prior strength a(h), to those of the next shorter context h':

    mass(h, w) = count(h w) / a(h) + mass(h', w)        mass((), w) = (count(w) + 0.5) / (N + 0.5 (V + 1))
    total(h)   = count(h)   / a(h) + total(h')          total(())   = 1

Then P(w | h) = mass(h, w) / total(h), which sums to one over the V known words plus one unknown word. Each node
stores two quantised logarithms: its mass as an n-gram, and its total (the normaliser) as the context of the next
word. An unseen n-gram backs off to its longest seen suffix. Scoring a text therefore takes one backward traversal
per word, which needs only the n-grams with the same last two words. These are co-located in one shard.
"""

from dataclasses import dataclass

import numpy as np

from trailkeeper.llm.batches import Words, extend_hash, find_sorted, run_offsets
from trailkeeper.llm.ngram_trie import NgramTrie, Paths

# Hash reserved for the end-of-text token. In a context, it marks the start of the text.
END_TOKEN_ID = 0

# Log10 values are stored as integer multiples of this step.
QUANTISATION_STEP = 1 / 128

# a(h) is this prior plus the expected count of h if its words were independent, which any shard can compute.
# A collocation therefore outweighs its shorter context, while a chance co-occurrence of common words gets equal weight.
PRIOR = 16.0

_RARE_WORD_BIT = np.uint64(1 << 62)


@dataclass(frozen=True)
class Vocabulary:
    """Training corpus totals and common word counts, broadcast to every task.

    A common word's id is its rank in `counts`, and a rare word's id is derived from its hash. A rare word's count
    is stored in the shard that holds all n-grams ending in that word.
    """

    tokens: int
    distinct: int
    texts: int
    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    @property
    def smoothed_tokens(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)

    @property
    def end(self) -> int:
        return self.numbers(np.array([END_TOKEN_ID], np.uint64))[0]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        word_ids = (hashes >> np.uint64(2) | _RARE_WORD_BIT).view(np.int64)
        sort_order = np.argsort(hashes)
        common, vocab_indices = find_sorted(self.hashes, hashes[sort_order])
        word_ids[sort_order[common]] = self.ranks[vocab_indices]
        return word_ids

    def grams(self, words: Words, order: int) -> np.ndarray:
        """Return one n-gram column per token, including end tokens: its id, then the preceding ids in reverse order."""
        ngrams = np.empty((order, len(words.codes) + len(words.counts)), np.int64)
        text_offsets = run_offsets(words.counts + 1)
        ngrams[0] = np.insert(
            self.numbers(words.hashes())[words.codes], np.cumsum(words.counts), self.end
        )
        for row, lagged_row in zip(ngrams, ngrams[1:]):
            lagged_row[1:] = row[:-1]
            lagged_row[text_offsets[:-1]] = self.end
        return ngrams

    def shard_keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a shard key from each n-gram's last word. Common words also use the previous word to reduce skew."""
        previous_ids = np.where(ngrams[0] < len(self.counts), ngrams[1], 0)
        return extend_hash(ngrams[0].view(np.uint64), previous_ids.view(np.uint64))

    def counts_of(self, word_ids: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        counts = np.full(len(word_ids), default)
        is_common = word_ids < len(self.counts)
        counts[is_common] = self.counts[word_ids[is_common]]
        return counts

    def shares(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's relative frequency. Rare words use the count of the least frequent common word."""
        return self.counts_of(
            word_ids, self.counts[-1] if len(self.counts) else 1
        ) / max(self.tokens, 1)

    def strength(self, expected_freq: np.ndarray) -> np.ndarray:
        return PRIOR + self.tokens * expected_freq

    def first_level(
        self, word_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mass and total of each unigram."""
        return (counts + 0.5) / self.smoothed_tokens, 1 + counts / self.strength(
            self.shares(word_ids)
        )

    def opening_total(self, order: int) -> float:
        """Return the total for the start-of-text context."""
        expected_freqs = self.shares(np.array([self.end])) ** np.arange(1, order)
        return 1 + np.sum(self.texts / self.strength(expected_freqs))


def build_shard(
    ngrams: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary
) -> bytes:
    """Build the serialised trie for one shard. The first level stores exact counts, and the last omits totals."""
    paths = Paths.of(ngrams)
    word_counts, *level_counts = paths.totals(counts)
    mass, total = vocabulary.first_level(
        paths.words, vocabulary.counts_of(paths.words, word_counts)
    )
    word_freqs = vocabulary.shares(paths.words)
    ngram_freq = word_freqs
    context_freq = np.ones(len(word_freqs))
    values = [[np.where(paths.words < len(vocabulary.counts), 0, word_counts)]]
    for (parents, word_indices), ngram_counts in zip(paths.levels, level_counts):
        context_freq = context_freq[parents] * word_freqs[word_indices]
        mass = mass[parents] + ngram_counts / vocabulary.strength(context_freq)
        values.append([_quantise(mass)])
        if len(values) < len(ngrams):
            ngram_freq = ngram_freq[parents] * word_freqs[word_indices]
            total = total[parents] + ngram_counts / vocabulary.strength(ngram_freq)
            values[-1].append(_quantise(total))
    return NgramTrie.encode(paths, values)


def score_grams(
    ngrams: np.ndarray, trie: NgramTrie, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training count of each n-gram's last word, and the n-gram's cost.

    The cost is its contribution to the text's negative log10 probability, in quantisation steps: its log total as
    the next word's context minus its own log mass. End tokens use the total of the start-of-text context.
    """
    paths = Paths.of(ngrams)
    (matched, [stored_counts]), *deeper_levels = trie.look_up(paths)
    counts = np.zeros(len(paths.words), np.int64)
    counts[matched] = stored_counts
    counts = vocabulary.counts_of(paths.words, counts)
    mass, total = map(_quantise, vocabulary.first_level(paths.words, counts))
    for (parents, _), (matched, values) in zip(paths.levels, deeper_levels):
        counts = counts[parents]
        mass = mass[parents]
        total = total[parents]
        for inherited, stored in zip((mass, total), values):
            inherited[matched] = stored
    start_total = _quantise(vocabulary.opening_total(len(ngrams)))
    return (
        counts[paths.leaves],
        np.where(ngrams[0] == vocabulary.end, start_total, total[paths.leaves])
        - mass[paths.leaves],
    )


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / QUANTISATION_STEP).astype(np.int64)
