"""Token counts under a unigram tokenizer, using a trie to share Viterbi results between words with a common prefix."""

import math
from array import array
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from trailkeeper.llm.batches import run_sums
from trailkeeper.llm.runtime import with_text_measures

# SentencePiece's marker for the space at the start of a word.
WORD_START = "▁"

# Byte fallback: each byte of an out-of-vocabulary character scores this much below the least likely piece.
FALLBACK_PENALTY = 10.0


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the natural-log probability of each non-special piece in a SentencePiece model.

    A unigram model stores these directly. A BPE model stores only ranks, which are converted to probabilities with
    Zipf's law; token counts then reflect the most likely segmentation into its pieces, not its merge rules.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    total = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)}


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], trie_nodes: int = 1_000_000
) -> DataFrame:
    """Add `n_pretokens`, plus the `n_tokens` and `log_probability` of each text's most likely segmentation.

    Text is split on every space, and each part, prefixed with `WORD_START`, is a pre-token. An out-of-vocabulary
    character counts as one token per UTF-8 byte. Ties are broken by fewest tokens. Each task keeps one trie and
    resets it when it exceeds `trie_nodes`, which bounds memory without affecting results. No shuffle is needed.

    Null and empty texts count as zero, long texts are not truncated, and all rows are kept, including duplicates.
    The new columns replace any of the same name.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(piece_scores))

    def create_counter() -> Callable[[pa.Array], dict]:
        trie = ForwardTrie(broadcast_scores.value, trie_nodes)
        return lambda texts: _count_block(texts, trie)

    return with_text_measures(
        docs,
        create_counter,
        "n_pretokens bigint, n_tokens bigint, log_probability double",
    )


class ForwardTrie:
    """A trie of pre-tokens. Each node stores the Viterbi forward score of its prefix and the matching token count.

    A node's values depend only on its ancestors, so they are computed once, when the first pre-token
    with that prefix is inserted. A pre-token's terminal node holds its result.
    """

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int):
        suffixes = {
            piece[start:]: -math.inf
            for piece in piece_scores
            for start in range(1, len(piece))
        }
        self._endings = suffixes | dict(piece_scores)
        self._byte_score = min(piece_scores.values(), default=0.0) - FALLBACK_PENALTY
        self._most_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Insert `pretoken` and return the token count and score of its best segmentation."""
        if len(self._scores) > self._most_nodes:
            self._clear()
        children, path, node = self._children, [0], 0
        for character in pretoken:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Add the next character's node, scoring each piece that ends there. Scan back until no piece suffix matches."""
        scores = self._scores
        counts = self._counts
        end = len(path)
        num_bytes = len(pretoken[end - 1].encode())
        best_score = scores[path[-1]] + num_bytes * self._byte_score
        best_count = counts[path[-1]] + num_bytes
        for start in range(end - 1, -1, -1):
            piece_score = self._endings.get(pretoken[start:end])
            if piece_score is None:
                break
            prefix_node = path[start]
            score = scores[prefix_node] + piece_score
            if score > best_score or (
                score == best_score and counts[prefix_node] + 1 < best_count
            ):
                best_score = score
                best_count = counts[prefix_node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1


def _count_block(texts: pa.Array, trie: ForwardTrie) -> dict:
    parts = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), " ")
    lengths = parts.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    encoded = parts.flatten().dictionary_encode()
    words = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    results = np.fromiter(
        (trie.insert(WORD_START + word) for word in words),
        [("tokens", "i8"), ("score", "f8")],
    )
    return {
        "n_pretokens": lengths,
        "n_tokens": run_sums(results["tokens"][codes], lengths),
        "log_probability": run_sums(results["score"][codes], lengths),
    }
