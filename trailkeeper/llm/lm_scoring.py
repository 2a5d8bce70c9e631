"""Train a word n-gram model on a full corpus and score texts with it.

N-grams are not pruned, so the model grows with the corpus and is never broadcast. It is stored as a table of
Elias-Fano tries, one per shard. Scoring shuffles each text's n-grams to their shards, then sums the partial
scores per text.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.llm.batches import Words, find_equal_runs, run_sums, iter_text_blocks
from trailkeeper.llm.ngram_model import (
    END_TOKEN_ID,
    QUANTISATION_STEP,
    Vocabulary,
    build_shard,
    score_grams,
)
from trailkeeper.llm.ngram_trie import NgramTrie, Paths
from trailkeeper.llm.parcels import FAN_OUT, SHUFFLE_BLOCK_SCHEMA, ShuffleBlockCodec
from trailkeeper.llm.runtime import (
    estimate_corpus_size,
    select_id_and_text,
    map_tables,
    materialise,
    with_surrogate_keys,
)
from trailkeeper.sources.filesystem import FileSystem

# Maximum number of words to broadcast with their counts. Exact counts for all other words are stored in the shards.
COMMON_WORDS = 1 << 20

# Log counts are summed as integer multiples of this unit so that scores do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-30

_SCORING_BATCH_SIZE = 1 << 18

_WORD_COUNTS_SCHEMA = "hash bigint, count bigint"
_SHARDS_SCHEMA = "group bigint, tokens bigint, trie binary"
_SCORES_SCHEMA = (
    "handle bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram model: a `vocabulary` to broadcast and a `tries` DataFrame with one trie per shard."""

    order: int
    shards: int
    vocabulary: Vocabulary
    tries: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.tries.sparkSession
        vocabulary = self.vocabulary
        self.tries.write.parquet(f"{path}/tries")
        word_counts = pa.table(
            {
                "hash": vocabulary.hashes.view(np.int64),
                "count": vocabulary.counts[vocabulary.ranks],
            }
        )
        spark.createDataFrame(word_counts, _WORD_COUNTS_SCHEMA).write.parquet(
            f"{path}/words"
        )
        totals = {
            "tokens": vocabulary.tokens,
            "distinct": vocabulary.distinct,
            "texts": vocabulary.texts,
        }
        metadata = {"order": self.order, "shards": self.shards, "totals": totals}
        FileSystem(spark, path).publish_text(f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        metadata = json.loads(FileSystem(spark, path).read_text(f"{path}/model.json"))
        vocabulary = _build_vocabulary(
            spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(f"{path}/words"),
            **metadata["totals"],
        )
        return cls(
            metadata["order"],
            metadata["shards"],
            vocabulary,
            spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/tries"),
        )


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    shard_tokens: int = 750_000,
    common_words: int = COMMON_WORDS,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train a model on all n-grams of up to `order` tokens in `text`, with about `shard_tokens` tokens per shard.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Null text is treated as
    empty, and duplicate rows are all counted. A model trained on empty input assigns everything probability one.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = select_id_and_text(docs).select("text")
    vocabulary = _learn_vocabulary(texts, common_words)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    codec = ShuffleBlockCodec(
        order + 1,
        steady=2,
        groups=vocabulary.tokens // shard_tokens + 1,
        fan_out=fan_out,
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for _, text_block in iter_text_blocks(batches):
            records = _sum_ngram_counts(
                broadcast_vocab.value.grams(Words.of(text_block), order)
            )
            yield codec.pack(
                codec.group_of(broadcast_vocab.value.shard_keys(records)), records
            )

    def build_trie(shuffle_blocks: pa.Table) -> pa.Table:
        batches = codec.unpack_in_batches(shuffle_blocks)
        records = next(batches)
        for batch in batches:
            combined = np.hstack([records, batch])
            records = _sum_ngram_counts(combined[:-1], combined[-1])
        trie = build_shard(records[:-1], records[-1], broadcast_vocab.value)
        return pa.table(
            {
                "group": shuffle_blocks["group"][:1],
                "tokens": [records[-1].sum()],
                "trie": [trie],
            }
        )

    tries = (
        codec.route(map_tables(texts, count_ngrams, SHUFFLE_BLOCK_SCHEMA))
        .groupBy("group")
        .applyInArrow(build_trie, _SHARDS_SCHEMA)
    )
    return LanguageModel(order, codec.groups, vocabulary, materialise(tries))


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    num_passes: int | None = None,
    task_tokens: int = 1 << 22,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` counts the tokens seen in training. `score` is the log10 probability of the full text, including its
    end token. `base_score` is the unquantised unigram equivalent with add-0.5 smoothing. A skewed shard that
    receives more than about `task_tokens` tokens, e.g. for a very common bigram, is replicated across tasks.

    The shuffled n-grams are as large as the raw text, so documents are scored in `num_passes` passes. Each pass is
    materialised and releases its shuffle files before the next. More passes use less disk but read the model more
    often. The default is two passes per shuffle needed to reach the shards, which keeps the n-grams on disk at
    about half the size of the text regardless of model size.

    Null or empty text is scored as a single end token. Duplicate rows and null or duplicate ids each produce their
    own output row. Other columns are ignored, and empty input produces empty output.
    """
    request_codec = ShuffleBlockCodec(
        3 + model.order, steady=1, groups=model.shards, fan_out=fan_out
    )
    num_passes = num_passes or 2 * request_codec.shuffles
    keyed_docs = with_surrogate_keys(docs)
    pass_id = F.pmod(F.xxhash64("handle"), F.lit(num_passes))
    texts_per_pass, words_per_pass = (
        size // num_passes for size in estimate_corpus_size(keyed_docs)
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(model.vocabulary)
    scores = [
        materialise(
            _score_pass(
                keyed_docs.filter(pass_id == i),
                texts_per_pass,
                words_per_pass,
                model,
                broadcast_vocab,
                task_tokens,
                request_codec,
            )
        )
        for i in range(num_passes)
    ]
    return (
        keyed_docs.select("handle", "doc_id")
        .join(reduce(DataFrame.union, scores), "handle")
        .drop("handle")
    )


def _score_pass(
    docs: DataFrame,
    texts: int,
    words: int,
    model: LanguageModel,
    broadcast_vocab: Broadcast,
    task_tokens: int,
    request_codec: ShuffleBlockCodec,
) -> DataFrame:
    """Return scores for `docs`, keyed by `handle`. `texts` and `words` are the estimated counts for this pass."""
    order = model.order
    estimated_responses = min(texts + words, texts * model.shards)
    response_codec = ShuffleBlockCodec(
        6,
        steady=1,
        groups=8 * estimated_responses // task_tokens + 1,
        fan_out=request_codec.fan_out,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for keys, text_block in iter_text_blocks(batches):
            tokenised = Words.of(text_block)
            ngrams = broadcast_vocab.value.grams(tokenised, order)
            text_fields = _build_text_fields(
                keys["handle"].to_numpy(),
                tokenised.counts + 1,
                ngrams[0],
                broadcast_vocab.value,
            )
            yield request_codec.pack(
                request_codec.group_of(broadcast_vocab.value.shard_keys(ngrams)),
                [*text_fields, *ngrams],
            )

    def score_requests(shuffle_blocks: pa.Table, shard: pa.Table) -> pa.Table:
        empty_ngrams = np.empty((order, 0), np.int64)
        trie_bytes = (
            shard["trie"][0].as_buffer()
            if len(shard)
            else build_shard(empty_ngrams, empty_ngrams[0], broadcast_vocab.value)
        )
        trie = NgramTrie.load(trie_bytes)
        batches = request_codec.unpack_in_batches(shuffle_blocks, _SCORING_BATCH_SIZE)
        batch_sums = [
            _partial_sums(records, trie, broadcast_vocab.value) for records in batches
        ]
        sums = np.hstack([np.empty((response_codec.fields, 0), np.int64), *batch_sums])
        return response_codec.pack(response_codec.group_of(sums[0]), sums)

    smoothed_tokens = model.vocabulary.smoothed_tokens

    def aggregate_scores(shuffle_blocks: pa.Table) -> pa.Table:
        return _aggregate_text_scores(
            response_codec.unpack(shuffle_blocks), smoothed_tokens
        )

    expected_tokens = (
        F.col("tokens") / max(model.vocabulary.tokens, 1) * (texts + words)
    )
    tries = model.tries.withColumn("lanes", F.floor(expected_tokens / task_tokens) + 1)
    requests = request_codec.route(
        map_tables(docs.select("handle", "text"), build_requests, SHUFFLE_BLOCK_SCHEMA)
    )
    # Salt by partition id rather than by block: a retried task emits the same records, but possibly in different blocks.
    requests = requests.withColumn("sender", F.spark_partition_id())
    requests = requests.join(
        materialise(tries.filter("lanes > 1").select("group", "lanes")), "group", "left"
    )
    requests = requests.withColumn(
        "lane", F.pmod("sender", F.ifnull("lanes", F.lit(1)))
    )
    replicas = tries.select(
        "group",
        "trie",
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
    )
    responses = (
        requests.groupBy("group", "lane")
        .cogroup(replicas.groupBy("group", "lane"))
        .applyInArrow(score_requests, SHUFFLE_BLOCK_SCHEMA)
    )
    return (
        response_codec.route(responses)
        .groupBy("group")
        .applyInArrow(aggregate_scores, _SCORES_SCHEMA)
    )


def _learn_vocabulary(texts: DataFrame, common_words: int) -> Vocabulary:
    """Compute corpus totals and select up to `common_words` of the most frequent words.

    The driver collects only those words and one row per distinct count (at most sqrt(2 N) rows for N tokens).
    """
    partial_counts = map_tables(texts, _count_words, _WORD_COUNTS_SCHEMA)
    word_counts = materialise(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*"), F.bool_or(F.col("hash") == END_TOKEN_ID))
        .collect()
    )
    num_tokens = num_distinct = num_texts = cutoff = 0
    for count, num_words, has_end_token in sorted(histogram, reverse=True):
        num_tokens = num_tokens + count * num_words
        num_distinct = num_distinct + num_words
        num_texts = count if has_end_token else num_texts
        cutoff = cutoff or (count if num_distinct > common_words else 0)
    return _build_vocabulary(
        word_counts.filter(F.col("count") > cutoff), num_tokens, num_distinct, num_texts
    )


def _build_vocabulary(
    word_counts: DataFrame, tokens: int, distinct: int, texts: int
) -> Vocabulary:
    ranked = word_counts.toArrow().sort_by(
        [("count", "descending"), ("hash", "ascending")]
    )
    hashes = ranked["hash"].to_numpy().view(np.uint64)
    ranks = np.argsort(hashes).astype(np.int32)
    return Vocabulary(
        tokens, distinct, texts, hashes[ranks], ranks, ranked["count"].to_numpy()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for _, text_block in iter_text_blocks(batches):
        words = Words.of(text_block)
        hashes = words.hashes().view(np.int64)
        counts = np.bincount(words.codes)
        yield pa.table(
            {
                "hash": np.append(hashes, END_TOKEN_ID),
                "count": np.append(counts, len(text_block)),
            }
        )


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the distinct columns of `ngrams`, with their total counts appended as the last row."""
    paths = Paths.of(ngrams)
    return np.vstack(
        [paths.distinct(), np.bincount(paths.leaves, counts).astype(np.int64)]
    )


def _log_counts(counts: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(2 * counts + 1) / _FIXED_POINT_UNIT).astype(np.int64)


def _build_text_fields(
    keys: np.ndarray, tokens: np.ndarray, word_ids: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Build three text-level fields per n-gram: surrogate key, token count and summed log counts of common words.

    The last two are set only on each text's final n-gram. They need no shard lookup, and pre-aggregating them here
    keeps them at zero in nearly all shard responses.
    """
    fields = np.zeros((3, len(word_ids)), np.int64)
    end_indices = np.cumsum(tokens) - 1
    fields[0] = np.repeat(keys, tokens)
    fields[1:, end_indices] = tokens, run_sums(
        _log_counts(vocabulary.counts_of(word_ids, 0)), tokens
    )
    return fields


def _partial_sums(
    records: np.ndarray, trie: NgramTrie, vocabulary: Vocabulary
) -> np.ndarray:
    """Return each text's key and one shard's partial sums of tokens, end tokens, unknown tokens, log counts and costs."""
    (keys, token_counts, log_counts), ngrams = records[:3], records[3:]
    counts, costs = score_grams(ngrams, trie, vocabulary)
    rare_indices = np.flatnonzero(ngrams[0] >= len(vocabulary.counts))
    log_counts[rare_indices] += _log_counts(counts[rare_indices])
    starts, lengths = find_equal_runs(keys)
    sums = [
        run_sums(values, lengths)
        for values in (token_counts, token_counts > 0, counts == 0, log_counts, costs)
    ]
    return np.array([keys[starts], *sums])


def _aggregate_text_scores(
    partial_sums: np.ndarray, smoothed_tokens: float
) -> pa.Table:
    """Merge partial sums into final scores per text.

    Duplicate rows share a surrogate key, so each key's sums are divided by its end token count.
    """
    sort_order = np.argsort(partial_sums[0])
    starts, lengths = find_equal_runs(partial_sums[0][sort_order])
    sums = np.array(
        [run_sums(values[sort_order], lengths) for values in partial_sums[1:]]
    )
    token_counts, _, unknown_counts, log_counts, costs = sums // sums[1]
    return pa.table(
        {
            "handle": partial_sums[0][sort_order[starts]],
            "n_tokens": token_counts,
            "n_known": token_counts - unknown_counts,
            "base_score": log_counts * _FIXED_POINT_UNIT
            - token_counts * np.log10(2 * smoothed_tokens),
            "score": -costs * QUANTISATION_STEP,
        }
    )
