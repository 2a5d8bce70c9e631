"""Predefined jobs over a directory of corpus tables. Each applies one operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.llm import (
    decontamination,
    extraction,
    jaccard_join,
    language,
    lm_scoring,
    neighbours,
    packing,
    sharding,
    token_counts,
    token_matrices,
)
from trailkeeper.workspace import new_workspace_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Token id of `<|endoftext|>` in `BYTE_TOKENIZER`.
END_OF_TEXT = 50256


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int) -> Column:
    """Return whether a document is in `fold`, one of five assigned by the CRC-32 of its id. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def extract_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    extracted = extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, with a digest of the matched item ids."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.85
    )


def pack_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    docs = read_table(spark, sf_dir, "documents")
    return piece_digests(
        packing.pack_first_fit(
            docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), end_id=1
        )
    )


def piece_digests(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return packed chunks with their token ids replaced by a CRC-32 checksum, followed by `extra_columns`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def export_token_matrices(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token matrices, then read the files back and summarise each sequence."""
    target = target or new_workspace_path(spark, "token-matrices")
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    token_matrices.write_token_matrices(
        docs, target, tokenizer_path, end_id=END_OF_TEXT, pad_id=END_OF_TEXT
    )
    return token_matrices.read_sequences(spark, target).select(
        "matrix_id",
        "row",
        F.element_at("cu_seqlens", -1).alias("n_tokens"),
        "cu_seqlens",
        "doc_ids",
        "doc_starts",
        F.crc32("input_ids").alias("input_ids_crc32"),
        F.crc32("position_ids").alias("position_ids_crc32"),
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of the five folds, and with a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    model = lm_scoring.train_language_model(docs.filter(~in_fold(1)))
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    scored = lm_scoring.score_texts(docs, model)
    return scored.select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, query_step: int = 100
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of `query_step`."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.search_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0)
    ).neighbours


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, training on the labels of four of the five folds."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", in_fold(0))
    predictions = language.identify_language(
        docs, language.train_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def shard_documents(
    spark: SparkSession, sf_dir: str, shards: int = 24, map_folder: str | None = None
) -> DataFrame:
    """Assign each document a shard and a position within it (`slot`), balancing the shards by size in bytes.

    A document's size is its UTF-8 text length plus eight bytes for its id. Null text is treated as an empty string.
    """
    text = F.ifnull("text", F.lit(""))
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    store = sharding.SlotMapStore(
        spark, map_folder or new_workspace_path(spark, "slot-map")
    )
    return sharding.shard_records(
        records, ["doc_id", "text_crc32"], "size", shards, store
    ).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def count_unigram_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using unigram tokenization."""
    scores = token_counts.load_piece_scores(
        tokenizer_file(PIECE_TOKENIZER, tokenizer_dir)
    )
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), scores)
    return counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")
