"""Detect benchmark passages in documents with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document can
contain the window only if it has every shingle, so the prefix filter needs just the rarest one, which is the join
key. That shingle's offset in the window determines the candidate start position in the document. Length and
position filters prune out-of-bounds candidates, and the rest are verified by an exact word comparison.

The corpus is scanned but never shuffled by shingle, so frequent words and passages do not create hot keys.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.llm.runtime import select_id_and_text, row_key
from trailkeeper.workspace import stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 3

# A document is contaminated if matches cover at least this percentage of its words.
HIT_PERCENT = 5

# Size budget for the windows in one broadcast. A larger benchmark is joined in chunks.
BROADCAST_BYTES = 128 << 20

_ROW_BYTES = 96
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Matches runs of ASCII alphanumerics and non-ASCII characters. Separators are listed individually so that
# Java tests each character against a bit set instead of a series of ranges.
_WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each row of `docs`.

    `benchmark` has `item_id` and `text` columns. A window is `window_words` consecutive words of an item, or all
    words of a shorter item. Matching ignores ASCII case. `spans` lists the zero-based `start` and `length`, in
    words, of every window match, and `n_hit` counts the words covered by at least one span.

    Null texts and texts without words have no words or windows. Duplicate documents each produce a row, while
    duplicate items count once. An item with a null ID counts towards `n_hit` but is omitted from `item_ids`.
    Either input may be empty, and other columns are ignored.
    """
    matched_docs = _find_matching_documents(
        docs, benchmark, window_words, hit_percent, broadcast_bytes
    )
    n_words = F.ifnull(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    word_counts = select_id_and_text(docs).select(
        row_key().alias("key"), n_words.alias("n_words")
    )
    return word_counts.join(matched_docs, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.ifnull("n_hit", F.lit(0)).alias("n_hit"),
        F.ifnull("spans", F.array()).alias("spans"),
        F.ifnull("item_ids", F.array()).alias("item_ids"),
        F.ifnull("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `measure_contamination` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        _find_matching_documents(
            docs, benchmark, window_words, hit_percent, broadcast_bytes
        )
        .filter("contaminated")
        .select("key")
    )
    return docs.join(
        contaminated_keys, row_key() == contaminated_keys["key"], "left_anti"
    )


def _find_matching_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    hit_percent: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return match statistics, by `key`, for documents containing at least one benchmark window."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    windows = stage(_build_benchmark_windows(benchmark, window_words))
    total_bytes, widths = windows.select(
        F.sum(F.octet_length("passage") + _ROW_BYTES), F.collect_set("width")
    ).first()
    num_chunks = (total_bytes or 0) // broadcast_bytes + 1
    doc_shingles = _document_shingles(docs, widths or [SHINGLE_WORDS])
    chunk_id = F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_chunks))
    matches = reduce(
        DataFrame.union,
        (
            _find_window_matches(doc_shingles, windows.filter(chunk_id == n))
            for n in range(num_chunks)
        ),
    )

    matched_docs = matches.groupBy("key", "n_words").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    matched_docs = matched_docs.withColumn(
        "n_hit", _count_covered_words(F.col("spans"))
    )
    is_contaminated = 100 * F.col("n_hit") >= hit_percent * F.col("n_words").cast(
        "bigint"
    )
    return stage(
        matched_docs.withColumn("contaminated", is_contaminated).drop("n_words")
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.translate("text", _UPPER, _UPPER.lower()), F.lit(_WORD), 0
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows: the `passage`, its `length` in words and its shingle `width`."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    window_starts = items.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    passage = F.array_join(F.slice("words", "first", "length"), " ")
    width = F.least("length", F.lit(SHINGLE_WORDS))
    return window_starts.select(
        "item_id", passage.alias("passage"), "length", width.alias("width")
    ).distinct()


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per hashed `shingle` of `width` words, with its start position in `place`."""
    # The outer variant stops Spark from inferring a non-empty filter, which would tokenise every text twice.
    exploded = df.select("*", F.posexplode_outer("words").alias("place", "word"))
    next_words = [
        F.when(F.col("width") > n, F.get("words", F.col("place") + n))
        for n in range(1, SHINGLE_WORDS)
    ]
    valid_starts = exploded.filter(F.col("place") + F.col("width") <= F.size("words"))
    return valid_starts.withColumn("shingle", F.xxhash64("word", *next_words)).drop(
        "word", "width"
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    tokenised = select_id_and_text(docs).select(
        row_key().alias("key"), _words().alias("words")
    )
    return _explode_shingles(
        tokenised.withColumn("width", F.explode(F.lit(sorted(widths))))
    )


def _select_rarest_shingles(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's rarest `shingle` and its `offset`. Drop windows with a shingle absent from the corpus."""
    window_shingles = _explode_shingles(
        windows.withColumn("words", F.split("passage", " "))
    ).drop("words")
    shingle_keys = F.broadcast(window_shingles.select("shingle").distinct())
    frequencies = (
        doc_shingles.select("shingle")
        .join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("item_id", "passage").orderBy(
        F.asc_nulls_first("count"), "shingle", "place"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    rarest = ranked.filter("rank = 1 AND count > 0")
    return stage(
        rarest.select(
            "shingle", F.col("place").alias("offset"), "length", "passage", "item_id"
        )
    )


def _find_window_matches(doc_shingles: DataFrame, windows: DataFrame) -> DataFrame:
    candidates = doc_shingles.join(
        F.broadcast(_select_rarest_shingles(doc_shingles, windows)), "shingle"
    )
    start = F.col("place") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.size("words"))
    is_exact_match = F.array_join(
        F.slice("words", F.greatest(start, F.lit(0)) + 1, "length"), " "
    ) == F.col("passage")
    matches = candidates.filter(in_bounds & is_exact_match)
    return matches.select(
        "key",
        F.size("words").alias("n_words"),
        start.alias("start"),
        "length",
        "item_id",
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the sorted `spans`."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        new_words = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        spans, initial, merge_span, lambda acc: acc["words"].cast("bigint")
    )
