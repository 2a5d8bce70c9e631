"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

The initial regions are the candidate components from `islands.py`. A region too large for one task is recursively
split into Voronoi regions around pivots, replicating the sets near their boundaries; see `voronoi.py`. Once a region
fits in a task, splitting continues locally. Tasks emit matches as spanning trees and counts, never as all pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.llm import voronoi
from trailkeeper.llm.batches import extend_hash, iter_text_blocks
from trailkeeper.llm.islands import find_candidate_components
from trailkeeper.llm.runtime import (
    map_groups,
    map_tables,
    row_key,
    materialise,
    with_surrogate_keys,
)
from trailkeeper.llm.shingle_sets import ShingleSets, label_connected_components
from trailkeeper.operators.graphs import connected_components
from trailkeeper.operators.ordering import first_row_per_key, top_n_per_key

# Maximum weight of a region processed by one task. A set's weight is its shingle count in thousands, rounded up.
TASK_WEIGHT = 1500
_SHINGLES_PER_WEIGHT = 1000

# Maximum split depth, so that the 64-bit replica mask (`guest`) has one bit per level and per side of a block pair.
_MAX_DEPTH = 60

# Maximum size, in 64-bit words (32 MB), of the Bloom filter of documents that belong to a candidate component.
_BLOOM_FILTER_WORDS = 1 << 22

_SETS_SCHEMA = "doc_id bigint, text_hash bigint, handle bigint, n_shingles bigint, node binary, text string"
_PIVOTS_SCHEMA = (
    "region bigint, parts bigint, number bigint, node binary, shingles binary"
)
_MEMBERS_SCHEMA = (
    "region bigint, node binary, copies bigint, weight bigint, shingles binary"
)
_ASSIGNED_MEMBERS_SCHEMA = (
    f"{_MEMBERS_SCHEMA}, guest bigint, pivot binary, parent_weight bigint"
)
_EDGES_SCHEMA = "source binary, target binary, links bigint"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_weight: int = TASK_WEIGHT,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    A text's shingle set holds its distinct n-grams of `shingle_words` words; a shorter text forms a single shingle.
    Words are split on ASCII whitespace, with A to Z lower-cased, and shingles are compared by 64-bit hashes.
    Two documents match if the Jaccard similarity of their sets is at least `threshold`. `component_id` is the
    smallest id in the connected component of matches, and `component_size` is its row count. No match is missed.

    `count_links` adds `n_links`, the exact number of other rows that each row matches. This requires comparing all
    near-duplicates of a text pairwise, whereas finding their component takes linear work.

    A null or blank text has an empty set and matches nothing. Identical sets are deduplicated before the join.
    Duplicate input rows each get an output row. Rows with null ids are matched but never supply the component id, so
    it is null if all ids in the component are null. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _group_documents(docs, shingle_words, threshold, task_weight, count_links)
    count_columns = ["component_size", "n_links"] if count_links else ["component_size"]
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_weight: int = TASK_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all its columns.

    Ties on id are broken by a hash of the text and then by the other columns. Rows with null or blank text
    are singleton groups and are all kept.

    The rows are shuffled once, after map-side deduplication.
    """
    grouped = _group_documents(docs, shingle_words, threshold, task_weight).filter(
        "n_shingles > 0"
    )
    canonical_keys = grouped.select(_flatten_key(F.col("first"))).distinct()
    has_words = F.col("text").rlike(r"\S").eqNullSafe(True)
    keyed = docs.filter(has_words).select(
        F.struct("*").alias("row"), *_flatten_key(row_key())
    )
    deduplicated = first_row_per_key(
        keyed, canonical_keys.columns, [F.col("row").dropFields("text").cast("string")]
    )
    return (
        deduplicated.join(canonical_keys, canonical_keys.columns)
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def join_regions(
    members: DataFrame,
    threshold: Fraction,
    task_weight: int = TASK_WEIGHT,
    count_links: bool = False,
) -> DataFrame:
    """Return (`source`, `target`) edges with the same connected components as the matches within each `region`.

    `members` has `region`, `node`, `copies`, `weight` and non-empty `shingles`. With `count_links`, the `links`
    of a source's edges sum to the total `copies` of all the sets that it matches.
    """
    members = members.selectExpr(
        "*", "0L AS guest", "binary(NULL) AS pivot", "bigint(NULL) AS parent_weight"
    )
    leaves, pivot_edges = [], []
    for depth in count():
        members = materialise(
            members.withColumn("pivot", F.when(F.lit(not count_links), F.col("pivot")))
        )
        oversized = materialise(
            _compute_region_weights(members, depth).filter(F.col("total") > task_weight)
        )
        leaves.append(members.join(oversized, "region", "left_anti"))
        n_unsplittable, n_splittable = oversized.select(
            F.count_if("stuck"), F.count_if(~F.col("stuck"))
        ).first()
        if n_unsplittable:
            unsplittable = members.join(oversized.filter("stuck"), "region")
            leaves.append(_split_into_block_pairs(unsplittable, task_weight))
            pivot_edges.append(
                unsplittable.filter("node <> pivot").selectExpr("node", "pivot", "0L")
            )
        if not n_splittable:
            break
        members = _split_by_pivots(
            members.join(oversized.filter("NOT stuck"), "region"),
            threshold,
            task_weight,
            depth,
        )

    def self_join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        pairs = voronoi.find_similar_pairs(
            ShingleSets.of_column(region["shingles"]), threshold
        )
        pairs = voronoi.drop_redundant_pairs(pairs, region["guest"].to_numpy())
        nodes = region["node"]
        match_counts = np.bincount(
            pairs.ravel(), region["copies"].to_numpy()[pairs[::-1].ravel()], len(nodes)
        )
        roots = nodes.take(label_connected_components(len(nodes), *pairs))
        return pa.table(
            {"source": nodes, "target": roots, "links": match_counts.astype(np.int64)}
        ).filter(match_counts > 0)

    leaf_members = reduce(
        DataFrame.union,
        (
            leaf.select("region", "node", "copies", "guest", "shingles")
            for leaf in leaves
        ),
    )
    return reduce(
        DataFrame.union,
        pivot_edges,
        map_groups(leaf_members.groupBy("region"), self_join_region, _EDGES_SCHEMA),
    )


def _flatten_key(key: Column) -> list[Column]:
    """Flatten a `row_key` to two numeric columns, which, unlike the struct, let a window and a join share a shuffle."""
    doc_id = key["doc_id"]
    return [
        F.zeroifnull(doc_id).alias("id"),
        F.xxhash64(F.isnull(doc_id), key["text_hash"]).alias("check"),
    ]


def _group_documents(
    docs: DataFrame,
    shingle_words: int,
    min_similarity: float,
    task_weight: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, optional `n_links`, canonical row key (`first`) and `component_size`."""
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    keyed = with_surrogate_keys(docs)
    candidate_components = materialise(
        find_candidate_components(keyed, shingle_words, threshold)
    )
    sets = materialise(_fingerprint_sets(keyed, candidate_components, shingle_words))
    members = _build_initial_regions(
        sets.filter("text IS NOT NULL").join(candidate_components, "handle"),
        shingle_words,
    )
    edges = materialise(join_regions(members, threshold, task_weight, count_links))

    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash"
    ).alias("first")
    sets = sets.select("doc_id", "n_shingles", "node", sort_key)
    if count_links:
        match_counts = sets.selectExpr("node", "least(n_shingles, 1) AS links").union(
            edges.select("source", "links")
        )
        n_links = F.greatest(F.sum("links") - 1, F.lit(0)).alias("n_links")
        sets = sets.join(materialise(match_counts.groupBy("node").agg(n_links)), "node")
    labelled = sets.filter("n_shingles > 0").join(
        connected_components(edges), "node", "left"
    )
    labelled = materialise(
        labelled.withColumn("component", F.coalesce("component", "node")).drop("node")
    )
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.count("*").alias("component_size")
    )
    empty_sets = (
        sets.filter("n_shingles = 0")
        .drop("node")
        .withColumn("component_size", F.lit(1))
    )
    return (
        labelled.drop("first")
        .join(materialise(groups), "component")
        .drop("component")
        .unionByName(empty_sets)
    )


def _fingerprint_sets(
    docs: DataFrame, candidate_components: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each document's shingle count and set fingerprint (`node`), keeping text only for possible candidates.

    Candidates are identified with a size-capped Bloom filter, so the text of most documents is never shuffled.
    """
    bloom_filter = np.zeros(
        min(candidate_components.count() + 1, _BLOOM_FILTER_WORDS), np.int64
    )
    bit = F.pmod(F.xxhash64("handle"), F.lit(64 * len(bloom_filter))).alias("bit")
    filter_words = (
        candidate_components.select(bit)
        .groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(1L << int(bit % 64))"))
        .toArrow()
    )
    bloom_filter[filter_words[0].to_numpy()] = filter_words[1].to_numpy()
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for block, texts in iter_text_blocks(batches):
            sets = ShingleSets.of_texts(texts, shingle_words)
            bits = block["bit"].to_numpy()
            candidate_texts = pc.if_else(
                filter_broadcast.value[bits >> 6] >> (bits & 63) & 1 == 1, texts, None
            ).cast(pa.string())
            new_columns = {
                "n_shingles": sets.sizes,
                "node": sets.fingerprints(),
                "text": candidate_texts,
            }
            yield pa.table(
                {name: block[name] for name in ("doc_id", "text_hash", "handle")}
                | new_columns
            )

    return map_tables(
        docs.withColumn("key", row_key()).select("key.*", "handle", bit, "text"),
        fingerprint_batches,
        _SETS_SCHEMA,
    )


def _build_initial_regions(candidate_docs: DataFrame, shingle_words: int) -> DataFrame:
    """Build one region per candidate component, holding the distinct shingle sets of its documents."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for block, texts in iter_text_blocks(batches):
            yield block.append_column(
                "shingles", ShingleSets.of_texts(texts, shingle_words).to_column()
            )

    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    by_set = candidate_docs.groupBy(F.col("island").alias("region"), "node", weight)
    regions = by_set.agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    return map_tables(
        regions.select("region", "node", "copies", "weight", "text"),
        add_shingles,
        _MEMBERS_SCHEMA,
    )


def _compute_region_weights(members: DataFrame, depth: int) -> DataFrame:
    """Compute each region's `total` weight, weight not matched to its pivot (`loose`) and unsplittable flag (`stuck`)."""
    total = F.sum("weight")
    no_progress = total > voronoi.PROGRESS_THRESHOLD * F.max("parent_weight")
    return members.groupBy("region").agg(
        total.alias("total"),
        F.sum(F.when(F.isnull("pivot"), F.col("weight")).otherwise(0)).alias("loose"),
        F.ifnull(no_progress | F.lit(depth >= _MAX_DEPTH), F.lit(False)).alias("stuck"),
    )


def _split_by_pivots(
    members: DataFrame, threshold: Fraction, task_weight: int, depth: int
) -> DataFrame:
    """Split each region around pivots. Members are salted into task-sized groups, each cogrouped with the pivots."""
    members = members.withColumn("parts", F.ceil(F.col("total") / task_weight))

    def select_pivots(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("number")
        selected = candidates.take(
            voronoi.choose_pivots(
                ShingleSets.of_column(candidates["shingles"]), threshold
            )
        )
        return selected.set_column(
            selected.column_names.index("number"), "number", [np.arange(len(selected))]
        )

    def assign_members(group: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("number")
        sets = ShingleSets.of_column(group["shingles"])
        pivot_sets = ShingleSets.of_column(pivots["shingles"])
        assignments = voronoi.assign_regions(sets, pivot_sets, threshold)
        rows = group.take(assignments.member)
        regions = extend_hash(
            rows["region"].to_numpy().view(np.uint64),
            assignments.region.astype(np.uint64),
        )
        return pa.table(
            {"region": regions.view(np.int64)}
            | {name: rows[name] for name in ("node", "copies", "weight", "shingles")}
            | {
                "guest": rows["guest"].to_numpy() << 1 | assignments.guest,
                "pivot": pivots["node"].take(
                    pa.array(assignments.region - 1, mask=~assignments.linked)
                ),
                "parent_weight": rows["total"],
            }
        )

    sample_order = [F.xxhash64(F.lit(depth), "node"), F.col("node")]
    pivot_pool = members.select("region", "parts", "node", "shingles")
    pivots = top_n_per_key(
        pivot_pool, ["region"], sample_order, voronoi.PIVOT_CANDIDATES, "number"
    ).groupBy("region")
    pivots = pivots.applyInArrow(select_pivots, _PIVOTS_SCHEMA).withColumn(
        "part", _explode_range(F.col("parts"))
    )
    salted = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).groupBy(
        "region", "part"
    )
    return salted.cogroup(pivots.groupBy("region", "part")).applyInArrow(
        assign_members, _ASSIGNED_MEMBERS_SCHEMA
    )


def _split_into_block_pairs(members: DataFrame, task_weight: int) -> DataFrame:
    """Divide regions that pivots cannot split into one smaller region per pair of blocks (a block nested-loop join).

    Sets that match the pivot are already connected, so their blocks are never paired with each other. A large
    cluster of near-duplicates therefore costs only its distance computations to the pivot.
    """
    n_unmatched_blocks = F.ceil(2 * F.col("loose") / task_weight)
    n_matched_blocks = F.ceil(2 * (F.col("total") - F.col("loose")) / task_weight)
    row_hash = F.xxhash64("region", "node")
    is_unmatched = F.isnull("pivot")
    block = F.when(is_unmatched, F.pmod(row_hash, n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + F.pmod(row_hash, n_matched_blocks)
    )
    paired = members.filter("loose > 0").withColumn(
        "other",
        _explode_range(
            n_unmatched_blocks + F.when(is_unmatched, n_matched_blocks).otherwise(0)
        ),
    )
    block_pair_id = F.xxhash64(
        "region", F.least(block, "other"), F.greatest(block, "other")
    )
    # Mark a block as a replica except when paired with itself, so that matches within the block are counted once.
    side = (
        F.when(block < F.col("other"), 1).when(block > F.col("other"), 2).otherwise(0)
    )
    return paired.withColumns(
        {"region": block_pair_id, "guest": F.shiftleft("guest", 2) + side}
    )


def _explode_range(end: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), end - 1))
