"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

A range-partitioned sort assigns each distinct vector (a point) a position on every curve. Each query gathers
candidates from a window around its position on each curve, and the candidates are merged and ranked by exact
distance. The window size is calibrated against a brute-force search to meet the target recall. It is small
for structured data and approaches a full scan when the vectors have no structure.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeeper.llm.batches import find_equal_runs, run_ranges
from trailkeeper.llm.hilbert import Curve
from trailkeeper.llm.runtime import map_tables, materialise
from trailkeeper.operators.ordering import number_rows, top_n_per_key
from trailkeeper.workspace import create_small_dataframe

# Sample sizes for fitting the curve axes and calibrating the window. All vectors are still indexed.
AXIS_SAMPLE, CALIBRATION_QUERIES = 4096, 128

_QUERIES_PER_TASK = 16384
_QUERIES_PER_PRODUCT = 256
_CANDIDATES_SCHEMA = "query binary, point binary, ids array<bigint>, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, with the number of distinct `points`, the `window` radius and the calibration `recall`."""

    neighbours: DataFrame
    points: int
    window: int
    recall: float


def search_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    num_curves: int = 4,
    block_points: int = 2048,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate `k` nearest `vectors` for each query. Both inputs need `vec_id` and `embedding` columns.

    The neighbours DataFrame has `query_id`, `rank` (1-based), `vec_id` and `score` (double-precision Euclidean
    distance). Ties are broken by the smaller id. Self-matches, with the same id and vector as the query, are
    excluded. If a query has fewer than `k` candidates, all of them are returned.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common dimension. Rows are deduplicated, and identical vectors are searched as a
    single point. Other columns are ignored, and either input may be empty.
    """
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    most_common_dim = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    has_expected_dim = F.size("vector") == (
        most_common_dim["length"] if most_common_dim else 0
    )
    vectors = vectors.filter(has_expected_dim)
    queries = queries.filter(has_expected_dim)
    points = materialise(_deduplicate_vectors(vectors, queries, k))
    num_points, num_queries = points.select(F.count("*"), F.count_if("asked")).first()
    if not num_queries:
        return SearchResult(
            create_small_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA),
            num_points,
            0,
            1.0,
        )

    positions = _compute_curve_positions(points, num_points, num_curves, seed)
    min_windows = _min_windows_for_true_neighbours(
        points,
        _sample_points(points.filter("asked"), num_queries, CALIBRATION_QUERIES),
        positions,
        k,
    )
    window = max(int(np.quantile(min_windows, target_recall, method="higher")), 2 * k)
    candidates = _search_windows(
        points.join(positions, "point"),
        num_points,
        num_queries,
        window,
        block_points,
        k,
    )
    return SearchResult(
        _rank_candidates(candidates, queries, k),
        num_points,
        window,
        float(np.mean(min_windows <= window)),
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.ifnull(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_rows = df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0")
        for seed in range(2)
    ]
    return valid_rows.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").alias("vector"),
        F.unhex(F.concat(*hash_parts)).alias("point"),
    )


def _deduplicate_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct vector, with its smallest `ids` and an `asked` flag marking query vectors.

    Larger ids are dropped because tie-breaking excludes them from every result.
    """
    query_points = queries.dropDuplicates(["point"]).withColumn(
        "vec_id", F.lit(None).cast("bigint")
    )
    id_rank = F.dense_rank().over(Window.partitionBy("point").orderBy("vec_id"))
    smallest_ids = (
        vectors.unionByName(query_points)
        .withColumn("place", id_rank)
        .filter(F.col("place") <= k + 2)
    )
    return smallest_ids.groupBy("point").agg(
        F.first("vector").alias("vector"),
        F.array_sort(F.collect_set("vec_id")).alias("ids"),
        F.bool_or(F.isnull("vec_id")).alias("asked"),
    )


def _sample_points(points: DataFrame, num_points: int, sample_size: int) -> pa.Table:
    oversampled = points.filter(
        F.pmod(F.xxhash64("point"), F.lit(num_points)) < 2 * sample_size
    )
    return (
        oversampled.select("point", "vector")
        .orderBy("point")
        .limit(sample_size)
        .toArrow()
    )


def _compute_curve_positions(
    points: DataFrame, num_points: int, num_curves: int, seed: int
) -> DataFrame:
    """Return the 0-based `position` of each `point` on each `curve`."""
    sample = _to_matrix(_sample_points(points, num_points, AXIS_SAMPLE))
    rng = np.random.default_rng(seed)
    curves = [Curve.draw(sample, rng) for _ in range(num_curves)]

    def compute_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            matrix = _to_matrix(batch)
            for curve_id, curve in enumerate(curves):
                keys = curve.keys(matrix)
                yield pa.table(
                    {
                        "curve": np.full(len(keys), curve_id),
                        "key": keys,
                        "point": batch["point"],
                    }
                )

    keyed = materialise(
        map_tables(
            points.select("point", "vector"),
            compute_curve_keys,
            "curve bigint, key bigint, point binary",
        )
    )
    numbered = number_rows(keyed, [F.col(name) for name in keyed.columns], "number")
    return numbered.select(
        "point",
        "curve",
        (F.col("number") - 1 - F.col("curve") * num_points).alias("position"),
    )


def _min_windows_for_true_neighbours(
    points: DataFrame, query_sample: pa.Table, positions: DataFrame, k: int
) -> np.ndarray:
    """For each true neighbour of the sampled queries, return the smallest window that finds it on any curve."""

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            yield _find_nearest(query_sample, pa.table(batch), k + 1)

    candidates = map_tables(
        points.filter(F.size("ids") > 0), search_brute_force, _CANDIDATES_SCHEMA
    )
    ground_truth = top_n_per_key(
        candidates, ["query"], ["score", "ids"], k + 1, "place"
    ).filter("query <> point")
    pairs = materialise(ground_truth.select("query", F.col("point").alias("neighbour")))
    endpoints = F.broadcast(
        pairs.withColumn("point", F.explode(F.array("query", "neighbour")))
    )
    gaps = (
        positions.join(endpoints, "point")
        .groupBy("query", "neighbour", "curve")
        .agg(_value_range("position").alias("gap"))
    )
    return np.array(
        [
            gap
            for *_, gap in gaps.groupBy("query", "neighbour")
            .agg(F.min("gap"))
            .collect()
        ]
        or [0]
    )


def _value_range(col_name: str) -> Column:
    return F.max(col_name) - F.min(col_name)


def _search_windows(
    indexed_points: DataFrame,
    num_points: int,
    num_queries: int,
    window: int,
    block_points: int,
    k: int,
) -> DataFrame:
    """Find candidates for each query in every block of positions that its window overlaps.

    Queries are salted by `lane` to spread blocks with many queries across tasks.
    """
    num_salts = min(num_queries, 2 * window + block_points) // _QUERIES_PER_TASK + 1

    def get_block_id(offset: int) -> Column:
        return F.floor(
            F.least(
                F.greatest(F.col("position") + offset, F.lit(0)), F.lit(num_points - 1)
            )
            / block_points
        )

    def search_block(queries: pa.Table, targets: pa.Table) -> pa.Table:
        return _find_nearest(queries, targets, k + 1, window)

    queries = indexed_points.filter("asked").withColumn(
        "block", F.explode(F.sequence(get_block_id(-window), get_block_id(window)))
    )
    queries = queries.withColumn(
        "lane", F.pmod(F.hash("point"), F.lit(num_salts))
    ).drop("ids")
    targets = indexed_points.filter(F.size("ids") > 0).withColumn(
        "block", get_block_id(0)
    )
    targets = targets.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    group_keys = ["curve", "block", "lane"]
    return (
        queries.groupBy(group_keys)
        .cogroup(targets.toDF(*targets.columns).groupBy(group_keys))
        .applyInArrow(search_block, _CANDIDATES_SCHEMA)
    )


def _find_nearest(
    queries: pa.Table, points: pa.Table, k: int, window: int | None = None
) -> pa.Table:
    """Return the `k` nearest `points` for each query.

    Candidates are shortlisted with a matrix product, allowing for rounding error, then ranked by exact distance.
    """
    query_indices = [np.empty(0, int)]
    point_indices = [np.empty(0, int)]
    scores = [np.empty(0)]
    if len(queries) and len(points):
        point_matrix = _to_matrix(points)
        ids = pc.list_element(points["ids"], 0).to_numpy()
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            batch = queries[start : start + _QUERIES_PER_PRODUCT]
            query_matrix = _to_matrix(batch)
            in_window = (
                window is None
                or np.abs(np.subtract.outer(_places(batch), _places(points))) <= window
            )
            sq_norm_sums = np.add.outer(
                np.square(query_matrix).sum(axis=1), np.square(point_matrix).sum(axis=1)
            )
            approx_sq_dists = np.where(
                in_window, sq_norm_sums - 2 * query_matrix @ point_matrix.T, np.inf
            )
            tolerance = 1e-12 * sq_norm_sums
            kth = min(k, len(points)) - 1
            shortlist = in_window & (
                approx_sq_dists - tolerance
                <= np.partition(approx_sq_dists + tolerance, kth, axis=1)[:, [kth]]
            )
            rows, columns = np.nonzero(shortlist)
            exact_dists = np.hstack(
                [
                    np.linalg.norm(point_matrix[mask] - query, axis=1)
                    for query, mask in zip(query_matrix, shortlist)
                ]
            )
            top_k = np.lexsort((ids[columns], exact_dists, rows))[
                run_ranges(0, find_equal_runs(rows)[1]) < k
            ]
            query_indices.append(start + rows[top_k])
            point_indices.append(columns[top_k])
            scores.append(exact_dists[top_k])
    neighbours = points.select(["point", "ids"]).take(np.concatenate(point_indices))
    query_keys = queries["point"].take(np.concatenate(query_indices))
    return pa.table(
        {
            "query": query_keys,
            "point": neighbours["point"],
            "ids": neighbours["ids"],
            "score": np.concatenate(scores),
        }
    )


def _rank_candidates(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Merge candidates per query vector, join them to the query ids and keep the top `k`, excluding self-matches."""
    rank = F.dense_rank().over(
        Window.partitionBy("query").orderBy("score", "vec_id", "point")
    )
    merged = candidates.select(
        "query", "point", F.explode("ids").alias("vec_id"), "score"
    ).withColumn("place", rank)
    top_by_query = merged.filter(F.col("place") <= k + 1).groupBy("query")
    neighbour_lists = materialise(
        top_by_query.agg(
            F.array_sort(F.collect_set(F.struct("score", "vec_id", "point"))).alias(
                "nearest"
            )
        )
    )
    query_ids = queries.select(
        F.col("vec_id").alias("query_id"), F.col("point").alias("query")
    ).distinct()
    without_self = F.filter(
        "nearest",
        lambda neighbour: (neighbour["vec_id"] != F.col("query_id"))
        | (neighbour["point"] != F.col("query")),
    )
    ranked = query_ids.join(neighbour_lists, "query").select(
        "query_id", F.posexplode(F.slice(without_self, 1, k)).alias("place", "near")
    )
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"
    )


def _to_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(points["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(points), -1)
    )


def _places(points: pa.Table) -> np.ndarray:
    return points["position"].to_numpy()
