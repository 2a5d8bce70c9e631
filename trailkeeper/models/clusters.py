"""K-means clustering of accounts by action distribution.

MLlib's `KMeans` fails with fewer than k distinct profiles and cannot prevent empty clusters, so the iterations
are implemented as aggregations over one staged row per profile. Several initialisations (attempts) run in parallel.
Their centroids, one value per attempt, cluster and action, are collected and broadcast. Each iteration therefore only
scans the profiles and shuffles per-task partial sums, regardless of the number of accounts.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkeeper.workspace import materialize, create_small_dataframe, stage

_CLUSTER_KEY = ["attempt", "cluster_no"]
_SEED_SCHEMA = "attempt int, profile decimal(38), founded int"

# Squared distances below this are floating-point noise.
_DISTANCE_EPSILON = 1e-20


class Clustering(NamedTuple):
    """Each account's cluster and distance to its centroid, and each cluster's `mean_share` per observed action."""

    accounts: DataFrame
    means: DataFrame


def cluster_accounts(
    trail: DataFrame, groups: int = 5, attempts: int = 12, tolerance: float = 0.002
) -> Clustering:
    """Cluster accounts by action distribution into `groups` clusters, capped at the number of distinct profiles.

    Each attempt starts with one cluster. Every iteration assigns accounts to their nearest centroid and, if a cluster
    is missing, seeds one from the full set of profiles. An attempt converges when the fraction of accounts to
    reassign is at most `tolerance`. Once all attempts converge, the one with the lowest cost is returned.
    """
    spark = trail.sparkSession
    accounts, profiles = _build_profiles(trail)
    prev_sq_distances = F.lit([[0.0]] * attempts)
    seeds = []
    for iteration in count():
        seeds_df = create_small_dataframe(spark, seeds, _SEED_SCHEMA)
        centroids = _compute_centroids(
            _assign_clusters(profiles, attempts, seeds_df, earlier=prev_sq_distances)
        ).toArrow()
        sq_distances = _squared_distances(spark, centroids, attempts, groups)
        assignments = _assign_clusters(
            profiles,
            attempts,
            seeds_df,
            earlier=prev_sq_distances,
            squares=sq_distances,
        )
        summaries = _summarise_attempts(assignments, iteration).collect()
        seeds = [
            (row.attempt, row.founder, min(set(range(groups)) - set(row.taken)))
            for row in summaries
            if len(row.taken) < groups and row.founder is not None
        ]
        if all(
            row.moving <= tolerance and (row.groups == groups or not row.cost)
            for row in summaries
        ):
            break
        prev_sq_distances = sq_distances

    _, best_attempt = min(
        ((row.cost, row.attempt) for row in summaries), default=(0, 0)
    )
    is_best = F.col("attempt") == best_attempt
    clustered = assignments.filter(is_best).selectExpr(
        "profile", "cluster_no", "sqrt(squares[cluster_no]) AS distance"
    )
    best_centroids = spark.createDataFrame(centroids).filter(is_best).drop("attempt")
    return Clustering(
        accounts.join(clustered, "profile").drop("profile"), best_centroids
    )


def _build_profiles(trail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accounts with their `profile` hash, and distinct profiles with their `mix` and account count `weight`."""
    counts = (
        trail.dropna(subset=["dbusername", "action_name"])
        .groupBy("dbusername", "action_name")
        .count()
    )
    account_shares = materialize(
        counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY dbusername) AS event_count"
        )
        .selectExpr("*", "count / event_count AS share")
        .selectExpr(
            "*",
            "sum(xxhash64(action_name, share)::decimal(28)) OVER (PARTITION BY dbusername) AS profile",
        )
    )
    profile_shares = account_shares.groupBy("profile", "action_name", "share").agg(
        F.count("*").alias("weight")
    )
    distribution = F.sort_array(F.collect_list(F.struct("action_name", "share")))
    profiles = profile_shares.groupBy("profile", "weight").agg(
        distribution.alias("mix")
    )
    return account_shares.select(
        "dbusername", "event_count", "profile"
    ).distinct(), stage(profiles)


def _assign_clusters(
    profiles: DataFrame, attempts: int, seeds_df: DataFrame, **distances: Column
) -> DataFrame:
    """Return one row per profile and attempt, with that attempt's `distances` and the assigned `cluster_no`.

    A seed profile is assigned to the cluster it seeds. Others go to the nearest cluster by the `earlier` distances.
    """
    return (
        profiles.withColumns(distances)
        .withColumn("attempt", F.explode(F.lit(list(range(attempts)))))
        .withColumns({name: F.col(name)[F.col("attempt")] for name in distances})
        .join(F.broadcast(seeds_df), ["attempt", "profile"], "left")
        .withColumn("cluster_no", F.coalesce("founded", _nearest_cluster("earlier")))
    )


def _nearest_cluster(distances_col: str) -> Column:
    return (F.array_position(distances_col, F.array_min(distances_col)) - 1).cast("int")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    members = assignments.select(*_CLUSTER_KEY, "weight", F.inline("mix"))
    totals = members.groupBy(*_CLUSTER_KEY, "action_name").agg(
        F.sum(F.col("share") * F.col("weight")).alias("total")
    )
    # Each account's shares sum to one, so a cluster's totals sum to its account count.
    cluster_size = F.round(F.sum("total").over(Window.partitionBy(_CLUSTER_KEY)))
    return totals.select(
        *_CLUSTER_KEY,
        "action_name",
        (F.col("total") / cluster_size).alias("mean_share")
    )


def _squared_distances(
    spark: SparkSession, centroids: pa.Table, attempts: int, groups: int
) -> Column:
    """Return a profile's squared distances to `centroids` by attempt and cluster, or infinity for missing clusters."""
    action_names = centroids["action_name"].unique()
    indices = (
        centroids["attempt"],
        pc.index_in(centroids["action_name"], action_names),
        centroids["cluster_no"],
    )
    matrices = np.zeros((attempts, len(action_names), groups))
    matrices[tuple(index.to_numpy() for index in indices)] = centroids[
        "mean_share"
    ].to_numpy()
    broadcast_centroids = spark.sparkContext.broadcast((action_names, matrices))

    @F.arrow_udf("array<array<double>>")
    def compute_distances(distributions: pa.Array) -> pa.Array:
        (vocabulary, by_attempt), entries, distances = (
            broadcast_centroids.value,
            distributions.flatten(),
            [],
        )
        action_indices = pc.index_in(
            entries.field("action_name"), vocabulary
        ).to_numpy()
        shares = entries.field("share").to_numpy()[:, None]
        lengths = distributions.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        for matrix in by_attempt:
            means = matrix[action_indices]
            nnz = np.count_nonzero(matrix, axis=0)
            unmatched_sq = np.maximum(
                (matrix**2).sum(axis=0) - np.add.reduceat(means**2, offsets), 0
            )
            unmatched_sq[np.add.reduceat(means > 0, offsets, dtype=int) == nnz] = 0
            distances.append(
                np.where(
                    nnz,
                    np.add.reduceat((shares - means) ** 2, offsets) + unmatched_sq,
                    np.inf,
                )
            )
        by_cluster = pa.FixedSizeListArray.from_arrays(
            pa.array(np.hstack(distances).ravel()), groups
        )
        return pa.FixedSizeListArray.from_arrays(by_cluster, attempts).cast(
            pa.list_(pa.list_(pa.float64()))
        )

    return compute_distances("mix")


def _summarise_attempts(assignments: DataFrame, iteration: int) -> DataFrame:
    """Return each attempt's cost, clusters, fraction of accounts to reassign and next seed profile.

    Seeds are sampled in proportion to their squared distance, as in k-means++. The first attempt uses the
    farthest profile instead, which detects small, well-separated clusters.
    """
    current = F.expr("squares[cluster_no]")
    nearest = F.array_min("squares")
    weight = F.col("weight")
    uniform = (
        F.pmod(F.xxhash64("profile", "attempt", F.lit(iteration)), F.lit(2**40)) + 0.5
    ) / 2**40
    seed_priority = F.when(F.col("attempt") == 0, nearest).otherwise(
        nearest * weight / -F.ln(uniform)
    )
    return assignments.groupBy("attempt").agg(
        F.sum(F.when(current > _DISTANCE_EPSILON, current * weight).otherwise(0)).alias(
            "cost"
        ),
        F.size(F.collect_set("cluster_no")).alias("groups"),
        (
            F.sum(F.when(nearest < current * (1 - 1e-9), weight).otherwise(0))
            / F.sum(weight)
        ).alias("moving"),
        F.collect_set(_nearest_cluster("squares")).alias("taken"),
        F.max_by("profile", F.when(nearest > _DISTANCE_EPSILON, seed_priority)).alias(
            "founder"
        ),
    )
