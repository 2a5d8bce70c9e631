"""Voronoi partitioning for a similarity join under Jaccard distance (Jacox and Samet, 2008; Silva and Reed, 2012).

A set's primary region is that of its nearest pivot. If two sets are within radius r of each other, the triangle
inequality puts each at most 2r farther from the other's pivot than from its own. Each set is therefore replicated
to every lower-numbered region whose pivot is within that window, and each similar pair is compared in the
lower-numbered of its primary regions.

Region 0 has a virtual pivot at a fixed distance from all sets, just over 2r below the maximum distance.
It is the primary region for sets that are disjoint from every pivot, and those sets are never replicated.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from trailkeeper.llm.shingle_sets import ShingleSets

# Number of sets randomly sampled from a region as pivot candidates.
PIVOT_CANDIDATES = 32

# A region that retains more than this fraction of its parent's sets is not split again.
PROGRESS_THRESHOLD = 0.9

# Maximum number of sets to compare by brute force, unless pivots cannot partition them further.
LEAF_SETS = 128

_ROUNDING_TOLERANCE = 1e-9


def meets_jaccard_threshold(
    intersections: np.ndarray, unions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether these intersection and union sizes give a similarity of at least `threshold`, in exact arithmetic."""
    return intersections * np.int64(threshold.denominator) >= unions * np.int64(
        threshold.numerator
    )


def choose_pivots(candidates: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Select the most central candidate of each cluster. A second pivot in a cluster would only replicate it."""
    distances = 1 - np.divide(*candidates.compare(candidates))
    pivots: list[int] = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if np.all(
            distances[candidate, pivots]
            > max(_outer_distance(threshold), _window_width(threshold))
        ):
            pivots.append(candidate)
    return np.array(pivots)


class RegionAssignments(NamedTuple):
    """Parallel arrays: set index (`member`), `region`, and flags for replicas (`guest`) and pivot matches (`linked`)."""

    member: np.ndarray
    region: np.ndarray
    guest: np.ndarray
    linked: np.ndarray


def assign_regions(
    sets: ShingleSets, pivots: ShingleSets, threshold: Fraction
) -> RegionAssignments:
    """Assign each set to its primary region and replicate it to lower-numbered regions whose window contains it."""
    intersections, unions = sets.compare(pivots)
    distances = np.insert(
        1 - intersections / unions, 0, _outer_distance(threshold), axis=1
    )
    primary = distances.argmin(axis=1)
    in_window = distances <= distances.min(axis=1, keepdims=True) + _window_width(
        threshold
    )
    member, region = np.nonzero(
        in_window & (np.arange(len(pivots) + 1) <= primary[:, None])
    )
    matches_pivot = np.insert(
        meets_jaccard_threshold(intersections, unions, threshold), 0, False, axis=1
    )
    return RegionAssignments(
        member, region, region != primary[member], matches_pivot[member, region]
    )


def find_similar_pairs(
    sets: ShingleSets, threshold: Fraction, leaf_sets: int = LEAF_SETS
) -> np.ndarray:
    """Return the distinct similar pairs among one task's non-empty `sets`, as two rows of indices.

    A bitmask tracks the levels at which each set was a replica. Two replicas at the same level are compared elsewhere.
    """
    rng = np.random.default_rng(len(sets))
    results = []
    pending = [(np.arange(len(sets)), np.zeros(len(sets), np.int64), np.inf)]
    while pending:
        members, replica_bits, parent_size = pending.pop()
        region = sets.take(members)
        if leaf_sets < len(members) <= PROGRESS_THRESHOLD * parent_size:
            candidates = region.take(rng.permutation(len(members))[:PIVOT_CANDIDATES])
            assigned = assign_regions(
                region, candidates.take(choose_pivots(candidates, threshold)), threshold
            )
            if np.square(np.bincount(assigned.region)).sum() < len(members) ** 2:
                children = np.array(
                    [
                        members[assigned.member],
                        replica_bits[assigned.member] << 1 | assigned.guest,
                    ]
                )
                pending += [
                    (*children[:, assigned.region == n], len(members))
                    for n in np.unique(assigned.region)
                ]
                continue
        pairs = np.array(
            np.nonzero(
                np.triu(meets_jaccard_threshold(*region.compare(region), threshold), 1)
            )
        )
        results.append(members[drop_redundant_pairs(pairs, replica_bits)])
    return np.hstack(results)


def drop_redundant_pairs(pairs: np.ndarray, replica_bits: np.ndarray) -> np.ndarray:
    """Drop pairs whose sets were both replicas at the same level."""
    return pairs[:, replica_bits[pairs[0]] & replica_bits[pairs[1]] == 0]


def _window_width(threshold: Fraction) -> float:
    return 2 * float(1 - threshold) + _ROUNDING_TOLERANCE


def _outer_distance(threshold: Fraction) -> float:
    return 0.95 - _window_width(threshold)
