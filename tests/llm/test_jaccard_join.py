import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    mutate_text,
    edge_case_documents,
    split_words,
    generate_text,
)
from tests.support import to_multiset
from trailkeeper.llm import jobs, voronoi
from trailkeeper.llm.islands import find_candidate_components
from trailkeeper.llm.jaccard_join import (
    drop_near_duplicates,
    join_regions,
    near_duplicate_groups,
)
from trailkeeper.llm.runtime import with_surrogate_keys
from trailkeeper.llm.shingle_sets import ShingleSets, label_connected_components


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def links(sets, threshold):
    inverted_index = defaultdict(list)
    for b, shingle_set in enumerate(sets):
        for a, overlap in Counter(
            a for shingle in shingle_set for a in inverted_index[shingle]
        ).items():
            if (
                Fraction(overlap, len(sets[a]) + len(shingle_set) - overlap)
                >= threshold
            ):
                yield a, b
        for shingle in shingle_set:
            inverted_index[shingle].append(b)


def brute_force_component_labels(sets, threshold):
    labels = np.arange(len(sets))
    for a, b in links(sets, threshold):
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels


def brute_force_groups(docs, width, threshold):
    sets = [shingles(text, width) for _, text in docs]
    labels = brute_force_component_labels(sets, threshold)
    for (doc_id, _), shingle_set, label in zip(docs, sets, labels):
        member_ids = [docs[member][0] for member in np.flatnonzero(labels == label)]
        yield doc_id, len(shingle_set), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


def generate_near_duplicates(seed):
    """Generate clusters of varying similarity, a chain of edits, texts with a shared passage, and unrelated texts."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(30)]
    for cluster_size, max_edits in [(2, 0), (3, 2), (8, 4), (50, 5), (20, 1)]:
        base_text = generate_text(rng, 120)
        texts += [
            mutate_text(rng, base_text, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    for _ in range(60):
        texts.append(mutate_text(rng, texts[-1], 2))
    passage = generate_text(rng, 60)
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 14))}" for _ in range(25)]
    rng.shuffle(texts)
    return texts


def build_shingle_sets(texts, width):
    return ShingleSets.of_texts(pa.array(texts, pa.large_string()), width)


def test_intersection_and_union_sizes_are_exact():
    texts = generate_near_duplicates(0)
    sets = [shingles(text, 2) for text in texts]
    encoded = build_shingle_sets(texts, 2)
    intersection_sizes, union_sizes = encoded.compare(encoded.take(np.arange(40, 150)))
    assert intersection_sizes.tolist() == [
        [len(a & b) for b in sets[40:150]] for a in sets
    ]
    assert union_sizes.tolist() == [[len(a | b) for b in sets[40:150]] for a in sets]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
@pytest.mark.parametrize("seed", range(3))
def test_voronoi_partitioning_finds_all_similar_pairs_for_any_pivots(seed, threshold):
    texts = generate_near_duplicates(seed)
    sets = [shingles(text, 3) for text in texts]
    encoded = build_shingle_sets(texts, 3)
    members, regions, *_ = voronoi.assign_regions(
        encoded, encoded.take(np.arange(25)), threshold
    )
    assert all(
        set(regions[members == a]) & set(regions[members == b])
        for a, b in links(sets, threshold)
    )
    similar_pairs = voronoi.find_similar_pairs(encoded, threshold, leaf_sets=4)
    assert sorted(zip(*similar_pairs)) == sorted(links(sets, threshold))
    assert np.array_equal(
        label_connected_components(len(sets), *similar_pairs),
        brute_force_component_labels(sets, threshold),
    )


def test_sets_disjoint_from_all_pivots_are_not_replicated():
    encoded = build_shingle_sets([f"{i} a b c" for i in range(50)], 4)
    members, regions, *_ = voronoi.assign_regions(
        encoded, encoded.take(np.arange(5)), Fraction(4, 5)
    )
    assert (
        members.tolist() == list(range(50))
        and regions.tolist() == [1, 2, 3, 4, 5] + [0] * 45
    )


@pytest.mark.parametrize(
    ("width", "threshold", "task_weight"), [(4, "0.85", 1500), (5, "0.8", 16)]
)
def test_matches_brute_force(as_if_large, width, threshold, task_weight):
    docs = [*enumerate(generate_near_duplicates(width)), *edge_case_documents()]
    docs.append((9100, mutate_text(random.Random(0), dict(docs)[9007], 50)))
    groups_df = near_duplicate_groups(
        documents(as_if_large, docs), width, float(threshold), task_weight
    )
    assert to_multiset(groups_df) == Counter(
        brute_force_groups(docs, width, Fraction(threshold))
    )


def test_counts_each_similar_pair_once_across_windows_tiles_and_duplicates(spark):
    docs = [*enumerate(generate_near_duplicates(8)), *edge_case_documents(300)]
    degrees = Counter(
        node
        for pair in links([shingles(text, 3) for _, text in docs], Fraction(4, 5))
        for node in pair
    )
    groups_df = near_duplicate_groups(
        documents(spark, docs), 3, 0.8, task_weight=24, count_links=True
    )
    assert to_multiset(groups_df, "doc_id", "n_links") == Counter(
        (doc_id, degrees[i]) for i, (doc_id, _) in enumerate(docs)
    )


def test_candidate_components_cover_similar_pairs_and_ignore_common_passage(spark):
    rng = random.Random(3)
    texts = generate_near_duplicates(7)
    passage = generate_text(rng, 50)
    docs = [
        *enumerate(texts),
        *((1000 + i, f"{passage} {generate_text(rng, 40)}") for i in range(200)),
    ]
    keyed_df = with_surrogate_keys(documents(spark, docs))
    component_by_key = dict(
        find_candidate_components(
            keyed_df, 4, Fraction(4, 5), group_shingles=4000, fan_out=4
        ).collect()
    )
    assert all(
        component_by_key[a] == component_by_key[b]
        for a, b in links([shingles(text, 4) for text in texts], Fraction(4, 5))
    )
    assert max(component_by_key) < 1000


def test_large_near_duplicate_cluster_reduces_to_spanning_tree(spark):
    rng = random.Random(4)
    base_text = generate_text(rng, 300)
    encoded = build_shingle_sets([f"{base_text} {i}" for i in range(600)], 4)
    ones = np.ones(600, np.int64)
    members = pa.table(
        {
            "region": ones,
            "node": encoded.fingerprints(),
            "weight": ones,
            "shingles": encoded.to_column(),
        }
    )
    edges = join_regions(
        spark.createDataFrame(members.append_column("copies", [ones])),
        Fraction(4, 5),
        50,
    ).collect()
    index_by_node = {node: i for i, node in enumerate(members["node"].to_pylist())}
    endpoints = np.array(
        [[index_by_node[source], index_by_node[target]] for source, target, _ in edges]
    )
    assert len(edges) == 599 and not label_connected_components(600, *endpoints.T).any()


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    eight_words = "a b c d e f g h"
    seven_words = "s t u v w x y"
    expected = [
        (1, eight_words),
        (3, seven_words),
        (4, f"{seven_words} 1 2"),
        (5, None),
        (5, None),
        (6, ""),
        (None, "q"),
        (1, "r"),
    ]
    docs_df = documents(
        spark,
        expected
        + [
            (2, f"{eight_words} i j"),
            (1, eight_words),
            (None, eight_words.upper()),
            (None, "q"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df, shingle_words=1)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df, "doc_id", "text"
    ) == Counter(expected)


def test_shuffles_corpus_once_after_map_side_deduplication(as_if_large):
    rng = random.Random(7)
    unique_docs = [(i, generate_text(rng, 40)) for i in range(600)]
    long_text = generate_text(rng, 800)
    deduped_df = drop_near_duplicates(
        documents(
            as_if_large,
            [*unique_docs, *[(700, long_text)] * 300, (701, f"{long_text} ka")],
        )
    )
    downstream_plan, partial_marker, upstream_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition(", Partial")
    )
    assert (
        partial_marker
        and downstream_plan.count("Exchange") == 1
        and "Exchange" not in upstream_plan.partition("Scan")[0]
    )
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [*unique_docs, (700, long_text)]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs = (
        jobs.read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(jobs.group_near_duplicates(spark, sf_dir)) == Counter(
        brute_force_groups(docs, 4, Fraction(85, 100))
    )
