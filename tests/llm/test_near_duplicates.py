import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from crashlens.llm import jobs
from crashlens.llm.components import EDGE_DDL, connected_components
from crashlens.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    choose_part_count,
    group_bits,
    find_hamming_edges,
)
from crashlens.llm.scratch import Scratch
from crashlens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from crashlens.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table, utf8


def reference_simhash(text):
    words = utf8(text).lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_edges(values, distance):
    pairs = itertools.combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def expected_groups(documents):
    fingerprints = [reference_simhash(text) for _, text in documents]
    components = find_components(fingerprints, brute_force_edges(fingerprints, 3))
    for (doc_id, _), fp in zip(documents, fingerprints):
        ids = [
            i
            for (i, _), other_fp in zip(documents, fingerprints)
            if other_fp in components[fp]
        ]
        yield doc_id, fp, min(set(ids) - {None}, default=None)


def make_fingerprint_chains(seed):
    """Generate fingerprint chains that flip 1-5 bits per step; half start with the same high bits."""
    rng = random.Random(seed)
    values = set()
    for chain_index in range(30):
        value = rng.getrandbits(64 if chain_index % 2 else 20)
        for _ in range(25):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value - 2**63)
    return [*values, *range(200)]


def make_near_duplicates():
    base = corpus.words(7, 400)
    return [
        (100 + i, " ".join([*base[: i * 9], "x", *base[i * 9 + i % 7 :]]))
        for i in range(40)
    ]


@pytest.mark.parametrize(
    ("distance", "n_parts", "tile"),
    [(3, None, 16), (3, 2, 1024), (4, 3, 50), (0, None, 8)],
)
def test_hamming_edge_components_match_brute_force(spark, distance, n_parts, tile):
    values = make_fingerprint_chains(distance)
    with Scratch(spark, "test") as scratch:
        fingerprints_df = create_local_df(spark, zip(values), "fingerprint long")
        edges = find_hamming_edges(
            fingerprints_df, distance, scratch, n_parts, tile
        ).collect()
    assert find_components(values, edges) == find_components(
        values, brute_force_edges(values, distance)
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    feasible = [
        alloc for alloc in itertools.product(range(5), repeat=3) if sum(alloc) == 4
    ]
    for query, chosen in enumerate(allocate_thresholds(costs).T):
        assert tuple(chosen) == min(
            feasible, key=lambda alloc: costs[range(3), alloc, query].sum()
        )


def test_probe_plan_skips_part_with_hot_key():
    parts = [list(range(start, start + 16)) for start in range(0, 64, 16)]
    histograms = np.ones((4, 1 << 16), np.int64)
    histograms[0] = np.bincount([5], minlength=1 << 16) << 16
    plan = ProbePlan.of(parts, histograms, 3)
    common, rare = allocate_thresholds(
        np.stack([plan.costs(np.array([5, 999]), part) for part in parts])
    ).T
    assert (common[0], sorted(common)) == (0, [0, 1, 1, 2])
    assert rare.tolist() == [1, 1, 1, 1]


def test_correlated_bits_are_grouped_in_same_part():
    correlations = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * -0.5
    parts = sorted(map(sorted, group_bits(correlations, 4)))
    assert parts == [list(range(start, 64, 4)) for start in range(4)]


def test_part_count_decreases_as_row_count_grows():
    assert [
        choose_part_count(n_rows, 3) for n_rows in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_connected_components_are_merged_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 60)
    pairs = [
        *itertools.pairwise(nodes[:40]),
        *((nodes[40], leaf) for leaf in nodes[41:]),
    ]
    edges_df = create_local_df(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_DDL
    ).repartition(4)
    with Scratch(spark, "test") as scratch:
        roots = to_multiset(connected_components(edges_df, scratch, task_edges=5))
    components = find_components(nodes, pairs)
    assert roots == to_multiset(
        (node, min(members))
        for node, members in components.items()
        if node > min(members)
    )


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark):
    documents = corpus.make_edge_case_documents() + make_near_duplicates()
    groups = find_near_duplicate_groups(
        corpus.with_conflicting_columns(table(spark, documents))
    ).collect()
    unsigned_groups = [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in groups]
    assert to_multiset(unsigned_groups) == to_multiset(expected_groups(documents))


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    documents = corpus.make_edge_case_documents() + make_near_duplicates()
    docs_df = corpus.with_conflicting_columns(table(spark, documents))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    min_ids = {fp: min_id for _, fp, min_id in expected_groups(documents)}
    components = find_components(min_ids, brute_force_edges(min_ids, 3))
    actual = [
        (row.doc_id, min(components[reference_simhash(row.text)]))
        for row in deduped_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        {(min_id, min(components[fp])) for fp, min_id in min_ids.items()}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_near_duplicates_job_matches_brute_force(spark, medium_dir):
    groups = expected_groups(corpus.read_stored_documents(medium_dir))
    expected = [(doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in groups]
    assert to_multiset(jobs.near_duplicates(spark, medium_dir)) == to_multiset(expected)
