import random
import re
from itertools import combinations

import numpy as np
import pytest

from harvestcast.llm.components import connected_components
from harvestcast.llm.frames import workspace
from harvestcast.llm.jobs import near_duplicates
from harvestcast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from harvestcast.llm.superminhash import draw_shuffle_step, compute_signatures
from tests.llm.corpus import documents, words
from tests.support import load, sample_dir


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= 80 * len(shingles[a] | shingles[b])
        > 0
    ]
    labels = reference_connected_components(list(shingles), edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def test_early_stopping_signatures_match_full_permutations():
    rng, num_slots = np.random.default_rng(0), 24
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (1, 2, 9, 40, 200)]
    for elements, actual in zip(sets, compute_signatures(sets, num_slots), strict=True):
        expected = [2**64] * num_slots
        draws = [
            draw_shuffle_step(elements, rank, num_slots) for rank in range(num_slots)
        ]
        for element_idx in range(len(elements)):
            permutation = list(range(num_slots))
            for rank, (positions, values) in enumerate(draws):
                swap_idx = positions[element_idx]
                permutation[rank], permutation[swap_idx] = (
                    permutation[swap_idx],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], int(values[element_idx])
                )
        assert actual.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(1).integers(0, 2**64, (600, 40), np.uint64)
    estimates = (
        compute_signatures(list(hashes[:, :30]), 160)
        == compute_signatures(list(hashes[:, 10:]), 160)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 160


@pytest.mark.parametrize("block_nodes", [400, 4])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_nodes):
    rng, texts = random.Random(2), []

    def replace_random_words(tokens: list[str], num_edits: int) -> list[str]:
        edit_positions = set(rng.sample(range(len(tokens)), num_edits))
        return [
            words(rng, 1)[0] if i in edit_positions else word
            for i, word in enumerate(tokens)
        ]

    dense_base, sparse_base, prefix, chain_text = (words(rng, 120) for _ in range(4))
    texts += [
        replace_random_words(dense_base, rng.randint(0, 1)) for _ in range(40)
    ] + [replace_random_words(sparse_base, n % 6) for n in range(60)]
    shared_prefix_texts = [prefix + words(rng, rng.randint(5, 70)) for _ in range(30)]
    texts += shared_prefix_texts + [
        replace_random_words(tokens, 1) for tokens in shared_prefix_texts[:10]
    ]
    texts += [chain_text := replace_random_words(chain_text, 2) for _ in range(25)] + [
        words(rng, n) for n in range(12)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(block_nodes=block_nodes)
    ).drop("text_hash")
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_dedup(rows, 5)


def test_job_matches_brute_force_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in load(sample_dir(), "documents")]
    assert sorted(
        map(tuple, near_duplicates(spark, sample_dir()).collect())
    ) == brute_force_near_dedup(rows, 4)


def test_drop_near_duplicates_handles_edge_cases(spark):
    long_text = " ".join(words(random.Random(3), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\x0bWords"),
        (5, "two words"),
        (5, "two words"),
        (None, "two words"),
    ]
    rows += [
        (6, "É b"),
        (6, "É b"),
        (7, "é b"),
        (8, long_text),
        (9, long_text + " more"),
        (None, "alone"),
    ]
    rows += [(10, "a b c d e f g h"), (11, "a b c d e f g h i")]
    docs_df = documents(spark, rows, "node", "kept", "_key", "_row")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
    ]


def test_drop_near_duplicates_shuffles_texts_once_with_broadcast_disabled(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "a b"), (2, "a b"), (3, "c")])
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        "Exchange" not in plan.split("SortMergeJoin")[0] and plan.count("Exchange") == 2
    )


def test_null_and_blank_texts_are_singletons_with_no_shingles(spark):
    groups_df = find_near_duplicate_groups(
        documents(spark, [(1, None), (2, None), (3, ""), (4, " \n")])
    )
    assert sorted(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == [(n, 0, n) for n in range(1, 5)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_chain_and_star_graphs_are_contracted_before_single_task_step(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(200, n) for n in range(201, 300)]
        + [(400, 401), (401, 400)]
    )
    with workspace(spark) as scratch:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long"), scratch, 40
            ).collect()
        )
    expected = reference_connected_components(
        list({node for edge in edges for node in edge}), edges
    )
    assert roots.keys() == expected.keys()
    assert (
        len({(roots[node], expected[node]) for node in roots})
        == len(set(roots.values()))
        == 3
    )
