"""Tests for SimHash fingerprints and the Hamming distance join against a brute-force reference."""

from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    replace_words,
    random_text,
    split,
    with_conflicting_columns,
)
from tickerloom.llm import pigeonhole
from tickerloom.llm.queries import read_corpus_table, simhash_near_duplicates
from tickerloom.llm.simhash import drop_simhash_duplicates, find_simhash_duplicates


def reference_fingerprint(text):
    words = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    roots = components(fingerprints, similar_pairs)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in fingerprints
    )


def make_clustered_fingerprints():
    rng = np.random.default_rng(0)
    uniform_fingerprints = rng.integers(-(2**63), 2**63, 1000)
    flip_masks = np.bitwise_xor.reduce(1 << rng.integers(44, 64, (1500, 3)), axis=1)
    return np.unique(
        [
            *uniform_fingerprints,
            *(uniform_fingerprints[0] ^ flip_masks),
            *(uniform_fingerprints[:50] ^ -(2**63) ^ 1),
            0,
            1,
            -1,
        ]
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    base_text = random_text(0, 400)
    near_duplicates = [
        replace_words(base_text, position) for position in range(0, 400, 5)
    ]
    texts = list(
        enumerate(
            [
                *near_duplicates,
                *EDGE_CASE_TEXTS,
                "ONE",
                "a b c d",
                base_text.upper(),
                random_text(1, 30_000),
            ]
        )
    )
    result_df = find_simhash_duplicates(
        with_conflicting_columns(documents(spark, texts))
    )
    assert sorted(rows(result_df)) == reference_groups(texts)


def test_job_matches_brute_force(spark, tiny_dir):
    texts = rows(
        read_corpus_table(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    assert sorted(rows(simhash_near_duplicates(spark, tiny_dir))) == reference_groups(
        texts
    )


@pytest.mark.parametrize(("distance", "parts"), [(0, 1), (2, 2), (2, 3), (4, 3)])
def test_hamming_join_finds_all_pairs_with_salted_hot_keys(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(pigeonhole, "ROWS_PER_SALT", 40)
    monkeypatch.setattr(pigeonhole, "count_parts", lambda *_: parts)
    nodes = make_clustered_fingerprints()
    within_distance = (
        np.bitwise_count(np.bitwise_xor.outer(nodes, nodes).view(np.uint64)) <= distance
    )
    expected = {
        (nodes[a], nodes[b])
        for a, b in zip(*np.nonzero(np.tril(within_distance, -1)), strict=True)
    }
    result_df = pigeonhole.find_hamming_links(
        create_df(spark, "node long", zip(nodes.tolist())), distance
    )
    assert set(rows(result_df)) == expected


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, row].sum(),
        )


def test_fingerprint_with_hot_key_skips_skewed_bit_partition():
    partitions = [
        pigeonhole.BitPartition(range(start, start + 21), 10**6) for start in (21, 42)
    ]
    partitions.insert(0, pigeonhole.BitPartition(range(21), 10**6, {5: 300_000}))
    hot_thresholds, normal_thresholds = pigeonhole.thresholds(
        np.array([5, 1 << 30]), partitions, 2
    ).T.tolist()
    assert (hot_thresholds[0], sorted(hot_thresholds), normal_thresholds) == (
        -1,
        [-1, 0, 1],
        [0, 0, 0],
    )


def test_bit_partitions_group_correlated_bits_and_widen_with_row_count(spark):
    nodes = np.random.default_rng(2).integers(0, 2**62, 2000) & ~(1 << 30 | 1 << 50)
    nodes |= (nodes >> 3 & 1) * (1 << 30 | 1 << 50)
    partitions = pigeonhole.fit_bit_partitions(
        create_df(spark, "node long", zip(nodes.tolist())), 2
    )
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    assert any({3, 30, 50} <= set(partition.bits) for partition in partitions)
    assert [pigeonhole.count_parts(n_rows, 2) for n_rows in (10**6, 10**10)] == [3, 2]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c, d = (random_text(seed, 40) for seed in range(4))
    input_rows = [
        (5, a, "y"),
        (5, a, "x"),
        (5, a, "x"),
        (9, a),
        (None, a),
        (5, b),
        (None, c),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*input_rows, (None, c), (None, d), (3, None), (4, "")])
    )
    deduplicated_df = drop_simhash_duplicates(
        docs_df.withColumn("tags", F.create_map("lang", "source"))
    )
    assert deduplicated_df.columns == [*docs_df.columns, "tags"]
    assert sorted(
        rows(deduplicated_df.select("doc_id", "text", "source")), key=repr
    ) == sorted(
        [
            (5, a, "x"),
            (5, b, "web"),
            (None, c, "web"),
            (None, d, "web"),
            (3, None, "web"),
        ],
        key=repr,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_duplicates(documents(spark, [])).collect() == []
