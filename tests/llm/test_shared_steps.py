"""Tests for batching, sampling, connected components and tiled pair comparison."""

from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, components, split
from tickerloom.llm import tiles
from tickerloom.llm.batches import split_by_size, rebatch_by_group
from tickerloom.llm.components import connected_components, find_local_roots
from tickerloom.llm.frames import bounded_sample, workspace
from tickerloom.llm.hashing import split_words


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)))
def test_split_by_size_covers_all_items_and_stays_near_limit(sizes):
    chunks = [sizes[chunk_slice] for chunk_slice in split_by_size(sizes, limit=40)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) <= 40 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 5))
def test_rebatch_never_splits_group_across_batches(keys, batch_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = rebatch_by_group(table.to_batches(batch_rows), ["key"], min_bytes=16)
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert [key for batch_keys in keys_per_batch for key in batch_keys] == sorted(keys)
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(keys_per_batch)
    )


def test_words_are_split_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words, offsets = split_words(pa.array(["skipped", *texts])[1:])
    assert [words[start:stop].to_pylist() for start, stop in pairwise(offsets)] == list(
        map(split, texts)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, n_partitions), 100))
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(30), 100).count() == 30


def test_workspace_deletes_only_its_own_tables(spark):
    with workspace(spark) as materialize_outer:
        outer_df = materialize_outer(spark.range(3))
        with workspace(spark) as materialize_inner:
            inner_path = Path(
                urlparse(materialize_inner(outer_df).inputFiles()[0]).path
            )
            assert inner_path.exists()
        assert not inner_path.exists() and outer_df.count() == 3


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), min_size=1))
def test_local_roots_match_reference_components(edges):
    nodes, roots = find_local_roots(*np.array(edges).T)
    assert dict(zip(nodes, roots, strict=True)) == components(nodes, edges)


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_permuted_chain_and_star_graph(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *pairwise(chain),
        *((9000, leaf) for leaf in range(1000, 2000)),
        (-5, -7),
        (-5, -5),
    ]
    result_df = connected_components(
        create_df(spark, "a long, b long", edges * 2).repartition(5)
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert dict(rows(result_df)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.usefixtures("many_partitions")
def test_tiles_compare_each_unresolved_pair_once_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "LARGE_BLOCK_ROWS", 12)
    members = [(0, node, node % 3 == 0) for node in range(90)]
    members += [
        (1, 100, False),
        (1, 101, False),
        (2, 102, False),
        (3, 103, True),
        (3, 104, True),
    ]

    def verify(left, right):
        assert max(len(left), len(right)) < 30
        return np.add.outer(left["node"].to_numpy(), right["node"].to_numpy()) % 2 == 1

    result_df = tiles.find_links_in_buckets(
        create_df(spark, "bucket long, node long, settled boolean", members),
        ["bucket"],
        spark.range(200).selectExpr("id AS node", "2 AS copies"),
        verify,
        block_rows=10,
    )
    expected = Counter()
    for (bucket_a, node_a, settled_a), (bucket_b, node_b, settled_b) in combinations(
        members, 2
    ):
        if (
            bucket_a == bucket_b
            and not (settled_a and settled_b)
            and (node_a + node_b) % 2
        ):
            expected.update({node_a: 2, node_b: 2})
    assert dict(rows(result_df.groupBy("node").sum("n_links"))) == expected
