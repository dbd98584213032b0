"""Tests for embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df, append_input_rows
from tests.compare import rows
from tests.llm.corpus import components, with_conflicting_columns
from tickerloom.llm.embedding_dedup import find_embedding_duplicates
from tickerloom.llm.multi_index import MultiIndex, normalize_rows
from tickerloom.llm.queries import embedding_near_duplicates

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_to_cosines(points, cosines, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    directions = rng.normal(size=points.shape)
    directions = normalize_rows(
        directions - points * (directions * points).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * points + np.sqrt(1 - cosines**2)[:, None] * directions


def build_embeddings_and_expected_links(spark, points, labels):
    points = points.astype(np.float32)
    unit_vectors = normalize_rows(points.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    records = zip(range(len(points)), points.tolist(), labels.tolist(), strict=True)
    return create_df(spark, EMBEDDINGS_SCHEMA, records), adjacency


def test_nearest_cells_returns_all_cells_within_margin_in_distance_order():
    points = normalize_rows(np.random.default_rng(0).normal(size=(400, 16)))
    vectors = pa.array(points.tolist())
    index = MultiIndex.fit(vectors, codewords=8, threshold=0.9, target_recall=0.99)
    distances_and_cells = zip(
        *index.distances(points), index.nearest_cells(vectors).to_pylist(), strict=True
    )
    for first_dists, second_dists, cells in distances_and_cells:
        cell_dists = np.add.outer(
            first_dists - first_dists.min(), second_dists - second_dists.min()
        ).ravel()
        assert (
            cells
            == np.argsort(cell_dists)[: (cell_dists <= index.margin).sum()].tolist()
        )
        assert len(cells) < len(cell_dists)


def test_near_threshold_pairs_have_high_recall_and_no_false_positives(spark, tmp_path):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(2500, 64)))
    points = np.vstack(
        [base, rotate_to_cosines(base, rng.uniform(0.977, 0.985, len(base)), rng)]
    )
    embeddings, adjacency = build_embeddings_and_expected_links(
        spark, points, np.tile(np.arange(len(base)) % 2, 2)
    )
    data_dir = append_input_rows(tmp_path, "embeddings", embeddings.toArrow())
    result = embedding_near_duplicates(spark, data_dir).toPandas().sort_values("vec_id")
    assert (result.n_links.to_numpy() <= adjacency.sum(axis=1)).all()
    assert result.n_links.sum() / adjacency.sum() >= 0.98
    paired = result[result.n_links > 0]
    assert (paired.component_id == paired.vec_id % len(base)).all()
    assert result.kept.sum() == len(result) - len(paired) // 2


@pytest.mark.usefixtures("many_partitions")
def test_dense_cluster_and_transitive_chain_match_brute_force(spark):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.normal(size=(600, 32)))
    cluster = rotate_to_cosines(
        np.tile(background[0], (700, 1)), 1 - rng.exponential(0.002, 700), rng
    )
    chain = np.zeros((9, 32))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(9) * 0.11), np.sin(np.arange(9) * 0.11)
    points = rng.permutation(
        np.vstack([background, cluster, cluster[:50], 3 * cluster[:5], chain])
    )
    embeddings, adjacency = build_embeddings_and_expected_links(
        spark, points, np.zeros(len(points), int)
    )
    result = (
        find_embedding_duplicates(embeddings, target_recall=1.0)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()
    expected = components(range(len(points)), zip(*np.nonzero(adjacency), strict=True))
    assert {row.vec_id: row.component_id for row in result} == expected


def test_pairs_on_cell_boundaries_are_counted_exactly_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centre = np.tile([0.5, 0.5, 0, 0], 2)
    codebook = np.array([[0.5, 0.5, 0.1, 0], [0.5, 0.5, -0.1, 0]])
    monkeypatch.setattr(
        MultiIndex, "fit", lambda *_: MultiIndex(codebook, codebook, margin=1.0)
    )
    cluster = rotate_to_cosines(
        np.tile(centre, (900, 1)), 1 - rng.exponential(0.004, 900), rng
    )
    embeddings, adjacency = build_embeddings_and_expected_links(
        spark, cluster, np.zeros(len(cluster), int)
    )
    result = find_embedding_duplicates(embeddings).orderBy("vec_id").collect()
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()


def test_invalid_vectors_stay_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    records += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [(30, [1.0, 2.0], 1), (31, [1e38, 2e38], 1), (31, [1e38, 2e38], 1)]
    records += [
        (None, [1e-30, 2e-30], 1),
        (40, [1.0, 0, 0, 0], 1),
        (41, [49.0, 7, 7, 1], 1),
    ]
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    at_threshold = [(40, 1, 40, True), (41, 1, 40, False)]
    result = find_embedding_duplicates(
        with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, records))
    )
    assert sorted(rows(result), key=repr) == sorted(
        singletons + duplicates + at_threshold, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(create_df(spark, EMBEDDINGS_SCHEMA, [])).collect()
        == []
    )
