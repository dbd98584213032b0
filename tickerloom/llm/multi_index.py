"""An inverted multi-index over unit vectors (Babenko and Lempitsky, CVPR 2012).

Each half of a vector has its own k-means codebook. A cell is a pair of codewords, so two codebooks
of K entries give K * K cells, and a vector's squared distance to a cell is the sum over its halves.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.batches import to_list_array, sizes_to_offsets

KMEANS_ITERATIONS = 12
CALIBRATION_PAIRS = 10_000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe margin: the extra squared distance searched beyond the nearest cell."""

    first: np.ndarray
    second: np.ndarray
    margin: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: pa.ListArray,
        codewords: int,
        threshold: float,
        target_recall: float,
    ) -> "MultiIndex":
        """Train the codebooks on half of the sample and calibrate the margin on the other half.

        Each held-out query is paired with a synthetic neighbour at exactly the similarity
        threshold, which is the worst case for recall. The margin is the smallest that covers the
        cells of a ``target_recall`` fraction of those neighbours.
        """
        rng = np.random.default_rng(0)
        most_common_dim = np.bincount(pc.list_value_length(sample).to_numpy()).argmax()
        points = normalize_rows(as_matrix(sample, max(most_common_dim, 2)))
        subspaces = np.array_split(points[::2], 2, axis=1)
        index = cls(*(_kmeans(subspace, codewords, rng) for subspace in subspaces))

        queries = rng.choice(
            points[1::2] if len(points) > 1 else points, CALIBRATION_PAIRS
        )
        directions = rng.choice(points, len(queries)) + rng.normal(
            0, 1e-3, queries.shape
        )
        directions = normalize_rows(
            directions - queries * (directions * queries).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * queries + np.sqrt(1 - threshold**2) * directions
        subspace_dists = zip(
            index.distances(queries), index.distances(neighbours), strict=True
        )
        required_margins = sum(
            query_dists[np.arange(len(query_dists)), neighbour_dists.argmin(axis=1)]
            - query_dists.min(axis=1)
            for query_dists, neighbour_dists in subspace_dists
        )
        return replace(
            index, margin=float(np.quantile(required_margins, target_recall))
        )

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the point-to-codeword squared distance matrix for each half."""
        first, second = np.array_split(points, 2, axis=1)
        return _squared_distances(first, self.first), _squared_distances(
            second, self.second
        )

    def nearest_cells(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return the cells within the margin for each vector, nearest first.

        Implements the multi-sequence algorithm, vectorized over the batch. With the codewords of
        both halves sorted by distance, each row of the grid is a sorted sequence, and the next cell
        is the nearest among the row heads.
        """
        points = normalize_rows(
            as_matrix(vectors, self.first.shape[1] + self.second.shape[1])
        )
        (row_codes, row_costs), (column_codes, column_costs) = map(
            _rank_codewords, self.distances(points)
        )
        row_costs = row_costs[:, : (row_costs <= self.margin).sum(axis=1).max()]
        heads = np.zeros(row_costs.shape, np.int64)
        active = np.arange(len(points))
        point_id_chunks = []
        cell_chunks = []
        while len(active):
            costs = row_costs[active] + column_costs[active[:, None], heads[active]]
            within_margin = costs.min(axis=1) <= self.margin
            active = active[within_margin]
            row = costs.argmin(axis=1)[within_margin]
            column = heads[active, row]
            point_id_chunks.append(active)
            cell_chunks.append(
                row_codes[active, row] * len(self.second) + column_codes[active, column]
            )
            heads[active, row] += 1
        point_ids = np.concatenate(point_id_chunks)
        sorted_cells = np.concatenate(cell_chunks)[np.argsort(point_ids, kind="stable")]
        return to_list_array(sizes_to_offsets(np.bincount(point_ids)), sorted_cells)


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max() > width:
        vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _rank_codewords(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's codewords sorted by distance, and their extra distance over the nearest.

    Each row of distances ends with an infinite sentinel.
    """
    codes = np.argsort(distances, axis=1, kind="stable")
    sorted_dists = np.take_along_axis(distances, codes, axis=1)
    return codes, np.pad(
        sorted_dists - sorted_dists[:, :1], ((0, 0), (0, 1)), constant_values=np.inf
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids.

    Uses k-means++ initialization so that a dense cluster gets only one centroid.
    """
    seeds = [points[0]]
    min_sq_dists = ((points - seeds[0]) ** 2).sum(axis=1)
    while len(seeds) < max_clusters and min_sq_dists.any():
        seeds.append(rng.choice(points, p=min_sq_dists / min_sq_dists.sum()))
        min_sq_dists = np.minimum(min_sq_dists, ((points - seeds[-1]) ** 2).sum(axis=1))
    centroids = np.array(seeds)
    for _ in range(KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
