"""K-means centre initialisation from grid cells. Depends only on NumPy, so it can run on executors."""

from collections.abc import Iterator

import numpy as np

RESTARTS = 10
MAX_STEPS = 50


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = sum(
        (points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(points.shape[1])
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def cell_means(moments: np.ndarray) -> np.ndarray:
    return moments[:, 1:4] / moments[:, :1]


def sample_kmeans_pp_centres(
    moments: np.ndarray, k: int, seed: int, num_draws: int
) -> Iterator[np.ndarray]:
    """Yield ``num_draws`` sets of k cell means sampled with k-means++ (Arthur and Vassilvitskii 2007)."""
    rng = np.random.default_rng(seed)
    means = cell_means(moments)
    sizes = moments[:, 0]
    for _ in range(num_draws):
        indices, weights = [], sizes
        while len(indices) < k:
            indices.append(
                rng.choice(len(means), p=weights / weights.sum())
                if weights.any()
                else 0
            )
            weights = sizes * find_nearest_centres(means, means[indices])[1]
        yield means[indices]


def select_initial_centres(moments: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return the lowest-cost centres from several k-means restarts on the cells, sorted by ascending recency."""
    if not len(moments):
        return np.zeros((k, 3))
    means, sizes = cell_means(moments), moments[:, 0]
    best_cost, best_centres = np.inf, None
    for centres in sample_kmeans_pp_centres(moments, k, seed, RESTARTS):
        cost = np.inf
        for _ in range(MAX_STEPS):
            labels, distances = find_nearest_centres(means, centres)
            if sizes @ distances >= cost:
                break
            cost = sizes @ distances
            totals = np.eye(k)[labels].T @ moments[:, :4]
            non_empty = totals[:, 0] > 0
            centres[non_empty] = cell_means(totals[non_empty])
        if cost < best_cost:
            best_cost, best_centres = cost, centres
    return best_centres[np.lexsort(best_centres.T[::-1])]
