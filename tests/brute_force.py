"""Brute-force NumPy reference implementations of clustering algorithms and metrics, for small datasets."""

import numpy as np


def standardise(points, reference=None):
    reference = points if reference is None else reference
    return (points - reference.mean(axis=0)) / reference.std(axis=0, ddof=1)


def squared_distances(points, other_points):
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def assign_clusters(points, centroids):
    return squared_distances(points, centroids).argmin(axis=1)


def cost(points, centroids):
    return squared_distances(points, centroids).min(axis=1).sum()


def lloyd_step(points, centroids):
    labels = assign_clusters(points, centroids)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def best_kmeans_cost(points, k, n_init=10):
    rng, costs = np.random.default_rng(7), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(60):
            centroids = lloyd_step(points, centroids)
        costs.append(cost(points, centroids))
    return min(costs)


def silhouette(points, labels):
    scores = []
    for distances, label in zip(squared_distances(points, points), labels, strict=True):
        n_other_members = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_other_members, 1)
        inter_dist = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members
            else 0.0
        )
    return np.mean(scores)


def adjusted_rand(labels_a, labels_b):
    pairs = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        (labels[:, None] == labels[None])[pairs] for labels in (labels_a, labels_b)
    )
    expected = same_in_a.mean() * same_in_b.mean()
    return ((same_in_a & same_in_b).mean() - expected) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - expected
    )


def gmm_e_step(points, components):
    """Return the responsibilities and mean log-likelihood for the given (weight, mean, covariance) components."""
    columns = []
    for weight, mean, covariance in components:
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
        )
        columns.append(
            weight
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )
    densities = np.column_stack(columns)
    return (
        densities / densities.sum(axis=1, keepdims=True),
        np.log(densities.sum(axis=1)).mean(),
    )


def gmm_m_step(points, responsibilities):
    return [
        (
            weights.mean(),
            np.average(points, 0, weights),
            np.cov(points.T, aweights=weights, ddof=0) + 1e-6 * np.eye(3),
        )
        for weights in responsibilities.T
    ]


def run_em(points, initial_means, n_iter):
    components = [(1 / len(initial_means), mean, np.eye(3)) for mean in initial_means]
    for _ in range(n_iter):
        components = gmm_m_step(points, gmm_e_step(points, components)[0])
    return components


def best_log_likelihood(points, k, n_init=5):
    rng = np.random.default_rng(7)
    return max(
        gmm_e_step(points, run_em(points, rng.choice(points, k, replace=False), 150))[1]
        for _ in range(n_init)
    )
