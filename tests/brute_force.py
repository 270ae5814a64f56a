"""Brute-force reference implementations of the clustering algorithms and evaluation metrics."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np


def pairwise_squared_distances(left, right):
    return np.square(left[:, None, :] - right[None, :, :]).sum(axis=2)


def dbscan(points, radius, min_samples):
    """Return cluster labels and core-point flags. Points must be sorted by ID."""
    adjacency = pairwise_squared_distances(points, points) <= math.floor(radius**2)
    is_core = adjacency.sum(axis=1) >= min_samples
    labels, cluster = np.full(len(points), -1), 0
    for start in np.flatnonzero(is_core):
        if labels[start] == -1:
            frontier = [start]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels == -1)
                labels[reached] = cluster
                frontier = np.flatnonzero(reached & is_core)
            cluster += 1
    return labels, is_core


def _squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def mean_shift(points, radius, from_grid=False):
    """Return the modes and their support in descending support order, using exact arithmetic."""
    seeds = {tuple(map(Fraction, point)) for point in points.tolist()}
    if from_grid:
        half = Fraction(1, 2)
        seeds = {
            tuple(math.floor(value / radius + half) * radius for value in s)
            for s in seeds
        }
    step_cache, candidates = {}, set()
    for seed in seeds:
        for _ in range(300):
            if seed not in step_cache:
                ratios = pairwise_squared_distances(
                    np.array([seed], dtype=float), points
                )[0] / float(radius**2)
                in_radius = ratios <= 1
                for index in np.flatnonzero(abs(ratios - 1) < 1e-6):
                    in_radius[index] = (
                        _squared_distance(points[index].tolist(), seed) <= radius**2
                    )
                support = int(in_radius.sum())
                sums = points[in_radius].sum(axis=0).tolist()
                step_cache[seed] = support, tuple(
                    Fraction(total, support) for total in sums
                )
            previous, (support, seed) = seed, step_cache[seed]
            if _squared_distance(previous, seed) <= (radius / 1000) ** 2:
                break
        candidates.add((support, seed))
    modes = []
    for support, candidate in sorted(candidates, reverse=True):
        if all(_squared_distance(candidate, mode) > radius**2 for _, mode in modes):
            modes.append((support, candidate))
    return np.array([mode for _, mode in modes], dtype=float), [
        support for support, _ in modes
    ]


def ward(points, cluster_counts):
    """Return the labels for each cluster count, always merging the lowest-cost pair."""
    labels = np.arange(len(points))
    sums = points.astype(np.int64)
    sizes = np.ones(len(points), dtype=np.int64)
    labels_by_k = {}

    def exact_merge_cost(a, b):
        mean_a, mean_b = (
            [Fraction(int(s), int(sizes[c])) for s in sums[c]] for c in (a, b)
        )
        return Fraction(
            int(sizes[a] * sizes[b]), int(sizes[a] + sizes[b])
        ) * _squared_distance(mean_a, mean_b)

    costs = pairwise_squared_distances(points, points) / 2
    np.fill_diagonal(costs, np.inf)
    for n_clusters in range(len(points), 0, -1):
        for k in cluster_counts:
            if n_clusters == min(k, len(points)):
                labels_by_k[k] = np.unique(labels, return_inverse=True)[1]
        if n_clusters == 1:
            break
        min_cost_pairs = np.argwhere(costs <= costs.min() * (1 + 1e-9))
        if not costs.min():
            min_cost_pairs = min_cost_pairs[:1]
        _, a, b = min(
            (exact_merge_cost(a, b), a, b) for a, b in min_cost_pairs if a < b
        )
        labels[labels == b] = a
        sums[a], sizes[a] = sums[a] + sums[b], sizes[a] + sizes[b]
        means = sums / sizes[:, None]
        new_costs = (
            sizes[a]
            * sizes
            / (sizes[a] + sizes)
            * np.square(means - means[a]).sum(axis=1)
        )
        new_costs[(labels != np.arange(len(points))) | (labels == a)] = np.inf
        costs[a], costs[:, a], costs[b], costs[:, b] = (
            new_costs,
            new_costs,
            np.inf,
            np.inf,
        )
    return labels_by_k


def lloyd(points, centroids):
    """Run Lloyd's algorithm until the assignments converge and return the labels and centroids."""
    centroids = np.array(centroids, dtype=float)
    labels = None
    for _ in range(300):
        previous = labels
        labels = pairwise_squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(previous, labels):
            break
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return labels, centroids


def sse(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def best_kmeans_sse(points, k, n_init=10):
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    initial_centroids = (rng.permutation(unique_points)[:k] for _ in range(n_init))
    return min(
        sse(points, lloyd(points, centroids)[0]) for centroids in initial_centroids
    )


def silhouette(points, labels):
    _, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = []
    for point, cluster in zip(points, cluster_indices):
        distance_sums = np.bincount(
            cluster_indices, np.linalg.norm(points - point, axis=1)
        )
        intra_dist = distance_sums[cluster] / max(sizes[cluster] - 1, 1)
        inter_dist = np.delete(distance_sums / sizes, cluster).min()
        is_defined = sizes[cluster] > 1 and max(intra_dist, inter_dist) > 0
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if is_defined else 0
        )
    return np.mean(scores)


def calinski_harabasz(points, labels):
    within_ss = sse(points, labels)
    k = len(set(labels))
    between_ss = sse(points, np.zeros(len(points))) - within_ss
    return between_ss / (k - 1) / (within_ss / (len(points) - k)) if within_ss else 1.0


def davies_bouldin(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    centroids = [cluster.mean(axis=0) for cluster in clusters]
    scatter = [
        np.linalg.norm(c - centroid, axis=1).mean()
        for c, centroid in zip(clusters, centroids)
    ]
    ratios = np.zeros((len(clusters), len(clusters)))
    for a, b in combinations(range(len(clusters)), 2):
        distance = np.linalg.norm(centroids[a] - centroids[b])
        ratios[a, b] = ratios[b, a] = (
            (scatter[a] + scatter[b]) / distance if distance else 0
        )
    return ratios.max(axis=1).mean()
