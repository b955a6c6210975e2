"""Brute-force reference implementations of the algorithms, for small inputs."""

from collections import defaultdict
from itertools import combinations


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def sets_by_key(pairs) -> dict:
    return {key: set(values) for key, values in group_by_key(pairs).items()}


def pairwise_jaccard(sets: dict) -> list[tuple]:
    """Return (a, b, intersection size, Jaccard similarity) for all pairs with a < b."""
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


def nearest_neighbors(sets: dict, k: int, min_shared: int) -> list[tuple]:
    """Return (key, neighbor, rank, n_shared, similarity) for each set's k nearest neighbors."""
    neighbors = group_by_key(
        (key, (-similarity, neighbor, n_shared))
        for a, b, n_shared, similarity in pairwise_jaccard(sets)
        for key, neighbor in ((a, b), (b, a))
        if n_shared >= min_shared
    )
    return [
        (key, neighbor, rank, n_shared, -neg_similarity)
        for key in neighbors
        for rank, (neg_similarity, neighbor, n_shared) in enumerate(
            sorted(neighbors[key])[:k], 1
        )
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def components(nodes, edges) -> set[frozenset]:
    component_of = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_of[a], component_of[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_of.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_of.values()}.values()
    }


def page_rank(out_links: dict, n_iterations: int = 20, damping: float = 0.85) -> dict:
    n = len(out_links)
    scores = dict.fromkeys(out_links, 1 / n)
    for _ in range(n_iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_links[node]
        )
        new_scores = dict.fromkeys(
            out_links, (1 - damping) / n + damping * dangling_mass / n
        )
        for node, targets in out_links.items():
            for target in targets:
                new_scores[target] += damping * scores[node] / len(targets)
        scores = new_scores
    return scores


def adjusted_ratings(
    ratings: list[tuple], n_iterations: int = 10, damping: float = 5
) -> dict:
    def compute_damped_means(residuals):
        return {
            key: sum(values) / (len(values) + damping)
            for key, values in group_by_key(residuals).items()
        }

    mean = sum(rating for _, _, rating in ratings) / len(ratings)
    user_biases = defaultdict(float)
    for _ in range(n_iterations):
        movie_biases = compute_damped_means(
            [(m, rating - mean - user_biases[u]) for u, m, rating in ratings]
        )
        user_biases = compute_damped_means(
            [(u, rating - mean - movie_biases[m]) for u, m, rating in ratings]
        )
    return {movie: mean + bias for movie, bias in movie_biases.items()}
