"""Brute-force reference implementations of graph algorithms, and test graph generators."""

import random
from collections import Counter

import numpy as np

from tests.builders import Links


def random_links(
    seed: int, n_pages: int, n_links: int, prefix: str = "p"
) -> dict[str, list[str]]:
    """Generate a graph with skewed targets, duplicate links and self-links. Titles equal keys."""
    rng = random.Random(seed)
    links = {f"{prefix}{i}": [] for i in range(n_pages)}
    pages = list(links)
    for _ in range(n_links):
        links[rng.choice(pages)].append(pages[int(n_pages * rng.random() ** 2)])
    return links


def make_chain(
    prefix: str, length: int, last: tuple[str, ...] = ()
) -> dict[str, list[str]]:
    """Build a chain in which each page links to the next and the final page links to ``last``."""
    links = {f"{prefix}{i}": [f"{prefix}{i + 1}"] for i in range(length - 1)}
    return {**links, f"{prefix}{length - 1}": list(last)}


def build_adjacency(links: Links) -> dict[str, set[str]]:
    return {page: set(targets) & set(links) - {page} for page, targets in links.items()}


def build_undirected_adjacency(links: Links) -> dict[str, set[str]]:
    adjacency = build_adjacency(links)
    for page, targets in build_adjacency(links).items():
        for target in targets:
            adjacency[target].add(page)
    return adjacency


def compute_distances(adjacency: dict[str, set[str]], start: str) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for page in queue:
        for neighbor in adjacency[page] - distances.keys():
            distances[neighbor] = distances[page] + 1
            queue.append(neighbor)
    return distances


def solve_exact_pagerank(links: Links, reset: float = 0.15) -> dict[str, float]:
    """Compute converged graph PageRank scores by solving the linear system directly."""
    index = {page: i for i, page in enumerate(links)}
    transitions = np.zeros((len(index), len(index)))
    for page, targets in links.items():
        for target, count in Counter(targets).items():
            transitions[index[target], index[page]] = count / len(targets)
    scores = np.linalg.solve(
        np.eye(len(index)) - (1 - reset) * transitions, np.full(len(index), reset)
    )
    return dict(zip(index, scores / scores.mean(), strict=True))
