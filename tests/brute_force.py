"""Single-machine reference implementations of the graph metrics."""

from __future__ import annotations

from collections import Counter

import numpy as np

AdjacencyList = dict[str, set[str]]


def build_adjacency_list(
    letters: list[dict], layer: str | None = None
) -> AdjacencyList:
    graph: AdjacencyList = {}
    for row in letters:
        if layer is None or row["datasource"] == layer:
            endpoints = {row["source"], row["target"]} - {None}
            for node in endpoints:
                graph.setdefault(node, set()).update(endpoints - {node})
    return graph


def shortest_paths(graph: AdjacencyList, start: str) -> tuple[dict[str, int], Counter]:
    """Return the distance and shortest-path count for each reachable node, in BFS order."""
    distance = {start: 0}
    path_counts = Counter({start: 1})
    queue = [start]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in distance:
                distance[neighbour] = distance[node] + 1
                queue.append(neighbour)
            if distance[neighbour] == distance[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distance, path_counts


def components(graph: AdjacencyList) -> list[tuple[str, str, int]]:
    assignments = {}
    for node in sorted(graph):
        if node not in assignments:
            members = shortest_paths(graph, node)[0]
            assignments |= {member: (member, node, len(members)) for member in members}
    return list(assignments.values())


def core_numbers(graph: AdjacencyList) -> dict[str, int]:
    remaining = {node: set(neighbours) for node, neighbours in graph.items()}
    core = {}
    level = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core[node] = level = max(level, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return core


def betweenness(graph: AdjacencyList) -> dict[str, float]:
    score = dict.fromkeys(graph, 0.0)
    for start in graph:
        distance, path_counts = shortest_paths(graph, start)
        dependency = Counter()
        for node in reversed(list(distance)[1:]):
            score[node] += dependency[node] / ((len(graph) - 1) * (len(graph) - 2))
            for neighbour in graph[node]:
                if distance[neighbour] < distance[node]:
                    dependency[neighbour] += (
                        (1 + dependency[node])
                        * path_counts[neighbour]
                        / path_counts[node]
                    )
    return score


def count_two_hop_neighbours(graph: AdjacencyList, node: str) -> int:
    neighbours = graph.get(node, set())
    return len(
        neighbours.union(*(graph[neighbour] for neighbour in neighbours)) - {node}
    )


def pagerank(letters: list[dict], damping: float = 0.85) -> dict[str, float]:
    index = {node: i for i, node in enumerate(build_adjacency_list(letters))}
    num_nodes = len(index)
    weights = np.zeros((num_nodes, num_nodes))
    for row in letters:
        if None not in (row["source"], row["target"]):
            weights[index[row["target"]], index[row["source"]]] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            index,
            np.linalg.solve(
                coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
            ),
        )
    )


def modularity(letters: list[dict], community: dict[str, str]) -> float:
    endpoints = [(row["source"], row["target"]) for row in letters]
    links = [
        (community[a], community[b])
        for a, b in endpoints
        if None not in (a, b) and a != b
    ]
    volumes = Counter(community_id for link in links for community_id in link)
    expected_fraction = sum(
        (volume / (2 * len(links))) ** 2 for volume in volumes.values()
    )
    return sum(a == b for a, b in links) / len(links) - expected_fraction
