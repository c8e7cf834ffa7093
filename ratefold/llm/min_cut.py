"""Minimum-cost binary labeling of graph nodes via a minimum s-t cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def find_source_partition(
    excess: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source side of the minimum cut, choosing the smallest side on ties.

    A positive `excess` is a node's capacity from the source, and a negative one is its capacity to
    the sink. `edges` are undirected `(u, v, capacity)` tuples.

    The maximum flow is computed with shortest augmenting paths. If a search cannot reach the sink,
    none of the nodes it visited ever will, so they are assigned to the source side and skipped by
    later searches.
    """
    excess = list(excess)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, excess, residual, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS and return the parent map and the nearest node with sink capacity left, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents and not source_side[neighbor]:
                parents[neighbor] = node
                if excess[neighbor] < 0:
                    return parents, neighbor
                queue.append(neighbor)
    return parents, None
