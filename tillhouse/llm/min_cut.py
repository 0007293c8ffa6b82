"""Minimum-cost binary labelling of the nodes of a small graph, using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the node to
    the sink. `edges` are undirected `(u, v, capacity)` tuples.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # A node with no residual path to the sink never regains one, so later searches can skip it.
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment(excess, residual, parents, node)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity > 0
                        and neighbour not in parents
                        and not on_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment(
    excess: list[int], residual: list[dict[int, int]], parents: dict[int, int], end: int
) -> None:
    path, start = [], end
    while parents[start] != start:
        path.append((parents[start], start))
        start = parents[start]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
