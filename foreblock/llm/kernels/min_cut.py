"""Binary labelling by a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximizes total ``gains`` minus the capacity of the cut edges.

    A positive gain is a capacity from the source and a negative one a capacity to the sink. Each node pushes its
    supply along shortest augmenting paths. Once no node with demand is reachable, all nodes it can reach are on
    the source side, and later searches can skip them.
    """
    supply = list(gains)
    source_side = [False] * len(gains)
    residual = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(gains)):
        while supply[start] > 0 and not source_side[start]:
            parents, queue = {start: None}, deque([start])
            while queue and supply[queue[0]] >= 0:
                node = queue.popleft()
                for neighbor, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbor not in parents
                        and not source_side[neighbor]
                    ):
                        parents[neighbor] = node
                        queue.append(neighbor)
            if queue:
                _augment(residual, supply, parents, queue[0])
            else:
                for node in parents:
                    source_side[node] = True
    return source_side


def _augment(
    residual: list[dict[int, int]],
    supply: list[int],
    parents: dict[int, int | None],
    end: int,
) -> None:
    path, node = [], end
    while parents[node] is not None:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        supply[node], -supply[end], *(residual[tail][head] for tail, head in path)
    )
    supply[node] -= flow
    supply[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
