"""Binary node labelling for small graphs using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the source side.

    A positive entry in `terminal_capacities` is a node's capacity from the source; a negative entry is its
    capacity to the sink. `edges` are undirected (node, node, capacity) tuples.

    The maximum flow is computed with push-relabel. Each iteration labels nodes with their distance to the
    sink and pushes excess flow to closer nodes, until no excess can reach the sink.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while True:
        bfs_order = [node for node, amount in enumerate(excess) if amount < 0]
        distance = dict.fromkeys(bfs_order, 0)
        for node in bfs_order:
            for neighbor in residual[node]:
                if neighbor not in distance and residual[neighbor][node]:
                    distance[neighbor] = distance[node] + 1
                    bfs_order.append(neighbor)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in distance for node in range(len(excess))]

        for node in reversed(bfs_order):
            for neighbor, residual_capacity in residual[node].items():
                if excess[node] > 0 and distance.get(neighbor) == distance[node] - 1:
                    flow = min(excess[node], residual_capacity)
                    residual[node][neighbor] -= flow
                    residual[neighbor][node] += flow
                    excess[node] -= flow
                    excess[neighbor] += flow
