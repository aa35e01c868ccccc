"""Minimum s-t cut for the small graph built from a single web page."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node belongs to the smallest source side of any minimum cut.

    A positive terminal is the capacity from the source to the node; a negative one is the capacity
    from the node to the sink. Edges are undirected. Flow is pushed along shortest augmenting paths
    until none remain. The nodes still reachable in the residual graph form the source side.
    """
    supply = [*terminals]
    residual = [{} for _ in terminals]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while True:
        parents = {node: None for node, remaining in enumerate(supply) if remaining > 0}
        for node in (reached := [*parents]):
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    reached.append(neighbour)
        demand_nodes = [node for node in reached if supply[node] < 0]
        if not demand_nodes:
            return [node in parents for node in range(len(supply))]
        blocked = set()
        for demand_node in demand_nodes:
            node, flow, path = demand_node, -supply[demand_node], []
            while flow and (parent := parents[node]) is not None:
                path.append((parent, node))
                node, flow = parent, (
                    0 if parent in blocked else min(flow, residual[parent][node])
                )
            if not flow or not (flow := min(flow, supply[node])):
                blocked.update(child for _, child in path)
                continue
            supply[node] -= flow
            supply[demand_node] += flow
            for parent, child in path:
                residual[parent][child] -= flow
                residual[child][parent] += flow
