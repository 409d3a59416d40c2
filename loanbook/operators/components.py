"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step maps every node to a representative: the first of itself and its neighbours in a random order.
This shrinks the graph by a constant factor regardless of its shape, so long chains take logarithmically
many steps and fully contracted components drop out. No component ever has to fit in one task.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from loanbook.functions.sql import named, quoted, named_struct, explode_structs
from loanbook.operators.joins import join_lookup
from loanbook.operators.skew import get_max_rows_per_task
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import create_small_df

# At or below this edge count, further contraction steps are not worth their overhead.
MAX_LOCAL_EDGES = 50_000


def build_shared_key_edges(
    nodes: DataFrame, id_column: str, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Build edges (`a`, `b`) between nodes that match on any of `keys`, which are equal-length lists of string columns.

    Nulls never match. A group of n nodes produces n - 1 edges to its minimum node rather than all pairs.
    """
    key_cols = [f"part_{i}" for i in range(len(keys[0]))]
    structs = (
        named_struct(
            key_no=str(i), **dict(zip(key_cols, map(quoted, key), strict=True))
        )
        for i, key in enumerate(keys)
    )
    memberships = nodes.selectExpr(
        f"{quoted(id_column)} AS a", explode_structs(structs)
    ).dropna()
    groups = memberships.groupBy("key_no", *key_cols).agg(
        *named(b="min(a)", members="count(*)")
    )
    representatives = temporary_table(groups.filter("members > 1"))
    return (
        join_lookup(memberships, representatives, ["key_no", *key_cols], "inner")
        .filter("a != b")
        .select("a", "b")
    )


def connected_components(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Label each `node` in the bigint edges (`a`, `b`) with its `component`, identified by a representative node.

    `finish` labels the small graph that remains after contraction. By default, the remaining edges are
    collected to the driver, but only after at least one contraction step, so the input is never collected.
    """
    max_local_edges = min(MAX_LOCAL_EDGES, get_max_rows_per_task(edges.sparkSession))
    edges = _materialize_edges(edges)
    edge_count = edges.count()
    steps: list[tuple[DataFrame, int]] = []
    while edge_count > max_local_edges or not (steps or finish):
        step_labels = temporary_table(
            _compute_contraction_labels(edges, step=len(steps))
        )
        steps.append((step_labels, 2 * edge_count))
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            relabeled = join_lookup(
                edges,
                step_labels.toDF(endpoint, "target"),
                [endpoint],
                "inner",
                edge_count,
            )
            edges = relabeled.selectExpr(f"target AS {endpoint}", other_endpoint)
        edges = _materialize_edges(edges)
        edge_count = edges.count()

    labels = (finish or _label_remaining_components)(edges)
    for i, (step_labels, max_nodes) in enumerate(reversed(steps)):
        targets = (temporary_table(labels) if i else labels).toDF("component", "target")
        joined = join_lookup(step_labels, targets, ["component"], "left", max_nodes)
        labels = joined.selectExpr("node", "coalesce(target, component) AS component")
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return temporary_table(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_contraction_labels(edges: DataFrame, step: int) -> DataFrame:
    # The first step orders by node id, which immediately collapses any star centred on its minimum node.
    def sort_key(node: str) -> str:
        return f"xxhash64({step}, {node})" if step else node

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({sort_key('a')} <= {sort_key('b')}, a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        *named(component=f"min_by(offer, {sort_key('offer')})")
    )


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    return create_small_df(
        edges.sparkSession, union_find(edges.collect()), "node bigint, component bigint"
    )


def union_find(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return (node, component) pairs for a small graph, such as one contracted to at most `MAX_LOCAL_EDGES` edges."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [(node, find_root(node)) for node in parents]
