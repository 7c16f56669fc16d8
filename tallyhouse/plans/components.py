"""Connected components by iterative graph contraction."""

from collections.abc import Iterable, Iterator
from itertools import count, islice

from pyspark.sql import DataFrame

from tallyhouse.plans.relations import aggregate, skew_join
from tallyhouse.plans.scans import PartitionScan, select_records
from tallyhouse.plans.workspace import counted, materialize, store

# Maximum number of edges a task contracts at a time, to bound its memory usage.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return a ``component`` label for every ``node`` that has an edge.

    In each iteration, tasks run union-find on their local edges, every node merges into the
    lowest-hash root that any task found for it, and the merged nodes form the next, smaller graph.
    The hash is salted per iteration, so even a long chain shrinks by a constant factor. The edges
    of a high-degree node may be spread over any number of tasks.
    """
    contract = PartitionScan(
        _union_find_by_chunk,
        {"star": "node long, root long, luck long"},
        edges_per_chunk,
    )
    edges = edges.selectExpr(f"{src_col} AS a", f"{dst_col} AS b")
    label_mappings = []
    for iteration in count():
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
            "rebalance", "a"
        )
        hashed_edges = symmetric_edges.selectExpr(
            f"xxhash64(a, {iteration})", "a", f"xxhash64(b, {iteration})", "b"
        )
        local_roots = store(select_records(contract(hashed_edges), "star"))
        merged, conflict_count = counted(
            aggregate(
                local_roots,
                ["node"],
                "min_by(root, luck) AS component",
                "min(root) <> max(root) AS disputed",
            ),
            "disputed",
        )
        label_mappings.append(merged.drop("disputed"))
        if not conflict_count:
            break
        remaining_edges = relabel(
            relabel(local_roots, merged, "node"), merged, "root"
        ).filter("node <> root")
        canonical_edges = remaining_edges.selectExpr(
            "least(node, root) AS a", "greatest(node, root) AS b"
        )
        edges = canonical_edges.distinct()
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = materialize(relabel(mapping, labels, "component"))
    return labels


def relabel(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace node ids in ``column`` with their component labels, leaving unmatched ids unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS _label")
    return skew_join(df, labels, column).selectExpr(
        f"* EXCEPT ({column}, _label)", f"coalesce(_label, {column}) AS {column}"
    )


def with_component_totals(members: DataFrame, *agg_exprs: str) -> DataFrame:
    """Add per-``component`` aggregates to every member, using a skew join for large components."""
    return skew_join(
        members, aggregate(members, ["component"], *agg_exprs), "component", "inner"
    )


def _union_find_by_chunk(
    edges: Iterable[tuple], chunk_size: int
) -> Iterator[tuple[str, tuple]]:
    """Run union-find on one chunk of edges at a time. A node is a ``(hash, id)`` pair."""
    edges = iter(edges)
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    while True:
        for edge in islice(edges, chunk_size):
            min_root, max_root = sorted((find_root(edge[:2]), find_root(edge[2:])))
            parents[max_root] = min_root
        if not parents:
            return
        for node in parents:
            root_hash, root_id = find_root(node)
            yield "star", (node[1], root_id, root_hash)
        parents.clear()
