"""Connected components using distributed union-find.

Nodes are hash-partitioned. In each iteration, a partition runs union-find on the edges incident to its nodes and
replaces them with edges to the smallest known node of each component. Its nodes connect to that root through a local
representative, so even in a giant component no node has more cross-partition edges than there are partitions.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.batches import rebatch
from scorewatch.llm.arrays import mix64, find_runs
from scorewatch.llm.frames import checkpoint_to_parquet, task_count

EDGES_PER_TASK = 1_000_000


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each of the nodes ``0 .. num_nodes - 1`` to the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


class _Subgraph:
    """A subset of edges, with nodes indexed in sorted order. ``low`` and ``high`` are each edge's endpoint indices."""

    def __init__(self, links: pa.Table | pa.RecordBatch, num_partitions: int):
        endpoints = np.sort([links["id"].to_numpy(), links["other"].to_numpy()], axis=0)
        self.nodes, node_indices = np.unique(endpoints, return_inverse=True)
        self.low, self.high = node_indices.reshape(endpoints.shape)
        self.home = (mix64(self.nodes) % np.uint64(num_partitions)).astype(np.int32)
        self.root = union_find(len(self.nodes), self.low, self.high)

    def parents(self, selected: np.ndarray) -> np.ndarray:
        """Map each selected node to its representative, and each representative to its component's root.

        The representative is the smallest selected node in the same component and partition.
        """
        order = np.lexsort((selected, self.home[selected], self.root[selected]))
        starts, counts = find_runs(
            self.root[selected[order]], self.home[selected[order]]
        )
        representative = np.empty_like(selected)
        representative[order] = selected[order[starts]].repeat(counts)
        return np.where(representative == selected, self.root[selected], representative)


def _contract(links: DataFrame, num_partitions: int, low_is_owner: bool) -> DataFrame:
    """Run one contraction iteration.

    Both endpoints' partitions receive an edge, but only its owner has to keep the other endpoint connected.
    """

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, EDGES_PER_TASK):
            graph = _Subgraph(batch, num_partitions)
            child = np.flatnonzero(graph.root != np.arange(len(graph.nodes)))
            parent = graph.parents(child)
            edges = pa.record_batch(
                {"id": graph.nodes[child], "other": graph.nodes[parent]}
            )
            yield edges.append_column("part", graph.home[child])
            yield edges.append_column("part", graph.home[parent]).filter(
                graph.home[child] != graph.home[parent]
            )

    def contract_partition(table: pa.Table) -> pa.Table:
        graph = _Subgraph(table, num_partitions)
        is_local = graph.home == table["part"][0].as_py()
        owner, neighbour = (
            (graph.low, graph.high) if low_is_owner else (graph.high, graph.low)
        )
        selected = np.union1d(np.flatnonzero(is_local), neighbour[is_local[owner]])
        # Once every cross-partition edge ends at a node that both sides treat as the root, all roots have converged.
        cross_edge_targets = graph.low[is_local[graph.low] != is_local[graph.high]]
        return pa.table(
            {
                "id": graph.nodes[selected],
                "other": graph.nodes[graph.parents(selected)],
                "component": graph.nodes[graph.root[selected]],
                "own": is_local[selected],
                "settled": np.full(
                    len(selected),
                    np.array_equal(graph.root[cross_edge_targets], cross_edge_targets),
                ),
            }
        )

    assigned_df = links.select("id", "other").mapInArrow(
        assign_partitions, "id long, other long, part int"
    )
    grouped = assigned_df.repartition(
        task_count(links.sparkSession, num_partitions, 1), "part"
    ).groupBy("part")
    return checkpoint_to_parquet(
        grouped.applyInArrow(
            contract_partition,
            "id long, other long, component long, own boolean, settled boolean",
        )
    )


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (id, component) for each node in ``links`` (id, other), labelling components by their smallest node.

    Edges are undirected and may be duplicated. Nodes with only self-loops are omitted. ``links`` is scanned
    twice, so it should be materialised first.
    """
    links = links.filter(F.col("id") != F.col("other"))
    num_partitions = links.count() // links_per_task + 1
    for low_is_owner in itertools.cycle((True, False)):
        links = _contract(links, num_partitions, low_is_owner)
        if not links.filter(~F.col("settled")).count():
            return links.filter("own").select("id", "component")
