"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. This shrinks any graph by a constant fraction in expectation, so even a long chain
takes a logarithmic number of iterations, and the edge count never grows.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gistmill.operators.joins import lookup_join
from gistmill.storage.workspace import materialize

# Once the edge count is at or below this threshold, a single task labels the remaining graph.
MAX_LOCAL_EDGES = 200_000


def connected_components(
    edges: DataFrame, finish_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by a representative node.

    Edges are undirected. Self-loops are ignored.
    """
    merge_maps = []
    edges = _materialize_edges(edges.toDF("a", "b"))
    while edges.count() > finish_edges:
        merge_map = materialize(
            _choose_merge_targets(edges, draw=len(merge_maps)), "merges"
        )
        merge_maps.append(merge_map)
        edges = _materialize_edges(_rename_ends(edges, merge_map))
    dtype = edges.dtypes[0][1]
    labels = edges.coalesce(1).mapInArrow(
        _label_small_graph, f"node {dtype}, component {dtype}"
    )
    for merge_map in reversed(merge_maps):
        joined = lookup_join(
            merge_map, labels.toDF("target", "component"), "target", "node", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.filter(F.col("a") != F.col("b"))
    canonical = without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct(), "edges")


def _choose_merge_targets(edges: DataFrame, draw: int) -> DataFrame:
    """Map each `node` to the `target` it merges into, using `draw` to seed the hash."""

    def with_hash(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(draw), endpoint).alias("lot"), F.col(endpoint).alias("id")
        )

    candidate = F.least(with_hash("a"), with_hash("b")).alias("offer")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), candidate)
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))


def _rename_ends(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    a_mapped = lookup_join(edges, merge_map.toDF("a", "new_a"), "a", spread_by="b")
    both_mapped = lookup_join(
        a_mapped, merge_map.toDF("b", "new_b"), "b", spread_by="a"
    )
    return both_mapped.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        dtype = batch.schema.types[0]
        for a, b in zip(*batch.to_pydict().values()):
            parents[find_root(a)] = find_root(b)
    if parents:
        columns = {
            "node": list(parents),
            "component": [find_root(node) for node in parents],
        }
        yield pa.record_batch(
            {name: pa.array(values, dtype) for name, values in columns.items()}
        )
