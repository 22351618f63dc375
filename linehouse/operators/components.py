"""Find connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from linehouse.operators.joins import splittable
from linehouse.session import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` must have exactly two columns, the endpoints of each edge. Edges in the same batch are
    merged before any shuffle, so sorting related edges together reduces the number of iterations.
    """
    edge_list = edges.toDF("node", "root")
    pointers = checkpoint(
        edge_list.mapInArrow(_merge_within_batches, edge_list.schema).distinct()
    )
    while not _is_star_forest(pointers):
        pointers = checkpoint(_small_star(_large_star(pointers)))
    return pointers


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each Arrow batch of edges, pointing each node to the smallest node in its local component."""
    for batch in batches:
        parent: dict = {}
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            low, high = sorted(_find_root(parent, endpoint) for endpoint in edge)
            if low != high:
                parent[high] = low
        roots = [_find_root(parent, node) for node in parent]
        yield pa.RecordBatch.from_pydict(
            {"node": list(parent), "root": roots}, batch.schema
        )


def _find_root(parent: dict, node):
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to its target's smallest parent, if the target has one."""
    min_parents = pointers.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("onward")
    )
    return (
        pointers.withColumnRenamed("root", "via")
        .join(splittable(min_parents), "via", "left")
        .select("node", coalesce("onward", "via").alias("root"))
        .distinct()
    )


def _small_star(pointers: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents = splittable(
        pointers.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        pointers.join(min_parents, "node")
        .select(child.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = pointers.select(
        posexplode(array("node", "root")).alias("is_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.min("is_root").alias("only_root"), count("*").alias("n_pointers")
    )
    return node_stats.filter(
        (col("only_root") == 0) & (col("n_pointers") > 1)
    ).isEmpty()
