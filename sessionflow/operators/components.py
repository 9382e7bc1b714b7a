"""Connected components of a graph represented as an edge list.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converges in few iterations even for long chains. Before each
iteration, a union-find of bounded size compresses paths within each partition.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from sessionflow.operators.measures import count, min_measure
from sessionflow.operators.salting import with_group_totals
from sessionflow.sources.storage import ScratchTable

NODES_IN_MEMORY = 500_000

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``component``, the smallest node ID in each node's component, and ``component_size``.

    ``edges_df`` has two columns of node IDs. Edges are undirected, and an isolated node forms its
    own component.
    """
    current_table = _compress_paths(edges_df)
    while not _is_star_forest(current_table.rows):
        previous_table = current_table
        large_star_table = ScratchTable(_large_star(current_table.rows))
        current_table = _compress_paths(_small_star(large_star_table.rows))
        previous_table.release()
        large_star_table.release()

    star_edges_df = current_table.rows
    roots_df = (
        star_edges_df.select("low").distinct().select(col("low").alias("high"), "low")
    )
    members_df = star_edges_df.unionByName(roots_df).toDF(node_col, "component")
    components_df = with_group_totals(
        members_df, ["component"], {"component_size": count()}, [node_col]
    )
    return nodes_df.join(components_df, node_col, "left").withColumns(
        {
            "component": coalesce("component", node_col),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _canonical_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from ``high`` to ``low``, and deduplicate."""
    filtered_df = edges_df.toDF("one", "other").filter(col("one") != col("other"))
    return filtered_df.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_df = edges_df.union(edges_df.select("low", "high")).toDF(
        "node", "neighbour"
    )
    neighbours_df = with_group_totals(
        symmetric_df, ["node"], {"least": min_measure("neighbour")}, ["neighbour"]
    )
    larger_neighbours_df = neighbours_df.filter(col("neighbour") > col("node"))
    return _canonical_edges(
        larger_neighbours_df.select("neighbour", least("node", "least"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    neighbours_df = with_group_totals(
        edges_df, ["high"], {"least": min_measure("low")}, ["low"]
    )
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return neighbours_df.select(source_node, "least")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every ``high`` node has degree 1, so all edges point to a component root."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def _compress_paths(edges_df: DataFrame) -> ScratchTable:
    canonical_df = _canonical_edges(edges_df)
    return ScratchTable(
        canonical_df.mapInArrow(_compress_partition_paths, canonical_df.schema)
    )


def _compress_partition_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Use union-find to point each node directly at the smallest node in its local component."""
    parents = {}

    def find_root(node):
        while node in parents:
            parent = parents[node]
            parents[node] = node = parents.get(parent, parent)
        return node

    def flush_edges(schema: pa.Schema) -> pa.RecordBatch:
        children = list(parents)
        result = pa.record_batch(
            [children, [find_root(node) for node in children]], schema=schema
        )
        parents.clear()
        return result

    for batch in batches:
        for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        if len(parents) >= NODES_IN_MEMORY:
            yield flush_edges(batch.schema)
    if parents:
        yield flush_edges(batch.schema)
