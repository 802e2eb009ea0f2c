"""Iterative graph algorithms. Each pass is checkpointed, so losing an executor recomputes only one pass."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wardworks.functions.logic import present
from wardworks.operators.frames import run_concurrently
from wardworks.operators.joins import broadcast_if_small, hint_by_size, restrict_to_keys
from wardworks.storage.scratch import checkpoint

EDGES_PER_TASK = 250_000
_JUMPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node ID.

    The `(src, dst)` edges are undirected, and self-loops are ignored. Uses randomized contraction (Bögeholz,
    Brand and Todor, 2020). Edges are range-partitioned evenly regardless of node degree, and each task picks
    representatives for its local components. Each node then merges into its representative with the lowest
    priority value. The graph shrinks by a constant factor per pass, regardless of its diameter.
    """
    pass_mappings = []
    remaining_edges = checkpoint(_distinct_edges(edges))
    while edge_count := remaining_edges.count():
        partitioned_edges = remaining_edges.repartitionByRange(
            math.ceil(edge_count / edges_per_task), "src", "dst"
        )
        representatives = checkpoint(
            _local_representatives(partitioned_edges, seed=len(pass_mappings))
        )
        pass_mappings.append(representatives)
        if edge_count <= edges_per_task:
            break
        lookup = hint_by_size(representatives)
        remaining_edges = checkpoint(
            _distinct_edges(
                _relabel(_relabel(remaining_edges, "src", lookup), "dst", lookup)
            )
        )
    if not pass_mappings:
        return remaining_edges.toDF("node", "component")

    members = pass_mappings.pop()
    while pass_mappings:
        members = checkpoint(
            _relabel(pass_mappings.pop(), "leader", hint_by_size(members))
        )
    component_ids = members.groupBy("leader").agg(F.min("node").alias("component"))
    return members.join(broadcast_if_small(component_ids), "leader").select(
        "node", "component"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF("_old", "_new"), col(column) == col("_old"), "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_old", "_new")


def _local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `leader`: the node with the lowest random priority across its partition-local components."""

    # This function references nothing from this package, so executors do not need it installed.
    def find_partition_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition = list(batches)
        if not partition:
            return
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in ("src", "dst") for batch in partition]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[node_indices] = np.concatenate(
            [
                batch[endpoint]
                for endpoint in ("src_priority", "dst_priority")
                for batch in partition
            ]
        )
        priority_order = np.argsort(priority)
        left, right = np.argsort(priority_order)[node_indices].reshape(2, -1)
        parent = np.arange(len(priority_order))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
        nodes = endpoints.dictionary.take(priority_order)
        yield pa.record_batch({"src": nodes, "dst": nodes.take(parent)})

    priorities = {
        f"{endpoint}_priority": xxhash64(lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    star_edges = edges.withColumns(priorities).mapInArrow(
        find_partition_representatives, edges.schema
    )
    return star_edges.groupBy(col("src").alias("node")).agg(
        min_by("dst", priorities["dst_priority"]).alias("leader")
    )


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Traverse the ancestors of each `node` with a `parent`, returning its `outcome`, `root` and `depth`.

    `links` must have one row per node. The outcome is 'resolved' if the chain ends at a node with a null parent,
    'dangling' if it ends at a node whose parent does not exist, or 'cycle' (null root and depth) if it never ends.
    """
    links = checkpoint(links.select("node", "parent"))
    children = links.filter(present("parent"))
    parents = checkpoint(
        restrict_to_keys(links, children.select(col("parent").alias("node")), ["node"])
    )

    # Traverse only nodes referenced as parents; each leaf then extends its parent's path by one hop.
    parent_lookup = hint_by_size(
        parents.select(col("node").alias("parent"), lit(True).alias("is_known"))
    )
    parent_exists = present("is_known")
    initial_paths = parents.join(parent_lookup, "parent", "left").select(
        "node",
        when(~present("parent"), "resolved")
        .when(~parent_exists, "dangling")
        .alias("outcome"),
        when(parent_exists, col("parent")).otherwise(col("node")).alias("root"),
        parent_exists.cast("long").alias("depth"),
    )
    paths = _resolve_by_pointer_jumping(initial_paths).withColumnRenamed(
        "node", "parent"
    )
    is_orphan = ~present("root")
    has_outcome = present("outcome")
    return children.join(paths, "parent", "left").select(
        "node",
        when(is_orphan, "dangling")
        .when(has_outcome, col("outcome"))
        .otherwise("cycle")
        .alias("outcome"),
        when(is_orphan, col("node")).when(has_outcome, col("root")).alias("root"),
        when(is_orphan, 0).when(has_outcome, col("depth") + 1).alias("depth"),
    )


def _resolve_by_pointer_jumping(paths: DataFrame) -> DataFrame:
    """Resolve paths by pointer jumping: extend each path with that of the ancestor it has reached.

    A node on a terminating chain has ancestors at every smaller depth, so once a pass resolves no new paths,
    all remaining paths lead to cycles. The result has a join hint for use as a lookup.
    """
    previous_unresolved_count = None
    while True:
        paths = checkpoint(paths)
        lookup, unresolved_count = run_concurrently(
            paths.sparkSession,
            partial(hint_by_size, paths),
            paths.filter(~present("outcome")).count,
        )
        if unresolved_count in (0, previous_unresolved_count):
            return lookup
        previous_unresolved_count = unresolved_count
        ancestor_paths = lookup.toDF("root", "next_outcome", "next_root", "further")
        for _ in range(_JUMPS_PER_PASS):
            paths = paths.join(ancestor_paths, "root").select(
                "node",
                col("next_outcome").alias("outcome"),
                col("next_root").alias("root"),
                (col("depth") + col("further")).alias("depth"),
            )
