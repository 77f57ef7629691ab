"""Distributed connected components using iterative star contraction.

Each iteration splits the edges into bounded blocks and contracts each block into stars centred on its minimum nodes. If
a node is assigned different centres in different blocks, those centres are connected by new edges, which are the only
input to the next iteration. Edges are partitioned by a shared endpoint, so even a long chain shrinks by a constant
factor per iteration.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    sort_array,
    when,
    xxhash64,
)

from provendor.llm.batches import Batches, rebatch_by_rows
from provendor.sources.scratch import stage


def connected_components(edges: DataFrame, block_size: int = 500_000) -> DataFrame:
    """Return each ``node`` in the two-column ``edges`` with its ``component``, the minimum reachable node.

    Nodes may be integers, strings or binary. Edges are undirected and may contain duplicates; those with a null
    endpoint are ignored. Each task holds at most ``block_size`` edges at a time, and every iteration is staged in the
    shared scratch directory.
    """
    # Stage first: a second Python operator in the tasks that produce the edges would double their Python workers.
    edges = stage(edges.toDF("left", "right").dropna())
    node_type = edges.schema["left"].dataType.simpleString()
    assignments = []
    for seed in count():
        stars = edges.mapInArrow(
            partial(_contract_to_stars, block_size=block_size),
            f"node {node_type}, centre {node_type}",
        )
        nodes = stage(
            stars.groupBy("node").agg(
                sort_array(collect_set("centre")).alias("centres")
            )
        )
        min_centre = get("centres", 0)
        other_centres = F.slice("centres", 2, F.size("centres"))
        assignments.append(nodes.select("node", min_centre.alias("component")))
        edges = nodes.select(
            min_centre.alias("left"), explode(other_centres).alias("right")
        )
        num_edges = edges.count()
        if not num_edges:
            break
        edges = (
            edges.repartition(1)
            if num_edges <= block_size
            else _partition_by_random_endpoint(edges.distinct(), seed)
        )
    return reduce(_relabel_components, reversed(assignments))


def local_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for each node, 0 to ``size - 1``, of an in-memory graph."""
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def _contract_to_stars(batches: Batches, block_size: int) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_rows(batches, block_size):
        nodes = pc.unique(
            pa.chunked_array(block["left"].chunks + block["right"].chunks)
        ).sort()
        left, right = (
            pc.index_in(block[endpoint], nodes).to_numpy()
            for endpoint in ("left", "right")
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "centre": nodes.take(
                    local_connected_components(len(nodes), left, right)
                ),
            }
        )


def _partition_by_random_endpoint(edges: DataFrame, seed: int) -> DataFrame:
    """Partition edges by an endpoint chosen at random per iteration. Rebalancing handles skew from high-degree nodes."""
    use_left = xxhash64("left", lit(seed)) < xxhash64("right", lit(seed))
    keyed_edges = edges.withColumn(
        "end", when(use_left, col("left")).otherwise(col("right"))
    )
    return keyed_edges.hint("rebalance", "end").sortWithinPartitions("end")


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    final_labels = later.select(
        col("node").alias("component"), col("component").alias("final")
    )
    return earlier.join(final_labels, "component", "left").select(
        "node", coalesce("final", "component").alias("component")
    )
