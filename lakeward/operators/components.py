"""Connected components of a graph of any size, computed by iterative contraction.

In each iteration, every task contracts the edges in its partition. Nodes assigned different roots
by different tasks produce the edges of the next, smaller graph. Roots are chosen by a hash that
changes every iteration, so even a long chain shrinks by a constant factor each time, and no task
ever needs all edges of one node or one component.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize, materialize_measured

# Pickle the helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in columns ``a`` and ``b`` with a representative of its ``component``."""
    node_type = edges_df.schema["a"].dataType.simpleString()
    labels_by_iteration = []
    for iteration in count():
        ranks = (
            F.xxhash64(endpoint, F.lit(iteration)).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        )
        ranked_df = edges_df.hint("rebalance", "a").select("a", "b", *ranks)
        roots_df = materialize(
            ranked_df.mapInArrow(
                _contract_local_components, f"node {node_type}, root {node_type}"
            ),
            "roots",
        )
        labels_df = roots_df.groupBy("node").agg(
            F.min("root").alias("component"),
            (F.min("root") != F.max("root")).alias("disputed"),
        )
        labels_df, metrics = materialize_measured(
            labels_df, "components", disputes=F.count_if("disputed")
        )
        labels_by_iteration.append(labels_df.drop("disputed"))
        if not metrics["disputes"]:
            break
        conflicts_df = labels_df.filter("disputed")
        conflicting_roots_df = lookup_join(roots_df, conflicts_df, ["node"]).filter(
            F.col("root") != F.col("component")
        )
        edges_df = (
            conflicting_roots_df.select("component", "root").distinct().toDF("a", "b")
        )

    components_df = labels_by_iteration.pop()
    for previous_labels_df in reversed(labels_by_iteration):
        components_df = materialize(
            relabel(previous_labels_df, "component", components_df), "components"
        )
    return components_df


def relabel(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label. Isolated nodes are unchanged."""
    labels_df = components_df.select("node", "component").toDF(node_col, "_component")
    labelled_df = lookup_join(df, labels_df, [node_col], "left")
    return labelled_df.withColumn(node_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node of its local connected component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = ranks.argsort()
    a, b = rank_order.argsort()[node_indices].reshape(2, -1)

    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    yield pa.record_batch(
        {"node": nodes.take(rank_order), "root": nodes.take(rank_order[root])}
    )
