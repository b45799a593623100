"""Connected components by repeated local contraction.

Each task merges the nodes connected by its partition of the edges, and the edges are rewritten
between the merged nodes. Labels are picked by a reseeded hash in every pass, so even a long chain
shrinks by a constant factor. See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions" (2018).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from reviewrec.runtime import checkpoint_to_parquet

TASK_EDGES = 2_000_000


def update_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into ``labels``, which maps each node to its component's lowest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Return (node, label, priority), labelling each local component by its min-priority node."""
    endpoints = pa.chunked_array(edges["left"].chunks + edges["right"].chunks)
    priorities = np.concatenate([edges["left_priority"], edges["right_priority"]])
    nodes = pc.unique(endpoints.take(np.argsort(priorities)))
    node_idx = pc.index_in(endpoints, nodes).to_numpy()
    labels = update_component_labels(np.arange(len(nodes)), *np.split(node_idx, 2))
    node_priority = np.empty(len(nodes), np.int64)
    node_priority[node_idx] = priorities
    return pa.table(
        {"node": nodes, "label": nodes.take(labels), "priority": node_priority[labels]}
    )


def _contract_edges(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Return (node, label) for one pass, partitioning by edge hash to avoid skew from hub nodes."""
    priorities = {
        f"{side}_priority": xxhash64(side, lit(seed)) for side in ("left", "right")
    }
    id_type = edges.schema["left"].dataType.simpleString()
    return (
        edges.withColumns(
            {**priorities, "task": pmod(F.hash("left", "right"), num_tasks)}
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            _find_local_components, f"node {id_type}, label {id_type}, priority bigint"
        )
        .groupBy("node")
        .agg(min_by("label", "priority").alias("label"))
    )


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return (node, label) for (left, right) edges. Each component's label is one of its nodes."""
    edges, edges_path = checkpoint_to_parquet(edges.toDF("left", "right"), "edges")
    contractions = []
    while True:
        num_tasks = max(1, math.ceil(edges.count() / task_edges))
        contractions.append(
            checkpoint_to_parquet(
                _contract_edges(edges, num_tasks, len(contractions)), "contraction"
            )
        )
        if num_tasks == 1:
            break
        node_labels = contractions[-1][0]
        stale_path = edges_path
        contracted_edges = (
            edges.join(node_labels.toDF("left", "a"), "left")
            .join(node_labels.toDF("right", "b"), "right")
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("left"), greatest("a", "b").alias("right"))
        )
        edges, edges_path = checkpoint_to_parquet(contracted_edges.distinct(), "edges")
        stale_path.remove()
    edges_path.remove()

    labels, labels_path = contractions.pop()
    for previous_labels, previous_path in reversed(contractions):
        joined = previous_labels.join(labels.toDF("label", "final"), "label", "left")
        final_label = coalesce("final", "label").alias("label")
        stale_path = labels_path
        labels, labels_path = checkpoint_to_parquet(
            joined.select("node", final_label), "labels"
        )
        stale_path.remove()
        previous_path.remove()
    return labels
