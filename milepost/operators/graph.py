"""Connected components for graphs of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import ColumnOrName, as_column
from milepost.operators.rows import skew_safe_join
from milepost.session import checkpoint

# Approximate maximum number of edges a task holds in memory at once.
EDGE_BATCH_SIZE = 1_000_000


def node_id(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` into a fixed-width node id. The pseudorandom order makes long paths contract quickly."""
    serialized_key = F.to_json(
        F.array(*[as_column(column).cast("string") for column in columns])
    )
    return F.unhex(F.sha2(serialized_key, 224))


def connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return ``node, component`` for every node in ``edges``, labelling each component by its minimum node id.

    ``edges`` has the node ids ``a`` and ``b``, and a locality key ``near``: any value that adjacent edges are
    likely to share. In each iteration, every task contracts its edges to one label per local component.
    Conflicting labels assigned to the same node by different tasks become the edges of the next iteration.
    No task has to hold an entire component or all edges of one node.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_nodes, _chunk_batches(batches, batch_size))

    label_history = []
    while True:
        partitioned = (
            edges.hint("rebalance", "near")
            .sortWithinPartitions("near")
            .select("a", "b")
        )
        labels = checkpoint(
            partitioned.mapInArrow(label_partition, "node binary, label binary")
        )
        min_labels = labels.groupBy("node").agg(F.min("label").alias("component"))
        label_history.append(min_labels)
        conflicts = checkpoint(
            labels.join(min_labels, "node")
            .filter("label != component")
            .drop("node")
            .distinct()
        )
        if conflicts.isEmpty():
            break
        edges = conflicts.selectExpr(
            "stack(2, label, component, component, label) AS (a, b)"
        ).selectExpr("*", "a AS near")

    components = label_history.pop()
    for previous_labels in reversed(label_history):
        label_mapping = components.selectExpr(
            "node AS component", "component AS merged"
        )
        merged = skew_safe_join(previous_labels, label_mapping, "component", "left")
        components = merged.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, row_count = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield buffer
                buffer, row_count = [], 0
    if buffer:
        yield buffer


def _label_nodes(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Label each node with the minimum node id reachable through ``edges``."""
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("a", "b") for batch in edges]
    )
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    labels = np.arange(len(nodes))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return pa.record_batch({"node": nodes, "label": nodes.take(labels)})
