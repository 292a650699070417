"""A `connected_components` step optimized for graphs with many small components."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlake.llm.arrays import Groups

EDGES_PER_TASK = 500_000
_BATCHES_PER_CHUNK = 100


def first_in_each_task(links: DataFrame) -> DataFrame:
    """Propose as each node's label the minimum-rank node reachable via partition-local edges."""
    num_partitions = math.ceil(links.count() / EDGES_PER_TASK)
    return links.coalesce(num_partitions).mapInArrow(
        _propose_min_labels, "label long, first long, rank long"
    )


def find_min_connected_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component. `edges` has shape (2, num_edges)."""
    labels = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        edges = labels[edges]
    return labels


def _propose_min_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        ranks = Groups(np.concatenate([links["rank_a"], links["rank_b"]]))
        nodes = np.concatenate([links["a"], links["b"]])[ranks.example]
        roots = find_min_connected_nodes(ranks.member.reshape(2, -1), len(nodes))
        yield pa.record_batch(
            {"label": nodes, "first": nodes[roots], "rank": ranks.keys[roots]}
        )
