"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from growthledger.llm.rows import chunk_by_size
from growthledger.llm.words import splitmix64
from growthledger.storage.folders import materialize

LINKS_PER_BATCH = 500_000

STAR_SCHEMA = "node long, root long"


def contract_to_stars(
    edges: Iterable[np.ndarray], links_at_a_time: int = LINKS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Contract edges, given as arrays of shape (2, n), into one edge per batch from each `node` to its `root`.

    Connectivity is preserved, but a dense component needs one row per node instead of one per pair.
    """
    for chunk in chunk_by_size(
        edges, lambda endpoints: endpoints.shape[1] + 1, links_at_a_time
    ):
        endpoints = np.concatenate(chunk, axis=1).ravel()
        # Pick roots in hash order. In id order, a path of increasing ids would shrink by only one node per iteration.
        _, unique_indices, inverse_indices = np.unique(
            splitmix64(endpoints), return_index=True, return_inverse=True
        )
        nodes = endpoints[unique_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_find_roots(len(nodes), inverse_indices.reshape(2, -1))],
            }
        )


def _find_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach roots to smaller roots and compress paths until no edges remain."""
    parents = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def connected_components(
    edges: DataFrame, links_at_a_time: int = LINKS_PER_BATCH
) -> DataFrame:
    """Label each `node` with a representative of its `component`. `edges` must have two non-null long columns.

    In each iteration, every task contracts its own edges. A node seen by several tasks connects their
    roots, and only those edges carry over, so the graph shrinks geometrically. Even a high-degree node
    has just one row per task. Iterations are materialized in the shared folder and survive executor loss.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (np.stack(batch.columns) for batch in batches), links_at_a_time
        )

    labels_by_iteration = []
    while not labels_by_iteration or not edges.isEmpty():
        stars = (
            edges.mapInArrow(contract_partition, STAR_SCHEMA)
            .repartition("node")
            .distinct()
        )
        stars = materialize(
            stars.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        labels_by_iteration.append(
            stars.filter("root = component").select("node", "component")
        )
        edges = stars.filter("root != component").select("root", "component")

    components = labels_by_iteration.pop()
    for labels in reversed(labels_by_iteration):
        merged = labels.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components
