"""Connected components of a graph with 64-bit integer node ids, computed by per-partition contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from tieout.llm.arrays import mix64
from tieout.llm.tasks import map_batches, materialize
from tieout.operators.skew import join_lookup
from tieout.sources.storage import drop_staged

# Approximate limit on the number of edges that a task contracts in memory at once.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for each ``node`` connected to another by the (``node``, ``neighbour``) edges.

    At each level, tasks contract their local edges into stars centred on the node with the smallest hash,
    using a new seed per level. Each node merges into its candidate centre with the smallest hash, and the
    remaining edges connect centres. As in randomised contraction, each level eliminates a constant fraction of
    the nodes, even on a path graph, and a high-degree node is distributed across its neighbours' tasks.
    """
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        contract = partial(
            _emit_candidate_centres, seed=len(levels), task_links=task_links
        )
        candidates = materialize(
            map_batches(edges, contract, "node long, centre long, turn long"), "offers"
        )
        assignments = materialize(
            candidates.groupBy("node").agg(min_by("centre", "turn").alias("component")),
            "merges",
        )
        if levels:
            drop_staged(edges)
        levels.append(assignments)
        labelled_edges = join_lookup(
            join_lookup(candidates, assignments, ["node"]),
            assignments.toDF("centre", "other"),
            ["centre"],
        )
        cross_edges = labelled_edges.filter("component != other").selectExpr(
            "component AS node", "other AS neighbour"
        )
        edges = materialize(cross_edges.distinct(), "links")
        drop_staged(candidates)

    labels = levels.pop()
    for assignments in reversed(levels):
        joined = join_lookup(
            assignments, labels.toDF("component", "final"), ["component"]
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def spanning_stars(
    edge_batches: Iterable[np.ndarray], task_links: int = EDGES_PER_TASK, seed: int = 0
) -> Iterator[np.ndarray]:
    """Contract 2-row edge arrays into arrays with one (node, centre) edge per node, preserving connectivity."""
    buffer: list[np.ndarray] = []
    num_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered > task_links:
            buffer = [_contract_to_stars(np.hstack(buffer), seed)]
            num_buffered = buffer[0].shape[1]
            if num_buffered > task_links // 2:
                yield buffer.pop()
                num_buffered = 0
    if num_buffered:
        yield _contract_to_stars(np.hstack(buffer), seed)


def _emit_candidate_centres(
    batches: Iterator[pa.RecordBatch], seed: int, task_links: int
) -> Iterator[list]:
    edge_batches = (
        np.stack([batch.column(name).to_numpy() for name in ("node", "neighbour")])
        for batch in batches
    )
    for nodes, centres in spanning_stars(edge_batches, task_links, seed):
        yield [nodes, centres, _hash_priority(centres, seed)]


def _hash_priority(nodes: np.ndarray, seed: int) -> np.ndarray:
    return mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)


def _contract_to_stars(edges: np.ndarray, seed: int) -> np.ndarray:
    """Hook each tree onto the neighbouring root with the smallest hash and compress paths until no edge spans two trees."""
    _, first_indices, endpoints = np.unique(
        _hash_priority(edges.ravel(), seed), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([nodes, nodes[parents]])
