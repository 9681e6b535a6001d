"""Cluster unmatched records that are connected, directly or transitively, by candidate matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.operators.heuristic import build_anchor_edges, filter_matchable
from tieout.operators.skew import join_lookup
from tieout.sources.storage import drop_staged, stage


def cluster_breaks(residuals: DataFrame, days: int) -> DataFrame:
    """Return one row per residual id that has a candidate, with its cluster's size and smallest ``txn_id``."""
    edges = build_anchor_edges(
        stage(filter_matchable(residuals), "residuals"), days
    ).selectExpr(
        "concat(IF(is_payment, 'p', 'l'), record_id) AS node",
        "concat(IF(is_payment, 'l', 'p'), anchor_id) AS neighbour",
    )
    members = connected_components(edges).selectExpr(
        "component",
        "IF(startswith(node, 'p'), 'processor', 'ledger') AS feed",
        "substring(node, 2) AS record_id",
    )
    members = stage(members, "members")
    clusters = members.groupBy("component").agg(
        expr("min(IF(feed = 'processor', record_id, NULL)) AS cluster_id"),
        expr("count_if(feed = 'processor') AS cluster_payments"),
        expr("count_if(feed = 'ledger') AS cluster_postings"),
    )
    return join_lookup(members, clusters, ["component"]).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` and ``neighbour`` in ``edges`` with its ``component``, using randomised contraction.

    Each iteration rehashes the nodes and merges each into the lowest-hashed node in its neighbourhood
    (Bögeholz, Brand and Todor, 2020). This removes a constant fraction of the nodes regardless of graph
    shape, so even a long chain needs only O(log n) iterations. Fully contracted components are
    excluded from later iterations.
    """
    edges = stage(
        edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        ),
        "links",
    )
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        src_key, dst_key = (
            f"struct(xxhash64({len(levels)}, {col}) AS turn, {col} AS id)"
            for col in ("node", "neighbour")
        )
        mapping = stage(
            edges.groupBy("node").agg(
                expr(f"min(least({src_key}, {dst_key})).id AS component")
            ),
            "merges",
        )
        levels.append(mapping)
        relabelled = join_lookup(
            join_lookup(edges, mapping, ["node"]),
            mapping.toDF("neighbour", "other"),
            ["neighbour"],
        )
        cross_edges = relabelled.filter("component != other").selectExpr(
            "component AS node", "other AS neighbour"
        )
        contracted = stage(cross_edges.distinct(), "links")
        drop_staged(edges)
        edges = contracted

    labels = levels.pop()
    for mapping in reversed(levels):
        resolved = join_lookup(
            mapping, labels.toDF("component", "final"), ["component"]
        )
        labels = resolved.selectExpr("node", "coalesce(final, component) AS component")
    return labels
