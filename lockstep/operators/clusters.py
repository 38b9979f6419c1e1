"""Entity resolution: clustering of contact ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY
from lockstep.functions.text import match_key, phone_key
from lockstep.operators.duplicates import collapse_max
from lockstep.operators.skew import HotKeys, materialize_with_hot_keys, lookup_join
from lockstep.operators.tombstones import active_rows
from lockstep.scratch import Scratch, observe_metrics


def _materialize_edges(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    canonical = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    distinct_edges, metrics = observe_metrics(canonical.distinct(), edges="count(*)")
    return scratch.keep(distinct_edges), metrics.get["edges"]


def _contract(
    edges: DataFrame, n_edges: int, seed: int, scratch: Scratch
) -> tuple[DataFrame, HotKeys]:
    """Map each ``node`` to itself or a neighbour, whichever hashes lowest, and detect hot keys."""
    endpoints = edges.selectExpr(
        f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS first",
        "stack(2, a, b) AS node",
    )
    assignments = endpoints.groupBy("node").agg(
        F.expr(f"min_by(first, (xxhash64(first, {seed}), first)) AS component"),
        F.count("*").alias("size"),
    )
    return materialize_with_hot_keys(assignments, "node", n_edges, scratch)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(a, b)`` with its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each pass, every node merges
    into the neighbour that comes first in a pseudo-random order, and the edges are relabelled. The
    graph shrinks by a constant factor each time, regardless of its diameter. Each ordering is used
    for two passes, which is enough to contract a star of any size.
    """
    edges, n_edges = _materialize_edges(edges, scratch)
    passes: list[tuple[DataFrame, HotKeys]] = []
    while n_edges:
        contraction, hot_keys = _contract(edges, n_edges, len(passes) // 2, scratch)
        passes.append((contraction, hot_keys))
        for endpoint in ("a", "b"):
            mapping = contraction.withColumnRenamed("node", endpoint)
            edges = lookup_join(edges, mapping, endpoint, "inner", hot_keys)
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges, n_edges = _materialize_edges(edges, scratch)

    labels = edges.toDF("node", "component")
    for contraction, hot_keys in reversed(passes):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(
            contraction, final_labels, "component", hot=hot_keys
        ).selectExpr("node", "coalesce(final, component) AS component")
    return scratch.keep(labels)


def cluster_contacts(contacts: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each active id to a cluster of ids transitively linked by shared emails or phones."""
    # Ids that share an email, or share a phone and have no email, start as a single node, so only
    # phones that span several nodes produce edges.
    node_expr = "coalesce('e' || email_key, 'p' || phone_key, 'i' || id) AS node"
    contact_nodes = scratch.keep(
        active_rows(collapse_max(contacts))
        .withColumns({"email_key": match_key("email"), "phone_key": phone_key("phone")})
        .selectExpr(KEY, "phone_key", node_expr)
    )
    phone_nodes = contact_nodes.select("phone_key", "node").dropna()
    hubs = (
        phone_nodes.groupBy("phone_key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where("hub <> last")
    )
    edges = lookup_join(phone_nodes, hubs, "phone_key", "inner").where("node <> hub")
    components = connected_components(
        edges.selectExpr("hub AS a", "node AS b"), scratch
    )

    members = lookup_join(
        contact_nodes.select(KEY, "node"), components, "node"
    ).selectExpr(KEY, "coalesce(component, node) AS component")
    clusters = members.groupBy("component").agg(
        F.min(KEY).alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "component", "inner").drop("component")
