"""Identity resolution for accounts that share sessions and are likely one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftframe.design import ARMS
from liftframe.functions.columns import alias_columns
from liftframe.operators.frames import filter_to_arms, union_all
from liftframe.operators.groups import SaltedGroups
from liftframe.operators.skew import HotKeys
from liftframe.sources.workspace import materialize


def build_session_edges(events: DataFrame) -> DataFrame:
    """Connect each user in a shared session to its minimum user id: n - 1 edges for n users."""
    session_users = events.filter(
        F.isnotnull("user_id") & (F.col("session_id") != "")
    ).select("session_id", "user_id")
    hot_sessions = HotKeys.of(session_users, "session_id")
    deduplicated = hot_sessions.distinct(session_users)
    shared_sessions = (
        deduplicated.groupBy("session_id")
        .agg(*alias_columns(low=F.min("user_id"), users=F.count("*")))
        .filter(F.col("users") > 1)
    )
    return (
        hot_sessions.join(deduplicated, shared_sessions)
        .filter(F.col("user_id") != F.col("low"))
        .select(F.col("user_id").alias("high"), "low")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(high, low)`` edges to ``root``, its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a
    star forest. The edge count never grows, and each iteration shrinks a chain by a constant factor.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    leaves = edges.select(*alias_columns(node="high", root="low"))
    return union_all(
        [leaves, edges.select(*alias_columns(node="low", root="low")).distinct()]
    )


def linked_accounts(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each linked user's cluster, its size and how many experiments have it in both arms."""
    clusters = connected_components(build_session_edges(events)).toDF(
        "user_id", "cluster_id"
    )
    user_arms = (
        filter_to_arms(assignments)
        .select("user_id", "experiment_id", "variant")
        .distinct()
    )
    # When few users are linked, Spark applies the semi join before shuffling the assignments.
    mixed_experiments = (
        user_arms.join(clusters, "user_id", "left_semi")
        .join(clusters, "user_id")
        .groupBy("cluster_id", "experiment_id")
        .agg(*[F.bool_or(F.col("variant") == arm).alias(arm) for arm in ARMS])
        .filter(F.least(*ARMS))
    )
    cluster_stats = (
        union_all([clusters, mixed_experiments])
        .groupBy("cluster_id")
        .agg(
            *alias_columns(
                cluster_size=F.count("user_id"),
                mixed_experiments=F.count("experiment_id"),
            )
        )
    )
    return (
        HotKeys.of(clusters, "cluster_id")
        .join(clusters, cluster_stats)
        .select("user_id", *cluster_stats.columns)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``(node, neighbour)``."""
    directions = [
        F.struct(*alias_columns(node=src, neighbour=dst))
        for src, dst in (("high", "low"), ("low", "high"))
    ]
    return edges.select(F.inline(F.array(*directions)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            *alias_columns(
                links=F.count("*"),
                is_high=F.bool_or(F.col("neighbour") < F.col("node")),
            )
        )
    )
    return degrees.filter(F.col("is_high") & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbours = SaltedGroups(_symmetrize_edges(edges), ["node"], ["neighbour"])
    return (
        neighbours.join(neighbours.figures(smallest=F.min("neighbour")))
        .filter(F.col("neighbour") > F.col("node"))
        .select(*alias_columns(high="neighbour", low=F.least("smallest", "node")))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = SaltedGroups(edges, ["high"], ["low"])
    return (
        smaller_neighbours.join(smaller_neighbours.figures(smallest=F.min("low")))
        .select(
            F.explode(F.array("high", "low")).alias("high"),
            F.col("smallest").alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
