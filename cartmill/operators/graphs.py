"""Algorithms on undirected graphs, represented as edge lists with node ids ``a`` and ``b``.

Intermediate results are written to the shared directory, which keeps query plans short and lets a
job survive executor loss. Hubs, nodes with a large share of the edges, are salted in every join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartmill.operators.frames import cached, materialize
from cartmill.operators.joins import HotKeys, join_parent
from cartmill.session import get_shuffle_partitions

ITERATIONS_PER_WRITE = 5

_LINK_COLUMNS = ("node", "neighbour", "twins")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping its other columns."""
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(F.inline(F.array(*directions)), *edges.drop("a", "b").columns)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each ``node``'s ``leader`` by lowest seeded hash among itself and its neighbours."""
    priorities = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "neighbour")
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(F.least(*priorities))["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        parent = leaders.toDF(endpoint, f"new_{endpoint}")
        relabelled = join_parent(
            relabelled, parent, endpoint, spread_by=other_endpoint, keys_like=edges
        )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two leader mappings, keeping the earlier leader where it has no later mapping."""
    joined = join_parent(
        earlier, later.toDF("leader", "root"), "leader", "left", spread_by="node"
    )
    return joined.select("node", F.coalesce("root", "leader").alias("leader"))


def label_components(steps: Sequence[DataFrame]) -> DataFrame:
    """Resolve contraction steps into each ``node``'s ``component`` and component ``size``.

    A step maps each ``node`` to a ``leader``, and the leaders are the nodes of the next step.
    """
    # Reduce in reverse order so that the smallest tables are joined first.
    roots = materialize(reduce(_propagate_leaders, reversed(steps)), "roots")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_parent(roots, components, "leader", spread_by="node").drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest id in it) and component ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into whichever
    of itself and its neighbours has the lowest hash. The graph shrinks by a constant factor per
    step, so even a long chain converges in logarithmically many steps.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        steps.append(materialize(_select_leaders(edges, seed=len(steps)), "leaders"))
        edges = materialize(_contract_edges(edges, steps[-1]), "edges")
    return label_components(steps)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and weighted PageRank ``score``.

    Edges must have a ``weight``. A node may represent a group of equivalent nodes with identical
    links, with group sizes in ``twins_a`` and ``twins_b``. A self-loop on such a node links the
    group's members to each other, and the result applies to each member.

    The links are partitioned once and cached, so each iteration shuffles only the scores.
    """
    spark = edges.sparkSession
    is_self_loop = F.col("a") == F.col("b")
    default_sizes = {
        name: F.lit(1) for name in ("twins_a", "twins_b") if name not in edges.columns
    }
    directions = [
        F.struct(
            *(
                F.col(c).alias(name)
                for c, name in zip(columns, _LINK_COLUMNS, strict=True)
            )
        )
        for columns in (("a", "b", "twins_a"), ("b", "a", "twins_b"))
    ]
    edges = edges.withColumns(default_sizes).select(
        "a", "b", "weight", "twins_a", "twins_b"
    )
    links = (
        materialize(edges, "edges")
        .select(
            F.inline(
                F.when(is_self_loop, F.array(directions[0])).otherwise(
                    F.array(*directions)
                )
            ),
            "weight",
        )
        .withColumn(
            "senders",
            F.col("twins") - (F.col("node") == F.col("neighbour")).cast("long"),
        )
    )
    hubs = HotKeys.of(links, ["node"])
    partitioned_links = (
        hubs.spread(links, by="neighbour")
        .repartition(get_shuffle_partitions(spark), *hubs.join_columns)
        .sortWithinPartitions(*hubs.join_columns)
    )
    # Links are symmetric, so a node's incoming links also give its out-degree and outgoing weight.
    weight = F.col("senders") * F.col("weight")
    degrees = [F.sum("senders").alias("neighbours"), F.sum(weight).alias("strength")]
    with cached(partitioned_links):
        node_count = (
            partitioned_links.select("node", "twins")
            .distinct()
            .agg(F.sum("twins"))
            .first()[0]
        )
        uniform_score = 1 / (node_count or 1)
        nodes = partitioned_links.groupBy(F.col("neighbour").alias("node")).agg(
            *degrees
        )
        scores = nodes.withColumn("score", F.lit(uniform_score))
        incoming_score = F.sum(F.col("score") * weight / F.col("strength"))
        score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
            "score"
        )
        for iteration in range(1, iterations + 1):
            scores = (
                partitioned_links.join(hubs.replicate(scores), hubs.join_columns)
                .groupBy(F.col("neighbour").alias("node"))
                .agg(*degrees, score)
            )
            if iteration % ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return scores.drop("strength")
