"""Compute the connected components of a graph from its edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each iteration, every node is merged into its leader: the node with the
smallest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration
regardless of its shape, so a long chain takes a logarithmic number of iterations, and no component
has to be collected into one partition. The first iterations compare node values instead of hashes,
which resolves a star centred on its smallest node in a single pass.

High-degree nodes and leaders of many nodes can cause arbitrary skew, so the joins on both are
salted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import salted_join
from skyledger.session import materialize, shuffle_partitions

_ORDERED_STEPS = 2


def label_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` label for each row's `node`, given undirected `edges` between `a` and `b`.

    Two rows share a label if and only if a path connects their nodes. The label is one of the
    component's nodes. Nodes may be of any orderable type; numeric types are fastest.
    """
    leader_mappings = []
    edges = materialize(edges.select("a", "b"), "edges")
    salt = F.pmod(F.xxhash64("a", "b"), F.lit(shuffle_partitions(df.sparkSession)))
    for seed in count():
        edges = edges.withColumn("salt", salt)
        leaders = materialize(_choose_leaders(edges, seed), "leaders")
        leader_mappings.append(leaders.drop("salts"))
        edges = materialize(_contract(edges, leaders), "edges")
        if edges.isEmpty():
            break

    # Later mappings are smaller, so compose them first and join to the input only once.
    labels = leader_mappings.pop()
    for earlier_labels in reversed(leader_mappings):
        labels = _propagate_labels(earlier_labels, labels)
    labelled = df.drop("component").join(labels, "node", "left")
    input_columns = (name for name in df.columns if name != "component")
    return labelled.select(
        *input_columns, F.coalesce("component", "node").alias("component")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its leader as `component` and the `salts` of its edges."""

    def sort_key(column: str) -> Column:
        return (
            F.col(column) if seed < _ORDERED_STEPS else F.xxhash64(F.lit(seed), column)
        )

    candidate = (
        F.when(sort_key("a") < sort_key("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("offer")
    )
    candidates = edges.select(
        candidate, "salt", F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("component"),
        F.collect_set("salt").alias("salts"),
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    salted_leaders = leaders.select("node", F.explode("salts"), "component")
    for endpoint in ("a", "b"):
        edges = edges.join(
            salted_leaders.toDF(endpoint, "salt", f"leader_{endpoint}"),
            [endpoint, "salt"],
        )
    a, b = F.col("leader_a"), F.col("leader_b")
    cross_edges = edges.filter(a != b)
    return cross_edges.select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    ).distinct()


def _propagate_labels(earlier_labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's label from later iterations, if any."""
    joined = salted_join(
        earlier_labels,
        later_labels.toDF("component", "leader"),
        ["component"],
        ["node"],
        "left",
    )
    return joined.select("node", F.coalesce("leader", "component").alias("component"))
