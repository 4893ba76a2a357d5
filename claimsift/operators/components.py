"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest random priority. That shrinks
any graph, including long chains, by a constant factor on average, so the number of iterations is
logarithmic in the graph size. See Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.operators.counting import count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.scratch import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges ``a, b`` with a ``component``.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.
    """
    mappings: list[DataFrame] = []
    edges, metrics = checkpoint_with_metrics(_deduplicate_edges(edges), n=F.count("*"))
    while metrics["n"]:
        endpoints = edges.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
        # Use each seed for two iterations: in a star graph, the hub merges into the
        # lowest-priority leaf in the first, and the remaining leaves follow in the second.
        leaders = LookupTable(
            _choose_leaders(endpoints, seed=len(mappings) // 2), ["node"]
        )
        mappings.append(leaders.table.drop("n"))
        edges, metrics = checkpoint_with_metrics(
            _contract_edges(leaders.attach_to(endpoints)), n=F.count("*")
        )
    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for leaders in reversed(mappings):
        labels = _propagate_labels(leaders, labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(endpoints: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree ``n`` and the lowest-priority ``leader`` in its neighbourhood."""

    def priority(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    a, b = F.col("a"), F.col("b")
    candidate = F.when(priority(a) <= priority(b), a).otherwise(b)
    return endpoints.groupBy("node").agg(
        F.count("*").alias("n"),
        F.min_by(candidate, priority(candidate)).alias("leader"),
    )


def _contract_edges(endpoint_leaders: DataFrame) -> DataFrame:
    """Build the contracted graph by replacing each edge endpoint with its leader."""
    contracted = endpoint_leaders.groupBy("a", "b").agg(
        F.min("leader").alias("x"), F.max("leader").alias("y")
    )
    return _deduplicate_edges(contracted.selectExpr("x AS a", "y AS b"))


def _propagate_labels(leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate component labels back through one contraction.

    An unlabelled leader represents a fully contracted component and becomes its label.
    """
    leader_labels = (
        count_by_keys(leaders, "leader")
        .join(labels.withColumnRenamed("node", "leader"), "leader", "left")
        .withColumn("component", F.coalesce("component", "leader"))
    )
    return (
        LookupTable(leader_labels, ["leader"])
        .attach_to(leaders)
        .select("node", "component")
    )
