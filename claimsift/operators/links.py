"""Find policies linked by shared payout accounts, a possible indicator of organised fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named
from claimsift.operators.components import connected_components
from claimsift.operators.lookup import LookupTable
from claimsift.scratch import checkpoint


def find_linked_groups(
    df: DataFrame, policy_col: str, account_col: str, affirmative: Column
) -> DataFrame:
    """Group policies that are transitively connected by shared accounts, one row per policy.

    Returns the policy, the group's minimum policy ID ``group_id``, and the group's ``n_policies``,
    ``n_claims`` and ``n_affirmative``. Policy IDs must be integers; null accounts create no edges.

    Each policy is linked to the account's minimum policy ID rather than to all its other policies,
    so even a heavily shared account yields no more edges than it has policies.
    """
    payments = checkpoint(
        df.filter(named(policy_col).isNotNull())
        .groupBy(
            named(policy_col).cast("bigint").alias("node"),
            named(account_col).alias("account"),
        )
        .agg(
            F.count("*").alias("n_claims"),
            F.count_if(affirmative).alias("n_affirmative"),
        )
    )
    policy_accounts = payments.filter(F.col("account").isNotNull())
    account_stats = policy_accounts.groupBy("account").agg(
        F.count("*").alias("n"), F.min("node").alias("least")
    )
    edges = LookupTable(account_stats.filter("n > 1"), ["account"]).attach_to(
        policy_accounts
    )
    components = connected_components(edges.selectExpr("least AS a", "node AS b"))

    sums = [F.sum(name).alias(name) for name in ("n_claims", "n_affirmative")]
    policies = checkpoint(
        payments.groupBy("node")
        .agg(*sums)
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = policies.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("n_policies"), *sums
    )
    members = policies.select(F.col("node").alias(policy_col), "component")
    return (
        LookupTable(groups, ["component"], weight="n_policies")
        .attach_to(members)
        .drop("component")
    )
