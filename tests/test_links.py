import random
from collections import defaultdict

from pyspark.sql import functions as F

from claimsift.operators.components import connected_components
from claimsift.operators.links import find_linked_groups
from claimsift.queries import sql_parts
from claimsift.queries.fraud import linked_policy_groups
from tests.support import assert_rows, find_connected_components


def expected_groups(payments):
    """Yield expected ``find_linked_groups`` output for ``(policy, account, affirmative)`` rows."""
    flags_by_policy, edges = defaultdict(list), []
    for policy, account, affirmative in payments:
        if policy is not None:
            flags_by_policy[policy].append(affirmative)
            edges.append((policy, policy if account is None else f"account {account}"))
    for component in find_connected_components(edges):
        policies = [node for node in component if node in flags_by_policy]
        claim_flags = [flag for policy in policies for flag in flags_by_policy[policy]]
        group_stats = (min(policies), len(policies), len(claim_flags), sum(claim_flags))
        yield from ((policy, *group_stats) for policy in policies)


def test_connected_components_handles_chains_stars_and_cycles(table):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(60)]
    edges += [(-(2**63), 1000 + leaf) for leaf in range(200)] + [(2**63 - 1, 1000)] * 2
    edges += [(rng.randrange(2000, 2100), rng.randrange(2100, 2200)) for _ in range(90)]
    edges += [(3000, 3001), (3001, 3002), (3002, 3000)]
    edges_df = table("a bigint, b bigint", [*edges, (5000, 5000)])
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert all(label in nodes for label, nodes in members.items())
    assert set(map(frozenset, members.values())) == set(
        find_connected_components(edges)
    )


def test_links_are_transitive_and_ignore_null_accounts_and_id_collisions(
    table, as_if_large
):
    chain = [
        (100 + i + offset, 500 + i, offset == 1) for i in range(12) for offset in (0, 1)
    ]
    edge_cases = [
        (1, None, True),
        (2, None, False),
        (3, 1, False),
        (3, 1, False),
        (None, 1, True),
    ]
    payments = [*chain, *edge_cases, (None, 500, True), (100, None, True)]
    df = table("policy bigint, account bigint, y boolean", payments)
    groups_df = find_linked_groups(df, "policy", "account", F.col("y"))
    assert_rows(groups_df, expected_groups(payments))


def test_unlinked_policies_form_singleton_groups(table):
    df = table(
        "policy bigint, account bigint, y boolean", [(1, 7, True), (2, 8, False)]
    )
    groups_df = find_linked_groups(df, "policy", "account", F.col("y"))
    assert_rows(groups_df, [(1, 1, 1, 1, 1), (2, 2, 1, 1, 0)])


def test_linked_policy_groups_query_matches_reference(spark, data_dir, duck):
    payments = duck.sql(
        f"SELECT policy_id, payee_id, {sql_parts.IS_AFFIRMATIVE} FROM claims"
    )
    assert_rows(
        linked_policy_groups(spark, data_dir), expected_groups(payments.fetchall())
    )
