import pytest

from claimsift.errors import MissingColumn
from claimsift.operators import roles
from claimsift.operators.roles import ColumnRoles
from tests.support import NAN, assert_rows


@pytest.mark.parametrize(
    "schema, role, picked",
    [
        ("vehicle_age int, AGE int", "age", "AGE"),
        ("vehicle_age int", "age", None),
        ("essex_branch string, gender string", "gender", "essex_branch"),
        ("claim_type string, claim_amount double", "amount", "claim_amount"),
        ("claim_type string, state string", "group", "claim_type"),
        (
            "real_estate string, a_type int, b_type int, AMOUNT int, claim int, fraud int",
            "critical",
            ("real_estate", "a_type", "b_type", "AMOUNT", "claim"),
        ),
        ("a float, b decimal(9, 2), c boolean, d date, e bigint", "numeric", ("e",)),
        ("a int, b string", "scatter", ()),
        ("a int, b array<string>, c string", "categorical", ("c",)),
    ],
)
def test_infers_roles_from_column_names_types_and_order(table, schema, role, picked):
    assert getattr(ColumnRoles.of(table(schema)), role) == picked


def test_selectors_return_matching_columns_up_to_limit(table):
    df = table("a int, B_type string, c double, d_type string")
    assert roles.select_named(df, "A").columns == ["a"]
    assert roles.select_matching(df, ["TYPE"]).columns == ["B_type", "d_type"]
    assert roles.select_numeric(df, limit=1).columns == ["a"]
    assert roles.select_categorical(df, limit=None).columns == ["B_type", "d_type"]


@pytest.mark.parametrize(
    "pick", [roles.select_named, roles.select_numeric, roles.select_categorical]
)
def test_selector_raises_when_no_column_matches(table, pick):
    with pytest.raises(MissingColumn):
        pick(table("flag boolean"))


def test_role_coverage_counts_nan_as_non_null(table):
    coverage_df = roles.role_coverage(
        table("age double", [(NAN,), (None,), (1.0,), (1.0,)])
    )
    assert_rows(coverage_df, [("age", 1, "age", 3), ("numeric", 1, "age", 3)])
    assert_rows(roles.role_coverage(table("flag boolean", [(True,)])), [])
