from claimsift.operators import cleaning
from tests.support import NAN, assert_rows, collect_rows


def test_drops_incomplete_rows_and_is_idempotent(ten_claims):
    cleaned_df = cleaning.drop_incomplete(ten_claims)
    assert sorted(row.id for row in cleaned_df.collect()) == [1, 2, 3, 4, 8, 9, 10]
    assert_rows(cleaning.drop_incomplete(cleaned_df), collect_rows(cleaned_df))
    assert_rows(cleaning.cleaning_report(ten_claims), [(10, 7, 3, 30.0)])


def test_drops_only_nulls_and_handles_special_column_names(table):
    valid_rows = [(NAN, "?"), (1.0, ""), (1.0, "")]
    df = table(
        "`claim.amt` double, `type, main` string",
        [*valid_rows, (None, "x"), (1.0, None)],
    )
    assert_rows(cleaning.drop_incomplete(df), valid_rows)


def test_ignores_nulls_in_sixth_critical_column(table):
    schema = "a_type int, b_type int, c_type int, d_type int, e_type int, fraud int"
    assert cleaning.drop_incomplete(table(schema, [(1, 1, 1, 1, 1, None)])).count() == 1


def test_keeps_all_rows_when_no_columns_are_critical(table, ten_claims):
    assert_rows(cleaning.cleaning_report(table("x int", [(None,)])), [(1, 1, 0, 0.0)])
    assert cleaning.drop_incomplete(ten_claims, columns=[]).count() == 10


def test_removed_percentage_is_null_for_empty_table(table):
    assert_rows(cleaning.cleaning_report(table("claim int")), [(0, 0, 0, None)])


def test_loss_by_column(table):
    df = table(
        "state int, claim int", [(None, None), (None, 1), (1, None), (1, None), (1, 1)]
    )
    assert_rows(
        cleaning.loss_by_column(df),
        [(1, "state", 2, 2, 1, 3), (2, "claim", 3, 2, 2, 1)],
    )


def test_bias_when_every_row_is_removed(table):
    bias_df = cleaning.cleaning_bias(
        table("age int, sex string, claim int", [(30, None, None)] * 2)
    )
    metrics = (2, 0, 100.0, None, 100.0)
    assert_rows(bias_df, [("gender", None, *metrics), ("age_band", "25-35", *metrics)])


def test_register_view_replaces_existing_view(spark, table):
    cleaning.register_view(table("x int", [(1,)]))
    cleaning.register_view(table("y string", [("new",)]))
    assert_rows(spark.sql("SELECT y FROM insurance_data"), [("new",)])
