import pytest

from claimsift.session import settings, create_small_df
from tests.support import (
    LARGE_TABLE_SETTINGS,
    connect_duckdb,
    local_session,
    get_data_dir,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_small_df(spark, rows, schema)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr("claimsift.operators.ordered.MAX_WINDOW_ROWS", 0)
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def ten_claims(table):
    """Synthetic claims at the bucket and rule boundaries, few enough to verify by hand."""
    return table(
        "id int, Age int, gender string, claim_amount double, policy_state string,"
        " fraud_reported string",
        [
            (1, 0, "F", 100.0, "OH", "Y"),
            (2, 18, "M", 200.0, "OH", "N"),
            (3, 25, "F", 300.0, "IL", "yes"),
            (4, 26, None, 400.0, "IL", "y"),
            (5, 35, "M", None, "IN", "N"),
            (6, 55, "F", 600.0, None, "N"),
            (7, 56, "M", 700.0, "IN", None),
            (8, 100, "F", 800.0, "?", "NY"),
            (9, 101, "M", 900.0, "OH", "1"),
            (10, None, "F", 1000.0, "IL", "N"),
        ],
    )
