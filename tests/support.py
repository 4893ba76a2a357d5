"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from claimsift.layouts import CLAIM_SCHEMA
from claimsift.session import SESSION_SETTINGS, create_small_df

NAN, INF = math.nan, math.inf

# Force large-table plans on small inputs: no broadcast joins and no partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Synthetic CSV lines and their expected fields. Carriage returns and control characters are data.
CONTROL_CHAR_LINES = {
    '"x\r",,z': ("x\r", None, "z"),
    "q\r,,z": ("q\r", None, "z"),
    '1,2,"y\r"': ("1", "2", "y\r"),
    "1,2,y\r\r": ("1", "2", "y\r"),
    "\x1a": ("\x1a", None, None),
}

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def local_session(base_dir: Path) -> SparkSession:
    """Return the active session, or create a local one that stores its files in ``base_dir``.

    The session time zone observes daylight saving, to expose any conversion of naive timestamps.
    """
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # ``measure_io`` also looks up skipped stages, which Spark evicts first at this limit.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as plain tuples."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence[Any]) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        INF if math.isnan(value) else value for value in row if isinstance(value, float)
    ]


def _values_equal(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence[Any]], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order.

    Doubles are compared within ``tolerance`` because summation order can vary.
    """
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"found {row}, expected {expected_row}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result.

    The tolerance is relaxed because, in both engines, the standard deviation of closely spaced
    eleven-digit IDs is accurate to only eight significant digits.
    """
    expected = connection.sql(sql)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_rows(df, expected.fetchall(), tolerance=1e-8)


def make_claims(spark: SparkSession, rows: Iterable[dict[str, Any]]) -> DataFrame:
    """Build synthetic motor claims, using defaults for any critical columns a row omits."""
    defaults = {
        "policy_state": "North",
        "incident_type": "Hail",
        "total_claim_amount": 100.0,
        "fraud_reported": "N",
        "injury_claim": 0,
    }
    values = [
        [(defaults | row).get(name) for name in CLAIM_SCHEMA.names] for row in rows
    ]
    return create_small_df(spark, values, CLAIM_SCHEMA.toDDL())


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write UTF-8 files without newline translation and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan without the AQE initial plan sections."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def find_connected_components(edges):
    """Yield the node set of each connected component, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while neighbours:
        visited = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - visited
        yield frozenset(visited)


def measure_io(spark: SparkSession, action: Callable[[], Any]) -> tuple[int, int]:
    """Run ``action`` and return its total input records and shuffle write bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        store.lastStageAttempt(n) for n in {n for job in jobs for n in job.stageIds}
    ]
    return sum(s.inputRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )
