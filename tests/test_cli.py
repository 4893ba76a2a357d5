import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from claimsift.cli import main
from claimsift.queries import sql_parts
from claimsift.queries.catalog import all_queries
from tests.support import assert_rows, make_claims, write_files


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command, *extra_args):
        return main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def claims(spark, tmp_path):
    rows = [
        {"case_id": i, "age": 20 + i, "fraud_reported": "YNN"[i % 3]} for i in range(12)
    ]
    make_claims(spark, rows).coalesce(1).write.parquet(str(tmp_path / "claims.parquet"))


def test_landing_then_profiling(run, tmp_path, capsys):
    write_files(tmp_path, {"in/1.csv": "sex,fraud\nF,Y\nM,\nM,?\n"})
    assert run("land @absent @in --target @landed") == 0
    assert run("profile @landed @in --output @results --null-values ?") == 0
    assert "Fraud verdicts (fraud)\n  Y 1 100.0%" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "land @absent --target @out",
        "profile @absent --output @out",
        "summarize @absent --output @out",
        "export @absent --target @out",
        "current @absent",
    ],
)
def test_missing_input_returns_exit_code_one(run, caplog, line):
    assert run(line) == 1
    assert "absent" in caplog.text


def test_file_commands(run, stored, tmp_path):
    write_files(tmp_path, {"in/1.csv": "a,b\n1,2\n", "in/2.csv": "b,a\nx,4\n"})
    assert run("measure @in --output @sizes") == 0
    assert_rows(stored("sizes").drop("source_file"), [(8, 2, 2, 1)] * 2)
    assert run("strays @in") == 0
    assert run("check-headers @in/1.csv --columns a b") == 0
    assert run("check-headers @in --columns a b") == 1
    assert run("combine @in --target @combined --columns a") == 0
    assert_rows(stored("combined").select("a"), [("1",), ("4",)])
    assert run("load @in --target @load --schema", "a int, b int") == 0
    assert_rows(stored("load/table=quarantine").select("raw_line"), [("x,4",)])


def test_table_commands(run, stored, claims):
    assert run("export @claims.parquet --target @export") == 0
    assert run("publish @claims.parquet --target @published") == 0
    assert run("refresh-profile @claims.parquet --name first --target @state") == 0
    assert (
        run("merge @claims.parquet --name first --target @current --quarantine @odd")
        == 0
    )
    assert run("current @current --output @snapshot") == 0
    assert stored("snapshot").count() == stored("published").count() == 12
    assert run("query table_shape @ --output @shape") == 0
    assert_rows(stored("shape"), [(12, 25)])


def test_model_commands(run, stored, claims):
    assert run("train @claims.parquet --model @model") == 0
    assert (
        run(
            "score @claims.parquet --known @claims.parquet --model @model --target @scored"
        )
        == 0
    )
    assert stored("scored").filter("score BETWEEN 0 AND 1 AND NOT is_new").count() == 12


def test_stream_commands(run, stored, claims, tmp_path):
    write_files(tmp_path, {"inbox/1.csv": "a\n1\n"})
    assert run("stream-land @inbox --target @landed --schema", "a string") == 0
    assert (
        run("stream-clean @claims.parquet --target @cleaned --quarantine @rejected")
        == 0
    )
    assert (
        run("stream-report @claims.parquet --report latest-claims --target @latest")
        == 0
    )
    assert (stored("landed").count(), stored("cleaned").count()) == (1, 12)


def test_query_help_lists_all_queries_without_starting_spark():
    result = subprocess.run(
        [sys.executable, "-m", "claimsift", "query", "--help"],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert all(f"{name}: " in result.stdout for name in all_queries())


@pytest.mark.parametrize(
    "dialect", ["", "--separator ; --escape \\ --encoding latin-1"]
)
def test_export_land_profile_round_trip(spark, run, data_dir, duck, dialect):
    assert run(f"export {data_dir}/claims.parquet --target @sent {dialect}") == 0
    assert run(f"land @sent --target @landed --multiline {dialect}") == 0
    assert run(f"profile @landed --output @results --multiline {dialect}") == 0
    aggregates = "count(*), sum(case_id), sum(age), count(received_at)"
    expected = duck.sql(
        f"SELECT {aggregates} FROM {sql_parts.CLEANED_CLAIMS}"
    ).fetchall()
    assert_rows(spark.sql(f"SELECT {aggregates} FROM insurance_data"), expected)


def test_repair_history_and_copy_commands(run, stored, tmp_path, spark, capsys):
    rows = [{"case_id": 1, "received_at": datetime(2024, 1, day)} for day in (1, 1, 3)]
    make_claims(spark, rows).write.parquet(str(tmp_path / "in"))
    assert run("land-exact @in --target @copy") == 0
    assert run("repair @copy --target @repaired --change-log @changes") == 0
    assert (
        run("record-history @repaired --name first --target @past --quarantine @odd")
        == 0
    )
    assert run("history @past --as-of 2024-01-02 --output @then") == 0
    assert (stored("repaired").count(), stored("then").count()) == (2, 1)
    (tmp_path / "past/data/abandoned").mkdir()
    capsys.readouterr()
    assert run("unused-folders @past") == 0
    assert capsys.readouterr().out == f"{tmp_path}/past/data/abandoned\n"
