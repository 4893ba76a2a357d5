import os

import pytest

from claimsift.llm.cli import main
from tests.support import assert_rows


@pytest.fixture
def run(table, tmp_path):
    """Runs a command in which ``@name`` is a path; ``@pages.parquet`` holds one made-up row."""
    schema = "page_id bigint, url string, html string, role string, text string"
    id_exprs = [
        f"page_id AS {name}" for name in ("doc_id", "query_id", "conv_id", "turn")
    ]
    pages_df = table(schema, [(7, "http://x", "<p>Hi", "assistant", "Hello there")])
    pages_df.selectExpr("*", *id_exprs).coalesce(1).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_text_commands(run, stored):
    options = f"--tokenizer {os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json --length 64"
    assert run("report page-texts @ --output @texts") == 0
    assert run(f"pack @pages.parquet --output @packed {options}") == 0
    assert run(f"format-chats @pages.parquet --output @windows {options}") == 0
    assert run("index @pages.parquet --output @index") == 0
    assert run("find @index @pages.parquet --output @hits") == 0
    assert_rows(stored("texts").select("text"), [("Hi",)])
    assert_rows(stored("packed").select("cu_seqlens"), [([0, 3],)])
    assert_rows(stored("windows").select("text"), [("<s>Hello there</s>",)])
    assert_rows(stored("hits").drop("score"), [(7, 1, 7)])


def test_audit_with_findings_exits_nonzero(run, stored, tmp_path):
    (tmp_path / "mirror").mkdir()
    assert run("archive @pages.parquet @archive --output @files") == 0
    assert run("audit @archive @mirror --output @findings") == 1
    assert_rows(stored("findings").select("status", "url"), [("missing", "http://x")])
