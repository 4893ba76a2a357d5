"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import chat_template as template
from claimsift.llm.chat import Budget, format_conversations, read_back, round_trip
from claimsift.sources.tables import load_table
from tests.support import assert_rows, final_plan, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [*template.CONTROL_STRINGS, *"\\[]<>/ ", "INST]", "/s>", "s>", "user"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def expected_transcripts(ordered_rows):
    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        ]
        yield conv_id, len(turns), digests[0], len(target_text), digests[1]


def assert_round_trips(windows_df, ordered_rows):
    result_df = read_back(windows_df)
    assert_rows(
        result_df.select(*result_df.columns[:5]), expected_transcripts(ordered_rows)
    )


def decoded(tokenizer, ids):
    return tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    escaped = [template.escape(text) for _, text in turns]
    assert not any(
        marker in text for text in escaped for marker in template.CONTROL_STRINGS
    )
    formatted = "".join(
        t.join(template.role_delimiters(role)) for (role, _), t in zip(turns, escaped)
    )
    assert list(template.parse_turns(template.START + formatted)) == turns


@pytest.mark.parametrize(
    "learn_end, target", [(False, "B<\\/s>"), (True, "B<\\/s></s>")]
)
def test_single_window_text_and_loss_mask(table, byte_tokenizer, learn_end, target):
    turns_df = table(
        TURN_SCHEMA,
        [(1, 2, "assistant", "B</s>"), (1, 1, "user", "Ä"), (1, 0, "system", "S")],
    )
    (window,) = format_conversations(
        turns_df, byte_tokenizer, learn_end=learn_end
    ).collect()
    assert window.text == "<s>[SYSTEM_PROMPT]S[/SYSTEM_PROMPT][INST]Ä[/INST]B<\\/s></s>"
    assert [window.text[start:end] for start, end in window.loss_spans] == [target]
    target_ids = [
        token
        for token, is_target in zip(window.input_ids, window.loss_mask, strict=True)
        if is_target
    ]
    assert decoded(byte_tokenizer, target_ids) == target


@pytest.mark.parametrize("stretch_turns", [1024, 16])
def test_windows_respect_token_limit_and_repeat_system_turn(
    table, byte_tokenizer, stretch_turns
):
    rng = random.Random(4)
    roles = ["assistant", "user"]
    rows = [(1, 0, "system", "Be brief.")]
    rows += [
        (1, n, roles[n % 2], f"{n}" + " so" * rng.randrange(30)) for n in range(1, 90)
    ]
    rows += [(1, 90, "assistant", "long " * 300), *[(1, 91, "assistant", "again")] * 40]
    rows += [(2, 0, "user", "Hello")]
    limits = Budget(
        120, history_turns=2, history_tokens=45, stretch_turns=stretch_turns
    )
    windows_df = format_conversations(
        table(TURN_SCHEMA, rows[::-1]), byte_tokenizer, limits
    )
    assert_round_trips(windows_df, rows)

    turns = [row[2:] for row in rows]
    repeat_counts = set()
    for window in windows_df.filter("conv_id = 1 AND first_turn > 0").collect():
        parsed = list(template.parse_turns(window.text))
        history_start = window.first_turn - window.n_repeated + 1
        assert parsed == [
            turns[0],
            *turns[history_start : history_start + len(parsed) - 1],
        ]
        assert decoded(byte_tokenizer, window.input_ids) == window.text
        assert (
            (len(window.input_ids) > 120)
            == window.over_budget
            == (window.first_turn == 90)
        )
        target_ids = [
            token
            for token, is_target in zip(window.input_ids, window.loss_mask)
            if is_target
        ]
        new_replies = (
            text for role, text in parsed[window.n_repeated :] if role == "assistant"
        )
        assert decoded(byte_tokenizer, target_ids) == "".join(new_replies)
        assert window.first_turn < 93 or window.n_repeated == 3
        repeat_counts.add(window.n_repeated)
    assert repeat_counts == {1, 2, 3}


def test_handles_edge_case_rows(table, byte_tokenizer):
    rows = [(None, 0, "user", "a"), (None, 0, "user", "a"), (None, 0, "user", "b")]
    rows += [
        (1, -5, None, "x"),
        (1, 3, "assistant", None),
        (1, 3, "tool", ""),
        (1, None, "", "z"),
    ]
    turns_df = table(TURN_SCHEMA, rows[::-1]).selectExpr(
        "*", "1 AS n", "2 AS value", "3 AS stretch"
    )
    assert_round_trips(format_conversations(turns_df, byte_tokenizer), rows)
    assert read_back(format_conversations(turns_df.limit(0), byte_tokenizer)).isEmpty()


def test_round_trip_matches_format_then_read_back(table, byte_tokenizer):
    roles = ["user", "assistant"]
    limits = Budget(60, stretch_turns=8)
    lengths = {None: 3, 1: 1, 2: 8, 3: 9, 4: 40}
    rows = [
        (c, n, roles[n % 2], f"{c} says {n}")
        for c in lengths
        for n in range(lengths[c])
    ]
    turns_df = table(TURN_SCHEMA, [*rows[::-1], *[(5, None, None, None)] * 2])
    expected = collect_rows(
        read_back(format_conversations(turns_df, byte_tokenizer, limits))
    )
    assert_rows(round_trip(turns_df, byte_tokenizer, limits), expected)
    assert round_trip(turns_df.limit(0), byte_tokenizer).isEmpty()
    assert final_plan(round_trip(turns_df, byte_tokenizer)).count("Exchange") == 1


def test_conversations_table_round_trips(spark, data_dir, duck, byte_tokenizer):
    turns_df = load_table(spark, data_dir, "conversations")
    rows = duck.sql(
        "SELECT conv_id, turn, role, text FROM conversations ORDER BY ALL"
    ).fetchall()
    assert_round_trips(
        format_conversations(turns_df, byte_tokenizer, Budget(max_tokens=600)), rows
    )
