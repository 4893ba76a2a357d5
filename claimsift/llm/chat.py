"""Format conversations as training windows that fit a token budget.

Window boundaries fall between turns and are chosen using prefix sums of token counts. Every window
after the first starts with the system turn and some recent history. These repeated context turns
are excluded from the loss mask, so each assistant message contributes to the loss exactly once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm import chat_template as template
from claimsift.llm.batches import (
    MAX_BATCH_SIZE,
    sizes_to_offsets,
    rebatch_by_size,
    value_sizes,
)
from claimsift.llm.bpe import BpeTokenizer
from claimsift.llm.corpus import text_or_empty
from claimsift.operators.counting import count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.operators.ordered import compute_running_totals
from claimsift.operators.reshape import union_all
from claimsift.tasks import map_rows

WINDOW_COLUMNS = (
    "conv_id bigint, first_turn bigint, n_repeated int, text string,"
    " loss_spans array<struct<start: int, stop: int>>, input_ids array<int>,"
    " loss_mask array<boolean>, over_budget boolean"
)
_TRANSCRIPT_COLUMNS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_windows bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Budget:
    """Limits on window size and on the history repeated as context.

    Attributes:
        max_tokens: maximum tokens per window, including delimiters and context turns.
        history_turns: maximum number of history turns, excluding the system turn.
        history_tokens: maximum total tokens in the history turns.
        stretch_turns: turns per segment. Each segment starts a new window, so a very long
            conversation can be processed by multiple tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    stretch_turns: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.stretch_turns:
            raise ValueError("the history must be shorter than a stretch")


class _Part(NamedTuple):
    text: str
    ids: np.ndarray


class _Turn(NamedTuple):
    role: str
    opening: _Part
    body: _Part
    closing: _Part


def format_conversations(
    turns: DataFrame,
    tokenizer: BpeTokenizer,
    limits: Budget = Budget(),
    learn_end: bool = False,
) -> DataFrame:
    """Convert turns (``conv_id``, ``turn``, ``role``, ``text``) to one row per training window.

    Each window has formatted ``text`` with ``loss_spans`` in code points, and ``input_ids`` with a
    ``loss_mask``. Its first ``n_repeated`` turns are repeated context; ``first_turn`` is the
    zero-based conversation index of the first new turn. The loss covers assistant messages, plus
    their closing delimiters if ``learn_end`` is set. Only the first turn can be the system turn.

    Text is never truncated: an oversized turn gets its own window, flagged ``over_budget``. A null
    role or text is treated as empty, and null ids form one conversation. Unnumbered turns sort
    last, ties are broken by role and then text, and duplicate rows are kept as separate turns.
    Other columns are ignored. Empty input produces no windows.
    """
    return _format_segments(
        union_all(_segment_conversations(turns, limits)), tokenizer, limits, learn_end
    )


def _format_segments(
    segments: DataFrame, tokenizer: BpeTokenizer, limits: Budget, learn_end: bool
) -> DataFrame:
    """Build the windows of every segment; a single task emits each segment's windows in order."""
    broadcast_tokenizer = segments.sparkSession.sparkContext.broadcast(tokenizer)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        (bos,) = _tokenize_parts([template.START], broadcast_tokenizer.value)
        for (conv_id, segment), rows in groupby(
            _read_turns(batches, broadcast_tokenizer.value), itemgetter(0)
        ):
            _, positions, segment_turns = zip(*rows)
            segment_start = segment * limits.stretch_turns
            n_context = bisect_left(positions, segment_start)
            has_system = positions[0] == 0 and segment_turns[0].role == template.SYSTEM
            for context_indices, new_indices in _plan_windows(
                segment_turns, n_context, has_system, bos, limits
            ):
                window = _build_window(
                    bos, segment_turns, context_indices, new_indices, learn_end
                )
                metadata = (
                    conv_id,
                    segment_start + new_indices.start - n_context,
                    len(context_indices),
                )
                yield *metadata, *window, len(window[-1]) > limits.max_tokens

    sorted_turns = (
        segments.repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "position", "value")
        .select("conv_id", "stretch", "position", "value.role", "value.text")
    )
    return map_rows(sorted_turns, generate_windows, WINDOW_COLUMNS)


def _segment_conversations(turns: DataFrame, limits: Budget) -> list[DataFrame]:
    """Assign each turn to its segment (``stretch``) and to later ones that may need it as context.

    The first DataFrame holds conversations that fit in segment 0, where ``value`` determines turn
    order. A second holds any longer ones, with ``position`` from a distributed running total.
    """
    segment_size = limits.stretch_turns
    history_turns = limits.history_turns
    text_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    value = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *text_columns).alias(
        "value"
    )
    rows = turns.select(F.col("conv_id").cast("bigint"), value)
    long_conversations = LookupTable(
        count_by_keys(rows, "conv_id").filter(F.col("n") > segment_size), ["conv_id"]
    )
    single_segment_exprs = ["conv_id", "value", "0L AS stretch", "0L AS position"]
    if long_conversations.is_empty:
        return [rows.selectExpr(*single_segment_exprs)]

    turn_counts = count_by_keys(long_conversations.attach_to(rows), "conv_id", "value")
    numbered_turns = compute_running_totals(turn_counts, ["conv_id"], ["n"]).selectExpr(
        "conv_id", "value", "n_through - n AS first", "n_through - 1 AS last", "n_total"
    )
    is_system = f"first = 0 AND value.role = '{template.SYSTEM}'"
    context_end = (
        f"if({is_system}, n_total - 1, least(last + {history_turns}, n_total - 1))"
    )
    lower_bound = f"greatest(first, stretch * {segment_size} - {history_turns})"
    upper_bound = f"least(last, (stretch + 1) * {segment_size} - 1)"
    positions = (
        f"array_union(if({is_system}, array(0L), array()),"
        f" if({lower_bound} <= {upper_bound}, sequence({lower_bound}, {upper_bound}), array()))"
    )
    segmented_turns = numbered_turns.selectExpr(
        "*",
        f"explode(sequence(first div {segment_size}, {context_end} div {segment_size})) AS stretch",
    ).selectExpr("conv_id", "value", "stretch", f"explode({positions}) AS position")
    return [
        long_conversations.exclude_from(rows).selectExpr(*single_segment_exprs),
        segmented_turns,
    ]


def _tokenize_parts(texts: Sequence[str], tokenizer: BpeTokenizer) -> list[_Part]:
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    flat_ids = token_ids.flatten().to_numpy()
    offsets = sizes_to_offsets(value_sizes(token_ids)).tolist()
    return [
        _Part(text, flat_ids[start:stop])
        for text, start, stop in zip(texts, offsets, offsets[1:])
    ]


def _read_turns(
    batches: Iterator[pa.RecordBatch], tokenizer: BpeTokenizer
) -> Iterator[tuple]:
    """Tokenize each row and yield ``(conv_id, segment), position, turn``."""
    for batch in rebatch_by_size(batches, "text", MAX_BATCH_SIZE):
        conv_ids, segments, positions, roles, texts = batch.to_pydict().values()
        delimiters = {
            role: _tokenize_parts(template.role_delimiters(role), tokenizer)
            for role in set(roles)
        }
        bodies = _tokenize_parts(list(map(template.escape, texts)), tokenizer)
        turns = (
            _Turn(r, delimiters[r][0], body, delimiters[r][1])
            for r, body in zip(roles, bodies)
        )
        yield from zip(zip(conv_ids, segments), positions, turns)


def _plan_windows(
    turns: Sequence[_Turn], start: int, has_system: bool, bos: _Part, limits: Budget
) -> Iterator[tuple[list[int], range]]:
    """Yield the context and new turn indices of each window, beginning at turn ``start``."""
    prefix_sums = [
        0,
        *accumulate(sum(len(part.ids) for part in turn[1:]) for turn in turns),
    ]
    while start < len(turns):
        system_indices = [0] if has_system and start else []
        token_budget = (
            limits.max_tokens - len(bos.ids) - prefix_sums[len(system_indices)]
        )
        history_budget = min(
            limits.history_tokens,
            token_budget - (prefix_sums[start + 1] - prefix_sums[start]),
        )
        min_history_start = max(start - limits.history_turns, len(system_indices))
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        stop = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + token_budget) - 1,
            start + 1,
        )
        if stop < len(turns):
            # Defer a prompt to the next window if its response doesn't fit in this one.
            response_ends = (
                i + 1 for i in range(start, stop) if turns[i].role == template.ASSISTANT
            )
            stop = max(response_ends, default=stop)
        yield [*system_indices, *range(history_start, start)], range(start, stop)
        start = stop


def _build_window(
    bos: _Part,
    turns: Sequence[_Turn],
    context_indices: list[int],
    new_indices: range,
    learn_end: bool,
) -> tuple[str, list[tuple[int, int]], np.ndarray, np.ndarray]:
    parts = [bos]
    part_mask = [False]
    loss_spans = []
    char_offset = len(bos.text)
    for i in (*context_indices, *new_indices):
        role, opening, body, closing = turns[i]
        is_target = i in new_indices and role == template.ASSISTANT
        parts += [opening, body, closing]
        part_mask += [False, is_target, is_target and learn_end]
        char_offset += len(opening.text)
        if is_target:
            loss_spans.append(
                (
                    char_offset,
                    char_offset + len(body.text) + len(closing.text) * learn_end,
                )
            )
        char_offset += len(body.text) + len(closing.text)
    texts, token_ids = zip(*parts)
    return (
        "".join(texts),
        loss_spans,
        np.concatenate(token_ids),
        np.repeat(part_mask, list(map(len, token_ids))),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Parse windows and compute per-conversation checksums for validation against the source.

    ``turns_sha256`` hashes the role, newline, text and newline of each of the ``n_turns`` turns,
    excluding repeated context. ``loss_sha256`` hashes the ``loss_chars`` unescaped characters in
    the loss spans. ``formatted_chars``, ``n_windows`` and ``n_tokens`` measure the output. Hashing
    is order-dependent, so each conversation streams through a single task, one window at a time.
    """
    sorted_windows = (
        _select_text_columns(windows)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return map_rows(sorted_windows, _summarize_transcripts, _TRANSCRIPT_COLUMNS)


def round_trip(
    turns: DataFrame,
    tokenizer: BpeTokenizer,
    limits: Budget = Budget(),
    learn_end: bool = False,
) -> DataFrame:
    """Run the equivalent of ``format_conversations`` then ``read_back``, with half the shuffling.

    A single-segment conversation is parsed by the task that formatted it. Only the windows of
    multi-segment conversations need a second shuffle.
    """
    short_windows, *long_windows = (
        _format_segments(df, tokenizer, limits, learn_end)
        for df in _segment_conversations(turns, limits)
    )
    short_summaries = map_rows(
        _select_text_columns(short_windows), _summarize_transcripts, _TRANSCRIPT_COLUMNS
    )
    return union_all([short_summaries, *map(read_back, long_windows)])


def _select_text_columns(windows: DataFrame) -> DataFrame:
    n_tokens = F.size("input_ids").alias("n_tokens")
    return windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans", n_tokens
    )


def _summarize_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (
        row
        for batch in rebatch_by_size(batches, "text", MAX_BATCH_SIZE)
        for row in batch.to_pylist()
    )
    for conv_id, windows in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = n_tokens = 0
        for window in windows:
            for role, text in list(template.parse_turns(window["text"]))[
                window["n_repeated"] :
            ]:
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in window["loss_spans"]:
                target = template.unescape(window["text"][span["start"] : span["stop"]])
                loss_hash.update(target.encode())
                loss_chars += len(target)
            formatted_chars += len(window["text"])
            n_windows += 1
            n_tokens += window["n_tokens"]
        digests = (n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
        yield conv_id, *digests, formatted_chars, n_windows, n_tokens
