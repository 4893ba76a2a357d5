"""Detect record boundaries in CSV files whose quoted fields span multiple lines.

Spark's multi-line mode reads each file in a single task, because a task can't tell whether its
first line starts inside quotes. This module scans every block under both possible initial quote
states, then propagates the state across one summary row per block to resolve the actual one. A
block's lines are processed in the task that reads them, where they are already in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift.functions.csv_text import Dialect, is_blank
from claimsift.scratch import checkpoint
from claimsift.sources.blocks import SOURCE_FILE, limit_per_block, row_index_in_block
from claimsift.tasks import ship_library

_QUOTE_STATES = {"outside": False, "inside": True}

_BLOCK_KEYS = [SOURCE_FILE, "block"]

_FRAGMENT_SCHEMA = (
    f"{SOURCE_FILE} string, block bigint, leads boolean, is_open boolean, line binary"
)

_Batches = Iterator[pa.RecordBatch]


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Add ``place`` (index in the block) and ``filled`` (non-blank) to ``read_blocks`` output."""
    return lines.withColumns(
        {"place": row_index_in_block(), "filled": ~is_blank(F.col("line"))}
    )


def resolve_block_boundaries(
    annotated: DataFrame, dialect: Dialect, *extra_aggs: Column
) -> DataFrame:
    """Return each block's ``n_lines``, any ``extra_aggs``, and the ``n_records`` that start in it.

    ``first`` is the line index where the first such record starts. Shuffles one row per block.
    """
    aggs = [F.count("*").alias("n_lines"), *extra_aggs]
    for state in _QUOTE_STATES:
        starts_record = F.col("filled") & ~F.col(f"starts_{state}")
        aggs.append(F.max_by(f"ends_{state}", "place").alias(f"ends_{state}"))
        aggs.append(F.count_if(starts_record).alias(f"records_{state}"))
        aggs.append(
            F.min(F.when(starts_record, F.col("place"))).alias(f"first_{state}")
        )
    state_cols = {
        f"{edge}_{state}": F.lit(True)
        for state in _QUOTE_STATES
        for edge in ("starts", "ends")
    }
    schema = annotated.drop("line").withColumns(state_cols).schema.toNullable()
    blocks = (
        _map_blocks(annotated, _add_quote_states, dialect, schema)
        .groupBy(*_BLOCK_KEYS)
        .agg(*aggs)
    )
    starts_in_quotes = F.col("starts_outside")
    return _propagate_quote_states(
        blocks, Window.partitionBy(SOURCE_FILE).orderBy("block")
    ).withColumns(
        {
            "n_records": _select_by_quote_state(starts_in_quotes, "records"),
            "first": _select_by_quote_state(starts_in_quotes, "first"),
        }
    )


def reassemble_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each record's source file and text (``line``), skipping the header in each block 0.

    Only records that cross a block boundary are shuffled. That shuffle runs once, eagerly.
    """
    split_blocks = _find_blocks_with_split_records(lines, dialect)
    if split_blocks is None:
        records = _pieces(lines.withColumn("continues", F.lit(False)), dialect)
    else:
        # Broadcast: there is at most one row per scan task, and a shuffle would reorder the lines.
        split_blocks = F.broadcast(split_blocks)
        start_block = F.expr("coalesce(if(leads, head, NULL), if(is_open, tail, NULL))")

        def build_fragments(how: str) -> DataFrame:
            flagged = lines.join(split_blocks, _BLOCK_KEYS, how).withColumn(
                "continues", F.isnotnull("head")
            )
            return (
                _pieces(flagged, dialect)
                .join(split_blocks, _BLOCK_KEYS, "left")
                .withColumn("home", start_block)
            )

        sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "line")))
        record_text = F.array_join(sorted_fragments["line"], "\n").alias("line")
        fragments_by_record = (
            build_fragments("inner")
            .filter("home IS NOT NULL")
            .groupBy(SOURCE_FILE, "home")
        )
        reassembled = checkpoint(
            fragments_by_record.agg(
                record_text, F.bool_or("is_header").alias("is_header")
            )
        )
        unsplit = build_fragments("left").filter("home IS NULL")
        records = unsplit.select(*reassembled.columns).union(reassembled)
    return records.filter("NOT is_header").select(SOURCE_FILE, "line")


def _find_blocks_with_split_records(
    lines: DataFrame, dialect: Dialect
) -> DataFrame | None:
    """Return the blocks that share a record with an adjacent block, or None if there are none.

    ``head`` and ``tail`` hold the starting block of the record that crosses this block's start and
    end, respectively.
    """
    if limit_per_block(lines, 1).filter("block > 0").isEmpty():
        return None
    file_window = Window.partitionBy(SOURCE_FILE).orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_start_block = F.max(F.when(F.col("n_records") > 0, F.col("block"))).over(
        preceding_window
    )
    starts_in_quotes = F.col("starts_outside")
    blocks = resolve_block_boundaries(annotate_lines(lines), dialect).select(
        *_BLOCK_KEYS,
        F.when(starts_in_quotes, last_start_block).alias("head"),
        F.when(F.lead(starts_in_quotes).over(file_window), F.col("block")).alias(
            "tail"
        ),
    )
    split_blocks = checkpoint(blocks.dropna("all", subset=["head", "tail"]))
    return None if split_blocks.isEmpty() else split_blocks


def _pieces(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Split each block into fragments, each a complete or partial record.

    The input column ``continues`` flags blocks that start inside quotes. In the output, ``leads``
    flags a block's first fragment, and ``is_open`` flags its last if that ends inside quotes.
    """
    annotated = annotate_lines(lines).select(
        *_BLOCK_KEYS, "continues", "filled", "line"
    )
    return _map_blocks(
        annotated, _split_block_into_fragments, dialect, _FRAGMENT_SCHEMA
    ).withColumns(
        {
            "line": F.col("line").cast("string"),
            "is_header": F.expr("block = 0 AND leads"),
        }
    )


def _map_blocks(
    lines: DataFrame,
    func: Callable[[Dialect, _Batches], _Batches],
    dialect: Dialect,
    schema: StructType | str,
) -> DataFrame:
    ship_library(lines.sparkSession)
    # Cast to binary: the lines are not decoded yet, and Arrow strings must be valid UTF-8.
    binary_lines = lines.withColumn("line", F.col("line").cast("binary"))
    return binary_lines.mapInArrow(partial(func, dialect), schema)


def _split_block_into_fragments(dialect: Dialect, batches: _Batches) -> _Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    n_emitted = 0
    starts_in_quotes = first_batch["continues"][0].as_py()
    for fragments, is_open in _join_lines(
        dialect, chain([first_batch], batches), starts_in_quotes
    ):
        key_cols = {
            name: pa.repeat(first_batch[name][0], len(fragments))
            for name in _BLOCK_KEYS
        }
        is_first = np.arange(len(fragments)) + n_emitted == 0
        flag_cols = {"leads": is_first, "is_open": pa.repeat(is_open, len(fragments))}
        yield pa.record_batch(key_cols | flag_cols | {"line": fragments})
        n_emitted += len(fragments)


def _join_lines(
    dialect: Dialect, batches: _Batches, in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield arrays of consecutive fragments, each with a flag for whether it ends inside quotes."""

    def concat_lines(lines: pa.Array, end_offsets: np.ndarray | int) -> pa.Array:
        groups = pa.LargeListArray.from_arrays(np.append(0, end_offsets), lines)
        return pc.binary_join(groups, pa.scalar(b"\n", lines.type))

    pending = []
    for batch in batches:
        states = _line_quote_states(dialect, batch["line"], in_quotes)
        in_quotes = states[-1]
        keep_mask = batch["filled"].to_numpy(zero_copy_only=False) | states[:-1]
        pending.append(batch["line"].filter(keep_mask))
        end_offsets = np.flatnonzero(~states[1:][keep_mask]) + 1
        if len(end_offsets):
            lines = pa.concat_arrays(pending)
            end_offsets += len(lines) - len(pending[-1])
            yield concat_lines(lines, end_offsets), False
            pending = [lines.slice(end_offsets[-1])]
    if in_quotes:
        lines = pa.concat_arrays(pending)
        yield concat_lines(lines, len(lines)), True


def _add_quote_states(dialect: Dialect, batches: _Batches) -> _Batches:
    """Replace each line with its start and end quote states, for both initial block states."""
    current_states = dict(_QUOTE_STATES)
    for batch in batches:
        for name in _QUOTE_STATES:
            states = _line_quote_states(dialect, batch["line"], current_states[name])
            current_states[name] = states[-1]
            batch = batch.append_column(f"starts_{name}", pa.array(states[:-1]))
            batch = batch.append_column(f"ends_{name}", pa.array(states[1:]))
        yield batch.drop_columns("line")


def _line_quote_states(
    dialect: Dialect, lines: pa.Array, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether a quote is open before each line and after the last one.

    See ``_propagate_quote_states`` for the algorithm.
    """
    from_outside, from_inside = (
        np.append(starts_in_quotes, dialect.bytes_end_in_quotes(lines, in_quotes))
        for in_quotes in _QUOTE_STATES.values()
    )
    toggles = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(from_outside)), 0)
    )
    return from_outside[last_reset] ^ ((toggles - toggles[last_reset]) % 2 == 1)


def _select_by_quote_state(in_quotes: Column, prefix: str) -> Column:
    return F.when(in_quotes, F.col(f"{prefix}_inside")).otherwise(
        F.col(f"{prefix}_outside")
    )


def _propagate_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Determine whether each text segment in an ordered sequence starts inside quotes.

    ``ends_<state>`` is true if a segment that starts in that state ends inside quotes. The added
    ``starts_<state>`` is true if it starts inside quotes when the first segment starts in that state.

    Each segment preserves the state, toggles it or resets it to a fixed value. The current state
    is therefore the value at the last reset, combined with the parity of the toggles since.
    """
    from_outside = F.col("ends_outside")
    from_inside = F.col("ends_inside")
    toggles = (from_outside & ~from_inside).cast("int")
    with_toggle_counts = segments.withColumn(
        "earlier_flips", F.sum(toggles).over(window) - toggles
    )
    reset_value = F.when(
        from_outside == from_inside, from_outside.cast("int") - F.col("earlier_flips")
    )
    last_reset = F.last(reset_value, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_start_state(initial_state: bool) -> Column:
        return (
            F.coalesce(last_reset, F.lit(int(initial_state))) + F.col("earlier_flips")
        ) % 2 == 1

    return with_toggle_counts.withColumns(
        {
            f"starts_{name}": compute_start_state(in_quotes)
            for name, in_quotes in _QUOTE_STATES.items()
        }
    )
