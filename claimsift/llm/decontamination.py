"""Detect benchmark contamination in training documents by winnowing, using only Spark built-ins.

Within each span of a given length, the k-gram with the minimum hash is selected as a fingerprint.
Two texts that share such a span therefore share a fingerprint, although only about a fifth of
their k-grams are kept. Document fingerprints are joined to benchmark fingerprints, and each
candidate match is extended to the surrounding spans and verified word for word. See Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", SIGMOD 2003.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import unique_column_name
from claimsift.llm.corpus import document_key, text_or_empty
from claimsift.operators.lookup import estimate_row_bytes
from claimsift.operators.reshape import union_all
from claimsift.scratch import checkpoint_with_metrics, new_scratch_path, materialise

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 64 << 20

# All non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_GRAM_WORDS = 5
# Documents are split into overlapping blocks to bound the row size in joins.
_BLOCK_WORDS = 512
_SALTS = 32


def split_words(text: Column) -> Column:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing A to Z."""
    # This is several times faster than extracting the words with a regular expression.
    spaces = " " * len(_SEPARATORS)
    normalised = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalised, " "), "")


@dataclass(frozen=True)
class Winnowing:
    """Fingerprint selection such that texts sharing ``span`` consecutive words share a hash."""

    span: int

    @property
    def max_lead(self) -> int:
        """The maximum offset of a fingerprint within its span, in words."""
        return max(self.span - _GRAM_WORDS, 0)

    def choices(self, texts: DataFrame) -> DataFrame:
        """Return a row per span: its ``start``, ``fingerprint`` and fingerprint index (``place``).

        Ties go to the leftmost hash. ``is_new`` marks a selection that differs from the previous
        span's.
        """
        k = self.span - self.max_lead
        gram_sql = ", ".join(f"words[i + {n}]" for n in range(k))
        hashes = [F.get("grams", F.col("start") + n) for n in range(self.max_lead + 1)]
        min_hash = _least(hashes)
        overlap_min = _least(hashes[:-1])
        offset = F.coalesce(
            *(F.when(h == F.col("fingerprint"), n) for n, h in enumerate(hashes))
        )
        # The selection changes if the outgoing k-gram was the minimum, or the incoming one is.
        has_changed = (F.get("grams", F.col("start") - 1) <= overlap_min) | (
            hashes[-1] < overlap_min
        )
        # Computing the hashes in a generator keeps them from being inlined into each use.
        gram_hashes = F.expr(
            f"explode(array(transform(sequence(0, size(words) - {k}), i -> xxhash64({gram_sql}))))"
        )
        return (
            texts.filter(F.size("words") >= self.span)
            .withColumn("grams", gram_hashes)
            .withColumn(
                "start", F.explode(F.sequence(F.lit(0), F.size("words") - self.span))
            )
            .withColumns(
                {
                    "fingerprint": min_hash,
                    "is_new": F.coalesce(has_changed, F.lit(True)),
                }
            )
            .withColumn("place", F.col("start") + offset)
            .drop("grams")
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    A window is ``window_words`` consecutive words of a benchmark item, or all of a shorter item.
    A document word matches if it falls within an occurrence of a window. The result has ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit``, the matched ``spans`` (zero-based ``start``, exclusive
    ``stop``), the matched ``item_ids`` as sorted strings, and ``contaminated``, which is true when
    at least one word and at least ``min_percent`` percent of all words match.

    Null and empty texts have no words. Rows are deduplicated by id and text, with null treated as
    an ordinary id. Items with a null id still match but aren't listed; duplicate items count once.
    Other columns are ignored. Empty ``docs`` produce no rows, and an empty benchmark no matches.

    The benchmark's fingerprints and its much larger windows are each broadcast if they fit within
    ``max_broadcast_bytes``. Otherwise a shuffle join is used, salted to avoid skew from frequently
    copied passages. As long as the fingerprints can be broadcast, only matches are shuffled.
    Items shorter than a window cost an extra scan for each power-of-two length bucket.
    """
    windows, metrics = checkpoint_with_metrics(
        _item_windows(benchmark, window_words), spans=F.collect_set("span")
    )
    blocks = _split_into_blocks(docs, window_words)
    matches = union_all(
        _find_matches(
            blocks,
            windows.filter(F.col("span") == span),
            span,
            window_words,
            max_broadcast_bytes,
        )
        for span in sorted(metrics["spans"] or [window_words])
    )
    matches_by_doc = matches.groupBy("document", "n_words").agg(
        F.collect_set("hit").alias("hits"), F.collect_set("item_id").alias("item_ids")
    )
    positions = F.flatten(
        F.transform("hits", lambda hit: F.sequence(hit.start, hit.stop - 1))
    )
    n_hit = F.size("places").cast("bigint")
    return matches_by_doc.withColumn(
        "places", F.sort_array(F.array_distinct(positions))
    ).select(
        "document.*",
        "n_words",
        n_hit.alias("n_hit"),
        _consecutive_ranges(F.col("places")).alias("spans"),
        F.sort_array("item_ids").alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Filter out the documents that ``find_contamination`` flags with the given ``options``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    join_key = unique_column_name(docs, "_document")
    contaminated = find_contamination(docs, benchmark, **options).filter("contaminated")
    keys = contaminated.select(F.struct("doc_id", "text_hash").alias(join_key))
    # Materialise the keys so Spark knows their size when choosing a join strategy.
    materialised_keys = materialise(
        keys, new_scratch_path(docs.sparkSession, "contaminated")
    )
    return docs.join(materialised_keys, document_key() == F.col(join_key), "left_anti")


def _least(values: list[Column]) -> Column:
    """Apply ``least`` to any number of columns; the built-in requires two or more."""
    return F.least(F.lit(None), F.lit(None), *values)


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split benchmark items into sliding windows, each with the ``span`` used to search for it.

    The span is the window's length, rounded down to a power of two if below ``window_words``.
    """
    sliding_windows = F.expr(
        f"transform(sequence(1, greatest(size(item) - {window_words} + 1, 1)),"
        f" i -> slice(item, i, {window_words}))"
    )
    length = F.size("words")
    spans = [
        window_words,
        *(1 << n for n in reversed(range(window_words.bit_length()))),
    ]
    return (
        benchmark.select(
            F.col("item_id").cast("string"), split_words(text_or_empty()).alias("item")
        )
        .select("item_id", F.explode(sliding_windows).alias("words"))
        .filter(length > 0)
        .withColumn(
            "span", F.coalesce(*(F.when(length >= span, span) for span in spans))
        )
        .withColumn("passage", F.array_join("words", " "))
    )


def _split_into_blocks(docs: DataFrame, window_words: int) -> DataFrame:
    """Split each document into one or more blocks, overlapping so every window fits within one."""
    blocks = F.expr(
        f"transform(sequence(1, greatest(size(whole), 1), {_BLOCK_WORDS}),"
        f" i -> slice(whole, i, {_BLOCK_WORDS + window_words - 1}))"
    )
    doc_words = docs.select(
        document_key().alias("document"), split_words(text_or_empty()).alias("whole")
    )
    return doc_words.withColumn("n_words", F.size("whole").cast("bigint")).select(
        "document", "n_words", F.posexplode_outer(blocks).alias("block", "words")
    )


def _find_matches(
    blocks: DataFrame,
    windows: DataFrame,
    span: int,
    window_words: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return each window match (``hit``) with its ``item_id``, and at least one row per document.

    Keeping each document's first fingerprint through the joins avoids a second scan for unmatched
    documents. Short blocks are padded with empty words, which never match, to get a fingerprint.
    """
    winnowing = Winnowing(span)
    length = F.size("words").alias("length")
    benchmark_fingerprints = (
        winnowing.choices(
            windows.select(length, F.slice("words", 1, span).alias("words"))
        )
        .groupBy("fingerprint", "length")
        .agg(F.min("place").alias("least_lead"), F.max("place").alias("most_lead"))
    )
    padding = F.array_repeat(F.lit(""), span - F.size("words"))
    padded = F.when(F.size("words") < span, F.concat("words", padding)).otherwise(
        F.col("words")
    )
    # Each fingerprint carries only the context words needed to extend a match.
    context_start = F.greatest(F.col("place") - winnowing.max_lead, F.lit(0))
    doc_fingerprints = (
        winnowing.choices(blocks.withColumn("words", padded))
        .filter("is_new")
        .select(
            "document",
            "n_words",
            "fingerprint",
            ((F.col("block") == 0) & (F.col("start") == 0)).alias("is_first"),
            (F.col("block").cast("bigint") * _BLOCK_WORDS + context_start).alias(
                "offset"
            ),
            (F.col("place") - context_start).alias("place"),
            F.slice(
                "words", context_start + 1, winnowing.max_lead + window_words
            ).alias("words"),
        )
    )
    start = F.col("place") - F.col("lead")
    passage = F.when(
        start >= 0, F.array_join(F.slice("words", start + 1, F.col("length")), " ")
    )
    candidates = (
        _skew_safe_left_join(
            doc_fingerprints, benchmark_fingerprints, "fingerprint", max_broadcast_bytes
        )
        .filter(F.col("is_first") | F.isnotnull("length"))
        .withColumn("lead", F.explode_outer(F.sequence("least_lead", "most_lead")))
        .withColumns({"passage": passage, "start": F.col("offset") + start})
        .select("document", "n_words", "is_first", "passage", "start")
    )
    passages = windows.select("passage", "item_id", length)
    is_match = F.isnotnull("length")
    hit = F.struct("start", (F.col("start") + F.col("length")).alias("stop"))
    return (
        _skew_safe_left_join(
            candidates, passages.distinct(), "passage", max_broadcast_bytes
        )
        .filter(F.col("is_first") | is_match)
        .select("document", "n_words", F.when(is_match, hit).alias("hit"), "item_id")
    )


def _skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, max_broadcast_bytes: int
) -> DataFrame:
    """Left join using a broadcast or salting, so hot keys (including null) don't cause skew."""
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, bytes=F.sum(estimate_row_bytes(lookup_df))
    )
    if (metrics["bytes"] or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    doc_hash = F.xxhash64("document")
    salt = F.when(F.col(join_key).isNull(), doc_hash).otherwise(
        F.pmod(doc_hash, F.lit(_SALTS))
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.expr(f"sequence(0L, {_SALTS - 1}L)"))
    )
    return df.withColumn("salt", salt).join(
        replicated_df.hint("merge"), [join_key, "salt"], "left"
    )


def _consecutive_ranges(positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into half-open (``start``, ``stop``) ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )
