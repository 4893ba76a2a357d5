"""Document quality scoring with a line-level conditional random field (CRF).

The CRF labels each line as good or bad, taking neighbouring lines into account. A document's score
is the expected fraction of its characters in good lines. Scoring requires no shuffle, and the
model consists of a few dozen weights and a 4 MB lexicon.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.names import quoted, unique_column_name
from claimsift.llm.batches import add_batch_columns, to_list_array, sizes_to_offsets
from claimsift.llm.characters import code_points, char_class_mask
from claimsift.llm.corpus import text_or_empty
from claimsift.llm.crf import Chains, LineCrf, fit_crf
from claimsift.llm.lexicon import Lexicon, fit_lexicon, hash_words
from claimsift.scratch import checkpoint

MIN_QUALITY = 0.3

# A text's shape maps each character to one of these class codes, or to # if no class matches.
_CHAR_CLASSES = {
    "a": r"[\p{L}\p{M}]",
    "A": r"\p{Lu}",
    "0": r"\p{N}",
    ",": r"[,;:'\"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}]",
    ".": r"\p{Sentence_Terminal}",
    " ": r"\s",
    "\n": r"\n",
}
_COUNTS_PER_LINE = 12


@dataclass(frozen=True)
class QualityModel:
    """A CRF (``field``) and the ``lexicon`` that supplies two additional features per line."""

    field: LineCrf
    lexicon: Lexicon


@cache
def _char_class_table() -> np.ndarray:
    masks = [char_class_mask(pattern) for pattern in reversed(_CHAR_CLASSES.values())]
    return np.select(masks, list(map(ord, reversed(_CHAR_CLASSES))), ord("#")).astype(
        np.uint8
    )


def count_lines(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines per text and a row of raw counts for each such line."""
    n_lines = np.zeros(len(texts), np.int64)
    counts = array("i")
    for row, text in enumerate(texts):
        shapes = _char_class_table().take(code_points(text)).tobytes().split(b"\n")
        seen_lines, start = set(), len(counts)
        for line, shape in zip(text.split("\n"), map(bytes.strip, shapes)):
            if words := line.split():
                counts.extend((len(shape), len(words), *map(shape.count, b"A0,.#")))
                counts.extend(
                    (len(words) - len(set(words)), sum(map(eq, words, words[1:])))
                )
                counts.extend(
                    (shape.startswith(b"A"), shape.endswith(b"."), line in seen_lines)
                )
                seen_lines.add(line)
        n_lines[row] = (len(counts) - start) // _COUNTS_PER_LINE
    return n_lines, np.asarray(counts).reshape(-1, _COUNTS_PER_LINE)


def line_features(counts: np.ndarray) -> np.ndarray:
    """Compute the CRF's language-independent shape features for each line.

    These are line length and mean word length; ratios of uppercase letters, digits, inner
    punctuation, sentence terminators and symbols; ratios of duplicate and consecutively repeated
    words; and flags for a leading capital, a trailing sentence terminator and a duplicate line.
    """
    chars, words, class_counts, repeats, flags = np.split(
        counts.astype(float), [1, 2, 7, 9], axis=1
    )
    ratios = np.hstack([class_counts / chars, repeats / words])
    # Mean word length is a stronger signal in lines with many words.
    word_length = np.log((chars + 1) / words)
    length_features = [np.log(chars), word_length, word_length * words / (words + 8)]
    # Scale down the flags so that a single rare flag can't classify a line as bad.
    return np.hstack([*length_features, ratios, np.sqrt(ratios), flags / 10])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 200_000,
    max_words: int = 4_000_000,
    l2_penalty: float = 1.0,
    label_noise: float = 0.01,
) -> QualityModel:
    """Fit the model on a bounded, deterministic sample of complete labelled documents.

    Args:
        docs: ``doc_id`` and ``text``. Texts with no non-blank lines are ignored.
        labels: ``doc_id`` and ``quality`` (1 or 0). Other values and null ids are ignored, and
            duplicate ids use the minimum label. With no labels, every line scores 0.5.
        max_documents: maximum number of labelled ids to sample.
        max_lines: maximum total lines in the sample, at 48 bytes each.
        max_words: maximum total words in the sample, at 4 bytes each. Texts exceeding 5% of this
            limit are skipped so that a few long documents can't dominate the sample.
        l2_penalty: L2 regularisation strength.
        label_noise: assumed fraction of incorrect labels. Must be greater than 0.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def compute_stats(texts: pa.Array) -> tuple:
        n_lines, counts = count_lines(texts.to_pylist())
        line_offsets = sizes_to_offsets(n_lines)
        words = to_list_array(
            hash_words(texts.to_pylist()), sizes_to_offsets(counts[:, 1])[line_offsets]
        )
        return (
            n_lines,
            to_list_array(counts.ravel(), line_offsets * _COUNTS_PER_LINE),
            words,
        )

    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    columns = "n_lines bigint, counts array<int>, words array<int>"
    doc_stats = add_batch_columns(texts, text_or_empty(), columns, compute_stats).drop(
        "text"
    )
    sample = _bounded_sample(doc_stats, max_documents, max_lines, max_words)
    counts, words = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("counts", "words")
    )
    counts = counts.reshape(-1, _COUNTS_PER_LINE)
    n_lines = sample["n_lines"].to_numpy()
    quality = sample["quality"].to_numpy()
    lexicon, lexical_features = fit_lexicon(words, counts[:, 1], n_lines, quality)
    # The CRF only observes label changes where documents are concatenated into one chain.
    chains = Chains(n_lines, counts[:, 0], spliced=np.arange(len(sample)) % 4 > 1)
    features = np.hstack([line_features(counts), lexical_features])
    return QualityModel(
        fit_crf(features, chains, quality, l2_penalty, label_noise), lexicon
    )


def _bounded_sample(
    doc_stats: DataFrame, max_documents: int, max_lines: int, max_words: int
) -> pa.Table:
    """Collect the first documents in hash order that fit all limits, using only their sizes."""
    sort_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("counts", "words").alias("text")
    )
    candidates = checkpoint(
        doc_stats.withColumns({"draw": sort_key, "n_words": F.size("words")})
        .filter(
            F.col("n_lines").between(1, max_lines)
            & (F.col("n_words") <= max_words / 20)
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    running_window = Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    cum_lines, cum_words = (
        F.sum(name).over(running_window) for name in ("n_lines", "n_words")
    )
    selected = (
        candidates.select("row", "draw", "n_lines", "n_words")
        .orderBy("draw")
        .limit(max_documents)
        .select(
            "row", ((cum_lines <= max_lines) & (cum_words <= max_words)).alias("fits")
        )
        .filter("fits")
    )
    return (
        candidates.join(F.broadcast(selected), "row", "left_semi")
        .toArrow()
        .sort_by("draw")
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    score_col: str = "score",
    line_scores_col: str = "line_scores",
) -> DataFrame:
    """Add a quality score from 0 to 1, computed over the full ``text``, as ``score_col``.

    ``line_scores_col`` holds the probability that each non-blank line is good; 0.5 or higher
    counts as good. Null, empty and blank texts have no lines and score 0. All rows are preserved,
    including duplicates. Existing columns are kept, except that those with an output column's name
    are replaced. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.Array) -> tuple:
        texts = batch.to_pylist()
        crf = broadcast_model.value.field
        lexicon = broadcast_model.value.lexicon
        n_lines, counts = count_lines(texts)
        chains = Chains(n_lines, counts[:, 0])
        lexical_features = lexicon.line_features(hash_words(texts), counts[:, 1])
        p_good = crf.good_probabilities(
            np.hstack([line_features(counts), lexical_features]), chains
        )
        return chains.per_document(chains.share * p_good).clip(0, 1), to_list_array(
            p_good, chains.offsets
        )

    columns = f"{quoted(score_col)} double, {quoted(line_scores_col)} array<double>"
    return add_batch_columns(docs, text_or_empty(), columns, score_batch)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return rows scoring at least ``min_quality``, unchanged. Null and blank texts score 0."""
    score_col = unique_column_name(docs, "_score")
    line_scores_col = unique_column_name(docs, "_lines")
    scored = score_quality(docs, model, score_col, line_scores_col)
    return scored.filter(F.col(score_col) >= min_quality).drop(
        score_col, line_scores_col
    )
