"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating per task before the shuffle.
The model is a matrix of log-probabilities whose size doesn't depend on the corpus size. It is
broadcast, and each batch of texts is scored with a sparse-dense matrix product.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import quoted, unique_column_name
from claimsift.llm.batches import add_batch_columns, bounded_slices, sizes_to_offsets
from claimsift.llm.characters import code_points, char_class_mask
from claimsift.llm.corpus import text_or_empty
from claimsift.scratch import checkpoint
from claimsift.tasks import ship_library

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_LETTER = regex.compile(r"\p{L}")
_SPACE = ord(" ")
_BLOCK_CHARS = 1 << 16
_LANGUAGES_PER_TASK = 64
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table that keeps letters and marks and maps other code points to a space."""
    is_letter_or_mark = char_class_mask(r"[\p{L}\p{M}]")
    return np.where(
        is_letter_or_mark, np.arange(len(is_letter_or_mark)), _SPACE
    ).astype(np.uint32)


@dataclass(frozen=True)
class Ngrams:
    """Character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets.

    Text is normalised to lower-case words delimited by single spaces, so digits, punctuation and
    markup symbols don't affect the prediction.
    """

    longest: int = 4
    bits: int = 17

    def blocks(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text-by-bucket matrix in compressed sparse row (CSR) blocks of bounded size.

        Each block is ``rows, starts, buckets``: the n-grams of text ``rows[i]`` begin at index
        ``starts[i]`` of ``buckets``. A long text spans several blocks.
        """
        overlap = self.longest - 1
        rows, chunks = [], []
        for row, text in enumerate(texts):
            chars = _letter_table().take(code_points(f"  {text.lower()} "))
            is_letter = chars != _SPACE
            normalised = chars[1:][is_letter[1:] | is_letter[:-1]]
            padded = np.full(1 + len(normalised) + overlap, _SPACE, np.uint32)
            padded[1 : 1 + len(normalised)] = normalised
            for start in range(0, len(normalised), _BLOCK_CHARS):
                rows.append(row)
                chunks.append(
                    padded[start : min(start + _BLOCK_CHARS, len(normalised)) + overlap]
                )
        sizes = np.array([len(chunk) - overlap for chunk in chunks])
        for block in bounded_slices(sizes, _BLOCK_CHARS):
            offsets = sizes_to_offsets(sizes[block])
            hashes = np.zeros(offsets[-1], np.uint32)
            buckets = np.empty((len(hashes), self.longest), np.intp)
            for n in range(self.longest):
                hashes ^= hashes >> 15
                hashes += np.concatenate(
                    [c[n : len(c) - overlap + n] for c in chunks[block]]
                )
                hashes *= _HASH_MULTIPLIER
                buckets[:, n] = hashes >> (32 - self.bits)
            yield np.array(rows[block]), offsets[:-1] * self.longest, buckets.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and bucket log-probabilities for each language."""

    ngrams: Ngrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        log_joint = np.tile(self.log_priors[:, None], len(texts))
        for rows, starts, buckets in self.ngrams.blocks(texts):
            for scores, weights in zip(log_joint, self.log_probabilities):
                np.add.at(scores, rows, np.add.reduceat(weights.take(buckets), starts))
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = np.array(
            [_LETTER.search(text) is not None for text in texts], bool
        )
        labels = np.where(
            has_letter, np.array(self.languages)[log_joint.argmax(axis=0)], UNDETERMINED
        )
        return labels.tolist(), posterior * has_letter


def fit_language_model(
    labelled_docs: DataFrame, ngrams: Ngrams = Ngrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are counted each time, and texts without words are ignored. With no training
    data, the model has no languages. ``smoothing`` is added to every bucket count.

    Raises:
        ValueError: if there are so many languages that the model exceeds ``MAX_MODEL_BYTES``.
    """
    ship_library(labelled_docs.sparkSession)
    n_buckets = 1 << ngrams.bits
    counts = checkpoint(
        labelled_docs.filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), text_or_empty().alias("text"))
        .mapInArrow(
            lambda batches: _count_ngrams(batches, ngrams),
            "lang string, bucket int, n bigint",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    n_languages = counts.filter(F.col("bucket") == n_buckets).count()
    if 8 * n_buckets * n_languages > MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_languages} languages are too many for {n_buckets} buckets"
        )
    counts_table = counts.toArrow()
    languages = counts_table["lang"].unique().sort()
    language_indices = pc.index_in(counts_table["lang"], languages).to_numpy()
    matrix = np.zeros((n_languages, n_buckets + 1))
    matrix[language_indices, counts_table["bucket"].to_numpy()] = counts_table[
        "n"
    ].to_numpy()
    text_counts = matrix[:, n_buckets]
    smoothed = matrix[:, :n_buckets] + smoothing
    return LanguageModel(
        ngrams,
        tuple(languages.to_pylist()),
        np.log(text_counts / text_counts.sum()),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: Ngrams
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts by language and bucket; an extra last bucket counts the texts."""
    n_buckets = 1 << ngrams.bits
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(n_buckets + 1, np.int64)
    )

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            nonzero = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    for batch in batches:
        for start in range(0, len(batch), 512):
            texts_by_language = defaultdict(list)
            for language, text in zip(*batch.slice(start, 512).to_pydict().values()):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                rows_with_words = set()
                for rows, _, buckets in ngrams.blocks(texts):
                    totals[language][:n_buckets] += np.bincount(
                        buckets, minlength=n_buckets
                    )
                    rows_with_words.update(rows)
                totals[language][n_buckets] += len(rows_with_words)
                if len(totals) >= _LANGUAGES_PER_TASK:
                    yield from flush_counts()
    yield from flush_counts()


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add columns with the predicted language of each full ``text`` and its posterior probability.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken by language name. All rows, including duplicates, and all columns
    are preserved, except that an existing ``language_col`` or ``score_col`` is replaced. Empty
    input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_batch_columns(
        docs,
        text_or_empty(),
        f"{quoted(language_col)} string, {quoted(score_col)} double",
        lambda texts: broadcast_model.value.predict(texts.to_pylist()),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows in a ``wanted`` language that score at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. Texts that are null or have no letters are
    always dropped; if the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER.pattern))
    language_col = unique_column_name(docs, "_language")
    score_col = unique_column_name(docs, "_score")
    accepted = set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    return (
        identify_language(docs, model, language_col, score_col)
        .filter(
            F.col(language_col).isin(sorted(accepted)) & (F.col(score_col) >= min_score)
        )
        .drop(language_col, score_col)
    )
