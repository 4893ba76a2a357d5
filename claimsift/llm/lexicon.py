"""Unigram and bigram features for scoring line quality.

Spam and scrambled prose are structurally similar to good text but use different words and word
pairs, so each unigram and bigram is scored by its log odds of occurring in a good document rather
than a bad one. Unseen words are neutral, so text on a new topic is judged on structural features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from string import punctuation
from zlib import crc32

import numpy as np

from claimsift.llm.batches import sizes_to_offsets

_BUCKETS = 1 << 18
_FOLDS = 5
# Smoothing prior: a word must occur in about this many documents before it carries much weight.
_PRIOR_DOCUMENTS = 10


def hash_words(texts: Sequence[str]) -> np.ndarray:
    """Hash whitespace-delimited words into buckets, ignoring case and surrounding punctuation."""
    words = chain.from_iterable(text.lower().split() for text in texts)
    normalised = map(str.encode, map(str.strip, words, repeat(punctuation)))
    return (np.fromiter(map(crc32, normalised), np.uint32) % _BUCKETS).view(np.int32)


@dataclass(frozen=True)
class Lexicon:
    """Log odds for the unigram buckets, followed by those for the bigram buckets."""

    log_odds: np.ndarray

    @classmethod
    def of(cls, doc_freqs: np.ndarray) -> Lexicon:
        """Build a lexicon from per-bucket document frequencies (row 0: bad, row 1: good)."""
        totals = doc_freqs.sum(axis=1, keepdims=True) + 1
        bad, good = doc_freqs * (totals.sum() / totals) + _PRIOR_DOCUMENTS
        return cls(np.log(good / bad))

    def line_features(self, words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the mean unigram and bigram log odds of each line.

        ``words`` holds the hashed words of all lines, and ``n_words`` the word count per line.
        """
        sums = np.add.reduceat(
            self.log_odds[_buckets(words, n_words)], sizes_to_offsets(n_words)[:-1], 1
        )
        return (sums / n_words).T


def fit_lexicon(
    words: np.ndarray, n_words: np.ndarray, n_lines: np.ndarray, labels: np.ndarray
) -> tuple[Lexicon, np.ndarray]:
    """Fit a lexicon and return it with out-of-fold ``line_features`` for training.

    ``n_lines`` holds the line count per document. Each document's features come from a lexicon
    fitted without it. Otherwise its rare words would leak its label, and the features would look
    far more predictive than they are on unseen text.
    """
    line_offsets = sizes_to_offsets(n_lines)[1:-1]
    documents = list(
        zip(
            np.split(words, sizes_to_offsets(n_words)[line_offsets]),
            np.split(n_words, line_offsets),
        )
    )
    doc_freqs = np.zeros((_FOLDS, 2, 2 * _BUCKETS), np.int32)
    for i, (document, label) in enumerate(zip(documents, labels)):
        doc_freqs[i % _FOLDS, label, _buckets(*document)] += 1
    total_freqs = doc_freqs.sum(axis=0)
    out_of_fold = [Lexicon.of(total_freqs - fold_freqs) for fold_freqs in doc_freqs]
    features = [
        out_of_fold[i % _FOLDS].line_features(*document)
        for i, document in enumerate(documents)
    ]
    return Lexicon.of(total_freqs), np.vstack(features)


def _buckets(words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return unigram buckets in row 0 and bigram buckets in row 1.

    Each bigram pairs a word with the previous word in the same line.
    """
    prev_words = np.roll(words, 1)
    prev_words[sizes_to_offsets(n_words)[:-1]] = 0
    return np.stack([words, _BUCKETS + (prev_words * 8191 + words) % _BUCKETS])
