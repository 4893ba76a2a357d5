"""Exact top-k retrieval over one shard's posting lists using block-max WAND.

WAND leaves lists unread when their maximum scores sum to less than the current k-th best score,
since no document can reach the top k from those lists alone. A document in the other lists is a
pivot if its partial score plus the unread lists' upper bounds reaches that threshold. The block-max
check tightens the bounds to the pivot's block, and only pivots that pass it are fully scored.
See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011.

Advancing cursors one posting at a time would be slow in Python, so each step is vectorised over
all pivots, and the threshold is raised between batches of lookups.
"""

from __future__ import annotations

import numpy as np

from claimsift.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_DOCS = 16
SCORE_DECIMALS = 6

# Skipping is only worthwhile for lists that cover at least 1 / _LONG_LIST of the documents.
_LONG_LIST = 12
# Fraction of the threshold allocated to unread lists. At 1.0, most documents would be pivots.
_UNREAD_SHARE = 0.6
_FIRST_BATCH = 64
_SLACK = 2 * 10.0**-SCORE_DECIMALS


class ScoredLists:
    """Posting lists with lengths ``sizes``, holding indices into ``doc_ids`` and positive scores.

    Long lists are stored as dense arrays for constant-time lookup by document index.
    ``n_scored`` counts the documents whose full score had to be computed.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        doc_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        self._doc_ids, self.n_scored = doc_ids, 0
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)
        self._docs = doc_idx
        self._scores = scores

        is_long = sizes >= max(len(doc_ids) / _LONG_LIST, BLOCK_DOCS)
        postings = {
            term: slice(*self._starts[term : term + 2])
            for term in np.flatnonzero(is_long)
        }
        frequent_terms = sorted(postings, key=lambda term: scores[postings[term]].max())
        n_blocks = -(-len(doc_ids) // BLOCK_DOCS)
        self._row = np.full(len(sizes), -1)
        self._table = np.zeros((len(frequent_terms), n_blocks * BLOCK_DOCS))
        for row, term in enumerate(frequent_terms):
            self._row[term] = row
            self._table[row, doc_idx[postings[term]]] = scores[postings[term]]
        self._block_max = self._table.reshape(
            len(frequent_terms), n_blocks, BLOCK_DOCS
        ).max(axis=2)
        self._list_max = self._block_max.max(axis=1)

    def top(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and rounded scores of the top ``k`` documents matching any of ``terms``."""
        rows = self._row[terms]
        partial_scores = self._read_short(terms[rows < 0])
        unread = np.sort(rows[rows >= 0])
        unread = self._read_long(partial_scores, unread, max(len(unread) - 1, 0))

        # Seed the threshold from the best candidates so far; it determines which lists stay unread.
        seed_cutoff = _kth_best(partial_scores.reshape(BLOCK_DOCS, -1).max(axis=0), k)
        seed_docs = np.flatnonzero(partial_scores > max(seed_cutoff, 0))
        threshold = _kth_best(self._complete(partial_scores, unread, seed_docs), k)
        cum_bounds = np.cumsum(self._list_max[unread])
        unread = self._read_long(
            partial_scores,
            unread,
            np.searchsorted(cum_bounds, _UNREAD_SHARE * threshold),
        )

        pivots = np.flatnonzero(
            partial_scores > max(threshold - self._list_max[unread].sum(), 0)
        )
        upper_bounds = (
            partial_scores[pivots]
            + self._block_max[unread].sum(axis=0)[pivots // BLOCK_DOCS]
        )
        doc_idx = pivots[:0]
        scores = upper_bounds[:0]
        batch_size = max(k, _FIRST_BATCH)
        while (is_candidate := upper_bounds > threshold).any():
            pivots = pivots[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
            top_idx = np.argpartition(
                upper_bounds, -min(batch_size, len(upper_bounds))
            )[-batch_size:]
            doc_idx = np.append(doc_idx, pivots[top_idx])
            scores = np.append(
                scores, self._complete(partial_scores, unread, pivots[top_idx])
            )
            threshold = max(threshold, _kth_best(scores, k))
            upper_bounds[top_idx], batch_size = -np.inf, 4 * batch_size
        ids = self._doc_ids[doc_idx[scores > threshold]]
        scores = scores[scores > threshold]
        scores = scores.round(SCORE_DECIMALS)
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    def _read_short(self, terms: np.ndarray) -> np.ndarray:
        """Sum each document's scores over the posting lists of ``terms``."""
        posting_idx = concat_ranges(self._starts[terms], self._sizes[terms])
        doc_idx = self._docs.take(posting_idx)
        scores = self._scores.take(posting_idx)
        return np.bincount(doc_idx, scores, self._table.shape[1]).astype(
            float, copy=False
        )

    def _read_long(
        self, partial_scores: np.ndarray, rows: np.ndarray, n_unread: int
    ) -> np.ndarray:
        """Add the lists in ``rows[n_unread:]`` to ``partial_scores`` in place; return unread rows."""
        for row in rows[n_unread:].tolist():
            partial_scores += self._table[row]
        return rows[:n_unread]

    def _complete(
        self, partial_scores: np.ndarray, unread: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        self.n_scored += len(doc_idx)
        flat_idx = unread[:, None] * self._table.shape[1] + doc_idx
        return partial_scores[doc_idx] + self._table.take(flat_idx).sum(axis=0)


def _kth_best(scores: np.ndarray, k: int) -> float:
    """Return the ``k``-th highest score minus a tolerance, so ties after rounding aren't pruned."""
    return np.partition(scores, -k)[-k] - _SLACK if len(scores) >= k else 0.0
