"""Vectorised byte-pair encoding using speculation and verification.

A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own
text. A cheap greedy longest-match tokenisation can therefore be verified pair by pair, and only
words with an invalid pair fall back to step-by-step merging. See Berglund and van der Merwe,
"Formalizing BPE tokenization", NCMA 2023.

Words are stored in one flat array of slots, each followed by a separator that never merges.
Initially each slot holds a single-byte token. A merged token occupies the slot of its first byte,
and its remaining slots are set to ``EMPTY``.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from claimsift.llm.batches import sizes_to_offsets, concat_ranges

EMPTY = -1
# Vectorising only pays off while many words are active, so longer words are merged individually.
_MAX_BATCHED_SLOTS = 128
_NO_MERGE_RANK = 1 << 30


class _PairMap:
    """A linear-probing hash table from integer pairs to integers, with vectorised lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, values: np.ndarray) -> None:
        self._bits = (4 * len(values) + 1).bit_length()
        self._keys = np.full((1 << self._bits) + len(values), EMPTY)
        self._values = np.full(len(self._keys), _NO_MERGE_RANK)
        keys = left << 32 | right
        buckets = self._home(keys)
        while len(keys):
            is_free = self._keys[buckets] == EMPTY
            self._keys[buckets[is_free]] = keys[is_free]
            inserted = self._keys[buckets] == keys
            self._values[buckets[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            buckets = buckets[~inserted] + 1

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``_NO_MERGE_RANK`` if the pair is absent."""
        keys = left << 32 | right
        buckets = self._home(keys)
        stored_keys = self._keys.take(buckets)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != EMPTY))
        while len(collisions):
            buckets[collisions] += 1
            stored_keys = self._keys.take(buckets[collisions])
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != EMPTY)
            ]
        return self._values.take(buckets)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        # Fibonacci hashing: the multiplier is 2^64 divided by the golden ratio.
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> (64 - self._bits)).view(
            np.int64
        )


class MergeTable:
    """BPE merge ``rules``, given as (left token, right token, merged token) in rank order.

    Raises:
        ValueError: if two rules produce the same token, or a rule uses a later rule's token.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]], n_tokens: int) -> None:
        self.separator = n_tokens
        left, right, self._made = np.array(rules, np.int64).reshape(-1, 3).T
        merged, ranks = self._made, np.arange(len(rules))
        self._rank, self._left, self._right = np.full((3, n_tokens + 1), -1)
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        in_order = np.maximum(self._rank[left], self._rank[right]) < ranks
        if not (in_order & (self._rank[merged] == ranks)).all():
            raise ValueError("every merge must make a new token out of earlier ones")
        self._rank_of_pair = _PairMap(left, right, ranks)

        # Tokens that aren't the encoding of their own text are unreachable, so never propose them.
        reachable = self._stay_apart(left, right, np.zeros_like(ranks)).tolist()
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._rank < 0).tolist()
        }
        for (a, b, token), is_reachable in zip(rules, reachable):
            if is_reachable and a in token_symbols and b in token_symbols:
                token_symbols[token] = token_symbols[a] + token_symbols[b]
        self._trie = _build_trie(token_symbols, first_inner_node=n_tokens + 1)

    def encode(self, symbols: np.ndarray) -> np.ndarray:
        """Encode the words in ``symbols`` and return their tokens, including separators."""
        ends = np.flatnonzero(symbols == self.separator) + 1
        sizes = np.diff(ends, prepend=0)
        starts = ends - sizes
        is_long = sizes > _MAX_BATCHED_SLOTS
        slots = self.propose(symbols, starts[~is_long])
        failed_words = np.unique(np.searchsorted(ends, self.failures(slots), "right"))
        fallback_positions = concat_ranges(starts[failed_words], sizes[failed_words])
        slots[fallback_positions] = self.merge(
            symbols[fallback_positions], sizes[failed_words]
        )
        for start, end in zip(starts[is_long], ends[is_long]):
            slots[start:end] = self._merge_long(symbols[start:end].tolist())
        return slots[slots != EMPTY]

    def propose(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return slots filled by greedy longest match for the words that begin at ``starts``."""
        slots = np.where(symbols == self.separator, symbols, EMPTY)
        while len(starts := starts[symbols[starts] != self.separator]):
            tokens, ends = symbols[starts], starts + 1
            active = np.arange(len(starts))
            nodes = tokens
            positions = ends
            while len(active):
                nodes = self._trie.get(nodes, symbols[positions])
                matched = np.flatnonzero(nodes != _NO_MERGE_RANK)
                active = active[matched]
                nodes = nodes[matched]
                positions = positions[matched] + 1
                terminal = np.flatnonzero(nodes < self.separator)
                tokens[active[terminal]], ends[active[terminal]] = (
                    nodes[terminal],
                    positions[terminal],
                )
            slots[starts], starts = tokens, ends
        return slots

    def failures(self, slots: np.ndarray) -> np.ndarray:
        """Return the indices of slots whose token is incompatible with the next one in its word."""
        filled = np.flatnonzero(slots != EMPTY)
        tokens = slots[filled]
        pairs = np.flatnonzero(np.maximum(tokens[:-1], tokens[1:]) != self.separator)
        compatible = self._stay_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NO_MERGE_RANK)
        )
        return filled[pairs[~compatible]]

    def _stay_apart(
        self, a: np.ndarray, b: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check per pair that no merge ranked below its limit crosses the ``a``/``b`` boundary.

        The merges that built the two tokens are undone in reverse order. Each step exposes a pair
        at the boundary, which must not take priority over the merge just undone. Rank ties go to
        the leftmost merge.
        """
        compatible = np.ones(len(a), bool)
        active = np.arange(len(a))
        while len(active):
            would_merge = self._rank_of_pair.get(a, b) < rank_limits
            compatible[active[would_merge]] = False
            rank_a, rank_b = self._rank[a], self._rank[b]
            undo_a = rank_a > rank_b
            rank_limits = np.maximum(rank_a, rank_b + 1)
            a = np.where(undo_a, self._right[a], a)
            b = np.where(undo_a, b, self._left[b])
            pending = np.flatnonzero(~would_merge & (np.maximum(rank_a, rank_b) >= 0))
            active = active[pending]
            a = a[pending]
            b = b[pending]
            rank_limits = rank_limits[pending]
        return compatible

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the slots after exact BPE, applying one merge per unfinished word in each step."""
        slots = symbols.copy()
        tokens = symbols.copy()
        slot_indices = np.arange(len(symbols))
        ranks = self._rank_of_pair.get(tokens, np.roll(tokens, -1))
        while len(sizes):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sizes_to_offsets(sizes)[:-1]
            )
            unfinished = best >> 32 != _NO_MERGE_RANK
            positions = best[unfinished] & 0xFFFFFFFF
            slots[slot_indices[positions]] = tokens[positions] = merged = self._made[
                ranks[positions]
            ]
            slots[slot_indices[positions + 1]] = EMPTY
            ranks[positions - 1] = self._rank_of_pair.get(tokens[positions - 1], merged)
            ranks[positions] = self._rank_of_pair.get(merged, tokens[positions + 2])
            is_active = np.repeat(unfinished, sizes)
            is_active[positions + 1] = False
            active = np.flatnonzero(is_active)
            sizes = sizes[unfinished] - 1
            tokens = tokens[active]
            ranks = ranks[active]
            slot_indices = slot_indices[active]
        return slots

    def _merge_long(self, slots: list[int]) -> list[int]:
        """Apply exact BPE to one word, using a heap of candidate merges to scale to long words."""
        prev_pos = list(range(-1, len(slots)))
        next_pos = list(range(1, len(slots) + 1))
        rules = self._rules
        heap = [
            (rules[pair], i)
            for i, pair in enumerate(zip(slots, slots[1:]))
            if pair in rules
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if rules.get((slots[pos], slots[right_pos])) is not rule:
                continue
            slots[pos], slots[right_pos] = rule[1], EMPTY
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[right_pos]] = pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if candidate := rules.get((slots[left], slots[right])):
                    heapq.heappush(heap, (candidate, left))
        return slots

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = zip(self._left[self._made].tolist(), self._right[self._made].tolist())
        return dict(zip(pairs, enumerate(self._made.tolist())))


def _build_trie(
    token_symbols: dict[int, tuple[int, ...]], first_inner_node: int
) -> _PairMap:
    """Build a trie mapping (node, symbol) to the child node; terminal nodes use their token id."""
    nodes = {symbols: token for token, symbols in token_symbols.items()}
    edges = []
    paths = [symbols for symbols in nodes if len(symbols) > 1]
    for path in paths:
        if path[:-1] not in nodes:
            nodes[path[:-1]] = first_inner_node + len(nodes)
            paths.append(path[:-1])
        edges.append((nodes[path[:-1]], path[-1], nodes[path]))
    return _PairMap(*np.array(edges, np.int64).reshape(-1, 3).T)
