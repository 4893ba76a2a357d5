"""Fuzzy hashing of 23-bit words with the perfect Golay code.

Every word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word's keys are
the indices of the codewords to which it and its 23 neighbours decode; there are one or six. Two
words within Hamming distance 2 share a neighbour, and therefore a key. See Berkovich and
El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
KEY_BITS = 12

_CHECK_BITS = WORD_BITS - KEY_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all hash keys of ``words`` as parallel arrays of word indices and keys."""
    offsets = _key_offsets()[_syndromes(words)]
    rows, slots = np.nonzero(offsets >= 0)
    return rows, (words[rows] >> _CHECK_BITS) ^ offsets[rows, slots]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's polynomial modulo the generator polynomial."""
    for shift in reversed(range(KEY_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (_GENERATOR << shift)
    return words


@cache
def _key_offsets() -> np.ndarray:
    """Build the per-syndrome XOR masks that map a word's top bits to its keys, padded with -1."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    patterns = np.array(
        [sum(bits) for n in range(4) for bits in combinations(bit_masks, n)]
    )
    errors = patterns[np.argsort(_syndromes(patterns))]
    probes = np.array([0, *bit_masks])
    codeword_masks = (
        probes ^ errors[np.arange(len(errors))[:, None] ^ _syndromes(probes)]
    )
    offsets = np.full((len(errors), 6), -1)
    for slots, key_masks in zip(offsets, (codeword_masks >> _CHECK_BITS).tolist()):
        distinct = sorted(set(key_masks))
        slots[: len(distinct)] = distinct
    return offsets
