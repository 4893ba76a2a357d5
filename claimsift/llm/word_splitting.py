"""Pre-tokenise texts into the words that a byte-level BPE vocabulary expects.

Vectorised operations split texts into chunks at word boundaries. Most chunks contain only common
letters and form a single word. The rest go through the tokenizer's own normaliser and pre-tokenizer
via the ``tokenizers`` library, so rare characters are handled exactly as in training.
"""

from __future__ import annotations

import json
import re
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_TO_LATIN_1 = {0x100 + i: byte for i, byte in enumerate(_OTHER_BYTES)}
ALPHABET = [
    chr(0x100 + _OTHER_BYTES.index(b) if b in _OTHER_BYTES else b) for b in range(256)
]

# In UTF-8, whitespace starts with an ASCII control character, a space or one of four lead bytes.
_VISIBLE_STARTS = sorted(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_LATIN_GREEK_CYRILLIC = range(0x530)
_PROBE = "It's  1 2.\n\n«Ähm»,   so\tit\n goes ́.\nWe'll re-do \n(it)."


def alphabet_to_bytes(token: str) -> bytes:
    """Decode a string in the byte-level ``ALPHABET`` to raw bytes."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


def byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's data buffer and the offsets of its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from data and offset buffers; the inverse of ``byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class WordSplitter:
    """Normaliser and pre-tokenizer for a parsed ``tokenizer.json``; special tokens stay intact.

    Raises:
        ValueError: if the tokenizer produces words that span chunk boundaries.
    """

    def __init__(self, config: dict, special_tokens: list[str]) -> None:
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(
            json.dumps(config | empty_model | {"post_processor": None})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        escaped_tokens = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self._cuts = _cut_rules(special_tokens)

        chunks = self.chunks(pa.array([_PROBE]))[0].to_pylist()
        if self._splitter is None or self.parts(_PROBE) != sum(
            map(self.parts, chunks), []
        ):
            raise ValueError(
                "only words that end at spaces and punctuation are supported"
            )
        (sample,) = self.parts(" A")
        self._lowers = sample.islower()
        self._trims = len(sample) == 1
        letters = [
            chr(codepoint)
            for codepoint in _LATIN_GREEK_CYRILLIC
            if chr(codepoint).isalpha()
        ]
        probes = [f" a{letter}" for letter in letters]
        candidates = zip(probes, self.plain_words(pa.array(probes)).to_pylist())
        safe_letters = "".join(
            probe[-1] for probe, word in candidates if self.parts(probe) == [word]
        )
        self._plain = f"^ ?[{safe_letters}]+$"

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of chunks, returned with each text's chunk offsets."""
        data, text_starts = byte_buffers(texts.cast(pa.string()))
        rules = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        rules[text_starts[(text_starts > 0) & (text_starts < len(data))] - 1] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = rules & _CUT_BEFORE
        is_boundary[1:-1] |= rules >= _CUT_BETWEEN
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        return array_from_buffers(data, offsets, pa.string()), np.searchsorted(
            offsets, text_starts
        )

    def is_plain(self, chunks: pa.Array) -> np.ndarray:
        """Return a mask of the chunks with only common letters and an optional leading space."""
        return pc.match_substring_regex(chunks, self._plain).to_numpy(
            zero_copy_only=False
        )

    def plain_words(self, chunks: pa.Array) -> pa.Array:
        """Normalise each plain chunk to a single word, as bytes."""
        chunks = pc.utf8_lower(chunks) if self._lowers else chunks
        return (pc.ascii_ltrim_whitespace(chunks) if self._trims else chunks).cast(
            pa.binary()
        )

    def parts(self, chunk: str) -> list[bytes | str]:
        """Split any chunk into words (``bytes``) and special tokens (``str``)."""
        first, *rest = self._special.split(chunk)
        parts = self._words(first)
        for special_token, text in zip(rest[::2], rest[1::2]):
            parts += [special_token, *self._words(text)]
        return parts

    def _words(self, text: str) -> list[bytes]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            alphabet_to_bytes(word) for word, _ in self._splitter.pre_tokenize_str(text)
        ]


def _cut_rules(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of split-before and split-between flags for every byte pair.

    Only the last character of a whitespace run is split off, since the rest may be one token.
    """
    rules = np.zeros((256, 256), np.uint8)
    rules[ord(" "), _VISIBLE_STARTS] = _CUT_BEFORE
    rules[ord("\n"), _VISIBLE_STARTS] = _CUT_BEFORE | _CUT_BETWEEN
    rules[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = (
        _CUT_BETWEEN
    )
    for token in map(str.encode, special_tokens):
        rules[list(token[:-1]), list(token[1:])] = 0
        # Whitespace before a special token counts as trailing whitespace, so it is not split.
        rules[list(b" \n"), token[0]] = 0
    return rules.ravel()
