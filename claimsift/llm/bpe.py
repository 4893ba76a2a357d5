"""Encode and decode documents with a byte-level BPE vocabulary in ``tokenizer.json`` format.

``WordSplitter`` finds the distinct words in a batch, ``MergeTable`` encodes them, and the ids are
reassembled in the original text order. None of the operators triggers a shuffle.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.batches import (
    add_batch_columns,
    to_list_array,
    sizes_to_offsets,
    value_sizes,
)
from claimsift.llm.corpus import text_or_empty
from claimsift.llm.merges import MergeTable
from claimsift.llm.word_splitting import (
    ALPHABET,
    WordSplitter,
    byte_buffers,
    array_from_buffers,
    alphabet_to_bytes,
)


class BpeTokenizer:
    """A BPE tokenizer that is pickled as its JSON definition and builds its lookup tables lazily.

    Args:
        definition: the contents of a ``tokenizer.json`` file. Its truncation, padding and
            post-processor are not applied.
        match_special: whether special token strings in the text are encoded as special tokens.

    Raises:
        ValueError: if the definition is not plain byte-level BPE.
    """

    def __init__(self, definition: str, match_special: bool = True) -> None:
        self._arguments = (definition, match_special)
        config = json.loads(definition)
        if not _is_supported(config):
            raise ValueError("only plain byte-level BPE is supported")
        self._model = config["model"]
        self._decodes_bytes = config["decoder"] is not None
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.n_ids = (
            max([*self._model["vocab"].values(), *self.special_ids.values()]) + 1
        )
        self._splitter = WordSplitter(
            config, list(self.special_ids) if match_special else []
        )

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, match_special: bool = True
    ) -> BpeTokenizer:
        """Load the tokenizer file ``name`` from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), match_special)

    def __reduce__(self) -> tuple:
        return BpeTokenizer, self._arguments

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        chunks, chunk_offsets = self._splitter.chunks(texts)
        dict_array = chunks.dictionary_encode()
        ids, offsets = byte_buffers(
            self._encode_chunks(dict_array.dictionary).take(dict_array.indices)
        )
        return to_list_array(ids.view(np.int32), offsets[chunk_offsets] // 4)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(value_sizes(ids))
        unknown_indices = np.flatnonzero((flat_ids < 0) | (flat_ids >= self.n_ids))
        token_bytes = self._spellings.take(np.delete(flat_ids, unknown_indices))
        tokens = to_list_array(
            token_bytes, offsets - np.searchsorted(unknown_indices, offsets)
        )
        # If no decoder is configured, join the raw vocabulary tokens with spaces.
        joined = pc.binary_join(tokens, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as a binary value of packed int32 token ids."""
        is_plain = self._splitter.is_plain(chunks)
        plain_ids = self._encode_words(
            self._splitter.plain_words(chunks.filter(is_plain))
        )

        split_chunks = [
            self._splitter.parts(chunk)
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        words = list(
            {
                part
                for parts in split_chunks
                for part in parts
                if isinstance(part, bytes)
            }
        )
        lookup = {
            name: np.int32(token_id).tobytes()
            for name, token_id in self.special_ids.items()
        }
        lookup.update(
            zip(words, self._encode_words(pa.array(words, pa.binary())).to_pylist())
        )
        other_ids = pa.array(
            [b"".join(map(lookup.get, parts)) for parts in split_chunks], pa.binary()
        )

        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a binary value of packed int32 token ids."""
        data, offsets = byte_buffers(words)
        (inner_ids, final_ids), table, ends = (
            self._byte_tokens,
            self._merge_table,
            offsets[1:],
        )
        symbols = inner_ids[data]
        symbols[ends - 1] = final_ids[data[ends - 1]]
        tokens = table.encode(np.insert(symbols, ends, table.separator)).astype(
            np.int32
        )
        separators = np.flatnonzero(tokens == table.separator)
        offsets = np.append(0, separators - np.arange(len(separators)))
        return array_from_buffers(
            np.delete(tokens, separators), 4 * offsets, pa.binary()
        )

    @cached_property
    def _merge_table(self) -> MergeTable:
        vocab = self._model["vocab"]
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in self._model["merges"]
        )
        return MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], self.n_ids
        )

    @cached_property
    def _byte_tokens(self) -> np.ndarray:
        """Lookup tables from byte to token id for non-final and final positions in a word."""
        vocab = self._model["vocab"]
        suffixes = ("", self._model.get("end_of_word_suffix") or "")
        return np.array(
            [[vocab[symbol + suffix] for symbol in ALPHABET] for suffix in suffixes]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        token_bytes = [b""] * self.n_ids
        for text, token_id in (self._model["vocab"] | self.special_ids).items():
            is_byte_level = self._decodes_bytes and text not in self.special_ids
            token_bytes[token_id] = (
                alphabet_to_bytes(text) if is_byte_level else text.encode()
            )
        return pa.array(token_bytes, pa.binary())


def _is_supported(config: dict) -> bool:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    options = [
        model.get(o) for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [token[option] for option in ("single_word", "lstrip", "rstrip")]
        options += [token["normalized"] and config["normalizer"]]
        options += map(str.isspace, token["content"])
    types = (model["type"], decoder["type"])
    return (
        types == ("BPE", "ByteLevel")
        and not any(options)
        and {*ALPHABET} <= {*model["vocab"]}
    )


def encode_texts(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation.

    Null or empty text produces an empty list. All rows, including duplicates, and all columns are
    preserved, except that an existing ``token_ids`` is replaced. Empty input gives empty output.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)
    schema_ddl = "token_ids array<int>"
    return add_batch_columns(
        df, text_or_empty(), schema_ddl, lambda texts: [broadcast.value.encode(texts)]
    )


def decode_ids(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any column with that name.

    A null or empty list produces an empty string. Null and unknown ids are skipped.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = F.col("token_ids").cast("array<int>")
    return add_batch_columns(
        df, ids, "decoded string", lambda batch: [broadcast.value.decode(batch)]
    )


def round_trip(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF to avoid an extra JVM transfer."""
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = broadcast.value.encode(texts)
        return ids, broadcast.value.decode(ids)

    return add_batch_columns(
        df, text_or_empty(), "token_ids array<int>, decoded string", encode_and_decode
    )
