import hashlib
import json
import os
import random
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from claimsift.llm import queries
from claimsift.llm.bpe import BpeTokenizer, decode_ids, encode_texts, round_trip
from claimsift.llm.merges import EMPTY, MergeTable
from tests.support import assert_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301\u0338'sStΣİß7.<>/é中😀\x00",
    *[
        "  ",
        "'ll",
        "aaaa",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
    ],
]


@cache
def tokenizers_of(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return BpeTokenizer.load(name), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = tokenizers_of(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    actual = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert actual.to_pylist() == expected
    assert tokenizer.decode(actual).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_all_edge_case_triples_match_reference(name):
    assert_matches_reference_tokenizer(
        name,
        ["".join(fragments) for fragments in product(EDGE_CASE_FRAGMENTS, repeat=3)],
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_very_long_words_match_reference(name):
    rng = random.Random(1)
    assert_matches_reference_tokenizer(
        name, ["a" * 50_001, "".join(rng.choices("ethan", k=50_000))]
    )
    assert_matches_reference_tokenizer(
        name, ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=50_000))]
    )


@pytest.mark.parametrize("seed", range(20))
def test_verification_fails_iff_proposal_is_incorrect(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 25:
        a, b = rng.choices(list(vocab), k=2)
        if len(a + b) < 7 and a + b not in vocab:
            vocab[a + b] = len(vocab)
            merges.append((a, b))
    merge_table = MergeTable(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], len(vocab)
    )
    reference, outcomes = BPE(vocab, merges), set()
    for word in ("".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(100)):
        expected = [token.id for token in reference.tokenize(word)] + [
            merge_table.separator
        ]
        symbols = np.array([*map(vocab.get, word), merge_table.separator])
        proposed = merge_table.propose(symbols, np.array([0]))
        is_correct = proposed[proposed != EMPTY].tolist() == expected
        assert is_correct == (len(merge_table.failures(proposed)) == 0)
        assert merge_table.encode(symbols).tolist() == expected
        outcomes.add(is_correct)
    assert outcomes == {True, False}


def test_rejects_unsupported_tokenizer_definitions():
    definition = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTES).read_bytes())
    definition["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(json.dumps(definition))
    with pytest.raises(ValueError, match="earlier"):
        MergeTable([(1, 0, 2), (0, 0, 1)], 3)


def test_handles_edge_case_rows(odd_docs, table, byte_tokenizer):
    for result_df in (
        round_trip(odd_docs, byte_tokenizer),
        decode_ids(encode_texts(odd_docs, byte_tokenizer), byte_tokenizer),
    ):
        assert result_df.columns == [*odd_docs.columns, "decoded"]
        assert (
            result_df.filter("decoded = coalesce(text, '')").count() == odd_docs.count()
        )
    assert round_trip(odd_docs.limit(0), byte_tokenizer).isEmpty()
    ids_df = table(
        "token_ids array<int>", [(None,), ([],), ([-1, 64, None, 99_999, 65],)]
    )
    assert_rows(
        decode_ids(ids_df, byte_tokenizer).select("decoded"), [("",), ("",), ("ab",)]
    )


def test_invalid_utf8_decodes_to_replacement_character(spark, byte_tokenizer):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert round_trip(invalid_df, byte_tokenizer).first().decoded == "a\ufffdb"


def test_document_digests_match_reference(spark, data_dir, duck):
    reference, expected = tokenizers_of(WORDS)[1], []
    for doc_id, text in duck.sql("SELECT doc_id, text FROM documents").fetchall():
        ids = reference.encode(text, add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_round_trip(spark, data_dir), expected)
