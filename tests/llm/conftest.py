import pytest

from claimsift.llm.bpe import BpeTokenizer

LONG_TEXT = " ".join(f"The word{n % 977} of it." for n in range(30_000))


@pytest.fixture
def odd_docs(table):
    """Edge-case documents: nulls, blanks, duplicates, a long text and output column collisions."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "12 + 3"),
        (5, LONG_TEXT),
        (None, "No id here."),
    ]
    rows += [(6, "The same row twice.")] * 2
    return table(
        "doc_id bigint, text string, score string, _score int, _result int, _document int,"
        " _place int, fingerprint string, words int, token_ids string, `a.b` int",
        [(*row, "old", 1, 2, 3, 4, "old", 5, "old", None) for row in rows],
    )


@pytest.fixture
def docs_of(table):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: table("doc_id bigint, text string", enumerate(texts))


@pytest.fixture(scope="session")
def byte_tokenizer():
    return BpeTokenizer.load("byte_bpe_50k.json", match_special=False)
