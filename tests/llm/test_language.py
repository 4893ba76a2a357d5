import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.llm import queries
from claimsift.llm.language import (
    Ngrams,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from claimsift.session import create_small_df
from tests.support import assert_rows, final_plan, collect_rows

LABELLED_TEXTS = [
    ("en", "the weather is with them"),
    ("en", "the weather is with them"),
    ("en", "this and that"),
    ("de", "schönes wetter ist nicht schlecht"),
    ("el", "καλός καιρός"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*LABELLED_TEXTS, (None, "schlecht schlecht"), ("fr", None), ("es", "123")]
    return fit_language_model(
        create_small_df(spark, rows, "lang string, text string"), Ngrams(2, 20)
    )


def grams_of(text):
    padded = f" {text} "
    return Counter(padded[i : i + n] for n in (1, 2) for i in range(len(padded) - 1))


def test_posterior_matches_reference_naive_bayes(model):
    assert model.languages == ("de", "el", "en")
    joint_probs = {}
    for language in model.languages:
        texts = [text for label, text in LABELLED_TEXTS if label == language]
        counts = sum(map(grams_of, texts), Counter())
        total = counts.total() + 0.1 * 2**20
        factors = (
            ((counts[g] + 0.1) / total) ** n for g, n in grams_of("ter is").items()
        )
        joint_probs[language] = len(texts) * math.prod(factors)
    predictions, scores = model.predict(["  TER, 42 is!"])
    assert predictions == [max(joint_probs, key=joint_probs.get)]
    assert scores[0] == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values())
    )


def test_long_text_is_not_truncated(model):
    blocks = list(Ngrams().blocks(["abc " * 50_000]))
    counts = np.bincount(np.concatenate([buckets for _, _, buckets in blocks]))
    assert len(blocks) > 1 and counts.sum() == 4 * 200_000 and counts.max() == 50_000
    assert model.predict(["the " * 20_000 + "καλός " * 60_000])[0] == ["el"]


def test_handles_edge_case_rows(model, odd_docs):
    result_df = identify_language(odd_docs, model)
    assert result_df.columns == [*odd_docs.columns, "lang_pred"]
    undetermined_df = result_df.filter("lang_pred = 'und'").select("doc_id", "score")
    assert_rows(undetermined_df, [(n, 0.0) for n in (1, 2, 3, 4)])
    filtered_df = filter_by_language(odd_docs, model)
    assert_rows(
        filtered_df, collect_rows(odd_docs.filter("doc_id > 4 OR doc_id IS NULL"))
    )
    assert final_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in final_plan(filtered_df)
    assert filter_by_language(odd_docs, model, wanted=["el"]).isEmpty()
    assert identify_language(odd_docs.limit(0), model).isEmpty()


def test_predicts_undetermined_without_training_data(odd_docs):
    empty_model = fit_language_model(odd_docs.limit(0).withColumn("lang", F.lit("en")))
    assert {
        row.lang_pred for row in identify_language(odd_docs, empty_model).collect()
    } == {"und"}
    assert filter_by_language(odd_docs, empty_model).count() == 4


def test_breaks_ties_alphabetically(table):
    tied_model = fit_language_model(
        table("lang string, text string", [("b", "xy"), ("a", "xy")])
    )
    predictions, scores = tied_model.predict(["xy"])
    assert (predictions, scores.tolist()) == (["a"], [0.5])


def test_rejects_oversized_model(table, monkeypatch):
    monkeypatch.setattr("claimsift.llm.language.MAX_MODEL_BYTES", 1 << 20)
    with pytest.raises(ValueError, match="too many"):
        fit_language_model(table("lang string, text string", LABELLED_TEXTS))


def test_held_out_accuracy(spark, data_dir, duck):
    labels = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.document_languages(spark, data_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(held_out_correct) / len(predictions) < 0.3
    )
    assert np.mean(held_out_correct) > 0.98
