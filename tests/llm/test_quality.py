import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.llm import queries
from claimsift.llm.corpus import in_fold
from claimsift.llm.crf import Chains, document_loss
from claimsift.llm.lexicon import fit_lexicon, hash_words
from claimsift.llm.quality import (
    count_lines,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from claimsift.sources.tables import load_table
from tests.support import assert_rows

# Synthetic lines: one of clean prose and one of low-quality text.
PROSE = (
    "The inen of thha and a reingble is to onerst, with the anor. It was edlyhe of thontion, that"
    " stoure for erhaly by thwhed. Ntorea in hesh ingtith be oules, as this eratnd from enanble."
)
JUNK = "ONTION### the&&& REREAN$$$ with%%% blestha*** tiea!!! " * 4


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.quality_model(spark, data_dir)


def test_forward_backward_matches_brute_force():
    chains = Chains(np.array([3, 0, 1, 6, 2]), np.ones(12))
    unary, pairwise = np.random.default_rng(1).normal(0, 2, (2, 12))
    p_good, p_same = chains.marginals(unary, pairwise)
    for start, stop in zip(chains.offsets, chains.offsets[1:]):
        labellings = np.array(list(product([0, 1], repeat=stop - start)))
        same_label = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(
            labellings @ unary[start:stop] + same_label @ pairwise[start + 1 : stop]
        )
        assert p_good[start:stop] == pytest.approx(weights @ labellings / weights.sum())
        assert p_same[start + 1 : stop] == pytest.approx(
            weights @ same_label / weights.sum()
        )


def test_marginals_stay_finite_on_long_chain_with_extreme_potentials():
    unary = np.tile([900.0, -900.0], 2_000)
    p_good, _ = Chains(np.array([4_000]), np.ones(4_000)).marginals(
        unary, np.full(4_000, 99.0)
    )
    assert p_good.round().tolist() == [1, 0] * 2_000


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    chains = Chains(np.array([4, 1, 5]), rng.integers(1, 50, 10))
    data = (
        rng.normal(size=(10, 3)),
        rng.normal(size=(10, 2)),
        chains,
        np.array([1, 0, 0]),
        0.01,
    )
    weights = rng.normal(size=5)
    numerical_gradient = [
        (
            document_loss(weights + step, *data)[0]
            - document_loss(weights - step, *data)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert document_loss(weights, *data)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_line_counts():
    n_lines, counts = count_lines(["", " Ab ab ab, 7 #.\r\n\n \nx x\nx x"])
    assert n_lines.tolist() == [0, 3]
    assert counts.tolist() == [
        [14, 5, 1, 1, 1, 1, 1, 0, 0, 1, 1, 0],
        [3, 2, 0, 0, 0, 0, 0, 1, 1, 0, 0, 0],
        [3, 2, 0, 0, 0, 0, 0, 1, 1, 0, 0, 1],
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(model, docs_of):
    lines = [PROSE + " Ed." * n for n in range(3)] + [JUNK + str(n) for n in range(5)]
    (row,) = score_quality(docs_of(["\n".join(lines)]), model).collect()
    assert min(row.line_scores[:2]) > 0.5 > max(row.line_scores[-4:])
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_line_score_depends_on_adjacent_lines(model, docs_of):
    docs_df = docs_of(f"{context}\nOf the.\n{context}." for context in (PROSE, JUNK))
    prose_row, junk_row = score_quality(docs_df, model).orderBy("doc_id").collect()
    assert prose_row.line_scores[1] > 0.5 > junk_row.line_scores[1]


def test_handles_edge_case_rows(model, odd_docs):
    scored_df = score_quality(odd_docs, model)
    assert scored_df.columns == [*odd_docs.columns, "line_scores"]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert_rows(
        scored_df.filter("doc_id < 4").select("score", "line_scores"), [(0.0, [])] * 3
    )
    filtered_df = filter_by_quality(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows(
        filtered_df.filter("doc_id IN (1, 2, 3, 6)").select("doc_id", "score"),
        [(6, "old")] * 2,
    )
    assert filter_by_quality(odd_docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(None, 1), (5, None), (1, 0), (4, 7)]])
def test_line_scores_default_to_half_without_usable_labels(odd_docs, table, labels):
    empty_model = fit_quality_model(
        odd_docs, table("doc_id bigint, quality int", labels)
    )
    assert {row.score for row in score_quality(odd_docs, empty_model).collect()} == {
        0.0,
        0.5,
    }


def test_training_sample_respects_max_lines(docs_of, table):
    labels_df = table("doc_id bigint, quality int", [(0, 1), (1, 0), (1, 0)])
    fitted = fit_quality_model(docs_of(["Abc.", "x\n" * 50]), labels_df, max_lines=10)
    assert fitted.field.mean[0] == pytest.approx(np.log(4))


def test_training_sample_skips_oversized_documents(docs_of, table):
    labels_df = table("doc_id bigint, quality int", [(0, 1), (1, 0)])
    fitted = fit_quality_model(docs_of(["Abc.", "x " * 6]), labels_df, max_words=100)
    assert fitted.field.mean[0] == pytest.approx(np.log(4))


@pytest.mark.parametrize(
    "bad_line", ["The {} bet on a {}.", "The {} on a sat {}."], ids=["words", "order"]
)
def test_lexical_features_distinguish_lines_with_same_structure(
    docs_of, table, bad_line
):
    rng = random.Random(5)
    labels = rng.choices([0, 1], k=300)
    templates = [bad_line, "The {} sat on a {}."]
    texts = [
        "\n".join(
            templates[label].format(*rng.sample(range(1000), 2)) for _ in range(3)
        )
        for label in labels
    ]
    labels_df = table("doc_id bigint, quality int", enumerate(labels[:200]))
    fitted = fit_quality_model(docs_of(texts), labels_df)
    filtered_df = (
        filter_by_quality(docs_of(texts), fitted)
        .filter("doc_id >= 200")
        .select("doc_id")
    )
    assert_rows(filtered_df, [(n,) for n in range(200, 300) if labels[n]])


def test_lexicon_training_features_do_not_leak_labels():
    words = hash_words(["Rare!", "odd", "(rare)"])
    ones = np.ones(2, int)
    lexicon, train_features = fit_lexicon(words[:2], ones, ones, np.array([1, 0]))
    assert (
        not train_features.any()
        and (lexicon.line_features(words[2:], ones[:1]) > 0).all()
    )


def test_held_out_labels_are_excluded_from_training(spark, data_dir, model, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped = F.when(in_fold(0, 5), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df = load_table(spark, data_dir, "labels").withColumn("quality", flipped)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    refitted = queries.quality_model(spark, str(tmp_path))
    assert refitted.field.line_weights == pytest.approx(model.field.line_weights)
    assert np.array_equal(refitted.lexicon.log_odds, model.lexicon.log_odds)


def test_held_out_accuracy(spark, data_dir, duck):
    labels = dict(duck.sql("SELECT doc_id, quality FROM labels").fetchall())
    predictions = queries.document_quality(spark, data_dir).filter("held_out").collect()
    assert (
        np.mean(
            [r.predicted == labels[r.doc_id] for r in predictions if r.doc_id in labels]
        )
        > 0.95
    )
