from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimsift.errors import EmptyDataset, NoUsableSource
from claimsift.layouts import CLAIM_SCHEMA
from claimsift.models import fraud_score
from claimsift.models.additive import AdditiveModel
from claimsift.models.amount import backtest_amount_model
from claimsift.models.encoding import Encoding, Regularisation
from claimsift.models.segments import segment_rows
from claimsift.models.unusual import rank_unusual
from claimsift.queries import learned
from claimsift.queries.inputs import cleaned_claims, raw_claims
from tests.support import INF, NAN, assert_rows, make_claims, collect_rows

EDGE_CASE_CLAIMS = [
    dict.fromkeys(CLAIM_SCHEMA.names),
    {
        "total_claim_amount": NAN,
        "vehicle_value": INF,
        "age": -1,
        "incident_type": "it's new",
    },
    {"total_claim_amount": -1e300, "vehicle_value": 1e300, "witnesses": 2**31 - 1},
]


def area_under_roc(scores, is_positive):
    positive_ranks = pd.Series(np.asarray(scores)).rank()[np.asarray(is_positive)]
    num_positive = is_positive.sum()
    return (positive_ranks.sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * (len(is_positive) - num_positive)
    )


def severity_baseline_auc(train, test):
    """Return the ROC AUC of a baseline that scores claims by the training fraud rate per severity."""
    fraud_rates = (
        (train.fraud_reported == "Y").groupby(train.severity.fillna("")).mean()
    )
    return area_under_roc(
        test.severity.fillna("").map(fraud_rates), test.fraud_reported == "Y"
    )


@pytest.fixture(scope="module")
def backtest(spark, data_dir):
    return fraud_score.backtest_fraud_model(
        cleaned_claims(spark, data_dir), date(2024, 7, 1)
    )


def test_fraud_model_is_calibrated_and_beats_severity_baseline(backtest):
    scored_pdf = backtest.scored.select(
        "split", "score", "fraud_reported", "severity"
    ).toPandas()
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    auc = area_under_roc(test.score, test.fraud_reported == "Y")
    assert auc >= severity_baseline_auc(train, test) + 0.02
    assert backtest.area_under_roc == pytest.approx(auc, abs=1e-12)
    assert train.score.mean() == pytest.approx(
        (train.fraud_reported == "Y").mean(), abs=0.005
    )
    assert scored_pdf.score.between(0, 1).all()


def test_threshold_table_matches_reference_precision_and_recall(backtest):
    test_df = backtest.scored.where("split = 'test'")
    claims_pdf = test_df.select("score", "fraud_reported").toPandas()
    is_fraud = claims_pdf.fraud_reported == "Y"
    expected = []
    for step in range(int(claims_pdf.score.max() * 20) + 1):
        is_flagged = claims_pdf.score >= step / 20
        num_flagged = int(is_flagged.sum())
        true_positives = int((is_flagged & is_fraud).sum())
        expected.append(
            (
                step / 20,
                num_flagged,
                true_positives,
                100 * true_positives / num_flagged,
                100 * true_positives / int(is_fraud.sum()),
            )
        )
    assert_rows(fraud_score.threshold_table(test_df), expected)


def test_threshold_table_ignores_invalid_labels(table):
    scored_df = table(
        "score double, fraud_reported string", [(1.0, "N"), (0.9, "?"), (0.0, None)]
    )
    expected = [(0.0, 1, 0, 0.0, None), (0.5, 1, 0, 0.0, None)]
    assert_rows(fraud_score.threshold_table(scored_df, steps=2), expected)


def test_saved_model_round_trips_and_scores_edge_cases(spark, backtest, tmp_path):
    with pytest.raises(NoUsableSource):
        AdditiveModel.load(spark, str(tmp_path))
    backtest.model.save(spark, str(tmp_path))
    loaded_model = AdditiveModel.load(spark, str(tmp_path))
    assert loaded_model == backtest.model
    scored_rows = fraud_score.score_claims(
        loaded_model, make_claims(spark, EDGE_CASE_CLAIMS)
    ).collect()
    assert len(scored_rows) == 3 and all(0 < row.score < 1 for row in scored_rows)


def test_scores_every_row_of_new_delivery(spark, data_dir, duck):
    scored_pdf = learned.score_new_delivery(spark, data_dir).toPandas()
    existing_pdf = duck.sql("FROM claims").df()
    updates_pdf = duck.sql("FROM claim_updates").df()
    is_new = updates_pdf.case_id.notna() & ~updates_pdf.case_id.isin(
        existing_pdf.case_id
    )
    assert (len(scored_pdf), scored_pdf.is_new.sum()) == (
        len(updates_pdf),
        is_new.sum(),
    )
    train, test, scored_test = (
        pdf[pdf.fraud_reported.isin(["Y", "N"])]
        for pdf in (existing_pdf, updates_pdf[is_new], scored_pdf[scored_pdf.is_new])
    )
    auc = area_under_roc(scored_test.score, scored_test.fraud_reported == "Y")
    assert auc >= severity_baseline_auc(train, test) + 0.02


def test_score_reasons_identify_feature_that_raised_score(spark):
    rows = [
        {
            "witnesses": i % 2,
            "towed": i % 3 == 0,
            "fraud_reported": "YNYNYNYNNN"[i % 10],
        }
        for i in range(300)
    ]
    model = fraud_score.fit_fraud_model(make_claims(spark, rows))
    claims_df = make_claims(spark, [*rows[:2], *EDGE_CASE_CLAIMS])
    reasons_df = fraud_score.score_reasons(model, claims_df, keep=[])
    unwitnessed, witnessed, *_ = reasons_df.collect()
    assert (unwitnessed.reason_1, unwitnessed.value_1) == ("witnesses", "0")
    assert unwitnessed.odds_ratio_1 > 2 and "witnesses" not in tuple(witnessed)
    scores_df = fraud_score.score_claims(model, claims_df).select("score")
    assert_rows(reasons_df.select("score"), collect_rows(scores_df))


def test_score_reasons_are_sorted_by_descending_odds_ratio(spark, data_dir, duck):
    reasons_pdf = learned.fraud_score_reasons(spark, data_dir).toPandas()
    assert len(reasons_pdf) == len(duck.table("claims"))
    odds_ratios = (
        reasons_pdf[["odds_ratio_1", "odds_ratio_2", "odds_ratio_3"]]
        .fillna(1)
        .to_numpy()
    )
    assert (odds_ratios >= 1).all() and (np.diff(odds_ratios) <= 0).all()
    assert (reasons_pdf.reason_3.isna() == reasons_pdf.odds_ratio_3.isna()).all()


def test_holdout_targets_do_not_leak_into_predictions(spark):
    def run_backtests(label, amount):
        train_rows = [
            {
                "incident_date": date(2023, 1, 1),
                "age": 20 + i,
                "fraud_reported": "YNN"[i % 3],
            }
            | {"total_claim_amount": 100.0 + i}
            for i in range(30)
        ]
        test_row = {"incident_date": date(2024, 1, 1), "age": 33}
        fraud_input_df = make_claims(
            spark,
            [*train_rows, test_row | {"fraud_reported": label}, *EDGE_CASE_CLAIMS],
        )
        amount_input_df = make_claims(
            spark,
            [*train_rows, test_row | {"total_claim_amount": amount}, *EDGE_CASE_CLAIMS],
        )
        scores_df = fraud_score.backtest_fraud_model(
            fraud_input_df, date(2024, 1, 1)
        ).scored
        amounts_df = backtest_amount_model(amount_input_df, date(2024, 1, 1)).estimated
        return scores_df.select("split", "score").union(
            amounts_df.select("split", "predicted")
        )

    baseline_rows = collect_rows(run_backtests("Y", 1.0))
    assert [split for split, _ in baseline_rows].count("test") == 2
    assert all(0 <= prediction < INF for _, prediction in baseline_rows)
    assert_rows(run_backtests("N", 1e9), baseline_rows, tolerance=1e-6)


def test_backtest_handles_single_class_and_empty_holdout(spark):
    claims_df = make_claims(spark, [{"incident_date": date(2023, 1, 1)}] * 3)
    backtest = fraud_score.backtest_fraud_model(claims_df, date(2024, 1, 1))
    assert backtest.area_under_roc is None
    assert all(row.score < 0.03 for row in backtest.scored.collect())


def test_fit_raises_without_valid_labels(spark):
    with pytest.raises(EmptyDataset):
        fraud_score.fit_fraud_model(make_claims(spark, [{"fraud_reported": "pending"}]))


def test_amount_model_beats_median_baseline_on_holdout(spark, data_dir, duck):
    predictions_pdf = learned.claim_amount_model(spark, data_dir).toPandas()
    assert len(predictions_pdf) == len(duck.table("claims"))
    assert (
        np.isfinite(predictions_pdf.predicted).all()
        and (predictions_pdf.predicted >= 0).all()
    )
    train = predictions_pdf[predictions_pdf.split == "train"]
    test = predictions_pdf[predictions_pdf.split == "test"]
    baseline_mae = (
        (test.total_claim_amount - train.total_claim_amount.median()).abs().mean()
    )
    assert (test.total_claim_amount - test.predicted).abs().mean() <= 0.8 * baseline_mae


def test_segments_converge_with_lower_inertia_than_age_bands(spark, data_dir):
    customers_pdf = learned.customer_segments(spark, data_dir).toPandas()
    features = customers_pdf[list(learned.CUSTOMER_FEATURES)]
    features = features / features.std()

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_centroid == customers_pdf.segment).mean() >= 0.95
    age_bands = np.searchsorted([25, 35, 45, 55], customers_pdf.age)
    assert compute_inertia(customers_pdf.segment) <= 0.8 * compute_inertia(age_bands)


def test_segmentation_ignores_constant_features_and_invalid_rows(table):
    df = table(
        "a double, b double",
        [(1.0, 0.1), (1.0, 0.1), (9.0, 0.1), (NAN, 0.1), (2.0, None)],
    )
    assert_rows(
        segment_rows(df, ["a", "b"]), [(1.0, 0.1, 0), (1.0, 0.1, 0), (9.0, 0.1, 1)]
    )
    assert_rows(segment_rows(df, ["b"]).select("segment"), [(0,)] * 4)


def test_outlier_does_not_cause_empty_segments(table):
    df = table("x double", zip([*map(float, range(200)), 1e9]))
    assert {row.segment for row in segment_rows(df, ["x"]).collect()} == set(range(5))


def test_anomalous_combinations_of_common_values_rank_first(table):
    rng = np.random.default_rng(6)
    claim_profiles = [("glass", "light", 0.05), ("fire", "total", 0.9)]
    rows = []
    for row_id, value in enumerate(rng.lognormal(9, 0.8, 2000).tolist()):
        kind, damage, cost_ratio = claim_profiles[row_id % 2]
        rows.append(
            (row_id, value, value * cost_ratio * rng.lognormal(0, 0.1), kind, damage)
        )
    anomalous_rows = [
        (-1, 8000.0, 7000.0, "glass", "light"),
        (-2, 8000.0, None, "glass", "total"),
    ]
    incomplete_rows = [
        (-3, None, 7000.0, "fire", None),
        (-4, 8000.0, 400.0, None, None),
        (-5, *[None] * 4),
    ]
    schema = "id int, value double, cost double, kind string, damage string"
    df = table(schema, rows + anomalous_rows + incomplete_rows)

    ranked_pdf = rank_unusual(
        df, ["value", "cost"], ["kind", "damage"], keep=["id"]
    ).toPandas()

    assert (
        ranked_pdf["rank"] == ranked_pdf.surprise.rank(method="min", ascending=False)
    ).all()
    ranked_by_id = ranked_pdf.set_index("id")
    assert len(ranked_by_id) == 2005
    assert (ranked_by_id.at[-1, "rank"], ranked_by_id.at[-1, "odd_field"]) == (
        1,
        "cost",
    )
    assert ranked_by_id.at[-1, "usual_value"] == pytest.approx(400, rel=0.1)
    assert ranked_by_id.at[-2, "rank"] <= 10 and ranked_by_id.at[-2, "odd_field"] in (
        "kind",
        "damage",
    )
    assert (ranked_by_id.loc[[-3, -4, -5], "rank"] > 500).all() and ranked_by_id.at[
        -5, "surprise"
    ] == 0


def test_mistyped_amounts_rank_among_top_anomalies(spark, data_dir):
    claims_df = raw_claims(spark, data_dir)
    mistyped_df = claims_df.where(
        "nanvl(total_claim_amount, 0) > 50 * (injury_claim + vehicle_claim)"
    )
    ranked_df = learned.unusual_claims(spark, data_dir)
    mistyped_ranks_df = ranked_df.join(
        mistyped_df, ["case_id", "total_claim_amount"], "left_semi"
    )
    assert ranked_df.count() == claims_df.count()
    assert mistyped_ranks_df.agg(F.max("rank")).first()[0] <= 0.02 * claims_df.count()


def test_extreme_values_and_unseen_categories_rank_as_more_anomalous(spark, data_dir):
    claims_df = raw_claims(spark, data_dir)
    base_claim = (
        claims_df.dropna()
        .where("total_claim_amount BETWEEN 1000 AND 9000")
        .first()
        .asDict()
    )
    overrides = [
        {},
        {"total_claim_amount": 1e7},
        {"total_claim_amount": 1e12},
        {"witnesses": 9999},
    ]
    overrides += [
        {"incident_type": "meteor"},
        {"incident_type": "meteor", "car_type": "sledge"},
    ]
    injected_df = make_claims(
        spark,
        (
            base_claim | override | {"case_id": -i}
            for i, override in enumerate(overrides, 1)
        ),
    )
    ranked_df = rank_unusual(
        claims_df.union(injected_df),
        fraud_score.MEASURES,
        fraud_score.CATEGORIES,
        ["case_id"],
    )
    injected_rows = ranked_df.where("case_id < 0").orderBy(F.desc("case_id")).collect()
    baseline, large, extreme, many_witnesses, one_unseen, two_unseen = (
        row.rank for row in injected_rows
    )
    assert (
        extreme < large < baseline
        and many_witnesses < baseline
        and two_unseen < one_unseen < baseline
    )
    # Only a few large claims with the wrong sign deviate more from their component amounts.
    assert extreme <= 5


def test_ranks_anomalies_when_every_row_has_nulls(table):
    amounts = np.random.default_rng(1).lognormal(8, 1, 900).tolist()
    rows = [
        (i, *np.roll([x, x, None], i), "kind" if i % 2 else None)
        for i, x in enumerate(amounts)
    ]
    schema = "id int, a double, b double, c double, kind string"
    df = table(schema, [*rows, (-1, 500.0, 20_000.0, None, None)])
    assert (
        rank_unusual(df, list("abc"), ["kind"], ["id"]).where("rank = 1").first().id
        == -1
    )


def test_encoding_is_limited_only_by_regularisation(spark):
    df = spark.range(1000).selectExpr(
        "if(id = 0, 1e12, id % 2) AS x", "least(id % 101, id) AS k"
    )
    (category_encoding,) = Encoding.fit(df, ["x"], ["k"]).categories
    assert len(category_encoding.values) == 101
    unclipped_encoding = Encoding.fit(
        df, ["x"], ["k"], Regularisation(max_deviations=INF, min_share=0.01)
    )
    assert len(unclipped_encoding.categories[0].values) == 91
    assert unclipped_encoding.encode(df).agg(F.max("_code0")).first()[0] > 20
