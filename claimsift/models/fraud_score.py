"""Predict the claim handler's fraud label from claim features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import percent
from claimsift.functions.wide import without_whole_stage_codegen
from claimsift.models.additive import AdditiveModel
from claimsift.models.encoding import Encoding, Regularisation
from claimsift.models.training import TEST, TRAIN, cached, split_by_date
from claimsift.operators.counting import global_aggregate
from claimsift.operators.ordered import compute_running_totals
from claimsift.operators.reshape import array_of_structs
from claimsift.scratch import checkpoint

log = logging.getLogger(__name__)

MEASURES = (
    "age",
    "tenure_months",
    "annual_premium",
    "total_claim_amount",
    "injury_claim",
    "vehicle_claim",
    "vehicle_age",
    "vehicle_value",
)
CATEGORIES = (
    "incident_type",
    "severity",
    "police_report",
    "car_type",
    "witnesses",
    "towed",
)

REASONS = 3
THRESHOLD_STEPS = 20


def _has_valid_label() -> Column:
    return F.col("fraud_reported").isin("Y", "N")


def _label() -> Column:
    return (F.col("fraud_reported") == "Y").cast("double").alias("label")


def _sigmoid(log_odds: Column) -> Column:
    return (1 / (1 + F.exp(-log_odds))).alias("score")


def fit_fraud_model(
    claims: DataFrame, regularisation: Regularisation = Regularisation()
) -> AdditiveModel:
    """Fit a logistic regression on the claims labelled exactly ``Y`` or ``N``.

    Identifiers, sex and place of residence are not used as features.
    """
    labelled_df = claims.filter(_has_valid_label())
    encoding = Encoding.fit(labelled_df, MEASURES, CATEGORIES, regularisation)
    with cached(
        encoding.encode(labelled_df).select(*encoding.fields, _label())
    ) as encoded_df:
        return AdditiveModel.fit(encoded_df, encoding, "binomial")


def score_claims(model: AdditiveModel, claims: DataFrame) -> DataFrame:
    """Add a non-null ``score`` column with the probability of a ``Y`` label."""
    encoded_df = model.encoding.encode(claims)
    return encoded_df.select(*map(quoted, claims.columns), _sigmoid(model.prediction()))


def score_reasons(
    model: AdditiveModel, claims: DataFrame, keep: Sequence[str], k: int = REASONS
) -> DataFrame:
    """Return the ``keep`` columns, ``score`` and the top ``k`` positive contributions, largest first.

    ``reason_<i>`` is the feature name, ``value_<i>`` the claim's value, and ``odds_ratio_<i>``
    the factor by which it multiplies the odds of fraud. Since the model is additive, these factors
    are exact. If fewer than ``k`` features raised the score, the remaining columns are null.
    """
    contributions = array_of_structs(
        {"effect": effect, "field": name, "value": named(name).cast("string")}
        for name, effect in model.effects().items()
    )
    reasons = []
    for rank in range(1, k + 1):
        entry = f"get(_ranked, {rank - 1})"
        templates = {
            "reason": "{}.field",
            "value": "{}.value",
            "odds_ratio": "exp({}.effect)",
        }
        reasons += [
            F.expr(
                f"if({entry}.effect > 0, {template.format(entry)}, NULL) AS {name}_{rank}"
            )
            for name, template in templates.items()
        ]
    score = _sigmoid(
        F.aggregate("_ranked.effect", F.lit(model.baseline), lambda acc, x: acc + x)
    )
    return (
        model.encoding.encode(claims)
        .withColumn(
            "_ranked",
            without_whole_stage_codegen(F.sort_array(contributions, asc=False)),
        )
        .select(*map(quoted, keep), score, *reasons)
    )


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute the ROC AUC, or return ``None`` unless both ``Y`` and ``N`` labels are present.

    The result is exact, with ties counted as half. Sorting the distinct scores is distributed.
    """
    counts = scored_df.groupBy(
        F.lit("score").alias("ranking"), F.col("score").alias("value")
    ).agg(
        *(F.count_if(F.col("fraud_reported") == label).alias(label) for label in "YN")
    )
    cumulative_df = compute_running_totals(counts, ["ranking"], ["N"])
    concordant_pairs = "sum(Y * (N_through - N / 2))"
    total_pairs = "double(sum(Y)) * sum(N)"
    return cumulative_df.selectExpr(
        f"try_divide({concordant_pairs}, {total_pairs})"
    ).first()[0]


def threshold_table(scored_df: DataFrame, steps: int = THRESHOLD_STEPS) -> DataFrame:
    """Compute precision and recall for flagging claims scored at or above each ``threshold``.

    ``n_flagged`` counts flagged claims with a valid label, and ``n_fraud`` those labelled ``Y``.
    ``pct_right`` is the precision and ``pct_caught`` the recall, both as percentages.
    """
    bucket = F.least(F.floor(F.col("score") * steps), F.lit(steps - 1))
    counts = (
        scored_df.filter(_has_valid_label())
        .groupBy(bucket.alias("step"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("fraud_reported") == "Y").alias("frauds"),
        )
    )
    cumulative_df = (
        counts.withColumn("cut", F.explode(F.sequence(F.lit(0), "step")))
        .groupBy((F.col("cut") / steps).alias("threshold"))
        .agg(F.sum("n").alias("n_flagged"), F.sum("frauds").alias("n_fraud"))
    )
    cumulative_df = checkpoint(cumulative_df)
    true_positives = F.col("n_fraud")
    metrics = {
        "pct_right": percent(true_positives, F.col("n_flagged")),
        "pct_caught": percent(
            true_positives, global_aggregate(cumulative_df, F.max(true_positives))
        ),
    }
    return cumulative_df.withColumns(metrics).orderBy("threshold")


@dataclass(frozen=True)
class FraudBacktest:
    """Backtest result: the model, all claims with ``split`` and ``score``, and the test ROC AUC."""

    model: AdditiveModel
    scored: DataFrame
    area_under_roc: float | None


def backtest_fraud_model(
    claims: DataFrame,
    test_start_date: date,
    regularisation: Regularisation = Regularisation(),
) -> FraudBacktest:
    """Train on incidents before ``test_start_date`` and evaluate on those on or after it."""
    split = F.col("split")
    split_df = claims.withColumn(
        "split",
        split_by_date(_has_valid_label(), F.col("incident_date"), test_start_date),
    )
    model = fit_fraud_model(split_df.filter(split == TRAIN), regularisation)
    scored_df = score_claims(model, split_df)
    auc = area_under_roc(scored_df.filter(split == TEST))
    log.info("Area under the ROC curve from %s on: %s", test_start_date, auc)
    return FraudBacktest(model, scored_df, auc)
