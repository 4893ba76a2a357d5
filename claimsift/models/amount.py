"""Estimate total claim amounts so that missing amounts can be imputed."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.names import quoted
from claimsift.functions.numbers import is_finite
from claimsift.models.additive import AdditiveModel
from claimsift.models.encoding import Encoding, Regularisation
from claimsift.models.training import TEST, TRAIN, split_by_date

log = logging.getLogger(__name__)

AMOUNT = "total_claim_amount"

# Features available before the damage has been costed.
MEASURES = ("age", "annual_premium", "vehicle_age", "vehicle_value")
CATEGORIES = ("incident_type", "severity", "police_report", "car_type", "towed")

# Prevents exp() from overflowing.
_MAX_LOG_AMOUNT = 700.0


def _has_amount() -> Column:
    return is_finite(F.col(AMOUNT)) & (F.col(AMOUNT) > 0)


def fit_amount_model(
    claims: DataFrame, regularisation: Regularisation = Regularisation()
) -> AdditiveModel:
    """Fit a log-linear model to the finite, positive claim amounts in one pass.

    Damage is a fraction of the vehicle's value, so it is additive on the log scale. The estimate
    is therefore a median rather than a mean, and is robust to a few mistyped amounts.
    """
    labelled_df = claims.filter(_has_amount())
    encoding = Encoding.fit(labelled_df, MEASURES, CATEGORIES, regularisation)
    encoded_df = encoding.encode(labelled_df).select(
        *encoding.fields, F.log(AMOUNT).alias("label")
    )
    return AdditiveModel.fit(encoded_df, encoding, "gaussian")


def estimate_amounts(model: AdditiveModel, claims: DataFrame) -> DataFrame:
    """Add a ``predicted`` amount column that is finite, non-negative and never null."""
    estimate = F.exp(F.least(model.prediction(), F.lit(_MAX_LOG_AMOUNT))).alias(
        "predicted"
    )
    return model.encoding.encode(claims).select(*map(quoted, claims.columns), estimate)


@dataclass(frozen=True)
class AmountBacktest:
    """Backtest result: the model, all claims with ``split`` and ``predicted``, and the test MAE."""

    model: AdditiveModel
    estimated: DataFrame
    mean_absolute_error: float | None


def backtest_amount_model(
    claims: DataFrame,
    test_start_date: date,
    regularisation: Regularisation = Regularisation(),
) -> AmountBacktest:
    """Train on incidents before ``test_start_date`` and evaluate on those on or after it."""
    split = F.col("split")
    split_df = claims.withColumn(
        "split", split_by_date(_has_amount(), F.col("incident_date"), test_start_date)
    )
    model = fit_amount_model(split_df.filter(split == TRAIN), regularisation)
    predictions_df = estimate_amounts(model, split_df)
    absolute_error = F.abs(F.col("predicted") - F.col(AMOUNT))
    (mae,) = predictions_df.filter(split == TEST).agg(F.avg(absolute_error)).first()
    log.info("Mean absolute error from %s on: %s", test_start_date, mae)
    return AmountBacktest(model, predictions_df, mae)
