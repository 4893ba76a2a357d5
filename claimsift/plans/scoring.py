"""Score a new delivery with a saved fraud model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimsift.models.additive import AdditiveModel
from claimsift.models.fraud_score import score_claims
from claimsift.operators.deliveries import flag_new_cases
from claimsift.sources.tables import replace_table
from claimsift.storage import require_no_overlap, require_replaceable


def score_delivery(
    delivery: DataFrame, existing_claims: DataFrame, model_path: str, target: str
) -> DataFrame:
    """Write every row of ``delivery`` with ``is_new`` and ``score``, and return the written table.

    Args:
        delivery: the claims to score, with or without a fraud label.
        existing_claims: previously received claims; any case not found in them is flagged as new.
        model_path: the path of the saved model.
        target: the path of the table to overwrite.
    """
    spark = delivery.sparkSession
    require_no_overlap(spark, [model_path], target)
    require_replaceable(existing_claims, target)
    model = AdditiveModel.load(spark, model_path)
    return replace_table(
        score_claims(model, flag_new_cases(delivery, existing_claims)), target
    )
