"""Queries backed by models trained on the claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.models import fraud_score
from claimsift.models.amount import backtest_amount_model
from claimsift.models.segments import segment_rows
from claimsift.models.training import TEST
from claimsift.models.unusual import rank_unusual
from claimsift.plans.scoring import score_delivery
from claimsift.queries.inputs import claim_updates, cleaned_claims, raw_claims
from claimsift.scratch import new_scratch_path

TEST_START_DATE = date(2024, 7, 1)
CUSTOMER_FEATURES = ("age", "tenure_months", "annual_premium")

# Columns an investigator needs to identify and triage a claim on a work list.
WORK_LIST_COLUMNS = ("case_id", "policy_id", "total_claim_amount", "fraud_reported")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cleaned claims into five customer segments by age, tenure and premium, if all are set."""
    customers = cleaned_claims(spark, data_dir).select("case_id", *CUSTOMER_FEATURES)
    return segment_rows(customers, CUSTOMER_FEATURES)


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cleaned claim's fraud probability, training on incidents before July 2024."""
    backtest = fraud_score.backtest_fraud_model(
        cleaned_claims(spark, data_dir), TEST_START_DATE
    )
    return backtest.scored.select(
        "case_id", "incident_date", "fraud_reported", "split", "score"
    )


def fraud_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review workload with fraud detected at each score threshold, on the test split."""
    backtest = fraud_score.backtest_fraud_model(
        cleaned_claims(spark, data_dir), TEST_START_DATE
    )
    return fraud_score.threshold_table(backtest.scored.filter(F.col("split") == TEST))


def score_new_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the existing claims, then reload it to score the new delivery."""
    claims = raw_claims(spark, data_dir)
    model_path = new_scratch_path(spark, "fraud-model")
    fraud_score.fit_fraud_model(claims).save(spark, model_path)
    delivery = claim_updates(spark, data_dir)
    scored = score_delivery(
        delivery, claims, model_path, new_scratch_path(spark, "scored-delivery")
    )
    return scored.select("case_id", "fraud_reported", "is_new", "score")


def claim_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each claim's amount, training on incidents before July 2024."""
    predictions = backtest_amount_model(
        raw_claims(spark, data_dir), TEST_START_DATE
    ).estimated
    return predictions.select(
        "case_id", "incident_date", "total_claim_amount", "split", "predicted"
    )


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's fraud score with the three features that increased it most."""
    claims = raw_claims(spark, data_dir)
    return fraud_score.score_reasons(
        fraud_score.fit_fraud_model(claims), claims, WORK_LIST_COLUMNS
    )


def unusual_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims by how anomalous their combination of features is, without using fraud labels."""
    claims = raw_claims(spark, data_dir)
    return rank_unusual(
        claims, fraud_score.MEASURES, fraud_score.CATEGORIES, WORK_LIST_COLUMNS
    )
