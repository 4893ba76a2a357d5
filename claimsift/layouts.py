"""Schemas for motor claims and related source files."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CLAIM_SCHEMA = StructType(
    [
        StructField("case_id", LongType()),
        StructField("age", IntegerType()),
        StructField("tenure_months", IntegerType()),
        StructField("annual_premium", DoubleType()),
        StructField("policy_id", LongType()),
        StructField("policy_state", StringType()),
        StructField("insured_sex", StringType()),
        StructField("incident_type", StringType()),
        StructField("incident_town", StringType()),
        StructField("total_claim_amount", DoubleType()),
        StructField("fraud_reported", StringType()),
        StructField("injury_claim", IntegerType()),
        StructField("vehicle_claim", IntegerType()),
        StructField("deductible", IntegerType()),
        StructField("witnesses", IntegerType()),
        StructField("severity", StringType()),
        StructField("police_report", StringType()),
        StructField("car_type", StringType()),
        StructField("vehicle_age", IntegerType()),
        StructField("vehicle_value", DoubleType()),
        StructField("towed", BooleanType()),
        StructField("incident_date", DateType()),
        StructField("payee_id", LongType()),
        StructField("adjuster_note", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Source files omit received_at, which is added at ingestion.
MOTOR_FILE_SCHEMA = StructType(
    [field for field in CLAIM_SCHEMA if field.name != "received_at"]
)

NOTE_FILE_SCHEMA = StructType(
    [
        StructField("case_id", LongType()),
        StructField("written_at", TimestampNTZType()),
        StructField("note", StringType()),
        StructField("desk", StringType()),
    ]
)

BROKER_COLUMNS = (
    "case_id",
    "age",
    "policy_state",
    "incident_type",
    "total_claim_amount",
    "fraud_reported",
)

# The profiled numeric columns of a claim that are quantities rather than identifiers.
MEASURES = (
    "age",
    "tenure_months",
    "annual_premium",
    "total_claim_amount",
    "injury_claim",
    "vehicle_claim",
)
