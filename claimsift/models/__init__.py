"""Claim models: fraud scoring, amount estimation, segmentation and anomaly detection."""
