"""Spark ML models: review sentiment, cancellation risk and counterparty segments."""
