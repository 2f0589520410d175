"""Airfare analytics on Spark: a price log, alerts, digests, reports and models."""

__version__ = "0.1.0"
