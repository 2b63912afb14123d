"""Athlete monitoring on Spark: vendor ingestion, roster filtering, data marts and models."""
