"""Structured Streaming jobs: continuous click ingestion, check attribution and live counts."""
