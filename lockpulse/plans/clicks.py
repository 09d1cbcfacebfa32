"""Click ingestion jobs over the captured click-tracking requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockpulse.functions.timefmt import daily_run
from lockpulse.operators import clicks as ops
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse


def rejected_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Click requests ingestion refuses, with the reason."""
    tables = (read_table(spark, root, name) for name in ("click_requests", "notification_campaigns", "users"))
    _, rejected = ops.ingest_clicks(*tables)
    return rejected


def ingest_clicks_job(warehouse: Warehouse) -> DataFrame:
    """Ingest the click capture: append accepted clicks, quarantine rejects, return the accepted rows.

    Each day of the capture is a run of its own, so the job can be repeated whenever the capture has grown, and days
    that are no longer in it stay stored.
    """
    tables = (warehouse.read(name) for name in ("click_requests", "notification_campaigns", "users"))
    accepted, rejected = ops.ingest_clicks(*tables)
    stored = warehouse.save("ingested_clicks", accepted)
    warehouse.append("notification_clicks", stored, daily_run("clicks", "clicked_at"))
    warehouse.append("click_quarantine", rejected, daily_run("clicks", "received_at"))
    return stored


def ingest_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Batch click ingestion into a fresh output folder."""
    return ingest_clicks_job(Warehouse.for_run(spark, root, "ingest-clicks"))
