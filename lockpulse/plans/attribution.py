"""Battery-check attribution jobs over the captured check requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockpulse.functions.timefmt import daily_run
from lockpulse.operators import attribution as ops
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse


def validate_checks(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ids or reject reason for every distinct captured check request."""
    return ops.validate_checks(read_table(spark, root, "check_requests"))


def latest_notification(spark: SparkSession, root: str) -> DataFrame:
    """Newest earlier send for each valid check request."""
    return ops.latest_notification(read_table(spark, root, "check_requests"), read_table(spark, root, "notification_logs"))


def rejected_checks(spark: SparkSession, root: str) -> DataFrame:
    """Check requests attribution refuses, with the reason."""
    _, rejects = ops.attribute_checks(read_table(spark, root, "check_requests"), read_table(spark, root, "notification_logs"))
    return rejects


def attribute_checks_job(warehouse: Warehouse, more_sends: DataFrame | None = None) -> DataFrame:
    """Attribute the captured checks; append actions and quarantine rejects; return the actions.

    Each day of the capture is a run of its own, so the job can be repeated whenever the capture has grown. Checks that
    a retry has settled stay as it left them. ``more_sends`` are searched beside the send log.
    """
    sends = warehouse.read("notification_logs").select("campaign_id", "user_id", "lock_id", "sent_at")
    if more_sends is not None:
        sends = sends.unionByName(more_sends)
    actions, rejects = ops.attribute_checks(warehouse.read("check_requests"), sends)
    stored = warehouse.save("attributed_checks", actions)
    settled = warehouse.read_appended("battery_check_actions", "retry-").select("id")
    warehouse.append("battery_check_actions", stored.join(settled, "id", "left_anti"), daily_run("checks", "checked_at"))
    waiting = rejects.join(settled.withColumnRenamed("id", "request_id"), "request_id", "left_anti")
    warehouse.append("check_quarantine", waiting, daily_run("checks", "received_at"))
    return stored


def attribute_checks(spark: SparkSession, root: str) -> DataFrame:
    """Batch attribution of captured checks into a fresh output folder."""
    return attribute_checks_job(Warehouse.for_run(spark, root, "attribute-checks"))


def retry_unattributed_checks_job(warehouse: Warehouse) -> DataFrame:
    """Retry quarantined 'no send' checks against the log plus provider outcomes.

    New actions are appended; the quarantine gets a new version without the
    retried requests. Runs attribution first when the quarantine is empty.
    """
    spark = warehouse.spark
    requests = warehouse.read("check_requests")
    logs = warehouse.read("notification_logs")
    if warehouse.read_appended("check_quarantine", "checks-").isEmpty():
        attribute_checks_job(warehouse)
    quarantine = warehouse.read("check_quarantine", runs=True)
    waiting = quarantine.where(F.col("reject_reason") == ops.NOT_FOUND).select("request_id").distinct()
    retried = ops.validate_checks(requests).join(waiting, "request_id", "left_semi")
    sends = logs.select("campaign_id", "user_id", "lock_id", "sent_at").unionByName(
        ops.successful_sends(read_table(spark, warehouse.source, "send_outcomes"))
    )
    actions, _ = ops.attribute(retried, sends)
    stored = warehouse.save("retried_checks", actions)
    known = warehouse.read_appended("battery_check_actions", ("checks-", "retry-", "stream-")).select("id")
    warehouse.append("battery_check_actions", stored.join(known, "id", "left_anti"), f"retry-{uuid.uuid4().hex[:12]}")
    remaining = quarantine.join(stored.select(F.col("id").alias("request_id")), "request_id", "left_anti")
    warehouse.replace("check_quarantine", remaining)
    return stored


def retry_unattributed_checks(spark: SparkSession, root: str) -> DataFrame:
    """Attribute, then retry the unattributed checks once pending deliveries count as sends."""
    return retry_unattributed_checks_job(Warehouse.for_run(spark, root, "retry-checks"))
