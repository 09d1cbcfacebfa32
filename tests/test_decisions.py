"""Pinned behaviours: the three-lock mock run, batch-size validation, NULL-campaign log rows."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lockpulse.operators import analytics
from lockpulse.sources import schemas
from tests import fixture_tables as fx


def test_user_with_only_campaignless_sends_has_zero_campaigns(spark):
    extra = spark.createDataFrame([(99, None, 106, 1, "t106", dt.datetime(2024, 1, 20), None)], schemas.NOTIFICATION_LOGS)
    logs = fx.logs(spark).unionByName(extra)
    clicks = fx.clicks(spark).unionByName(
        spark.createDataFrame([(98, None, 106, dt.datetime(2024, 1, 21), None, None)], schemas.NOTIFICATION_CLICKS)
    )
    actions = spark.createDataFrame([], schemas.BATTERY_CHECK_ACTIONS)
    row = analytics.user_engagement(logs, clicks, actions).where(F.col("user_id") == 106).first()
    assert (row.campaigns_received, row.campaigns_clicked, row.campaigns_acted_upon) == (0, 0, 0)
    assert row.last_notification_received == dt.datetime(2024, 1, 20) and row.last_click is None


def test_defaults_fill_only_omitted_columns(spark):
    from lockpulse.operators.integrity import with_defaults

    as_of = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    incoming = spark.createDataFrame(
        [(fx.A, "battery_reminder", 30, None)], "campaign_id string, campaign_type string, threshold_days int, status string"
    )
    row = with_defaults(incoming, "notification_campaigns", as_of).first()
    assert (row.total_sent, row.total_failed, row.status, row.completed_at) == (0, 0, None, None)
    assert row.created_at == dt.datetime(2024, 1, 31, 12)
    logs = spark.createDataFrame([(fx.A, 101, 1, "t")], "campaign_id string, user_id bigint, lock_id bigint, fcm_id string")
    filled = with_defaults(logs, "notification_logs", as_of)
    first, again = filled.first(), with_defaults(logs, "notification_logs", as_of).first()
    assert first.status == "sent" and first.sent_at == dt.datetime(2024, 1, 31, 12) and first.id == again.id
    assert [(f.name, f.dataType) for f in filled.schema] == [(f.name, f.dataType) for f in schemas.NOTIFICATION_LOGS]


def test_default_row_ids_differ_for_equal_rows(spark):
    from lockpulse.operators.integrity import with_defaults

    logs = spark.createDataFrame([(fx.A, 101, 1, "t")] * 3, "campaign_id string, user_id bigint, lock_id bigint, fcm_id string")
    filled = with_defaults(logs, "notification_logs", dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc))
    assert filled.select("id").distinct().count() == 3


def test_reach_is_exact_for_small_campaigns(spark):
    from lockpulse.operators.analytics import approx_campaign_reach

    logs = spark.range(30_000).selectExpr("cast(id % 2000 as string) AS campaign_id", "id AS user_id")
    none = logs.limit(0)
    reach = approx_campaign_reach(logs, none, none)
    assert reach.where("est_recipients <> 15 OR est_clickers <> 0").count() == 0
