"""Campaign analytics jobs: read the stored tables, return report DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockpulse.operators import analytics as ops
from lockpulse.settings import RunSettings
from lockpulse.sources.tables import read_table


def _effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return ops.campaign_effectiveness(
        read_table(spark, root, "notification_campaigns"),
        read_table(spark, root, "notification_clicks"),
        read_table(spark, root, "battery_check_actions"),
    )


def click_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and distinct clickers per campaign id in the stored clicks."""
    return ops.click_stats(read_table(spark, root, "notification_clicks"))


def action_stats(spark: SparkSession, root: str) -> DataFrame:
    """Battery checks and distinct checkers per campaign id in the stored actions."""
    return ops.action_stats(read_table(spark, root, "battery_check_actions"))


def campaign_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign with counters, click and check counts and the two rates."""
    return _effectiveness(spark, root)


def list_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign effectiveness numbered newest first."""
    return ops.list_campaigns(_effectiveness(spark, root))


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per creation week over the lookback: totals, mean rates and pooled rates."""
    settings = RunSettings.from_conf(spark)
    return ops.weekly_trends(_effectiveness(spark, root), settings.lookback_start)


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per creation week over the lookback: totals and unrounded mean rates."""
    settings = RunSettings.from_conf(spark)
    return ops.weekly_summary(_effectiveness(spark, root), settings.lookback_start)


def _engagement(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_engagement(
        read_table(spark, root, "notification_logs"),
        read_table(spark, root, "notification_clicks"),
        read_table(spark, root, "battery_check_actions"),
    )


def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per notified user: campaigns received, clicked and acted on, and last times."""
    return _engagement(spark, root)


def engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of user engagement."""
    return ops.engagement_summary(_engagement(spark, root))


def response_times(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign latency statistics of battery checks."""
    return ops.response_times(read_table(spark, root, "battery_check_actions"))


def campaign_overview(spark: SparkSession, root: str) -> DataFrame:
    """All-time totals and pooled rates."""
    return ops.campaign_overview(_effectiveness(spark, root))


def response_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row response summary over the per-campaign latencies."""
    return ops.response_overview(read_table(spark, root, "battery_check_actions"))


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct recipients, clickers and checkers per logged campaign."""
    return ops.approx_campaign_reach(
        read_table(spark, root, "notification_logs"),
        read_table(spark, root, "notification_clicks"),
        read_table(spark, root, "battery_check_actions"),
    )


def sent_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored sent counters against logged sends."""
    return ops.sent_count_reconciliation(
        read_table(spark, root, "notification_campaigns"), read_table(spark, root, "notification_logs")
    )


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per logged campaign: recipients, clickers, checkers and checks after a click."""
    return ops.campaign_funnel(
        read_table(spark, root, "notification_logs"),
        read_table(spark, root, "notification_clicks"),
        read_table(spark, root, "battery_check_actions"),
    )


def repeat_reminders(spark: SparkSession, root: str) -> DataFrame:
    """(user, lock) pairs reminded again without a battery check since the previous reminder."""
    return ops.repeat_reminders(read_table(spark, root, "notification_logs"), read_table(spark, root, "battery_check_actions"))


def token_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, send-log rows whose push token is no longer the mapping's current token."""
    return ops.token_churn(read_table(spark, root, "notification_logs"), read_table(spark, root, "lock_user_mapping"))
