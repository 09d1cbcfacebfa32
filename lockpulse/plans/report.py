"""The campaign report as one long table, and JSON export of campaign effectiveness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockpulse.operators import analytics as ops
from lockpulse.functions.timefmt import utc_date_text
from lockpulse.operators.attribution import successful_sends
from lockpulse.plans.attribution import attribute_checks_job
from lockpulse.plans.campaign import record_deliveries_job
from lockpulse.plans.clicks import ingest_clicks_job
from lockpulse.plans.effectiveness import current_effectiveness
from lockpulse.settings import RunSettings
from lockpulse.sources.sinks import JSON_OPTIONS, export_json
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse

VALUE_TYPE = "decimal(38,2)"

OVERVIEW_METRICS = ["total_campaigns", "total_sent", "total_clicks", "total_actions", "overall_ctr", "overall_conversion_rate"]
WEEKLY_METRICS = ["campaigns_count", "total_sent", "total_clicks", "total_actions", "overall_ctr", "overall_conversion_rate"]
ENGAGEMENT_METRICS = [
    "total_users", "avg_campaigns_per_user", "avg_clicks_per_user", "avg_actions_per_user",
    "users_who_clicked", "users_who_acted", "user_click_rate", "user_action_rate",
]
RESPONSE_METRICS = ["avg_response_days", "total_responses", "same_day_responses", "week_responses", "same_day_pct", "week_pct"]


def _long(df: DataFrame, section: str, period: Column, metrics: list[str], null_as_zero: bool = False) -> DataFrame:
    """Unpivot metric columns into (section, period, metric, value) rows."""
    def value(m: str) -> Column:
        v = F.col(m).cast(VALUE_TYPE)
        return F.coalesce(v, F.lit(0).cast(VALUE_TYPE)) if null_as_zero else v

    entries = F.array(*[F.struct(F.lit(m).alias("metric"), value(m).alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), period.alias("period"), F.inline(entries))


def build_report(effectiveness: DataFrame, logs: DataFrame, clicks: DataFrame, actions: DataFrame, settings: RunSettings) -> DataFrame:
    """Overview, weekly, engagement and response sections stacked into one table."""
    none = F.lit(None).cast("string")
    overview = _long(ops.campaign_overview(effectiveness), "overview", none, OVERVIEW_METRICS)
    weekly = _long(
        ops.weekly_trends(effectiveness, settings.lookback_start), "weekly", utc_date_text("week_start"),
        WEEKLY_METRICS, null_as_zero=True,
    )
    engagement = _long(
        ops.engagement_summary(ops.user_engagement(logs, clicks, actions)), "engagement", none, ENGAGEMENT_METRICS
    )
    response = _long(ops.response_overview(actions), "response", none, RESPONSE_METRICS)
    return overview.unionByName(weekly).unionByName(engagement).unionByName(response)


def analytics_report_job(warehouse: Warehouse, settings: RunSettings) -> DataFrame:
    """Compute effectiveness once (stored, then reused by every section), write and return the report."""
    effectiveness = warehouse.save(
        "campaign_effectiveness",
        ops.campaign_effectiveness(
            warehouse.read("notification_campaigns"), warehouse.read("notification_clicks"),
            warehouse.read("battery_check_actions"),
        ),
    )
    report = build_report(
        effectiveness, warehouse.read("notification_logs"), warehouse.read("notification_clicks"),
        warehouse.read("battery_check_actions"), settings,
    )
    return warehouse.save("analytics_report", report)


def analytics_report(spark: SparkSession, root: str) -> DataFrame:
    """The campaign report for the configured as_of and lookback, written to a fresh folder."""
    return analytics_report_job(Warehouse.for_run(spark, root, "analytics-report"), RunSettings.from_conf(spark))


def refresh_effectiveness_job(warehouse: Warehouse, settings: RunSettings) -> DataFrame:
    """All that follows a run: log deliveries, close the campaign, take in captures, report every campaign.

    Checks may answer any message that a provider accepted, logged or not. Each step stores a row once, so the job can
    run again whenever captures or outcomes have grown.
    """
    outcomes = read_table(warehouse.spark, warehouse.source, "send_outcomes")
    record_deliveries_job(warehouse, outcomes, settings)
    ingest_clicks_job(warehouse)
    attribute_checks_job(warehouse, successful_sends(outcomes))
    return current_effectiveness(warehouse)


def refresh_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Bring campaign effectiveness up to date in a fresh output folder."""
    return refresh_effectiveness_job(Warehouse.for_run(spark, root, "refresh-effectiveness"), RunSettings.from_conf(spark))


def effectiveness_json(effectiveness: DataFrame) -> DataFrame:
    """(campaign_id, json): one JSON object per campaign with its twelve fields in order, NULLs kept."""
    return effectiveness.select(
        "campaign_id", F.to_json(F.struct(*ops.EFFECTIVENESS_COLUMNS), JSON_OPTIONS).alias("json")
    )


def export_effectiveness_json_job(warehouse: Warehouse, out_path: str) -> DataFrame:
    """Write campaign effectiveness as JSON lines to ``out_path``; return (campaign_id, json)."""
    effectiveness = ops.campaign_effectiveness(
        warehouse.read("notification_campaigns"), warehouse.read("notification_clicks"),
        warehouse.read("battery_check_actions"),
    )
    export_json(effectiveness.select(*ops.EFFECTIVENESS_COLUMNS), out_path, mode="overwrite")
    exported = warehouse.spark.read.text(out_path).select(F.col("value").alias("json"))
    return exported.select(F.get_json_object("json", "$.campaign_id").alias("campaign_id"), "json")


def export_effectiveness_json(spark: SparkSession, root: str) -> DataFrame:
    """Export campaign effectiveness as JSON lines into a fresh folder and return what was written."""
    warehouse = Warehouse.for_run(spark, root, "export-json")
    return export_effectiveness_json_job(warehouse, f"{warehouse.target}/effectiveness_json")
