"""Run one job over a folder of tables: ``python -m lockpulse JOB TABLES [--out PATH]``.

Examples::

    python -m lockpulse weekly_trends /data/campaign_tables --show 20
    spark-submit -m lockpulse analytics_report /data/campaign_tables --out /data/reports/2026-03-02 \\
        --conf lockpulse.asOf=2026-03-02T12:00:00Z

Run parameters are passed as ``--conf lockpulse.<name>=<value>`` (see
``lockpulse.settings``). With ``--out`` the result is written as Parquet;
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lockpulse.plans import analytics, attribution, campaign, clicks, integrity, report, targeting
from lockpulse.streaming import capture

JOBS = {
    **{name: getattr(analytics, name) for name in (
        "click_stats", "action_stats", "campaign_effectiveness", "list_campaigns", "weekly_trends",
        "weekly_summary", "user_engagement", "engagement_summary", "response_times", "campaign_overview",
        "response_overview", "approx_campaign_reach", "sent_count_reconciliation", "campaign_funnel", "repeat_reminders", "token_churn",
    )},
    **{name: getattr(attribution, name) for name in (
        "validate_checks", "latest_notification", "rejected_checks", "attribute_checks", "retry_unattributed_checks",
    )},
    "ingest_clicks": clicks.ingest_clicks,
    "rejected_clicks": clicks.rejected_clicks,
    **{name: getattr(targeting, name) for name in (
        "load_locks", "stale_locks", "recipients", "build_messages", "assign_batches", "targeting_counts",
    )},
    **{name: getattr(campaign, name) for name in (
        "delivery_log", "delivery_totals", "close_campaign", "record_deliveries", "resume_campaign",
    )},
    **{name: getattr(integrity, name) for name in dir(integrity) if name.startswith(("check_columns_", "duplicate_", "orphan_"))},
    "integrity_audit": integrity.integrity_audit,
    "analytics_report": report.analytics_report,
    "export_effectiveness_json": report.export_effectiveness_json,
    "stream_clicks": capture.stream_clicks,
    "stream_checks": capture.stream_checks,
    "live_click_counts": capture.live_click_counts,
    "live_check_counts": capture.live_check_counts,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lockpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet for every table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value (repeatable)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"lockpulse-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
