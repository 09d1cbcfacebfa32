"""Physical plans keep to the shapes that scale: no pairwise joins, no Python, no single-task windows."""

import re

import pytest

from lockpulse.plans import  clicks, integrity

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_windows(plan: str) -> list[str]:
    """Window operators with an empty PARTITION BY, except over the per-partition offsets of ordinals."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        # A partitioned window prints "[partition], [order]" after its expressions; a global one only "[order]".
        tail = re.search(r"\], (\[[^\[\]]*\])(, (\[[^\[\]]*\]))?$", line.rstrip())
        if tail and tail.group(3) is None and not tail.group(1)[1:].startswith("_part"):
            found.append(line.strip())
    return found


def test_window_check_catches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert _single_task_windows(_plan(df))


def test_the_audit_reads_the_send_log_once_for_columns_and_references(spark, sf001):
    from lockpulse.operators.integrity import check_rows
    from lockpulse.sources.tables import read_table

    tables = {name: read_table(spark, sf001, name) for name in integrity.STORED}
    found = check_rows(tables, "notification_logs")
    assert _plan(found).count("notification_logs.parquet") == 1
    apart = integrity.check_columns_logs(spark, sf001).count() + integrity.orphan_log_users(spark, sf001).count() + integrity.orphan_log_campaigns(spark, sf001).count()
    assert found.count() == apart


def test_one_campaign_is_filtered_in_the_scans(spark, sf001):
    from lockpulse.operators.analytics import campaign_effectiveness, campaign_stats
    from lockpulse.sources.tables import read_table

    tables = [read_table(spark, sf001, name) for name in ("notification_campaigns", "notification_clicks", "battery_check_actions")]
    wanted = campaign_effectiveness(*tables).orderBy("campaign_id").first()
    got = campaign_stats(*tables, wanted.campaign_id.upper())
    scans = [line for line in _plan(got).splitlines() if "FileScan" in line]
    assert len(scans) == 3 and all(wanted.campaign_id in line.split("PushedFilters")[1] for line in scans)
    assert got.collect() == [wanted]
    assert campaign_stats(*tables, "none").isEmpty()
