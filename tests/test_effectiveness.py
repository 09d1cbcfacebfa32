"""Effectiveness from stored counts equals a full run, and only new rows are counted."""

from pathlib import Path

from pyspark.sql import functions as F

from lockpulse.operators.analytics import campaign_effectiveness
from lockpulse.plans import integrity
from lockpulse.plans.clicks import ingest_clicks_job
from lockpulse.plans.effectiveness import COUNTS, current_effectiveness
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse


def test_counts_follow_new_changed_and_erased_rows(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"))
    counts = Path(warehouse.folder("notification_clicks_counts"))

    def check():
        before = {f: f.stat().st_mtime_ns for f in counts.rglob("*.parquet")}
        tables = [warehouse.read(n) for n in ("notification_campaigns", "notification_clicks", "battery_check_actions")]
        whole = sorted(campaign_effectiveness(*tables).collect())
        assert sorted(current_effectiveness(warehouse).collect()) == whole
        return {f.parent.name for f in counts.rglob("*.parquet") if before.get(f) != f.stat().st_mtime_ns}

    assert check() == {"run=source-table"}
    assert check() == set()
    ingest_clicks_job(warehouse)
    days = check()
    assert days and all(day.startswith("run=clicks-") for day in days)
    # the same rows twice in one run, in place of what the run held
    clicks = read_table(spark, warehouse.source, "notification_clicks").limit(5)
    warehouse.append("notification_clicks", clicks, "late")
    assert check() == {"run=late"}
    warehouse.append("notification_clicks", clicks.unionByName(clicks), "late")
    assert check() == {"run=late"}
    users = clicks.select("user_id").where(F.col("user_id").isNotNull())
    integrity.delete_users_job(warehouse, users, "cascade")
    assert warehouse.read("notification_clicks_counts", COUNTS).join(users, "user_id", "left_semi").isEmpty()
    check()
