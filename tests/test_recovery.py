"""Jobs that finish, pace, refresh and erase; versions written while others append."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lockpulse.functions.request_body import parse_bodies
from lockpulse.plans import integrity, report
from lockpulse.plans.clicks import ingest_clicks_job
from lockpulse.settings import RunSettings
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse

SETTINGS = RunSettings(send_pause_s=0.0, wave_batches=1)


def accept(batch: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"success": [True] * len(batch), "error": [None] * len(batch)})


@pytest.fixture()
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_rows_added_while_a_table_is_replaced_stay(spark, tmp_path):
    rows = lambda i: spark.createDataFrame([(i, i, None)], "request_id long, user_id long, requested_at timestamp")
    one, other = (Warehouse(spark, str(tmp_path), str(tmp_path / "out")) for _ in range(2))
    one.append("erasure_requests", rows(1), "a")
    current = one.read("erasure_requests")
    stale = other.read("erasure_requests")
    other.append("erasure_requests", rows(2), "b")
    one.replace("erasure_requests", current)
    with pytest.raises(RuntimeError):  # ``other`` read the table before it was replaced
        other.replace("erasure_requests", stale)
    assert sorted(r.user_id for r in other.read("erasure_requests").collect()) == [1, 2]


def test_an_ingestion_repeated_after_an_erasure_adds_nothing(spark, small, tmp_path):
    warehouse = Warehouse(spark, small, str(tmp_path / "out"))
    ingest_clicks_job(warehouse)
    integrity.erase_requested_users_job(warehouse)
    left = warehouse.read("notification_clicks").count()
    ingest_clicks_job(warehouse)
    assert warehouse.read("notification_clicks").count() == left


def test_a_body_is_exactly_one_object(spark):
    # Bodies made up for this test.
    good = '{"campaignId":"5d1f0c2e-0000-4000-8000-0000000000aa","userId":12,"lockId":"7"}'
    bodies = {
        good: None, good + " \n": None, '{"userId":1,' + good[1:]: None, '{"x":{"a":1,"a":2},' + good[1:]: None,
        good + " xyz": "malformed_body", good + "," + good: "malformed_body", good + "]": "malformed_body",
        f"[{good}]": "malformed_body", good[:-1]: "malformed_body",
        good.replace('"', "'"): "malformed_body", '{"x":NaN,' + good[1:]: "malformed_body", '"{}"': "malformed_body", "{}": "missing_parameter",
    }
    got = parse_bodies(spark.createDataFrame([(b, b) for b in bodies], "text string, body string")).collect()
    assert {r.text: r.reject_reason for r in got} == bodies
    assert {r.user_id for r in got if r.reject_reason is None} == {12}


def test_refreshing_twice_changes_nothing(spark, small, tmp_path):
    warehouse = Warehouse(spark, small, str(tmp_path / "out"))
    first = {r.campaign_id: r for r in report.refresh_effectiveness_job(warehouse, SETTINGS).collect()}
    assert {r.campaign_id: r for r in report.refresh_effectiveness_job(warehouse, SETTINGS).collect()} == first
    before = read_table(spark, small, "notification_clicks").count()
    assert sum(r.total_clicks for r in first.values()) > before
    assert warehouse.read("notification_campaigns").where("status = 'running'").isEmpty()


def test_erased_users_are_named_nowhere(spark, small, tmp_path):
    warehouse = Warehouse(spark, small, str(tmp_path / "out"))
    before = {name: warehouse.read(name).count() for name in integrity.erasure.NAMING_USERS}
    got = integrity.erase_requested_users_job(warehouse)
    users = {r.user_id for r in read_table(spark, small, "erasure_requests").where("user_id is not null").collect()}
    rows = got.collect()
    assert sorted(r.user_id for r in rows) == sorted(users)
    for name, column in integrity.erasure.NAMING_USERS.items():
        left = warehouse.read(name)
        assert left.count() == before[name] - sum(r[column] for r in rows), name
        named = integrity.erasure.with_named_user(name, left).where(F.col("_named").isin(list(users)))
        assert named.isEmpty(), name
    assert sum(r.click_captures + r.check_captures for r in rows) > 0


def test_an_erasure_leaves_other_partitions_alone(spark, small, tmp_path):
    warehouse = Warehouse(spark, small, str(tmp_path / "out"))
    ids = [r.user_id for r in read_table(spark, small, "notification_logs").join(read_table(spark, small, "users"), "user_id", "left_semi").select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    wanted = lambda i: spark.createDataFrame([(i,)], "user_id long")
    integrity.delete_users_job(warehouse, wanted(ids[0]), "cascade")
    table = Path(warehouse.folder("notification_logs"))
    files = {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    before = warehouse.read("notification_logs").count()
    report = integrity.delete_users_job(warehouse, wanted(ids[1]), "cascade").first()
    assert Path(warehouse.folder("notification_logs")) == table
    kept = {f for f in table.rglob("*.parquet") if files.get(f) == f.stat().st_mtime_ns}
    assert len({f.parent for f in files.keys() - kept}) == 1 < len({f.parent for f in kept})
    left = warehouse.read("notification_logs")
    assert report.logs_removed > 0 and left.count() == before - report.logs_removed
    assert left.where(F.col("user_id").isin(ids)).isEmpty()
    assert warehouse.read("users").where(F.col("user_id").isin(ids)).isEmpty()
