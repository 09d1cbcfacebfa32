"""Jobs that write: versioned tables, reruns, campaign runs, erasure."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lockpulse.operators import erasure, integrity
from lockpulse.plans import clicks as click_jobs
from lockpulse.plans import attribution as check_jobs
from lockpulse.sources import schemas
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse
from tests import fixture_tables as fx


def always_ok(batch: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"success": [True] * len(batch), "error": [None] * len(batch)})


def throw_on_user_101(batch: pd.DataFrame) -> pd.DataFrame:
    if (batch["user_id"] == 101).any():
        raise RuntimeError("provider down")
    return pd.DataFrame({"success": [True] * len(batch), "error": [None] * len(batch)})


def _source_with(spark, folder, tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_erasure_policies(spark):
    tables = {
        "users": spark.createDataFrame([(u, None, None, None) for u in (101, 102, 103, 104, 105)], schemas.USERS),
        "lock_user_mapping": fx.mapping(spark),
        "notification_logs": fx.logs(spark),
        "notification_clicks": fx.clicks(spark),
        "battery_check_actions": spark.createDataFrame(
            [(1, fx.A, 103, 2, None, 8), (2, fx.A, 101, 1, None, 1)], schemas.BATTERY_CHECK_ACTIONS
        ),
    }
    request = spark.createDataFrame([(101,), (103,), (999,)], "user_id bigint")
    res = erasure.delete_users(tables, request, "restrict")
    report = {r.user_id: tuple(r)[1:] for r in res.report.collect()}
    assert report == {101: ("blocked", 0, 0, 0), 103: ("deleted", 1, 1, 1)}
    assert sorted(r.user_id for r in res.tables["users"].collect()) == [101, 102, 104, 105]
    cascade = erasure.delete_users(tables, request, "cascade")
    assert {r.user_id: tuple(r)[1:] for r in cascade.report.collect()} == {101: (2, 4, 4, 1), 103: (1, 1, 0, 1)}
    assert cascade.tables["notification_clicks"].where(F.col("user_id") == 101).count() == 0
    detach = erasure.delete_users(tables, request, "set_null")
    clicks = detach.tables["notification_clicks"].collect()
    assert len(clicks) == 5 and sum(c.user_id is None for c in clicks) == 4


def test_check_columns_rules(spark):
    long = "x" * 256
    users = spark.createDataFrame(
        [(1, " " * 255, None, None), (2, long, "a" * 254 + " \n", None), (None, "ok", "é" * 255, None)], schemas.USERS
    )
    got = sorted((r.user_id, r.column_name, r.rule) for r in integrity.check_columns(users, "users").collect() if r.user_id)
    assert got == [(2, "email", "too_long"), (2, "name", "too_long")]
    nulls = [(r.column_name, r.rule) for r in integrity.check_columns(users, "users").collect() if r.user_id is None]
    assert nulls == [("user_id", "not_null")]
    clicks = spark.createDataFrame(
        [(1, "BAD", 5, None, "1.2.3.4, 5.6.7.8", None), (2, None, None, None, None, None), (3, fx.A.upper(), 1, None, "::1", None)],
        schemas.NOTIFICATION_CLICKS,
    )
    got = sorted((r.id, r.column_name, r.rule) for r in integrity.check_columns(clicks, "notification_clicks").collect())

    assert got == [(1, "campaign_id", "bad_uuid"), (1, "ip_address", "bad_address"), (2, "user_id", "not_null")]


def test_batch_ingest_reruns_write_nothing_twice(spark, sf001, scratch):
    wh = Warehouse(spark, sf001, os.path.join(scratch, "out"))
    first = click_jobs.ingest_clicks_job(wh).count()
    click_jobs.ingest_clicks_job(wh)
    stored = wh.read("notification_clicks").count()
    assert stored == read_table(spark, sf001, "notification_clicks").count() + first
    actions = check_jobs.attribute_checks_job(wh).count()
    check_jobs.attribute_checks_job(wh)
    assert wh.read("battery_check_actions").count() == read_table(spark, sf001, "battery_check_actions").count() + actions
