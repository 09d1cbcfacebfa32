"""Streams equal their batch jobs, including replays in later files and restarts."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from lockpulse.operators import attribution, clicks
from lockpulse.sources.schemas import TABLES
from lockpulse.sources.tables import read_table, table_path
from lockpulse.sources.warehouse import Warehouse
from lockpulse.streaming import capture


def _split_capture(spark, sf_dir, table, folder, parts=4):
    """Write the capture as several files; each file also replays some requests of the previous one."""
    rows = read_table(spark, sf_dir, table).withColumn("_part", F.pmod(F.col("request_id"), F.lit(parts)))
    for p in range(parts):
        chunk = rows.where(F.col("_part") == p)
        if p > 0:
            replay = rows.where((F.col("_part") == p - 1) & (F.pmod("request_id", F.lit(3)) == 0))
            chunk = chunk.unionByName(replay)
        chunk.drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p}"))
    for p in range(parts):
        src = os.path.join(folder, f"part-{p}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.replace(os.path.join(src, name), os.path.join(folder, f"{table}-{p}.parquet"))


def _run(spark, starter, capture_df, wh, ckpt, batches=None):
    trigger = {"availableNow": True} if batches is None else {"once": True}
    for _ in range(batches or 1):
        q = starter(capture_df, wh, ckpt, trigger)
        q.awaitTermination()


CLICKS = ("live_click_counts", "clicks", "unique_clickers")


def _totals_stream(_, wh, ckpt, trigger):
    return capture.start_totals_stream(wh, "notification_clicks", *CLICKS, ckpt, trigger)


def test_totals_cover_several_streams(spark, data_dir, scratch):
    """Two streams share the capture between them, one starts again with a new checkpoint; totals run in between."""
    sf = f"{data_dir}/sf0.001"
    folder = os.path.join(scratch, "clicks")
    _split_capture(spark, sf, "click_requests", folder)
    wh = Warehouse(spark, sf, os.path.join(scratch, "out"))
    for turn, part in enumerate("0123"):
        own = capture.read_capture(spark, folder, "click_requests", f"click_requests-{part}.parquet")
        _run(spark, capture.start_click_stream, own, wh, os.path.join(scratch, f"ckpt-{turn}"))
        if turn != 1:
            _run(spark, _totals_stream, None, wh, os.path.join(scratch, "totals"))
        stored = wh.read_appended("notification_clicks", "stream-").groupBy("campaign_id").agg(F.count("*").alias("c"), F.countDistinct("user_id").alias("u"))
        if turn != 1:
            assert sorted(map(tuple, capture.live_counts(wh, *CLICKS).collect())) == sorted(map(tuple, stored.collect()))


def test_click_stream_matches_batch_after_restart(spark, sf001, scratch):
    folder = os.path.join(scratch, "clicks")
    _split_capture(spark, sf001, "click_requests", folder)
    wh = Warehouse(spark, sf001, os.path.join(scratch, "out"))
    stream = capture.read_capture(spark, folder, "click_requests", "click_requests-*.parquet")
    ckpt = os.path.join(scratch, "ckpt")
    _run(spark, capture.start_click_stream, stream, wh, ckpt, batches=2)  # stop after two batches
    _run(spark, capture.start_click_stream, stream, wh, ckpt)  # resume to the end
    got = wh.read_appended("notification_clicks", "stream-")
    want, _ = clicks.ingest_clicks(
        read_table(spark, sf001, "click_requests"), read_table(spark, sf001, "notification_campaigns"),
        read_table(spark, sf001, "users"),
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    _run(spark, _totals_stream, None, wh, os.path.join(scratch, "totals"))
    live = {r.campaign_id: (r.clicks, r.unique_clickers) for r in capture.live_counts(wh, "live_click_counts", "clicks", "unique_clickers").collect()}
    exact = {
        r.campaign_id: (r.c, r.u)
        for r in want.groupBy("campaign_id").agg(F.count("*").alias("c"), F.countDistinct("user_id").alias("u")).collect()
    }
    assert live == exact


def test_check_stream_matches_batch(spark, sf001, scratch):
    folder = os.path.join(scratch, "checks")
    _split_capture(spark, sf001, "check_requests", folder)
    wh = Warehouse(spark, sf001, os.path.join(scratch, "out"))
    stream = capture.read_capture(spark, folder, "check_requests", "check_requests-*.parquet")
    ckpt = os.path.join(scratch, "ckpt")
    _run(spark, capture.start_check_stream, stream, wh, ckpt, batches=1)
    _run(spark, capture.start_check_stream, stream, wh, ckpt)
    got = wh.read_appended("battery_check_actions", "stream-")
    want, rejects = attribution.attribute_checks(
        read_table(spark, sf001, "check_requests"), read_table(spark, sf001, "notification_logs")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    quarantined = wh.read_appended("check_quarantine", "stream-")
    assert quarantined.count() == rejects.count()


def test_stream_entry_reads_a_table_stored_as_a_folder(spark, sf001, scratch):
    root = os.path.join(scratch, "tables")
    for name in ("click_requests", "notification_campaigns", "users"):
        read_table(spark, sf001, name).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    got = capture.stream_clicks(spark, root)
    want, _ = clicks.ingest_clicks(
        read_table(spark, sf001, "click_requests"), read_table(spark, sf001, "notification_campaigns"),
        read_table(spark, sf001, "users"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


CAMPAIGN = "00000000-0000-4000-8000-000000000001"
FILES = 5


@pytest.fixture()
def backlog(spark, scratch):
    """Tables whose captures wait in several small files, each with a new request and a copy of the one before.

    All campaigns, users and requests are made up for the test.
    """
    noon = datetime.datetime(2026, 2, 1, 12)

    def add(name, *rows):
        spark.createDataFrame(list(rows), TABLES[name]).coalesce(1).write.mode("append").parquet(table_path(scratch, name))

    add("notification_campaigns", {"campaign_id": CAMPAIGN})
    add("users", {"user_id": 1}, {"user_id": 2})
    add("notification_logs", *({"campaign_id": CAMPAIGN, "user_id": u, "lock_id": 7, "sent_at": noon - datetime.timedelta(days=1)} for u in (1, 2)))
    for file in range(FILES):
        requests = [(r, r % 2 + 1, noon + datetime.timedelta(minutes=r)) for r in {file, max(file - 1, 0)}]
        add("click_requests", *({"request_id": r, "path": f"/track-click/{CAMPAIGN}/{u}", "received_at": at} for r, u, at in requests))
        bodies = {r: json.dumps({"campaignId": CAMPAIGN, "userId": u, "lockId": 7}) for r, u, _ in requests}
        add("check_requests", *({"request_id": r, "body": bodies[r], "received_at": at} for r, _, at in requests))
    return scratch


ONE_EACH = [(r, CAMPAIGN, r % 2 + 1) for r in range(FILES)]


@pytest.mark.parametrize("job, columns, want", [
    ("stream_checks", ["id", "campaign_id", "user_id"], ONE_EACH),
    ("stream_clicks", ["id", "campaign_id", "user_id"], ONE_EACH),
    ("live_check_counts", ["campaign_id", "checks", "unique_checkers"], [(CAMPAIGN, FILES, 2)]),
    ("live_click_counts", ["campaign_id", "clicks", "unique_clickers"], [(CAMPAIGN, FILES, 2)]),
])
def test_waiting_files_are_taken_together(spark, backlog, monkeypatch, job, columns, want):
    """The tables that a batch looks up are read once for all waiting files, not once for each."""
    looked_up = []
    read = Warehouse.read
    monkeypatch.setattr(Warehouse, "read", lambda self, name, *rest: looked_up.append(name) or read(self, name, *rest))
    got = getattr(capture, job)(spark, backlog).select(columns).collect()
    assert sorted(map(tuple, got)) == want
    assert len(looked_up) == len(set(looked_up))


@pytest.mark.parametrize("job", ["stream_checks", "stream_clicks"])
def test_a_batch_is_looked_up_once_for_all_that_it_writes(spark, backlog, monkeypatch, job):
    """Accepted and rejected rows both come from a stored result, not each from the tables again."""
    sources = []
    append = Warehouse.append

    def watched(self, name, rows, *rest):
        sources.append(rows._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        append(self, name, rows, *rest)

    monkeypatch.setattr(Warehouse, "append", watched)
    assert getattr(capture, job)(spark, backlog).count() == FILES
    assert len(sources) == 2 and max(sources) <= 2


@pytest.mark.parametrize("starter, table", [(capture.start_click_stream, "click_requests"), (capture.start_check_stream, "check_requests")])
def test_state_has_few_partitions(spark, backlog, scratch, starter, table):
    """A session's many shuffle partitions are for its tables; state has no more than asked for."""
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, "40")
    try:
        wh = Warehouse(spark, backlog, os.path.join(scratch, "out"))
        query = starter(capture.read_capture(spark, table_path(backlog, table), table), wh, os.path.join(scratch, "ckpt"), state_partitions=3)
        assert spark.conf.get(partitions) == "40"
        query.awaitTermination()
    finally:
        spark.conf.set(partitions, before)
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress if p["numInputRows"]} == {3}


@pytest.mark.parametrize("few", [0, attribution.FEW_CAMPAIGNS])
def test_sends_of_other_campaigns_do_not_matter(spark, backlog, monkeypatch, few):
    """The lookup is the same whether or not the sends are first narrowed to the campaigns that requests name."""
    monkeypatch.setattr(attribution, "FEW_CAMPAIGNS", few)
    log = read_table(spark, backlog, "notification_logs")
    other = log.withColumn("campaign_id", F.lit(CAMPAIGN.replace("1", "2"))).withColumn("sent_at", F.expr("sent_at + interval 1 hour"))
    upper = log.withColumn("campaign_id", F.upper("campaign_id"))
    actions, rejects = attribution.attribute_checks(read_table(spark, backlog, "check_requests"), upper.unionByName(other))
    assert sorted(map(tuple, actions.select("id", "campaign_id", "user_id").collect())) == ONE_EACH
    assert rejects.isEmpty()


def test_batches_are_bounded_by_size(spark, backlog, scratch):
    """Files over the size are taken one by one; copies in later batches still count once."""
    wh = Warehouse(spark, backlog, os.path.join(scratch, "out"))
    stream = capture.read_capture(spark, table_path(backlog, "check_requests"), "check_requests", bytes_per_batch=1)
    query = capture.start_check_stream(stream, wh, os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == FILES - 1
    got = wh.read_appended("battery_check_actions", capture.STREAM).select("id", "campaign_id", "user_id").collect()
    assert sorted(map(tuple, got)) == ONE_EACH
