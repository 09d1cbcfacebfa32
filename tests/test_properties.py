"""Invariants that must hold whatever the data and its partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lockpulse.operators import analytics, attribution
from lockpulse.plans import analytics as analytics_jobs
from lockpulse.plans import attribution as check_jobs
from lockpulse.plans import clicks as click_jobs
from lockpulse.sources import schemas
from lockpulse.sources.tables import read_table

CAMPAIGNS = ["aaaaaaaa-0000-4000-8000-00000000000a", "bbbbbbbb-0000-4000-8000-00000000000b", None]

response_rows = st.lists(
    st.tuples(st.sampled_from(CAMPAIGNS), st.integers(1, 6), st.one_of(st.none(), st.integers(0, 12))),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=response_rows, parts=st.integers(1, 5))
def test_response_buckets_and_partitioning(spark, rows, parts):
    data = [(i, c, u, 1, None, d) for i, (c, u, d) in enumerate(rows)]
    df = spark.createDataFrame(data, schemas.BATTERY_CHECK_ACTIONS)
    one = {r.campaign_id: tuple(r) for r in analytics.response_times(df).collect()}
    many = {r.campaign_id: tuple(r) for r in analytics.response_times(df.repartition(parts)).collect()}
    assert one == many
    for row in one.values():
        _, _, lo, hi, total, day, week = row
        assert day <= week <= total
        if lo is not None:
            assert lo <= hi


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(CAMPAIGNS), st.integers(1, 8)), max_size=50), parts=st.integers(1, 4))
def test_unique_never_exceeds_total(spark, rows, parts):
    df = spark.createDataFrame([(i, c, u, None, None, None) for i, (c, u) in enumerate(rows)], schemas.NOTIFICATION_CLICKS)
    stats = analytics.click_stats(df.repartition(parts)).collect()
    assert sum(r.total_clicks for r in stats) == len(rows)
    assert all(r.unique_clickers <= r.total_clicks for r in stats)


def test_every_request_is_accepted_or_rejected_once(spark, sf001):
    accepted = click_jobs.ingest_clicks(spark, sf001).select(F.col("id").alias("request_id"))
    rejected = click_jobs.rejected_clicks(spark, sf001).select("request_id")
    both = accepted.unionByName(rejected)
    distinct_requests = read_table(spark, sf001, "click_requests").select("request_id").distinct()
    assert both.count() == distinct_requests.count() == both.distinct().count()
    actions = check_jobs.attribute_checks(spark, sf001).select(F.col("id").alias("request_id"))
    refused = check_jobs.rejected_checks(spark, sf001).select("request_id")
    all_checks = actions.unionByName(refused)
    distinct_checks = read_table(spark, sf001, "check_requests").select("request_id").distinct()
    assert all_checks.count() == distinct_checks.count() == all_checks.distinct().count()


def test_attribution_does_not_depend_on_partitioning(spark, sf001):
    requests = read_table(spark, sf001, "check_requests")
    logs = read_table(spark, sf001, "notification_logs")
    a, _ = attribution.attribute_checks(requests, logs)
    b, _ = attribution.attribute_checks(requests.repartition(7), logs.repartition(3, "user_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sketch_estimates_are_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    est = analytics_jobs.approx_campaign_reach(spark, root)
    logs = read_table(spark, root, "notification_logs").where(F.col("campaign_id").isNotNull())
    exact = logs.groupBy("campaign_id").agg(F.countDistinct("user_id").alias("exact"))
    for r in est.join(exact, "campaign_id").collect():
        assert abs(r.est_recipients - r.exact) <= 0.05 * r.exact


def test_late_and_replayed_checks_count(spark):
    c = CAMPAIGNS[0]
    logs = spark.createDataFrame([(1, c, 5, 9, "t", dt.datetime(2026, 2, 1, 9), "sent")], schemas.NOTIFICATION_LOGS)
    body = '{"campaignId": "%s", "userId": 5, "lockId": 9}' % c
    # Captured requests made up for the test: a copy, then a request that arrives late.
    reqs = spark.createDataFrame(
        [(1, body, dt.datetime(2026, 3, 1)), (1, body, dt.datetime(2026, 3, 1)), (2, body, dt.datetime(2026, 2, 1, 9))],
        schemas.CHECK_REQUESTS,
    )
    actions, rejects = attribution.attribute_checks(reqs, logs)
    got = {r.id: r.days_after_notification for r in actions.collect()}
    assert got == {1: 27, 2: 0} and rejects.count() == 0
