"""The long report agrees with its component queries; the mean of means is exact."""

import json
import os
from decimal import Decimal
from fractions import Fraction

from lockpulse.plans import analytics, report
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse


def test_response_overview_matches_exact_fractions(spark, sf001):
    rows = read_table(spark, sf001, "battery_check_actions").select("campaign_id", "days_after_notification").collect()
    per = {}
    for r in rows:
        per.setdefault(r.campaign_id, []).append(r.days_after_notification)
    means = [Fraction(sum(v for v in vals if v is not None), len([v for v in vals if v is not None]))
             for vals in per.values() if any(v is not None for v in vals)]
    want = Decimal(int((sum(means) / len(means) * 100 + Fraction(1, 2)) // 1)) / Decimal(100)
    got = analytics.response_overview(spark, sf001).first()
    assert got.avg_response_days == want
    assert got.total_responses == len(rows)


def test_report_equals_component_queries(spark, sf001):
    got = {(r.section, r.period, r.metric): r.value for r in report.analytics_report(spark, sf001).collect()}
    overview = analytics.campaign_overview(spark, sf001).first().asDict()
    for metric, value in overview.items():
        assert got[("overview", None, metric)] == Decimal(value)
    for row in analytics.weekly_trends(spark, sf001).collect():
        period = row.week_start.date().isoformat()
        for metric in report.WEEKLY_METRICS:
            value = row[metric]
            assert got[("weekly", period, metric)] == Decimal(value if value is not None else 0)
    for metric, value in analytics.engagement_summary(spark, sf001).first().asDict().items():
        assert got[("engagement", None, metric)] == (None if value is None else Decimal(value))
    for metric, value in analytics.response_overview(spark, sf001).first().asDict().items():
        assert got[("response", None, metric)] == Decimal(value)


def test_json_export_round_trips(spark, sf001, scratch):
    wh = Warehouse(spark, sf001, os.path.join(scratch, "out"))
    exported = report.export_effectiveness_json_job(wh, os.path.join(scratch, "json"))
    rows = {r.campaign_id: json.loads(r.json) for r in exported.collect()}
    eff = {r.campaign_id: r for r in analytics.campaign_effectiveness(spark, sf001).collect()}
    assert set(rows) == set(eff)
    for cid, obj in rows.items():
        assert list(obj) == list(eff[cid].asDict())
        created = eff[cid].created_at
        assert obj["created_at"] == (None if created is None else created.strftime("%Y-%m-%dT%H:%M:%S.") + f"{created.microsecond // 1000:03d}Z")
        assert obj["total_sent"] == eff[cid].total_sent
        assert Decimal(str(obj["click_through_rate"])) == eff[cid].click_through_rate
    assert any(v is None for obj in rows.values() for v in obj.values())
