from decimal import Decimal as Dec

from pyspark.sql import functions as F

from lockpulse.operators import analytics as an
from lockpulse.operators import attribution as at
from lockpulse.settings import RunSettings
from tests import fixture_tables as fx

SETTINGS = RunSettings(as_of=fx.AS_OF, threshold_days=30, weeks=8)


def _actions(spark):
    actions, rejects = at.attribute_checks(fx.check_requests(spark), fx.logs(spark))
    return actions, rejects


def _effectiveness(spark):
    actions, _ = _actions(spark)
    return an.campaign_effectiveness(fx.campaigns(spark), fx.clicks(spark), actions)


def test_attribution(spark):
    actions, rejects = _actions(spark)
    got = {r.id: (r.campaign_id, r.user_id, r.lock_id, r.days_after_notification) for r in actions.collect()}
    assert got == {
        21: (fx.A, 101, 1, 1),
        22: (fx.A, 101, 2, 7),
        23: (fx.A, 103, 2, 8),
        24: (fx.B, 101, 1, 1),
        25: (fx.B, 101, 1, 0),
    }
    assert {r.request_id: r.reject_reason for r in rejects.collect()} == {
        26: "notification_not_found",
        27: "missing_parameter",
    }


def test_effectiveness(spark):
    rows = {r.campaign_id: r for r in _effectiveness(spark).collect()}
    pick = lambda r: (r.total_clicks, r.unique_clickers, r.total_battery_checks, r.unique_battery_checkers,
                      r.click_through_rate, r.conversion_rate)
    assert pick(rows[fx.A]) == (4, 2, 3, 2, Dec("133.33"), Dec("66.67"))
    assert pick(rows[fx.B]) == (0, 0, 2, 1, Dec("0.00"), Dec("50.00"))
    assert pick(rows[fx.C]) == (1, 1, 0, 0, Dec("0.00"), Dec("0.00"))
    assert pick(rows[fx.D]) == (0, 0, 0, 0, Dec("0.00"), Dec("0.00"))


def test_list_campaigns_order(spark):
    got = [(r.ordinal, r.campaign_id) for r in an.list_campaigns(_effectiveness(spark)).collect()]
    assert got == [(1, fx.C), (2, fx.B), (3, fx.A), (4, fx.D)]


def test_weekly_trends_and_summary(spark):
    eff = _effectiveness(spark)
    trends = [tuple(r) for r in an.weekly_trends(eff, SETTINGS.lookback_start).collect()]
    assert [t[0].date().isoformat() for t in trends] == ["2024-01-08", "2024-01-01"]
    assert trends[0][1:] == (2, 2, 1, 2, Dec("0.00"), Dec("25.00"), Dec("50.00"), Dec("100.00"))
    assert trends[1][1:] == (1, 3, 4, 3, Dec("133.33"), Dec("66.67"), Dec("133.33"), Dec("100.00"))
    summary = [tuple(r) for r in an.weekly_summary(eff, SETTINGS.lookback_start).collect()]
    assert summary[0][1:] == (2, 2, 1, 1, 2, 0.0, 25.0)
    assert summary[1][1:] == (1, 3, 4, 2, 3, 133.33, 66.67)


def test_engagement(spark):
    actions, _ = _actions(spark)
    eng = an.user_engagement(fx.logs(spark), fx.clicks(spark), actions)
    got = {r.user_id: (r.campaigns_received, r.campaigns_clicked, r.campaigns_acted_upon) for r in eng.collect()}
    assert got == {101: (2, 1, 2), 103: (1, 0, 1), 104: (1, 0, 0)}
    summary = tuple(an.engagement_summary(eng).first())
    assert summary == (3, Dec("1.33"), Dec("0.33"), Dec("1.00"), 1, 2, Dec("33.33"), Dec("66.67"))


def test_response_times_and_overviews(spark):
    actions, _ = _actions(spark)
    rt = [tuple(r) for r in an.response_times(actions).collect()]
    assert rt[0] == (fx.B, 0.5, 0, 1, 2, 2, 2)
    assert rt[1][0] == fx.A and abs(rt[1][1] - 16 / 3) < 1e-12 and rt[1][2:] == (1, 8, 3, 1, 2)
    assert tuple(an.response_overview(actions).first()) == (Dec("2.92"), 5, 3, 4, Dec("60.00"), Dec("80.00"))
    overview = tuple(an.campaign_overview(_effectiveness(spark)).first())
    assert overview == (4, 6, 5, 5, Dec("83.33"), Dec("83.33"))


def test_empty_inputs(spark):
    empty_actions = _actions(spark)[0].limit(0)
    assert an.response_overview(empty_actions).count() == 0
    eng = an.user_engagement(fx.logs(spark).limit(0), fx.clicks(spark), empty_actions)
    assert tuple(an.engagement_summary(eng).first()) == (0, None, None, None, 0, 0, None, None)
    eff = an.campaign_effectiveness(fx.campaigns(spark).limit(0), fx.clicks(spark), empty_actions)
    assert tuple(an.campaign_overview(eff).first()) == (0, 0, 0, 0, Dec("0.00"), Dec("0.00"))


def test_list_campaigns_id_filter(spark):
    got = [(r.ordinal, r.campaign_id) for r in an.list_campaigns(_effectiveness(spark), fx.B).collect()]
    assert got == [(1, fx.B)]


def test_weeks_do_not_depend_on_session_time_zone(spark):
    def weeks():
        trends = an.weekly_trends(_effectiveness(spark), SETTINGS.lookback_start)
        return sorted(tuple(r) for r in trends.select(F.unix_micros("week_start"), "campaigns_count", "total_sent").collect())

    utc = weeks()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        shifted = weeks()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == utc and len(utc) == 2
