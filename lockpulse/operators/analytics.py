"""Campaign funnel analytics: effectiveness, trends, engagement, response times.

Every fact table is aggregated to one row per campaign (or per user) before
it meets another table, so joins only ever see pre-aggregated rows. Partial
(map-side) aggregation absorbs hot campaigns and hot users, and distinct
counts group by (campaign, user) first, which spreads a hot campaign over
all its users.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockpulse.functions.rates import (
    hundredths_to_rate,
    mean_hundredths,
    mean_of_hundredths,
    pct,
    rate_to_hundredths,
)
from lockpulse.functions.timefmt import utc_week_start

EFFECTIVENESS_COLUMNS = [
    "campaign_id",
    "campaign_type",
    "created_at",
    "threshold_days",
    "total_sent",
    "total_failed",
    "total_clicks",
    "unique_clickers",
    "total_battery_checks",
    "unique_battery_checkers",
    "click_through_rate",
    "conversion_rate",
]


def click_stats(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct clickers per campaign id (NULL ids form one group)."""
    return clicks.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_clicks"),
        F.countDistinct("user_id").alias("unique_clickers"),
    )


def action_stats(actions: DataFrame) -> DataFrame:
    """Battery checks and distinct checkers per campaign id (NULL ids form one group)."""
    return actions.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.countDistinct("user_id").alias("unique_actors"),
    )


def campaign_effectiveness(campaigns: DataFrame, clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Every campaign, whatever its status, with click and check counts and two rates.

    click_through_rate = pct(total_clicks, total_sent) and may pass 100;
    conversion_rate = pct(unique_battery_checkers, total_sent). Counts are 0
    for a campaign with no clicks or checks; stored columns stay as stored.
    """
    return effectiveness_of(campaigns, click_stats(clicks.select("campaign_id", "user_id")), action_stats(actions.select("campaign_id", "user_id")))


def effectiveness_of(campaigns: DataFrame, clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """``campaign_effectiveness`` from what ``click_stats`` and ``action_stats`` have counted."""
    cs, acts = (stats.where(F.col("campaign_id").isNotNull()) for stats in (clicks, actions))
    joined = (
        campaigns.select("campaign_id", "campaign_type", "created_at", "threshold_days", "total_sent", "total_failed")
        .join(cs, "campaign_id", "left")
        .join(acts, "campaign_id", "left")
    )
    return joined.select(
        "campaign_id",
        "campaign_type",
        "created_at",
        "threshold_days",
        "total_sent",
        "total_failed",
        F.coalesce("total_clicks", F.lit(0).cast("bigint")).alias("total_clicks"),
        F.coalesce("unique_clickers", F.lit(0).cast("bigint")).alias("unique_clickers"),
        F.coalesce("total_actions", F.lit(0).cast("bigint")).alias("total_battery_checks"),
        F.coalesce("unique_actors", F.lit(0).cast("bigint")).alias("unique_battery_checkers"),
    ).select(
        "*",
        pct("total_clicks", "total_sent").alias("click_through_rate"),
        pct("unique_battery_checkers", "total_sent").alias("conversion_rate"),
    )


def list_campaigns(effectiveness: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Effectiveness rows numbered newest first (NULL created_at first, ties by id).

    With ``campaign_id`` only that campaign is listed (the id matches exactly);
    Catalyst pushes the filter below the aggregations into the scans.

    The ordinal is a global row number over one row per campaign: a small
    dimension that grows by one row per weekly run, never a fact table.
    """
    from lockpulse.functions.ordinal import with_ordinal

    if campaign_id is not None:
        effectiveness = effectiveness.where(F.col("campaign_id") == F.lit(campaign_id))
    ordered = with_ordinal(
        effectiveness,
        [F.col("created_at").desc_nulls_first(), F.col("campaign_id").asc_nulls_last()],
        name="ordinal",
    )
    return ordered.select("ordinal", *EFFECTIVENESS_COLUMNS).orderBy("ordinal")


def campaign_stats(campaigns: DataFrame, clicks: DataFrame, actions: DataFrame, campaign_id: str) -> DataFrame:
    """One campaign's effectiveness row; the id matches regardless of case.

    The small campaign table is asked first how the id is stored, so that the scans of clicks and checks can skip all
    other campaigns.
    """
    named = campaigns.select("campaign_id").where(F.lower("campaign_id") == F.lit(campaign_id.lower())).distinct()
    stored = F.col("campaign_id").isin([r.campaign_id for r in named.collect()])
    return campaign_effectiveness(campaigns.where(stored), clicks.where(stored), actions.where(stored))


def _recent(effectiveness: DataFrame, lookback_start: datetime) -> DataFrame:
    return effectiveness.where(F.col("created_at") >= F.lit(lookback_start)).withColumn(
        "week_start", utc_week_start("created_at")
    )


def weekly_trends(effectiveness: DataFrame, lookback_start: datetime) -> DataFrame:
    """Per Monday-based UTC creation week since lookback_start: totals and rates.

    avg_ctr and avg_conversion_rate average the campaigns' two-place rates
    (unweighted) and round half up; the overall rates pool the sums and use
    all checks, not distinct checkers.
    """
    weekly = (
        _recent(effectiveness, lookback_start)
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("campaigns_count"),
            F.sum("total_sent").alias("total_sent"),
            F.sum("total_clicks").alias("total_clicks"),
            F.sum("total_battery_checks").alias("total_actions"),
            F.sum(rate_to_hundredths("click_through_rate")).alias("_ctr_h"),
            F.sum(rate_to_hundredths("conversion_rate")).alias("_conv_h"),
        )
    )
    return weekly.select(
        "week_start",
        "campaigns_count",
        "total_sent",
        "total_clicks",
        "total_actions",
        hundredths_to_rate(mean_of_hundredths("_ctr_h", "campaigns_count")).alias("avg_ctr"),
        hundredths_to_rate(mean_of_hundredths("_conv_h", "campaigns_count")).alias("avg_conversion_rate"),
        pct("total_clicks", "total_sent").alias("overall_ctr"),
        pct("total_actions", "total_sent").alias("overall_conversion_rate"),
    ).orderBy(F.col("week_start").desc())


def weekly_summary(effectiveness: DataFrame, lookback_start: datetime) -> DataFrame:
    """Per creation week: campaigns, sends, clicks, summed unique clickers, checks, unrounded mean rates."""
    weekly = (
        _recent(effectiveness, lookback_start)
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("total_campaigns"),
            F.sum("total_sent").alias("total_notifications_sent"),
            F.sum("total_clicks").alias("total_clicks"),
            F.sum("unique_clickers").alias("total_unique_clickers"),
            F.sum("total_battery_checks").alias("total_battery_checks"),
            F.sum(rate_to_hundredths("click_through_rate")).alias("_ctr_h"),
            F.sum(rate_to_hundredths("conversion_rate")).alias("_conv_h"),
        )
    )
    denominator = F.col("total_campaigns").cast("double") * F.lit(100.0)
    return weekly.select(
        "week_start",
        "total_campaigns",
        "total_notifications_sent",
        "total_clicks",
        "total_unique_clickers",
        "total_battery_checks",
        (F.col("_ctr_h").cast("double") / denominator).alias("avg_click_through_rate"),
        (F.col("_conv_h").cast("double") / denominator).alias("avg_conversion_rate"),
    ).orderBy(F.col("week_start").desc())


def user_engagement(logs: DataFrame, clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per user in the send log: campaigns received, clicked and acted on, and the last time of each.

    The three inputs are stacked and reduced to one row per (user, campaign)
    in a single aggregation, so nothing fans out and no join is needed. A
    click or check counts only where the user has a log row for the same
    campaign; lock ids are ignored.
    """
    null_ts = F.lit(None).cast("timestamp")
    sent = logs.select(
        "user_id", "campaign_id", F.lit(1).alias("_log"), F.lit(0).alias("_click"), F.lit(0).alias("_act"),
        F.col("sent_at").alias("_sent"), null_ts.alias("_clicked"), null_ts.alias("_checked"),
    )
    clicked = clicks.where(F.col("campaign_id").isNotNull()).select(
        "user_id", "campaign_id", F.lit(0), F.lit(1), F.lit(0), null_ts, F.col("clicked_at"), null_ts,
    )
    acted = actions.where(F.col("campaign_id").isNotNull()).select(
        "user_id", "campaign_id", F.lit(0), F.lit(0), F.lit(1), null_ts, null_ts, F.col("checked_at"),
    )
    per_campaign = (
        sent.unionAll(clicked.toDF(*sent.columns))
        .unionAll(acted.toDF(*sent.columns))
        .groupBy("user_id", "campaign_id")
        .agg(
            F.max("_log").alias("_log"),
            F.max("_click").alias("_click"),
            F.max("_act").alias("_act"),
            F.max("_sent").alias("_sent"),
            F.max("_clicked").alias("_clicked"),
            F.max("_checked").alias("_checked"),
        )
        .where(F.col("_log") == 1)
    )
    counted = F.col("campaign_id").isNotNull()
    return per_campaign.groupBy("user_id").agg(
        F.count("campaign_id").alias("campaigns_received"),
        F.count_if(counted & (F.col("_click") == 1)).alias("campaigns_clicked"),
        F.count_if(counted & (F.col("_act") == 1)).alias("campaigns_acted_upon"),
        F.max("_sent").alias("last_notification_received"),
        F.max(F.when(counted, F.col("_clicked"))).alias("last_click"),
        F.max(F.when(counted, F.col("_checked"))).alias("last_battery_check"),
    )


def engagement_summary(engagement: DataFrame) -> DataFrame:
    """One row: users reached, mean distinct campaigns per user, and who clicked or acted.

    Means and shares round half up to two places exactly; with no users the
    counts are 0 and the means and rates NULL.
    """
    totals = engagement.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("campaigns_received").alias("_recv"),
        F.sum("campaigns_clicked").alias("_clk"),
        F.sum("campaigns_acted_upon").alias("_act"),
        F.count_if(F.col("campaigns_clicked") > 0).alias("users_who_clicked"),
        F.count_if(F.col("campaigns_acted_upon") > 0).alias("users_who_acted"),
    )
    some = F.col("total_users") > 0

    def mean(col: str):
        return F.when(some, hundredths_to_rate(mean_hundredths(col, "total_users")))

    return totals.select(
        "total_users",
        mean("_recv").alias("avg_campaigns_per_user"),
        mean("_clk").alias("avg_clicks_per_user"),
        mean("_act").alias("avg_actions_per_user"),
        "users_who_clicked",
        "users_who_acted",
        F.when(some, pct("users_who_clicked", "total_users")).alias("user_click_rate"),
        F.when(some, pct("users_who_acted", "total_users")).alias("user_action_rate"),
    )


def response_times(actions: DataFrame) -> DataFrame:
    """Per campaign id: mean, least and greatest latency in days and the 1- and 7-day buckets.

    The buckets overlap (<= 1 and <= 7 days); a NULL latency counts only in
    the total. Fastest campaigns first, NULL means last.
    """
    days = F.col("days_after_notification")
    return (
        actions.groupBy("campaign_id")
        .agg(
            F.avg(days).cast("double").alias("avg_response_days"),
            F.min(days).alias("min_response_days"),
            F.max(days).alias("max_response_days"),
            F.count(F.lit(1)).alias("total_responses"),
            F.count_if(days <= 1).alias("same_day_responses"),
            F.count_if(days <= 7).alias("week_responses"),
        )
        .orderBy(F.col("avg_response_days").asc_nulls_last(), F.col("campaign_id").asc_nulls_last())
    )


def campaign_overview(effectiveness: DataFrame) -> DataFrame:
    """All-time totals over all campaigns with pooled rates; zeros when there are none."""
    zero = F.lit(0).cast("bigint")
    totals = effectiveness.agg(
        F.count(F.lit(1)).alias("total_campaigns"),
        F.coalesce(F.sum(F.coalesce("total_sent", zero)), zero).alias("total_sent"),
        F.coalesce(F.sum("total_clicks"), zero).alias("total_clicks"),
        F.coalesce(F.sum("total_battery_checks"), zero).alias("total_actions"),
    )
    return totals.select(
        "*",
        pct("total_clicks", "total_sent").alias("overall_ctr"),
        pct("total_actions", "total_sent").alias("overall_conversion_rate"),
    )


def response_overview(actions: DataFrame) -> DataFrame:
    """One row over the per-campaign response times; no row when there are no actions.

    avg_response_days is the unweighted mean of the campaign means. Each
    campaign mean is the exact fraction sum/count carried as decimal(38,18)
    before the mean is rounded half up to two places.
    """
    days = F.col("days_after_notification")
    per_campaign = actions.groupBy("campaign_id").agg(
        F.sum(days).cast("decimal(20,0)").alias("_sum"),
        F.count(days).cast("decimal(20,0)").alias("_n"),
        F.count(F.lit(1)).alias("_total"),
        F.count_if(days <= 1).alias("_day"),
        F.count_if(days <= 7).alias("_week"),
    )
    per_campaign = per_campaign.withColumn("_mean", F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")))
    overall = per_campaign.agg(
        F.count(F.lit(1)).alias("_campaigns"),
        F.sum("_mean").alias("_mean_sum"),
        F.count("_mean").alias("_means"),
        F.sum("_total").alias("total_responses"),
        F.sum("_day").alias("same_day_responses"),
        F.sum("_week").alias("week_responses"),
    ).where(F.col("_campaigns") > 0)
    mean = F.col("_mean_sum") / F.col("_means").cast("decimal(20,0)")
    return overall.select(
        F.when(F.col("_means") > 0, F.round(mean, 2)).cast("decimal(20,2)").alias("avg_response_days"),
        "total_responses",
        "same_day_responses",
        "week_responses",
        pct("same_day_responses", "total_responses").alias("same_day_pct"),
        pct("week_responses", "total_responses").alias("week_pct"),
    )


def approx_campaign_reach(logs: DataFrame, clicks: DataFrame, actions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct recipients, clickers and checkers per campaign in the send log.

    Theta sketches merge map-side, so the cost does not depend on how many
    users a campaign reaches. They are exact up to 2 ** ``precision`` users;
    beyond, the standard error of 0.8% keeps estimates well inside 5%.
    """
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", precision)).cast("double")
    sent = logs.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        users.alias("est_recipients")
    )
    clk = clicks.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        users.alias("est_clickers")
    )
    act = actions.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        users.alias("est_checkers")
    )
    zero = F.lit(0.0).cast("double")
    return sent.join(clk, "campaign_id", "left").join(act, "campaign_id", "left").select(
        "campaign_id",
        "est_recipients",
        F.coalesce("est_clickers", zero).alias("est_clickers"),
        F.coalesce("est_checkers", zero).alias("est_checkers"),
    )


def sent_count_reconciliation(campaigns: DataFrame, logs: DataFrame) -> DataFrame:
    """Stored sent counter against the send-log rows each campaign actually has."""
    logged = logs.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("logged")
    )
    return (
        campaigns.select("campaign_id", F.col("total_sent").alias("stored_sent"))
        .join(logged, "campaign_id", "left")
        .select(
            "campaign_id",
            "stored_sent",
            F.coalesce("logged", F.lit(0).cast("bigint")).alias("logged"),
            (F.col("stored_sent") - F.coalesce("logged", F.lit(0).cast("bigint"))).alias("gap"),
        )
    )


def campaign_funnel(logs: DataFrame, clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per logged campaign: how many recipients clicked, checked, and checked after clicking.

    recipients = distinct users in the campaign's log rows; clickers and
    checkers = recipients with a click, resp. a battery check, for the same
    campaign; clicked_then_checked = recipients whose latest check is at or
    after their first click; checked_without_click = recipients who checked
    but never clicked. Rates are pct(clickers, recipients) and
    pct(checkers, recipients). Clicks and checks by users who were not sent
    the campaign are left out. Like user engagement, the three tables are
    reduced to one row per (campaign, user) in a single aggregation first.
    """
    null_ts = F.lit(None).cast("timestamp")
    cols = ["campaign_id", "user_id", "_log", "_first_click", "_clicked", "_last_check", "_checked"]
    sent = logs.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "user_id", F.lit(1), null_ts, F.lit(0), null_ts, F.lit(0)
    ).toDF(*cols)
    clicked = clicks.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "user_id", F.lit(0), F.col("clicked_at"), F.lit(1), null_ts, F.lit(0)
    ).toDF(*cols)
    acted = actions.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", "user_id", F.lit(0), null_ts, F.lit(0), F.col("checked_at"), F.lit(1)
    ).toDF(*cols)
    per_user = (
        sent.unionAll(clicked)
        .unionAll(acted)
        .groupBy("campaign_id", "user_id")
        .agg(
            F.max("_log").alias("_log"),
            F.min("_first_click").alias("_first_click"),
            F.max("_clicked").alias("_clicked"),
            F.max("_last_check").alias("_last_check"),
            F.max("_checked").alias("_checked"),
        )
        .where(F.col("_log") == 1)
    )
    clicked_flag = F.col("_clicked") == 1
    checked_flag = F.col("_checked") == 1
    after_click = clicked_flag & checked_flag & (F.col("_last_check") >= F.col("_first_click"))
    funnel = per_user.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count_if(clicked_flag).alias("clickers"),
        F.count_if(checked_flag).alias("checkers"),
        F.count_if(after_click).alias("clicked_then_checked"),
        F.count_if(checked_flag & ~clicked_flag).alias("checked_without_click"),
    )
    return funnel.select(
        "*",
        pct("clickers", "recipients").alias("click_rate"),
        pct("checkers", "recipients").alias("check_rate"),
    )


def repeat_reminders(logs: DataFrame, actions: DataFrame) -> DataFrame:
    """(user, lock) pairs reminded again with no battery check since the previous reminder.

    Sends (log rows with a send time) and checks (actions with a check time)
    of each (user, lock) are ordered in one window; a send is an unheeded
    repeat when an earlier send exists and no check falls after that earlier
    send and at or before this one. One row per pair with at least one
    unheeded repeat: reminders (all sends), repeats_without_check, and the
    first and last send times. The window is partitioned by (user, lock), so
    a user with many locks is spread over many tasks; a single lock receives
    at most one reminder per campaign.
    """
    sends = logs.where(F.col("sent_at").isNotNull()).select(
        "user_id", "lock_id", F.col("sent_at").alias("_t"), F.lit(1).alias("_send")
    )
    checks = actions.where(F.col("checked_at").isNotNull()).select(
        "user_id", "lock_id", F.col("checked_at").alias("_t"), F.lit(0).alias("_send")
    )
    order = Window.partitionBy("user_id", "lock_id").orderBy("_t", "_send")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    events = sends.unionByName(checks).select(
        "*",
        F.max(F.when(F.col("_send") == 0, F.col("_t"))).over(upto).alias("_last_check"),
        F.max(F.when(F.col("_send") == 1, F.col("_t"))).over(before).alias("_prev_send"),
    )
    unheeded = (
        (F.col("_send") == 1)
        & F.col("_prev_send").isNotNull()
        & (F.col("_last_check").isNull() | (F.col("_last_check") <= F.col("_prev_send")))
    )
    per_pair = events.where(F.col("_send") == 1).groupBy("user_id", "lock_id").agg(
        F.count(F.lit(1)).alias("reminders"),
        F.count_if(unheeded).alias("repeats_without_check"),
        F.min("_t").alias("first_sent"),
        F.max("_t").alias("last_sent"),
    )
    return per_pair.where(F.col("repeats_without_check") > 0)


def token_churn(logs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per campaign: send-log rows whose token differs from the current mapping token.

    The current token of a (lock, user) pair is that of its mapping row with
    the latest updated_at (ties: highest mapping_id), found with a window
    partitioned by the pair, which holds only a few rows. Log rows whose
    pair has no mapping are counted as unmapped. Columns: campaign_id,
    logged_rows, stale_token_rows, unmapped_rows, users_with_stale_token.
    """
    latest = Window.partitionBy("lock_id", "user_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("mapping_id").desc_nulls_last()
    )
    current = (
        mapping.select("lock_id", "user_id", "fcm_id", "updated_at", "mapping_id")
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("lock_id", "user_id", F.col("fcm_id").alias("_current"), F.lit(True).alias("_mapped"))
    )
    joined = logs.where(F.col("campaign_id").isNotNull()).select("campaign_id", "user_id", "lock_id", "fcm_id").join(
        current, ["lock_id", "user_id"], "left"
    )
    stale = F.col("_mapped").isNotNull() & ~F.col("fcm_id").eqNullSafe(F.col("_current"))
    return joined.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("logged_rows"),
        F.count_if(stale).alias("stale_token_rows"),
        F.count_if(F.col("_mapped").isNull()).alias("unmapped_rows"),
        F.countDistinct(F.when(stale, F.col("user_id"))).alias("users_with_stale_token"),
    )
