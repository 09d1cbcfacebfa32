"""What happens to locks and devices after reminders: backlog, effect, fatigue, failures, dead tokens."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockpulse.functions.rates import pct
from lockpulse.functions.timefmt import utc_week_start

DAY_US = 86_400_000_000
#: A reminder counts as followed by checks less than this many days later: a week in whole days.
FOLLOWED_DAYS = 8
UNREGISTERED = "token_unregistered"


def _longs(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<bigint>")


def stale_spans(history: DataFrame, moments: Sequence[int], cutoffs: Sequence[int]) -> DataFrame:
    """Stretches without a check during which a lock was stale at one or more of ``moments``.

    ``moments`` are ascending times in microseconds, one for each campaign run or week. A lock is stale at a moment if
    its latest check by then lies before the cutoff of the same position; a lock without any check isn't. Returns
    lock_id, since (position of the first moment after the check), next_us (the check that ended the stretch, or NULL)
    and stale (positions of the moments).

    Checks between two moments are first reduced to the earliest and latest, so that a lock polled all day
    weighs no more than any other in the window that follows.
    """
    count = len(moments)
    at, limits = _longs(moments), _longs(cutoffs)
    checks = history.where(F.col("checked_at").isNotNull()).select("lock_id", F.unix_micros("checked_at").alias("_us"))
    reduced = (
        checks.withColumn("since", F.size(F.filter(at, lambda t: t < F.col("_us"))))
        .groupBy("lock_id", "since")
        .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    )
    by_lock = Window.partitionBy("lock_id").orderBy("since")
    spans = reduced.select(
        "lock_id", "since", "_last",
        F.lead("since", 1, count).over(by_lock).alias("_end"),
        F.lead("_first").over(by_lock).alias("next_us"),
    ).where(F.col("since") < count)
    stale = F.filter(F.sequence("since", F.col("_end") - 1), lambda i: F.col("_last") < F.get(limits, i))
    return spans.select("lock_id", "since", "_last", "next_us", stale.alias("stale")).where(F.size("stale") > 0)


def stale_lock_backlog(campaigns: DataFrame, history: DataFrame, locks: DataFrame, mapping: DataFrame, days: int = 30) -> DataFrame:
    """Per campaign week: stale locks, those stale since the campaign week before, and how many of these have no device.

    A week is judged at its last campaign's start. Only these starts, one for each week, are read on the driver.
    """
    weeks = (
        campaigns.where(F.col("created_at").isNotNull())
        .groupBy(F.unix_seconds(utc_week_start("created_at")).alias("week"))
        .agg(F.max(F.unix_micros("created_at")).alias("at"))
        .orderBy("at")
        .collect()
    )
    cutoffs = [w["at"] - days * DAY_US for w in weeks]
    spans = stale_spans(history.join(locks.select("lock_id"), "lock_id", "left_semi"), [w["at"] for w in weeks], cutoffs)
    reachable = mapping.where(F.col("fcm_id").isNotNull()).select("lock_id").distinct().withColumn("_reachable", F.lit(True))
    each = spans.join(reachable, "lock_id", "left").select("since", "_last", "_reachable", F.explode("stale").alias("position"))
    still = (F.col("position") > F.col("since")) & (F.col("_last") < F.get(_longs(cutoffs), F.col("position") - 1))
    counts = each.groupBy("position").agg(
        F.count(F.lit(1)).alias("stale_locks"),
        F.count_if(still).alias("still_stale"),
        F.count_if(still & F.col("_reachable").isNull()).alias("still_stale_unreachable"),
    )
    names = campaigns.sparkSession.createDataFrame([(i, w["week"]) for i, w in enumerate(weeks)], "position int, week bigint")
    return names.join(counts, "position", "left").select(
        F.timestamp_seconds("week").alias("week_start"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("stale_locks", "still_stale", "still_stale_unreachable")],
    )


def reminder_lift(campaigns: DataFrame, logs: DataFrame, history: DataFrame, locks: DataFrame) -> DataFrame:
    """Per campaign: share of stale locks checked within a week, with and without a reminder, and the difference.

    The campaigns' start times and thresholds, one row for each run, are read on the driver.
    """
    runs = (
        campaigns.where(F.col("created_at").isNotNull())
        .select("campaign_id", F.unix_micros("created_at").alias("at"), F.col("threshold_days").cast("bigint").alias("days"))
        .orderBy("at", "campaign_id")
        .collect()
    )
    # Without a threshold nothing is stale: no check lies before the least cutoff.
    cutoffs = [-(1 << 63) if r["days"] is None else r["at"] - r["days"] * DAY_US for r in runs]
    spans = stale_spans(history.join(locks.select("lock_id"), "lock_id", "left_semi"), [r["at"] for r in runs], cutoffs)
    names = campaigns.sparkSession.createDataFrame(
        [(i, r["campaign_id"], r["at"]) for i, r in enumerate(runs)], "position int, campaign_id string, _at bigint"
    )
    told = logs.select("campaign_id", "lock_id").distinct().withColumn("_told", F.lit(True))
    stale = (
        spans.select("lock_id", "next_us", F.explode("stale").alias("position"))
        .join(names, "position")
        .join(told, ["campaign_id", "lock_id"], "left")
    )
    was_told = F.col("_told").isNotNull()
    checked = F.coalesce(F.col("next_us") < F.col("_at") + F.lit(FOLLOWED_DAYS * DAY_US), F.lit(False))
    counts = stale.groupBy("position").agg(
        F.count_if(was_told).alias("told_locks"),
        F.count_if(was_told & checked).alias("told_checked"),
        F.count_if(~was_told).alias("untold_locks"),
        F.count_if(~was_told & checked).alias("untold_checked"),
    )
    columns = ["told_locks", "told_checked", "untold_locks", "untold_checked"]
    full = names.join(counts, "position", "left").select(
        "campaign_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in columns]
    )
    rated = full.withColumn("told_rate", pct("told_checked", "told_locks")).withColumn(
        "untold_rate", pct("untold_checked", "untold_locks")
    )
    both = (F.col("told_locks") > 0) & (F.col("untold_locks") > 0)
    return rated.withColumn("lift", F.when(both, F.col("told_rate") - F.col("untold_rate")).cast("decimal(20,2)"))


def reminder_fatigue(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Share of reminders followed by a check within a week, by how many to the same user went unanswered before.

    Reminders and checks of a lock are put in one order of time, which gives each reminder the check before and after
    it. Reminders to one user with the same check before them are those that it left unanswered.
    """
    sent = logs.where(F.col("sent_at").isNotNull()).select(
        "lock_id", "user_id", F.unix_micros("sent_at").alias("_us"), F.lit(None).cast("bigint").alias("_check")
    )
    checks = (
        history.where(F.col("checked_at").isNotNull())
        .select("lock_id", F.unix_micros("checked_at").alias("_us"))
        .distinct()
        .select("lock_id", F.lit(None).cast("bigint").alias("user_id"), "_us", F.col("_us").alias("_check"))
    )
    lock = Window.partitionBy("lock_id")
    before = lock.orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = lock.orderBy(-F.col("_us")).rangeBetween(Window.unboundedPreceding, -1)
    placed = (
        sent.unionByName(checks)
        .select("lock_id", "user_id", "_us", "_check", F.max("_check").over(before).alias("_before"), F.min("_check").over(after).alias("_after"))
        .where(F.col("_check").isNull())
    )
    unanswered = F.rank().over(Window.partitionBy("lock_id", "user_id", "_before").orderBy("_us")) - 1
    followed = F.coalesce(F.col("_after") < F.col("_us") + F.lit(FOLLOWED_DAYS * DAY_US), F.lit(False))
    return (
        placed.select(unanswered.cast("bigint").alias("unanswered"), followed.alias("_followed"))
        .groupBy("unanswered")
        .agg(F.count(F.lit(1)).alias("reminders"), F.count_if("_followed").alias("followed"))
        .withColumn("followed_rate", pct("followed", "reminders"))
    )


def failure_reasons(failed: DataFrame, outcomes: DataFrame, logs: DataFrame) -> DataFrame:
    """Per campaign and reason: failed messages, users and locks behind them, and locks that nobody was told about."""
    columns = ["campaign_id", "user_id", "lock_id", "error"]
    text = F.lower(F.substring_index("error", ":", 1))
    failures = failed.select(*columns).unionByName(outcomes.where(~F.col("success")).select(*columns)).select(
        "campaign_id", "user_id", "lock_id", F.when(text != "", text).otherwise("unknown").alias("reason")
    )
    told = (
        logs.select("campaign_id", "lock_id")
        .unionByName(outcomes.where("success").select("campaign_id", "lock_id"))
        .where(F.col("campaign_id").isNotNull())
        .distinct()
        .withColumn("_told", F.lit(True))
    )
    by_lock = failures.groupBy("campaign_id", "reason", "lock_id").agg(F.count(F.lit(1)).alias("_failures"))
    locks = by_lock.join(told, ["campaign_id", "lock_id"], "left").groupBy("campaign_id", "reason").agg(
        F.sum("_failures").alias("failures"), F.count(F.lit(1)).alias("locks"), F.count_if(F.col("_told").isNull()).alias("_untold")
    )
    users = failures.groupBy("campaign_id", "reason", "user_id").agg(F.lit(1)).groupBy(
        F.col("campaign_id").alias("_campaign"), F.col("reason").alias("_reason")
    ).agg(F.count(F.lit(1)).alias("users"))
    return locks.join(users, F.col("campaign_id").eqNullSafe(F.col("_campaign")) & (F.col("reason") == F.col("_reason"))).select(
        "campaign_id", "reason", "failures", "users", "locks",
        F.when(F.col("campaign_id").isNotNull(), F.col("_untold")).alias("untold_locks"),
    )


def dead_tokens(outcomes: DataFrame, failed: DataFrame, logs: DataFrame) -> DataFrame:
    """Push tokens reported as unregistered to which no message was accepted since."""
    reported = F.coalesce(F.lower("error") == UNREGISTERED, F.lit(False))
    none, no = F.lit(None).cast("timestamp"), F.lit(False)
    facts = (
        outcomes.where(F.col("success") | reported).select("fcm_id", F.col("success").alias("_ok"), reported.alias("_open"), none.alias("_failed"), none.alias("_sent"))
        .unionByName(failed.where(reported & F.col("failed_at").isNotNull()).select("fcm_id", no.alias("_ok"), no.alias("_open"), F.col("failed_at").alias("_failed"), none.alias("_sent")))
        .unionByName(logs.select("fcm_id", no.alias("_ok"), no.alias("_open"), none.alias("_failed"), F.col("sent_at").alias("_sent")))
    )
    tokens = facts.where(F.col("fcm_id").isNotNull()).groupBy("fcm_id").agg(
        F.bool_or("_ok").alias("_ok"), F.bool_or("_open").alias("_open"), F.max("_failed").alias("_failed"), F.max("_sent").alias("_sent")
    )
    since = F.coalesce(F.col("_sent") > F.col("_failed"), F.lit(False))
    return tokens.where(~F.col("_ok") & (F.col("_open") | (F.col("_failed").isNotNull() & ~since))).select("fcm_id")


def without_tokens(mapping: DataFrame, dead: DataFrame, as_of: datetime) -> DataFrame:
    """The mapping table with ``dead`` tokens set to NULL; ``retired_token`` holds what a changed row had before."""
    marked = mapping.join(dead.select("fcm_id", F.lit(True).alias("_dead")), "fcm_id", "left")
    gone = F.col("_dead").isNotNull()
    return marked.select(
        *[c for c in mapping.columns if c not in ("fcm_id", "updated_at")],
        F.when(~gone, F.col("fcm_id")).alias("fcm_id"),
        F.when(gone, F.lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(gone, F.col("fcm_id")).alias("retired_token"),
    )


def retired_rows(mapping: DataFrame) -> DataFrame:
    """Rows that :func:`without_tokens` changed, and whether somebody can still be told about their lock."""
    reachable = mapping.groupBy("lock_id").agg(F.bool_or(F.col("fcm_id").isNotNull()).alias("lock_reachable"))
    return mapping.where(F.col("retired_token").isNotNull()).join(reachable, "lock_id").select(
        "mapping_id", "lock_id", "user_id", F.col("retired_token").alias("fcm_id"), "lock_reachable"
    )
