"""Battery-check attribution: validate captured requests, find the send before each.

The lookup is a backward as-of join: for each valid request, the newest send
of the same (campaign, user, lock) with sent_at <= received_at. Spark has no
as-of join, and an equi-join on the key followed by a range filter would
pair every request with every send of its key, which explodes for a hot key.
Instead sends and requests are stacked and ordered by time inside
(key, time bucket) windows, and the newest send of earlier buckets is
carried in from a per-(key, bucket) summary. A hot key is therefore spread
over its time buckets, and no pairs are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockpulse.functions.request_body import parse_bodies
from lockpulse.functions.timefmt import whole_days_between
from lockpulse.sources.warehouse import materialize

NOT_FOUND = "notification_not_found"
_KEYS = ["_cid", "user_id", "lock_id"]
#: So many campaign ids are small enough to be sent to every task.
FEW_CAMPAIGNS = 10_000


def one_per_request(requests: DataFrame) -> DataFrame:
    """Collapse captured copies: rows with the same request_id are one request.

    Copies of a request are identical rows, so a whole-row ``distinct`` keeps
    exactly one per request_id; it runs as a hash aggregation with map-side
    deduplication, where a per-key ``first`` over string columns would need
    a sort-based aggregation.
    """
    return requests.distinct()


def validate_checks(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id: parsed ids or the reject reason, with received_at."""
    return read_checks(one_per_request(requests))


def read_checks(requests: DataFrame) -> DataFrame:
    """Parsed ids or the reject reason, with received_at, of requests of which there are no copies."""
    parsed = parse_bodies(requests.select("request_id", "body", "received_at"))
    return parsed.select("request_id", "campaign_id", "user_id", "lock_id", "reject_reason", "received_at")


def latest_send(requests: DataFrame, sends: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """For each request, the greatest sent_at of its key with sent_at <= received_at, else NULL.

    ``requests``: request_id, campaign_id, user_id, lock_id, received_at.
    ``sends``: campaign_id, user_id, lock_id, sent_at (status ignored, NULL
    times skipped). Campaign ids compare case-insensitively.
    Returns the request columns plus ``sent_at``.

    ``bucket_seconds`` sets how finely a key's timeline is cut: each (key,
    hour) by default is one window partition, and the summary carried across
    buckets has at most one row per (key, bucket) holding a send.
    """
    def bucket(ts: str):
        return F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds)).cast("bigint")

    req = requests.select(
        "request_id", "campaign_id", "user_id", "lock_id", "received_at",
        F.lower("campaign_id").alias("_cid"), bucket("received_at").alias("_b"),
    )
    wanted = req.select(*_KEYS).distinct()
    # Requests mostly name a few recent campaigns; the sends of all others then need not be shuffled.
    named = req.select("_cid").distinct()
    if named.limit(FEW_CAMPAIGNS + 1).count() <= FEW_CAMPAIGNS:
        sends = sends.join(F.broadcast(named), F.lower(sends["campaign_id"]) == named["_cid"], "left_semi")
    # The matching sends feed two branches; stored once, the send log is scanned a single time.
    snd = materialize(
        sends.where(F.col("sent_at").isNotNull() & F.col("campaign_id").isNotNull())
        .select(F.lower("campaign_id").alias("_cid"), "user_id", "lock_id", "sent_at")
        .join(wanted, _KEYS, "left_semi")
        .withColumn("_b", bucket("sent_at"))
    )

    # Newest send inside the request's own bucket, sends ordered before requests at equal times.
    stacked = snd.select(
        *_KEYS, "_b", F.col("sent_at").alias("_t"), F.lit(0).alias("_kind"),
        F.col("sent_at").alias("_sent"), F.lit(None).cast("bigint").alias("request_id"),
    ).unionByName(
        req.select(
            *_KEYS, "_b", F.col("received_at").alias("_t"), F.lit(1).alias("_kind"),
            F.lit(None).cast("timestamp").alias("_sent"), "request_id",
        )
    )
    in_bucket = Window.partitionBy(*_KEYS, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    within = (
        stacked.withColumn("_within", F.max("_sent").over(in_bucket))
        .where(F.col("_kind") == 1)
        .select("request_id", "_within")
    )

    # Newest send of all earlier buckets, from one summary row per (key, bucket).
    per_bucket = snd.groupBy(*_KEYS, "_b").agg(F.max("sent_at").alias("_max"))
    req_buckets = req.select(*_KEYS, "_b").distinct()
    summary = per_bucket.select(*_KEYS, "_b", F.lit(1).alias("_kind"), "_max").unionByName(
        req_buckets.select(*_KEYS, "_b", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp").alias("_max"))
    )
    before = Window.partitionBy(*_KEYS).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        summary.withColumn("_carry", F.max("_max").over(before))
        .where(F.col("_kind") == 0)
        .select(*_KEYS, "_b", "_carry")
    )

    return (
        req.join(within, "request_id", "left")
        .join(carried, [*_KEYS, "_b"], "left")
        .select(
            "request_id", "campaign_id", "user_id", "lock_id", "received_at",
            F.coalesce("_within", "_carry").alias("sent_at"),
        )
    )


def attribute(validated: DataFrame, sends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated requests into (actions, rejects) against a set of sends.

    The validated requests feed three branches (valid, rejected, not found),
    and what the lookup finds feeds two, so both are materialised once.
    """
    validated = materialize(validated)
    valid = validated.where(F.col("reject_reason").isNull())
    found = materialize(latest_send(valid, sends))
    actions = found.where(F.col("sent_at").isNotNull()).select(
        F.col("request_id").alias("id"),
        "campaign_id",
        "user_id",
        "lock_id",
        F.col("received_at").alias("checked_at"),
        whole_days_between("sent_at", "received_at").alias("days_after_notification"),
    )
    rejects = validated.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "reject_reason", "received_at"
    ).unionByName(
        found.where(F.col("sent_at").isNull()).select("request_id", F.lit(NOT_FOUND).alias("reject_reason"), "received_at")
    )
    return actions, rejects


def attribute_checks(requests: DataFrame, logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate captured checks and attribute each to the latest earlier send; returns (actions, rejects)."""
    return attribute(validate_checks(requests), logs)


def latest_notification(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """For each valid request, the newest send of its key at or before it (NULL when none)."""
    valid = materialize(validate_checks(requests)).where(F.col("reject_reason").isNull())
    return latest_send(valid, logs).select("request_id", "sent_at")


def successful_sends(outcomes: DataFrame) -> DataFrame:
    """Provider outcomes that succeeded, in the shape of sends."""
    return outcomes.where(F.col("success")).select("campaign_id", "user_id", "lock_id", "sent_at")
