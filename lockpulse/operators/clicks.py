"""Click ingestion: turn captured click-tracking requests into stored click rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockpulse.functions.patterns import UUID_RE

BAD_PATH = "bad_path"
UNKNOWN_CAMPAIGN = "unknown_campaign"
UNKNOWN_USER = "unknown_user"

_PATH_RE = r"^/track-click/([^/]*)/([^/]*)\z"


def parse_click_path(path):
    """Column expressions (campaign_id, has_user_digits, user_id) for a '/track-click/{campaign}/{user}' path.

    Anything from '?' is dropped, then one trailing '/'; segments are
    percent-decoded; the campaign must be a UUID (returned lower-case) and
    the user is the leading run of ASCII digits ('12abc' gives 12). The
    campaign is NULL when unreadable; user_id is NULL when there are no
    digits or they overflow 64 bits (which then reads as an unknown user).
    """
    no_query = F.substring_index(path, "?", 1)
    stripped = F.regexp_replace(no_query, "/\\z", "")
    shaped = stripped.rlike(_PATH_RE)
    raw_campaign = F.regexp_extract(stripped, _PATH_RE, 1)
    raw_user = F.regexp_extract(stripped, _PATH_RE, 2)
    # A segment with a malformed escape ('%zz') is kept as written rather than dropped.
    campaign_seg = F.coalesce(F.call_function("try_url_decode", raw_campaign), raw_campaign)
    user_seg = F.coalesce(F.call_function("try_url_decode", raw_user), raw_user)
    digits = F.regexp_extract(user_seg, r"^([0-9]+)", 1)
    campaign = F.when(shaped & campaign_seg.rlike(UUID_RE), F.lower(campaign_seg))
    has_digits = shaped & user_seg.isNotNull() & (digits != "")
    return campaign, has_digits, F.when(has_digits, digits.try_cast("bigint"))


def client_address(forwarded_for, remote_address):
    """First hop of X-Forwarded-For, trimmed, else the socket's remote address."""
    hop = F.trim(F.element_at(F.split(forwarded_for, ","), 1))
    return F.when(forwarded_for.isNull() | (hop == ""), remote_address).otherwise(hop)


def ingest_clicks(requests: DataFrame, campaigns: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted click rows and rejected requests (bad_path, unknown_campaign, unknown_user).

    Each request_id counts once.
    """
    return split_clicks(check_clicks(one_click_per_request(requests), campaigns, users))


def check_clicks(requests: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Parsed click requests, of which there are no copies, with the reason to reject them or NULL.

    Campaign and user existence come from left joins against the distinct
    keys of the two tables; a hot user on the request side is split by
    adaptive skew-join handling.
    """
    campaign, has_digits, user = parse_click_path(F.col("path"))
    parsed = requests.select(
        "request_id",
        campaign.alias("campaign_id"),
        has_digits.alias("_digits"),
        user.alias("user_id"),
        client_address(F.col("x_forwarded_for"), F.col("remote_address")).alias("ip_address"),
        "user_agent",
        "received_at",
    )
    known_campaigns = campaigns.select("campaign_id").distinct().withColumn("_campaign_ok", F.lit(True))
    known_users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_user_ok", F.lit(True))
    checked = parsed.join(known_campaigns, "campaign_id", "left").join(known_users, "user_id", "left")
    reason = (
        F.when(F.col("campaign_id").isNull() | ~F.col("_digits"), F.lit(BAD_PATH))
        .when(F.col("_campaign_ok").isNull(), F.lit(UNKNOWN_CAMPAIGN))
        .when(F.col("_user_ok").isNull(), F.lit(UNKNOWN_USER))
    )
    return checked.withColumn("reject_reason", reason).drop("_digits", "_campaign_ok", "_user_ok")


def split_clicks(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checked requests as click rows to store and rejected requests."""
    accepted = checked.where(F.col("reject_reason").isNull()).select(
        F.col("request_id").alias("id"),
        "campaign_id",
        "user_id",
        F.col("received_at").alias("clicked_at"),
        "ip_address",
        "user_agent",
    )
    rejected = checked.where(F.col("reject_reason").isNotNull()).select("request_id", "reject_reason", "received_at")
    return accepted, rejected


def one_click_per_request(requests: DataFrame) -> DataFrame:
    """Collapse captured copies: rows with the same request_id are one request.

    Copies are identical rows, so a whole-row hash ``distinct`` keeps one per
    request_id without a sort-based aggregation.
    """
    return requests.distinct()
