"""Explicit schemas of the stored tables and raw captures.

Reading with a fixed schema means no inference pass over the data, a stable
result type whatever the files hold, and NULL for an attribute a file lacks.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LOCKS = _struct(
    ("lock_id", _L),
    ("battery_check_timestamp", _S),
    ("battery_level", _I),
    ("model", _S),
    ("firmware_version", _S),
)

USERS = _struct(("user_id", _L), ("name", _S), ("email", _S), ("created_at", _TS))

LOCK_USER_MAPPING = _struct(
    ("mapping_id", _L),
    ("lock_id", _L),
    ("user_id", _L),
    ("fcm_id", _S),
    ("created_at", _TS),
    ("updated_at", _TS),
)

NOTIFICATION_CAMPAIGNS = _struct(
    ("campaign_id", _S),
    ("campaign_type", _S),
    ("created_at", _TS),
    ("completed_at", _TS),
    ("threshold_days", _I),
    ("total_sent", _L),
    ("total_failed", _L),
    ("status", _S),
)

NOTIFICATION_LOGS = _struct(
    ("id", _L),
    ("campaign_id", _S),
    ("user_id", _L),
    ("lock_id", _L),
    ("fcm_id", _S),
    ("sent_at", _TS),
    ("status", _S),
)

NOTIFICATION_CLICKS = _struct(
    ("id", _L),
    ("campaign_id", _S),
    ("user_id", _L),
    ("clicked_at", _TS),
    ("ip_address", _S),
    ("user_agent", _S),
)

BATTERY_CHECK_ACTIONS = _struct(
    ("id", _L),
    ("campaign_id", _S),
    ("user_id", _L),
    ("lock_id", _L),
    ("checked_at", _TS),
    ("days_after_notification", _I),
)

CLICK_REQUESTS = _struct(
    ("request_id", _L),
    ("path", _S),
    ("x_forwarded_for", _S),
    ("remote_address", _S),
    ("user_agent", _S),
    ("received_at", _TS),
)

CHECK_REQUESTS = _struct(("request_id", _L), ("body", _S), ("received_at", _TS))

SEND_OUTCOMES = _struct(
    ("outcome_id", _L),
    ("campaign_id", _S),
    ("user_id", _L),
    ("lock_id", _L),
    ("fcm_id", _S),
    ("batch_no", _I),
    ("success", T.BooleanType()),
    ("error", _S),
    ("sent_at", _TS),
)

FAILED_SENDS = _struct(
    ("failure_id", _L),
    ("campaign_id", _S),
    ("user_id", _L),
    ("lock_id", _L),
    ("fcm_id", _S),
    ("error", _S),
    ("failed_at", _TS),
)

LOCK_CHECK_HISTORY = _struct(("check_id", _L), ("lock_id", _L), ("checked_at", _TS))

RECORDED_DELIVERIES = _struct(
    ("campaign_id", _S),
    ("total_sent", _L),
    ("total_failed", _L),
    ("logged_rows", _L),
    ("status", _S),
    ("completed_at", _TS),
)

FINISHED_CAMPAIGNS = _struct(
    ("campaign_id", _S),
    ("sent_before", _L),
    ("failed_before", _L),
    ("sent_now", _L),
    ("total_sent", _L),
    ("total_failed", _L),
    ("status", _S),
    ("completed_at", _TS),
)

ERASURE_REQUESTS = _struct(("request_id", _L), ("user_id", _L), ("requested_at", _TS))

QUARANTINE = _struct(("request_id", _L), ("reject_reason", _S), ("received_at", _TS))

TABLES = {
    "locks": LOCKS,
    "users": USERS,
    "lock_user_mapping": LOCK_USER_MAPPING,
    "notification_campaigns": NOTIFICATION_CAMPAIGNS,
    "notification_logs": NOTIFICATION_LOGS,
    "notification_clicks": NOTIFICATION_CLICKS,
    "battery_check_actions": BATTERY_CHECK_ACTIONS,
    "click_requests": CLICK_REQUESTS,
    "check_requests": CHECK_REQUESTS,
    "send_outcomes": SEND_OUTCOMES,
    "failed_sends": FAILED_SENDS,
    "lock_check_history": LOCK_CHECK_HISTORY,
    "recorded_deliveries": RECORDED_DELIVERIES,
    "finished_campaigns": FINISHED_CAMPAIGNS,
    "erasure_requests": ERASURE_REQUESTS,
    "click_quarantine": QUARANTINE,
    "check_quarantine": QUARANTINE,
}
