"""A small hand-built set of campaign tables with edge cases, used by several tests.

Campaigns A-D, users 101-105 and locks 1-5. Report time 2024-01-31 12:00 UTC,
30-day threshold, 8-week lookback (starting 2023-12-06 00:00).
"""

import datetime as dt
import json

from lockpulse.sources import schemas

A = "aaaaaaaa-0000-4000-8000-00000000000a"
B = "bbbbbbbb-0000-4000-8000-00000000000b"
C = "cccccccc-0000-4000-8000-00000000000c"
D = "dddddddd-0000-4000-8000-00000000000d"

AS_OF = "2024-01-31T12:00:00Z"


def ts(*args):
    return dt.datetime(*args)


def campaigns(spark):
    rows = [
        (A, "battery_reminder", ts(2024, 1, 7, 9), ts(2024, 1, 7, 10), 30, 3, 1, "completed"),
        (B, "battery_reminder", ts(2024, 1, 8, 9), ts(2024, 1, 8, 10), 30, 2, 0, "completed"),
        (C, "battery_reminder", ts(2024, 1, 14, 9), ts(2024, 1, 14, 10), 30, 0, 0, "completed"),
        (D, "battery_reminder", ts(2023, 12, 5, 9), ts(2023, 12, 5, 10), 30, 1, 0, "completed"),
    ]
    return spark.createDataFrame(rows, schemas.NOTIFICATION_CAMPAIGNS)


def logs(spark):
    rows = [
        (1, A, 101, 1, "t101", ts(2024, 1, 7, 9), "sent"),
        (2, A, 101, 2, "t101", ts(2024, 1, 7, 9), "sent"),
        (3, A, 103, 2, "", ts(2024, 1, 7, 9), "sent"),
        (4, B, 101, 1, "t101", ts(2024, 1, 8, 9), "sent"),
        (5, B, 101, 1, "t101", ts(2024, 1, 10, 9), "sent"),
        (6, D, 104, 3, "t104", ts(2023, 12, 5, 9), "sent"),
    ]
    return spark.createDataFrame(rows, schemas.NOTIFICATION_LOGS)


def clicks(spark):
    rows = [
        (11, A, 101, ts(2024, 1, 7, 10), "192.0.2.1", "ua"),
        (12, A, 101, ts(2024, 1, 7, 11), "192.0.2.1", "ua"),
        (13, A, 101, None, None, None),
        (14, A, 105, ts(2024, 1, 7, 12), "192.0.2.5", "ua"),
        (15, C, 101, ts(2024, 1, 14, 10), "192.0.2.1", "ua"),
    ]
    return spark.createDataFrame(rows, schemas.NOTIFICATION_CLICKS)


def check_requests(spark):
    def body(c, u, l):
        return json.dumps({"campaignId": c, "userId": u, "lockId": l})

    rows = [
        (21, body(A, 101, 1), ts(2024, 1, 9, 8, 59, 59)),
        (22, body(A, 101, 2), ts(2024, 1, 15, 8, 59, 59)),
        (23, body(A.upper(), "103", 2.0), ts(2024, 1, 15, 9, 0, 0)),
        (24, body(B, 101, 1), ts(2024, 1, 10, 8, 0, 0)),
        (25, body(B, 101, 1), ts(2024, 1, 10, 10, 0, 0)),
        (26, body(B, 103, 2), ts(2024, 1, 10, 10, 0, 0)),
        (27, body(A, 0, 1), ts(2024, 1, 10, 10, 0, 0)),
        (25, body(B, 101, 1), ts(2024, 1, 10, 10, 0, 0)),
    ]
    return spark.createDataFrame(rows, schemas.CHECK_REQUESTS)


def locks(spark):
    rows = [
        (1, "2023-01-01T00:00:00.000Z", None, None, None),
        (2, "2024-01-01T11:59:59.999Z", None, None, None),
        (3, "2024-01-01T12:00:00.000Z", None, None, None),
        (4, None, None, None, None),
        (5, "2023-06-01", None, None, None),
    ]
    return spark.createDataFrame(rows, schemas.LOCKS)


def mapping(spark):
    rows = [
        (1, 1, 101, "t101", None, None),
        (2, 1, 102, None, None, None),
        (3, 2, 101, "t101", None, None),
        (4, 2, 103, "", None, None),
        (5, 3, 104, "t104", None, None),
        (6, 4, 105, "t105", None, None),
    ]
    return spark.createDataFrame(rows, schemas.LOCK_USER_MAPPING)
