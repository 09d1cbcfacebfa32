"""Erasing users and the rows that name them.

A delete is a set of left-anti joins against the requested user ids, and
only the parts of a table that name one of them need to be written again.
The three policies follow the possible foreign-key actions on clicks:
``restrict`` refuses users who have clicks, ``cascade`` removes their clicks
too, and ``set_null`` keeps their clicks with the user detached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockpulse.functions.request_body import read_ids
from lockpulse.operators.clicks import parse_click_path

POLICIES = ("restrict", "cascade", "set_null")


@dataclass
class Erasure:
    """Per-user outcome, each affected table as it shall be, and those of its present rows that change or go.

    ``key`` is the column of the tables that names the user.
    """

    report: DataFrame
    tables: dict[str, DataFrame]
    changed: dict[str, DataFrame]
    key: str


def _count_by_user(df: DataFrame, requested: DataFrame, name: str) -> DataFrame:
    return df.join(requested, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def delete_users(tables: dict[str, DataFrame], user_ids: DataFrame, policy: str = "restrict") -> Erasure:
    """Remove the requested users under a click policy; returns the report and new tables.

    ``tables`` holds users, lock_user_mapping, notification_logs,
    notification_clicks and battery_check_actions. Only requested ids that
    exist in users are reported. Campaign counters are never changed.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    users = tables["users"]
    requested = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    present = requested.join(users, "user_id", "left_semi")
    clicks = tables["notification_clicks"]
    click_counts = _count_by_user(clicks, present, "_clicks")
    if policy == "restrict":
        blocked = click_counts.select("user_id")
        deleting = present.join(blocked, "user_id", "left_anti")
    else:
        blocked = None
        deleting = present

    removed = {
        "mappings_removed": _count_by_user(tables["lock_user_mapping"], deleting, "mappings_removed"),
        "logs_removed": _count_by_user(tables["notification_logs"], deleting, "logs_removed"),
        "actions_removed": _count_by_user(tables["battery_check_actions"], deleting, "actions_removed"),
    }
    report = present
    for frame in removed.values():
        report = report.join(frame, "user_id", "left")
    report = report.join(click_counts, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    counts = {name: F.coalesce(name, zero).alias(name) for name in removed}
    clicks_n = F.coalesce("_clicks", zero)
    if policy == "restrict":
        is_blocked = clicks_n > 0
        report = report.select(
            "user_id",
            F.when(is_blocked, F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
            *[F.when(is_blocked, zero).otherwise(F.coalesce(n, zero)).alias(n) for n in removed],
        )
    elif policy == "cascade":
        report = report.select(
            "user_id", counts["mappings_removed"], counts["logs_removed"], clicks_n.alias("clicks_removed"),
            counts["actions_removed"],
        )
    else:
        report = report.select("user_id", *counts.values(), clicks_n.alias("clicks_detached"))

    new_tables = {
        "users": users.join(deleting, "user_id", "left_anti"),
        "lock_user_mapping": tables["lock_user_mapping"].join(deleting, "user_id", "left_anti"),
        "notification_logs": tables["notification_logs"].join(deleting, "user_id", "left_anti"),
        "battery_check_actions": tables["battery_check_actions"].join(deleting, "user_id", "left_anti"),
    }
    if policy == "cascade":
        new_tables["notification_clicks"] = clicks.join(deleting, "user_id", "left_anti")
    elif policy == "set_null":
        gone = deleting.select(F.col("user_id").alias("_gone"), F.lit(True).alias("_hit"))
        detached = clicks.join(gone, F.col("user_id") == F.col("_gone"), "left")
        new_tables["notification_clicks"] = detached.select(
            *[
                F.when(F.col("_hit").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("user_id")).alias("user_id")
                if c == "user_id" else F.col(c)
                for c in clicks.columns
            ]
        )
    changed = {name: tables[name].join(deleting, "user_id", "left_semi") for name in new_tables}
    return Erasure(report, new_tables, changed, "user_id")


#: Tables that name a user, and what a report calls their rows.
NAMING_USERS = {
    "users": "profiles",
    "lock_user_mapping": "mappings",
    "notification_logs": "logs",
    "notification_clicks": "clicks",
    "battery_check_actions": "actions",
    "send_outcomes": "outcomes",
    "failed_sends": "failures",
    "click_requests": "click_captures",
    "check_requests": "check_captures",
}


def with_named_user(table: str, rows: DataFrame) -> DataFrame:
    """Rows with ``_named``, the user whom each names; captured requests are read for it, whatever else is wrong in them."""
    if table == "click_requests":
        return rows.withColumn("_named", parse_click_path(F.col("path"))[2])
    if table == "check_requests":
        read = read_ids(rows.withColumn("_body", F.col("body")), "_body")
        return read.select(*rows.columns, F.col("_user").alias("_named"))
    return rows.withColumn("_named", F.col("user_id"))


def erase_everywhere(tables: dict[str, DataFrame], requests: DataFrame) -> Erasure:
    """Remove every row that names a requested user; one report row for each requested user, known or not.

    All removed rows are counted in one aggregation over the user ids alone.
    """
    requested = requests.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("requested_at").alias("requested_at"))
    gone = requested.select(F.col("user_id").alias("_named"))
    named = {name: with_named_user(name, rows) for name, rows in tables.items()}
    stacked = None
    for name, rows in named.items():
        ids = rows.select("_named", F.lit(name).alias("_table"))
        stacked = ids if stacked is None else stacked.unionByName(ids)
    counts = stacked.join(gone, "_named", "left_semi").groupBy(F.col("_named").alias("user_id")).agg(
        *[F.count_if(F.col("_table") == name).alias(NAMING_USERS[name]) for name in named]
    )
    zero = F.lit(0).cast("bigint")
    report = requested.join(counts, "user_id", "left").select(
        "user_id", "requested_at", *[F.coalesce(NAMING_USERS[name], zero).alias(NAMING_USERS[name]) for name in named]
    )
    left, changed = ({n: rows.join(gone, "_named", kind) for n, rows in named.items()} for kind in ("left_anti", "left_semi"))
    return Erasure(report, left, changed, "_named")
