"""Data-quality checks standing in for the database's declared constraints.

Parquet enforces no NOT NULL, length, key or foreign-key rule, so these jobs
find the rows that break them. Column rules are evaluated per row in one
projection; key and orphan checks are aggregations and anti-joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockpulse.functions.patterns import is_single_address, is_uuid


@dataclass(frozen=True)
class ColumnRules:
    """Declared column rules of one table."""

    row_key: str
    not_null: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    uuid: tuple[str, ...] = ()
    address: tuple[str, ...] = ()


# Column rules of the six stored tables: NOT NULL columns, VARCHAR limits,
# UUID and INET columns. The row key identifies a row in the findings.
RULES = {
    "users": ColumnRules("user_id", not_null=("user_id",), max_length=(("name", 255), ("email", 255))),
    "lock_user_mapping": ColumnRules("mapping_id", not_null=("lock_id", "user_id"), max_length=(("fcm_id", 255),)),
    "notification_campaigns": ColumnRules(
        "campaign_id",
        not_null=("campaign_type", "threshold_days"),
        max_length=(("campaign_type", 50), ("status", 20)),
        uuid=("campaign_id",),
    ),
    "notification_logs": ColumnRules(
        "id",
        not_null=("user_id", "lock_id", "fcm_id"),
        max_length=(("fcm_id", 255), ("status", 20)),
        uuid=("campaign_id",),
    ),
    "notification_clicks": ColumnRules("id", not_null=("user_id",), uuid=("campaign_id",), address=("ip_address",)),
    "battery_check_actions": ColumnRules("id", not_null=("user_id", "lock_id"), uuid=("campaign_id",)),
}

# Keys that must be unique, per table.
UNIQUE_KEYS = {
    "users": [("user_id",), ("email",)],
    "lock_user_mapping": [("mapping_id",), ("lock_id", "user_id")],
    "notification_campaigns": [("campaign_id",)],
    "notification_logs": [("id",)],
    "notification_clicks": [("id",)],
    "battery_check_actions": [("id",)],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("lock_user_mapping", "user_id", "users", "user_id"),
    ("notification_logs", "user_id", "users", "user_id"),
    ("notification_logs", "campaign_id", "notification_campaigns", "campaign_id"),
    ("notification_clicks", "user_id", "users", "user_id"),
    ("notification_clicks", "campaign_id", "notification_campaigns", "campaign_id"),
    ("battery_check_actions", "user_id", "users", "user_id"),
    ("battery_check_actions", "campaign_id", "notification_campaigns", "campaign_id"),
]


def _finding(column: str, rule: str, broken: Column) -> Column:
    return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _broken_rules(rules: ColumnRules) -> Column:
    """The column rules that a row breaks."""
    checks = [_finding(c, "not_null", F.col(c).isNull()) for c in rules.not_null]
    checks += [_finding(c, "bad_uuid", F.col(c).isNotNull() & ~is_uuid(F.col(c))) for c in rules.uuid]
    checks += [_finding(c, "too_long", F.length(F.col(c)) > n) for c, n in rules.max_length]
    checks += [_finding(c, "bad_address", F.col(c).isNotNull() & ~is_single_address(F.col(c))) for c in rules.address]
    return F.array_compact(F.array(*checks))


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per (row, column, rule) broken: the row key, column_name and rule.

    Lengths count Unicode characters including surrounding white space, and
    a NULL value breaks only not_null.
    """
    rules = RULES[table]
    found = df.select(rules.row_key, F.explode(_broken_rules(rules)).alias("_f"))
    return found.select(rules.row_key, "_f.column_name", "_f.rule")


def check_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """What ``check_columns`` finds in a table, and its orphans under the rule ``orphan``, all in one scan of it.

    Only keys and the rules broken so far, mostly none, travel to the parent tables.
    """
    rules = RULES[table]
    references = [key[1:] for key in FOREIGN_KEYS if key[0] == table]
    out = tables[table].select(rules.row_key, *[column for column, _, _ in references], _broken_rules(rules).alias("_found"))
    for column, parent, parent_column in references:
        known = tables[parent].select(F.col(parent_column).alias("_parent")).dropna().distinct()
        out = out.join(known, F.col(column) == F.col("_parent"), "left")
        orphan = F.array(_finding(column, "orphan", F.col(column).isNotNull() & F.col("_parent").isNull()))
        out = out.withColumn("_found", F.concat("_found", F.array_compact(orphan))).drop("_parent")
    found = out.select(rules.row_key, F.explode("_found").alias("_f"))
    return found.select(rules.row_key, "_f.column_name", "_f.rule")


def duplicate_keys(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values held by more than one row, with ``rows``; NULL keys never collide.

    Grouping uses partial aggregation, so a key repeated millions of times
    still reaches the shuffle as one row per map task.
    """
    keys = list(keys)
    return (
        df.select(*keys)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def orphan_rows(child: DataFrame, child_key: str, row_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row: (row_key, child_key)."""
    parents = parent.select(F.col(parent_key).alias("_parent")).where(F.col("_parent").isNotNull())
    return (
        child.select(row_key, child_key)
        .where(F.col(child_key).isNotNull())
        .join(parents, F.col(child_key) == F.col("_parent"), "left_anti")
    )


def audit_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation as a row: table_name, rule, column_name and the offending key as text."""
    parts = []
    for table, rules in RULES.items():
        found = check_rows(tables, table)
        parts.append(
            found.select(
                F.lit(table).alias("table_name"), "rule", "column_name",
                F.col(rules.row_key).cast("string").alias("row_key"),
            )
        )
    for table, key_sets in UNIQUE_KEYS.items():
        for keys in key_sets:
            dups = duplicate_keys(tables[table], keys)
            parts.append(
                dups.select(
                    F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.lit(",".join(keys)).alias("column_name"),
                    F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("row_key"),
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Violation counts per (table_name, rule, column_name)."""
    return findings.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("violations"))


# Defaults the schema declares for omitted columns.
_DEFAULT_STATUS = {"notification_campaigns": "pending", "notification_logs": "sent"}
_TIME_COLUMN = {
    "notification_campaigns": "created_at",
    "notification_logs": "sent_at",
    "notification_clicks": "clicked_at",
    "battery_check_actions": "checked_at",
}
_ROW_KEY_COLUMNS = {
    "notification_logs": ["campaign_id", "user_id", "lock_id"],
    "notification_clicks": ["campaign_id", "user_id"],
    "battery_check_actions": ["campaign_id", "user_id", "lock_id"],
}


def with_defaults(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Fill columns omitted from incoming rows with the table's declared defaults.

    Only columns absent from ``df`` are added; an explicit NULL stays NULL.
    Timestamps default to ``as_of`` (the job's "now"), counters to 0, status
    to 'pending' (campaigns) or 'sent' (logs), and a missing row id to a
    64-bit hash of the row's key columns, its time and its number among rows
    equal in these, which is stable on rerun.
    """
    from lockpulse.sources.schemas import TABLES

    present = set(df.columns)
    out = df
    time_col = _TIME_COLUMN.get(table)
    if time_col and time_col not in present:
        out = out.withColumn(time_col, F.lit(as_of))
    if table == "notification_campaigns":
        for counter in ("total_sent", "total_failed"):
            if counter not in present:
                out = out.withColumn(counter, F.lit(0).cast("bigint"))
    if table in _DEFAULT_STATUS and "status" not in present:
        out = out.withColumn("status", F.lit(_DEFAULT_STATUS[table]))
    if table in _ROW_KEY_COLUMNS and "id" not in present:
        key = [F.col(c) for c in _ROW_KEY_COLUMNS[table] if c in out.columns] + [F.col(time_col)]
        others = [F.col(f"`{c}`") for c in df.columns if c in TABLES[table].fieldNames()]
        out = out.withColumn("id", F.xxhash64(*key, F.row_number().over(Window.partitionBy(*key).orderBy(*others))))
    schema = TABLES[table]
    return out.select(
        *[F.col(f.name).cast(f.dataType) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
