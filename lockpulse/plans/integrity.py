"""Data-quality and erasure jobs over the six stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockpulse.operators import erasure, integrity as ops
from lockpulse.plans.effectiveness import forget_users
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse

STORED = list(ops.RULES)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in STORED}


def _check(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return ops.check_columns(read_table(spark, root, table), table)

    job.__name__ = f"check_columns_{table}"
    job.__doc__ = f"Rows of {table} that break its column rules: row key, column_name, rule."
    return job


check_columns_users = _check("users")
check_columns_mapping = _check("lock_user_mapping")
check_columns_campaigns = _check("notification_campaigns")
check_columns_logs = _check("notification_logs")
check_columns_clicks = _check("notification_clicks")
check_columns_actions = _check("battery_check_actions")


def _dups(table: str, keys: tuple[str, ...]):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return ops.duplicate_keys(read_table(spark, root, table), keys)

    job.__name__ = f"duplicate_{'_'.join(keys)}_in_{table}"
    job.__doc__ = f"Values of ({', '.join(keys)}) held by more than one {table} row."
    return job


duplicate_user_ids = _dups("users", ("user_id",))
duplicate_emails = _dups("users", ("email",))
duplicate_mappings = _dups("lock_user_mapping", ("lock_id", "user_id"))
duplicate_mapping_ids = _dups("lock_user_mapping", ("mapping_id",))
duplicate_campaign_ids = _dups("notification_campaigns", ("campaign_id",))
duplicate_log_ids = _dups("notification_logs", ("id",))
duplicate_click_ids = _dups("notification_clicks", ("id",))
duplicate_action_ids = _dups("battery_check_actions", ("id",))


def _orphans(child: str, column: str, parent: str):
    row_key = ops.RULES[child].row_key

    def job(spark: SparkSession, root: str) -> DataFrame:
        return ops.orphan_rows(read_table(spark, root, child), column, row_key, read_table(spark, root, parent), column)

    job.__name__ = f"orphan_{child}_{column}"
    job.__doc__ = f"{child} rows whose {column} matches no {parent} row."
    return job


orphan_mapping_users = _orphans("lock_user_mapping", "user_id", "users")
orphan_log_users = _orphans("notification_logs", "user_id", "users")
orphan_log_campaigns = _orphans("notification_logs", "campaign_id", "notification_campaigns")
orphan_click_users = _orphans("notification_clicks", "user_id", "users")
orphan_click_campaigns = _orphans("notification_clicks", "campaign_id", "notification_campaigns")
orphan_action_users = _orphans("battery_check_actions", "user_id", "users")
orphan_action_campaigns = _orphans("battery_check_actions", "campaign_id", "notification_campaigns")


def integrity_audit_job(warehouse: Warehouse) -> DataFrame:
    """Write every violation to a findings table, then count them per table, rule and column."""
    tables = {name: warehouse.read(name) for name in STORED}
    findings = warehouse.save("integrity_findings", ops.audit_findings(tables))
    return ops.summarize_findings(findings)


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality audit of the stored tables, with per-row findings written to a fresh folder."""
    return integrity_audit_job(Warehouse.for_run(spark, root, "integrity-audit"))


ERASED_TABLES = ["users", "lock_user_mapping", "notification_logs", "notification_clicks", "battery_check_actions"]


def _store(warehouse: Warehouse, result: erasure.Erasure, label: str) -> DataFrame:
    """Write the report, then the tables; returns the report.

    The users themselves come last, as the other tables are compared with them. A run that was stopped can be repeated.
    """
    report = warehouse.save(label, result.report)
    for name in sorted(result.tables, key=lambda name: name == "users"):
        warehouse.rewrite(name, result.tables[name], result.changed[name], result.key)
    forget_users(warehouse, report.where("outcome = 'deleted'") if "outcome" in report.columns else report)
    return report


def delete_users_job(warehouse: Warehouse, user_ids: DataFrame, policy: str = "restrict") -> DataFrame:
    """Erase the requested users under ``policy``; return the per-user report.

    Partitions that don't name any of these users aren't written again.
    """
    tables = {name: warehouse.read(name, runs=True) for name in ERASED_TABLES}
    return _store(warehouse, erasure.delete_users(tables, user_ids, policy), f"erasure_{policy}")


def delete_users(spark: SparkSession, root: str, user_ids: DataFrame, policy: str = "restrict") -> DataFrame:
    """Erase users listed in ``user_ids`` (column user_id) into a fresh output folder."""
    return delete_users_job(Warehouse.for_run(spark, root, f"erase-{policy}"), user_ids, policy)


def erase_requested_users_job(warehouse: Warehouse) -> DataFrame:
    """Carry out the queued erasure requests in every table that names users, captured requests included.

    Jobs that take in captures read what is left of them. Partitions that don't name any of these users aren't written
    again.
    """
    tables = {name: warehouse.read(name, runs=True) for name in erasure.NAMING_USERS}
    return _store(warehouse, erasure.erase_everywhere(tables, warehouse.read("erasure_requests")), "erased_users")


def erase_requested_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase the users named in ``erasure_requests`` into a fresh output folder."""
    return erase_requested_users_job(Warehouse.for_run(spark, root, "erase-requested"))
