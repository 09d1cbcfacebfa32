"""Jobs on what follows a reminder, and on keeping the tables fit for the next run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lockpulse.operators import follow_up as ops
from lockpulse.settings import RunSettings
from lockpulse.sources.schemas import TABLES
from lockpulse.sources.tables import read_table
from lockpulse.sources.warehouse import Warehouse, new_run_dir

FACT_TABLES = ("notification_logs", "notification_clicks", "battery_check_actions")
#: Folder column of tables laid out by campaign. Campaign ids themselves stay in the files, as written.
FOLDER = "campaign_folder"


def stale_lock_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign week, locks that stayed stale since the campaign before."""
    names = ("notification_campaigns", "lock_check_history", "locks", "lock_user_mapping")
    return ops.stale_lock_backlog(*[read_table(spark, root, n) for n in names])


def reminder_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, how much more often stale locks were checked when somebody was told."""
    names = ("notification_campaigns", "notification_logs", "lock_check_history", "locks")
    return ops.reminder_lift(*[read_table(spark, root, n) for n in names])


def reminder_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Share of reminders followed by a check, by how many went unanswered before."""
    return ops.reminder_fatigue(read_table(spark, root, "notification_logs"), read_table(spark, root, "lock_check_history"))


def failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why messages failed in each campaign, and how many locks nobody was told about."""
    return ops.failure_reasons(*[read_table(spark, root, n) for n in ("failed_sends", "send_outcomes", "notification_logs")])


def retire_dead_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the mapping table without unregistered push tokens; returns the rows that lost theirs."""
    warehouse = Warehouse.for_run(spark, root, "retire-tokens")
    dead = ops.dead_tokens(*[read_table(spark, root, n) for n in ("send_outcomes", "failed_sends", "notification_logs")])
    as_of = RunSettings.from_conf(spark).as_of_instant
    changed = warehouse.save("mapping", ops.without_tokens(warehouse.read("lock_user_mapping"), dead, as_of))
    warehouse.replace("lock_user_mapping", changed)
    return ops.retired_rows(changed)


def campaign_folder(campaign_id: Column) -> Column:
    """Folder of a campaign: a digest, since folder names can hold neither every text nor tell NULL from ''."""
    return F.coalesce(F.concat(F.lit("c-"), F.md5(campaign_id.cast("binary"))), F.lit("none"))


def write_by_campaign(rows: DataFrame, path: str) -> None:
    """Write a table with one folder for each campaign; large campaigns are spread over several tasks and files."""
    rows.withColumn(FOLDER, campaign_folder(F.col("campaign_id"))).hint("rebalance", FOLDER).write.partitionBy(FOLDER).parquet(path)


def read_by_campaign(spark: SparkSession, path: str, schema: StructType, campaign_id: str | None = None) -> DataFrame:
    """Read what :func:`write_by_campaign` wrote: all of it, or one campaign's rows from their own folder."""
    rows = spark.read.schema(StructType([*schema.fields, StructField(FOLDER, StringType())])).parquet(path)
    if campaign_id is not None:
        folder = spark.range(1).select(campaign_folder(F.lit(campaign_id))).first()[0]
        rows = rows.where((F.col(FOLDER) == folder) & (F.col("campaign_id") == campaign_id))
    return rows.drop(FOLDER)


def layout_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Write the send log, clicks and checks by campaign; returns each campaign's rows as counted in the copies."""
    target = new_run_dir(spark, "by-campaign")
    counts = []
    for name in FACT_TABLES:
        write_by_campaign(read_table(spark, root, name), f"{target}/{name}")
        stored = read_by_campaign(spark, f"{target}/{name}", TABLES[name])
        counts.append(stored.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "campaign_id", "rows"))
    return reduce(DataFrame.unionByName, counts)
