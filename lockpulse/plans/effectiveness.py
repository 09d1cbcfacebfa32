"""Campaign effectiveness kept up to date from stored counts, so that a refresh reads new clicks and checks only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lockpulse.operators import analytics as ops
from lockpulse.sources.warehouse import RUN, Warehouse

#: Rows of one user in one campaign, counted in the files that ``mark`` stands for.
COUNTS = StructType([
    StructField("campaign_id", StringType()), StructField("user_id", LongType()), StructField("rows", LongType()), StructField("mark", StringType()),
])
#: Tables whose rows are counted.
FACTS = ("notification_clicks", "battery_check_actions")
#: The run under which the counts of a source table are kept.
SOURCE = "source-table"


def counted_rows(warehouse: Warehouse, facts: str) -> DataFrame:
    """Rows of ``facts`` for each run, campaign and user.

    Counts are stored for each run that added rows. Only runs whose files aren't those counted last are read.
    """
    name = f"{facts}_counts"
    now = {run or SOURCE: mark for run, mark in warehouse.contents(facts).items()}
    stored = warehouse.read(name, COUNTS, runs=True)
    known = {(r[0], r[1]) for r in stored.select(RUN, "mark").distinct().collect()}
    new = {run: mark for run, mark in now.items() if (run, mark) not in known}
    if new:
        rows = warehouse.read(facts, runs=True)
        wanted = F.col(RUN).isin([run for run in new if run != SOURCE])
        rows = rows.where((wanted | F.col(RUN).isNull()) if SOURCE in new else wanted).withColumn(RUN, F.coalesce(RUN, F.lit(SOURCE)))
        counts = rows.groupBy(RUN, "campaign_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))
        marks = warehouse.spark.createDataFrame(list(new.items()), f"{RUN} string, mark string")
        warehouse.append(name, counts.join(marks, RUN), F.col(RUN), COUNTS)
        stored = warehouse.read(name, COUNTS, runs=True)
    # runs that are gone, or left without rows, may still have old counts
    current = warehouse.spark.createDataFrame(list(now.items()), f"{RUN} string, mark string")
    return stored.join(current, [RUN, "mark"], "left_semi").drop("mark")


def forget_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Remove users from the stored counts, after their rows have been removed from the tables that were counted."""
    for facts in FACTS:
        counts = warehouse.read(f"{facts}_counts", COUNTS, runs=True)
        if not counts.join(users.select("user_id"), "user_id", "left_semi").isEmpty():
            warehouse.replace(f"{facts}_counts", counts.join(users.select("user_id"), "user_id", "left_anti"), COUNTS)


def totals(counts: DataFrame, rows: str, users: str) -> DataFrame:
    """Rows and distinct users of each campaign."""
    pairs = counts.groupBy("campaign_id", "user_id").agg(F.sum("rows").alias("rows"))
    return pairs.groupBy("campaign_id").agg(F.sum("rows").alias(rows), F.count("user_id").alias(users))


def current_effectiveness(warehouse: Warehouse) -> DataFrame:
    """``campaign_effectiveness`` of all stored rows, from counts brought up to date."""
    clicks, checks = (counted_rows(warehouse, facts) for facts in FACTS)
    clicks, checks = totals(clicks, "total_clicks", "unique_clickers"), totals(checks, "total_actions", "unique_actors")
    return ops.effectiveness_of(warehouse.read("notification_campaigns"), clicks, checks)
