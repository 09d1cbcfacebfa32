"""Typed scans of the stored tables.

A table lives under a root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). Every read applies the table's explicit schema, so
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lockpulse.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_locks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a lock-store export (Parquet or JSON lines) with the fixed lock schema.

    Items are schemaless in the store, so an attribute missing from an item
    or from the whole export reads as NULL. JSON lines may hold an item plainly, as ``{"lock_id": 7}``, or in the store's
    own form, where each value says its type: ``{"Item": {"lock_id": {"N": "7"}, "model": {"S": "LX-100"}}}``.
    """
    locks = TABLES["locks"]
    if fmt == "parquet":
        return spark.read.schema(locks).parquet(path)
    if fmt != "json":
        raise ValueError(f"unsupported lock export format: {fmt}")
    value = StructType([StructField("S", StringType()), StructField("N", StringType())])
    item = StructField(STORED_ITEM, StructType([StructField(f.name, value) for f in locks]))
    rows = spark.read.schema(StructType([*locks.fields, item])).json(path)
    return rows.select([F.coalesce(f.name, _attribute(f)).alias(f.name) for f in locks])


#: Under this name an export in the lock store's own form has each item.
STORED_ITEM = "Item"


def _attribute(field: StructField) -> Column:
    """An attribute of a stored item. Numbers are written as text; what can't be read as one is NULL."""
    value = F.col(f"{STORED_ITEM}.{field.name}")
    if isinstance(field.dataType, StringType):
        return F.coalesce(value["S"], value["N"])
    return F.coalesce(value["N"], value["S"]).try_cast("decimal(38,0)").try_cast(field.dataType)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan one stored table from a database over JDBC, typed to the table's schema.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one query for the whole table.
    Column names match regardless of case (databases may upper-case them);
    a column the database lacks reads as NULL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    raw = reader.load()
    found = {c.lower(): c for c in raw.columns}
    return raw.select(
        [
            (F.col(found[f.name]) if f.name in found else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in TABLES[name].fields
        ]
    )


def append_jdbc_rows(rows: DataFrame, url: str, name: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table over JDBC in partitioned bulk inserts (one batch per task)."""
    columns = [f.name for f in TABLES[name].fields]
    writer = rows.select(*columns).write.format("jdbc").option("url", url).option("dbtable", name).mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
