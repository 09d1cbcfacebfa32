"""Numbering that keeps every row, and jobs that run again after new data has arrived."""

from pathlib import Path

from pyspark.sql import functions as F

from lockpulse.functions.ordinal import with_ordinal
from lockpulse.plans.attribution import attribute_checks_job
from lockpulse.plans.clicks import ingest_clicks_job
from lockpulse.sources.warehouse import Warehouse


def test_ordinal_keeps_rows_when_bounds_are_sampled(spark):
    names = ("spark.sql.execution.rangeExchange.sampleSizePerPartition", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "1")
    spark.conf.set(names[1], "false")
    try:
        rows = spark.range(20_000, numPartitions=7).select("id", (F.col("id") % 3).alias("g"), F.sha1(F.col("id").cast("string")).alias("carried"))
        got = with_ordinal(rows, [F.col("id").asc()], ["g"]).toPandas()
    finally:
        for n, v in zip(names, before):
            spark.conf.set(n, v)
    assert len(got) == 20_000
    assert (got["ordinal"] == got["id"] // 3 + 1).all()


def _grown(spark, data_dir, tmp_path, table, job, stored):
    """Run ``job`` over half of a capture, then over all of it, then once more."""
    root = tmp_path / "tables"
    root.mkdir()
    for file in Path(data_dir, "sf0.001").glob("*.parquet"):
        if file.stem != table:
            (root / file.name).symlink_to(file)
    whole = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    whole.where("xxhash64(request_id) % 2 = 0").write.parquet(f"{root}/{table}.parquet")
    warehouse = Warehouse(spark, str(root), str(tmp_path / "out"))
    first = job(warehouse).count()
    whole.where("xxhash64(request_id) % 2 <> 0").write.mode("append").parquet(f"{root}/{table}.parquet")
    second = job(warehouse)
    job(warehouse)
    kept = [r.id for r in warehouse.read_appended(stored, "").select("id").collect()]
    assert 0 < first < second.count()
    assert sorted(kept) == sorted(r.id for r in second.select("id").collect())


def test_new_click_captures_are_stored_once(spark, data_dir, tmp_path):
    _grown(spark, data_dir, tmp_path, "click_requests", ingest_clicks_job, "notification_clicks")


def test_new_check_captures_are_stored_once(spark, data_dir, tmp_path):
    _grown(spark, data_dir, tmp_path, "check_requests", attribute_checks_job, "battery_check_actions")
