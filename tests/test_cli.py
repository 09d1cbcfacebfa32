import os

from lockpulse.__main__ import JOBS, main
from lockpulse.plans import analytics


def test_cli_writes_a_job_result(spark, sf001, scratch):
    out = os.path.join(scratch, "funnel")
    main(["campaign_funnel", sf001, "--out", out])
    written = spark.read.parquet(out)
    want = analytics.campaign_funnel(spark, sf001)
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0


def test_cli_knows_the_read_and_write_jobs():
    for name in ("weekly_trends", "integrity_audit", "stream_clicks", "check_columns_users", "orphan_log_users"):
        assert name in JOBS
