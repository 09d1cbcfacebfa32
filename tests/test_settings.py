import datetime as dt

import pytest

from lockpulse.settings import RunSettings


def test_settings_from_spark_conf(spark):
    keys = {"lockpulse.asOf": "2024-01-31T14:00:00+02:00", "lockpulse.thresholdDays": "7", "lockpulse.weeks": "2"}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        s = RunSettings.from_conf(spark, batch_size=50)
    finally:
        for k in keys:
            spark.conf.unset(k)
    assert s.as_of_instant == dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    assert s.stale_cutoff == dt.datetime(2024, 1, 24, 12, tzinfo=dt.timezone.utc)
    assert s.lookback_start == dt.datetime(2024, 1, 17, tzinfo=dt.timezone.utc)
    assert (s.threshold_days, s.weeks, s.batch_size) == (7, 2, 50)


def test_invalid_settings_are_refused():
    for bad in ({"weeks": -1}, {"threshold_days": -3}, {"shards": 0}, {"as_of": "yesterday"}):
        with pytest.raises(ValueError):
            RunSettings(**bad).validated()


def test_a_run_without_a_time_is_refused(spark, monkeypatch):
    monkeypatch.delenv("LOCKPULSE_AS_OF")
    assert RunSettings.from_conf(spark).threshold_days == 30
    with pytest.raises(ValueError, match="lockpulse.asOf"):
        RunSettings.from_conf(spark).stale_cutoff
