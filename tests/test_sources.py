"""Typed readers: Parquet and JSON lock exports, and JDBC against an in-process Derby database."""

import json
import os
from lockpulse.sources import schemas
from lockpulse.sources.tables import append_jdbc_rows, read_jdbc_table, read_locks
from tests import fixture_tables as fx


def test_jdbc_round_trip(spark):
    url = "jdbc:derby:memory:lockpulse_test;create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_jdbc_rows(fx.logs(spark), url, "notification_logs", driver)
    back = read_jdbc_table(spark, url, "notification_logs", driver, "user_id", 100, 110, 3)
    assert back.rdd.getNumPartitions() == 3
    assert back.schema == schemas.NOTIFICATION_LOGS
    assert back.exceptAll(fx.logs(spark)).count() == 0 and fx.logs(spark).exceptAll(back).count() == 0


def test_both_json_forms_give_the_same_locks(spark, tmp_path):
    """Exports made up for this test: the same items plainly and with typed values."""
    plain = ['{"lock_id": 7, "model": "LX \\"é\\"\\n", "battery_level": 80, "battery_check_timestamp": "2024-01-01"}', '{"lock_id": 9007199254740993, "model": ""}', '{"lock_id": 8, "extra": [1]}']
    typed = [
        '{"Item": {"model": {"S": "LX \\"é\\"\\n"}, "lock_id": {"N": "7"}, "battery_level": {"N": "80"}, "battery_check_timestamp": {"S": "2024-01-01"}}}',
        '{"Item": {"lock_id": {"N": "9007199254740993"}, "model": {"S": ""}, "battery_level": {"NULL": true}}}',
        '{"Item": {"lock_id": {"N": "8"}, "extra": {"L": [{"N": "1"}]}, "battery_level": {"N": "unknown"}}}',
    ]
    rows = []
    for name, lines in (("plain", plain), ("typed", typed)):
        (tmp_path / name).write_text("\n".join(lines))
        rows.append(sorted(map(tuple, read_locks(spark, str(tmp_path / name), "json").collect())))
    assert rows[0] == rows[1]
    assert rows[0][0] == (7, "2024-01-01", 80, 'LX "é"\n', None) and rows[0][2][0] == 9007199254740993
