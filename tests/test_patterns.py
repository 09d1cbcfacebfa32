import datetime as dt

from pyspark.sql import functions as F

from lockpulse.functions.patterns import is_single_address, is_uuid, parse_check_time

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args, tzinfo=UTC).astimezone(UTC).replace(tzinfo=None)


def test_parse_check_time(spark):
    cases = [
        ("2026-01-31T12:00:00.000Z", _utc(2026, 1, 31, 12)),
        (" 2026-01-31T12:00:00Z ", _utc(2026, 1, 31, 12)),
        ("2026-01-31T16:00:00.001+04:00", _utc(2026, 1, 31, 12, 0, 0, 1000)),
        ("2026-01-31T10:00:00-02:00", _utc(2026, 1, 31, 12)),
        ("2026-01-27", _utc(2026, 1, 27)),
        ("2026-01-31T12:00:00.123456Z", _utc(2026, 1, 31, 12, 0, 0, 123456)),
        ("2026-01-31T12:00:00.1234567Z", None),
        ("1764901515967", None),
        ("", None),
        ("unknown", None),
        ("N/A", None),
        ("null", None),
        (None, None),
        ("2026-02-30", None),
        ("2026-02-28T24:00:00Z", None),
        ("2026-01-31 12:00:00Z", None),
        ("2026-01-31T12:00:00", None),
        ("2126-01-31T12:00:00Z", _utc(2126, 1, 31, 12)),
        ("\t2026-01-27\n", _utc(2026, 1, 27)),
    ]
    df = spark.createDataFrame(cases, "s string, want timestamp")
    for row in df.select("s", "want", parse_check_time(F.col("s")).alias("got")).collect():
        assert row.got == row.want, row.s


def test_session_time_zone_does_not_change_parsing(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-01-27",)], "s string")
        micros = df.select(F.unix_micros(parse_check_time(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2026, 1, 27, tzinfo=UTC).timestamp()) * 1_000_000


def test_uuid_and_address_rules(spark):
    rows = [
        ("43a09aac-acfb-4a52-babb-00f757ccf87d", True, "192.0.2.1", True),
        ("43A09AAC-ACFB-4A52-BABB-00F757CCF87D", True, "2001:db8:b44e::1", True),
        ("43a09aac-acfb-4a52-babb-00f757ccf8", False, "::ffff:198.51.100.30", True),
        ("43a09aac-acfb-4a52-babb-00f757ccf87d\n", False, "192.0.2.1, 198.51.100.2", False),
        ("not-a-uuid", False, "256.1.1.1", False),
        ("", False, "192.0.2.1:8080", False),
        ("43a09aac%2Dacfb-4a52-babb-00f757ccf87d", False, " 192.0.2.1", False),
        ("43a09aac-acfb-4a52-babb-00f757ccf87dz", False, "1:2:3:4:5:6:7:8:9", False),
        ("g3a09aac-acfb-4a52-babb-00f757ccf87d", False, "1::2::3", False),
    ]
    df = spark.createDataFrame(rows, "u string, u_ok boolean, a string, a_ok boolean")
    for r in df.select("*", is_uuid(F.col("u")).alias("gu"), is_single_address(F.col("a")).alias("ga")).collect():
        assert r.gu == r.u_ok, r.u
        assert r.ga == r.a_ok, r.a
