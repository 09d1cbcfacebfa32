"""Time arithmetic that does not depend on the session time zone.

Week starts and day counts are computed from epoch seconds, so a job gives
the same UTC result whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockpulse.functions.rates import idiv

_DAY_S = 86400
_DAY_MS = 86_400_000


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / F.lit(_DAY_S)).cast("bigint")


def utc_week_start(ts) -> Column:
    """Monday 00:00 UTC of the calendar week holding ``ts`` (1970-01-01 was a Thursday)."""
    day = utc_day_number(ts)
    monday = day - F.pmod(day + F.lit(3), F.lit(7))
    return F.timestamp_seconds(monday * F.lit(_DAY_S))


def utc_date_text(ts) -> Column:
    """'YYYY-MM-DD' of a timestamp's UTC date."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int")).cast("string")


def daily_run(job: str, ts: str) -> Column:
    """The name of a job's run for the UTC date of ``ts``."""
    return F.concat(F.lit(f"{job}-"), F.coalesce(utc_date_text(ts), F.lit("undated")))


def whole_days_between(earlier, later) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, both truncated to milliseconds."""
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l = F.col(later) if isinstance(later, str) else later
    return idiv(F.unix_millis(l) - F.unix_millis(e), F.lit(_DAY_MS)).cast("int")
