"""Writing results out of Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame

# JSON records keep NULL fields and write instants as UTC ISO-8601 with milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write any result as JSON lines, one object per row with its columns in order.

    Each task writes its own part file, so the export is as parallel as the
    result; nothing passes through the driver.
    """
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)
