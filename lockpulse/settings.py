"""Run parameters shared by the jobs.

Every parameter can be overridden from the Spark configuration under the
``lockpulse.`` prefix (for example ``--conf lockpulse.asOf=...``), so a
scheduler can submit the same job for any report date.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc


def parse_instant(text: str) -> datetime:
    """Parse an ISO-8601 instant (``Z`` or an offset) into an aware UTC datetime."""
    value = datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class RunSettings:
    """Parameters of a campaign run or report.

    ``as_of`` is the instant the run treats as "now": the reference time of
    the lock-store export being analysed. It has no default: a run that needs
    it fails unless ``lockpulse.asOf`` or the environment variable
    LOCKPULSE_AS_OF gives it. A send records its outcomes
    after every ``wave_batches`` batches of each shard. One batch leaves every
    ``send_pause_s`` seconds over the whole run, shared by ``senders`` tasks.
    """

    as_of: str | None = field(default_factory=lambda: os.environ.get("LOCKPULSE_AS_OF"))
    threshold_days: int = 30
    weeks: int = 8
    batch_size: int = 100
    shards: int = 16
    campaign_id: str = "5d1f0c2e-0000-4000-8000-000000000001"
    base_url: str = "https://track.example.com"
    send_pause_s: float = 1.0
    wave_batches: int = 100
    senders: int = 4

    @property
    def as_of_instant(self) -> datetime:
        if not self.as_of:
            raise ValueError("say when the run takes place: set lockpulse.asOf or LOCKPULSE_AS_OF to an ISO-8601 instant")
        return parse_instant(self.as_of)

    @property
    def stale_cutoff(self) -> datetime:
        """as_of minus threshold_days periods of 24 hours, time of day kept."""
        return self.as_of_instant - timedelta(days=self.threshold_days)

    @property
    def lookback_start(self) -> datetime:
        """Midnight UTC of as_of's date, minus 7 x weeks days."""
        day = self.as_of_instant.replace(hour=0, minute=0, second=0, microsecond=0)
        return day - timedelta(days=7 * self.weeks)

    def validated(self) -> "RunSettings":
        if not isinstance(self.weeks, int) or self.weeks < 0:
            raise ValueError("weeks must be a non-negative integer")
        if not isinstance(self.threshold_days, int) or self.threshold_days < 0:
            raise ValueError("threshold_days must be a non-negative integer")
        if not isinstance(self.batch_size, int) or self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        if not isinstance(self.wave_batches, int) or self.wave_batches < 1:
            raise ValueError("wave_batches must be at least 1")
        if not isinstance(self.senders, int) or self.senders < 1:
            raise ValueError("senders must be at least 1")
        if not isinstance(self.shards, int) or self.shards < 1:
            raise ValueError("shards must be at least 1")
        if self.as_of:
            parse_instant(self.as_of)
        return self

    @classmethod
    def from_conf(cls, spark: SparkSession, **overrides) -> "RunSettings":
        """Defaults, then ``lockpulse.*`` Spark settings, then explicit overrides."""
        base = cls()
        keys = {
            "as_of": ("lockpulse.asOf", str),
            "threshold_days": ("lockpulse.thresholdDays", int),
            "weeks": ("lockpulse.weeks", int),
            "batch_size": ("lockpulse.batchSize", int),
            "shards": ("lockpulse.shards", int),
            "wave_batches": ("lockpulse.waveBatches", int),
            "senders": ("lockpulse.senders", int),
            "campaign_id": ("lockpulse.campaignId", str),
            "base_url": ("lockpulse.baseUrl", str),
            "send_pause_s": ("lockpulse.sendPauseSeconds", float),
        }
        found = {}
        for field, (key, kind) in keys.items():
            raw = spark.conf.get(key, None)
            if raw is not None:
                found[field] = kind(raw)
        found.update(overrides)
        return replace(base, **found).validated()
