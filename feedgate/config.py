"""Run parameters shared by the import jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(dt: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of session zone."""
    return F.to_timestamp(F.lit(dt.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


@dataclass(frozen=True)
class Clock:
    """The "now" of a run and the length of the recency window of lookups.

    Lookups count a party or an existing lead only when it was created
    strictly after ``as_of - days``.
    """

    as_of: datetime = datetime(2026, 12, 31, tzinfo=timezone.utc)
    days: int = 100

    @property
    def window_start(self) -> datetime:
        return self.as_of - timedelta(days=self.days)

    def recent(self, col: str | Column) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        return c > instant(self.window_start)


@dataclass(frozen=True)
class Audit:
    """Constant audit columns stamped on every loaded row."""

    user: str = "GS1"
    at: datetime = datetime(2006, 1, 1, tzinfo=timezone.utc)

    def columns(self) -> list[Column]:
        ts = instant(self.at)
        return [
            ts.alias("CREATION_DATE"),
            ts.alias("LAST_UPDATE_DATE"),
            F.lit(self.user).alias("CREATED_BY"),
            F.lit(self.user).alias("LAST_UPDATED_BY"),
        ]


DEFAULT_CLOCK = Clock()
FULL_IMPORT_AUDIT = Audit("GS1")
SIMPLE_IMPORT_AUDIT = Audit("GS")
