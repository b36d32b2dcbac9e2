"""One run time, read once, from which every stamp of a batch is derived."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pricesheet.functions import rules


@dataclass(frozen=True)
class RunStamp:
    """The stamps a batch writes: run date, batch id and creation time, all in UTC."""

    run_ts: dt.datetime

    @staticmethod
    def of(run_ts: dt.datetime | str) -> RunStamp:
        """Accept an aware or naive (taken as UTC) datetime, or ISO text such as ``2026-07-15T12:00:00Z``."""
        if isinstance(run_ts, str):
            run_ts = dt.datetime.fromisoformat(run_ts.replace("Z", "+00:00"))
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
        return RunStamp(run_ts.astimezone(dt.timezone.utc))

    @staticmethod
    def now() -> RunStamp:
        return RunStamp(dt.datetime.now(dt.timezone.utc))

    @property
    def quoted_on(self) -> dt.date:
        return self.run_ts.date()

    @property
    def batch_id(self) -> str:
        return rules.BATCH_PREFIX + self.run_ts.strftime("%Y%m%dT%H%M%SZ")

    @property
    def created_at_utc(self) -> str:
        return self.run_ts.replace(tzinfo=None).isoformat() + "Z"
