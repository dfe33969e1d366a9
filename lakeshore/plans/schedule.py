"""The daily run calendar: which syncs each refresh run sees, and when it runs.

Each source database delivers one sync a day. Run ``d`` happens at
``first_run_ts + d days`` and sees every sync of a system up to
``first_sync[system] + sync_step * d``. A row's *first run* is the earliest run
that sees its sync; that is when the daily pipeline would load it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.schemas import SOURCE_SYSTEM


@dataclass(frozen=True)
class RunSchedule:
    first_run_ts: dt.datetime = dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)
    runs: int = 91
    first_sync: dict[str, int] = field(default_factory=lambda: {"crm": 70001, "erp": 70002})
    sync_step: int = 2

    def run_ts_value(self, run: int) -> dt.datetime:
        return self.first_run_ts + dt.timedelta(days=run)

    def last_sync(self, system: str, run: int) -> int:
        return self.first_sync[system] + self.sync_step * run

    def first_run(self, table: str, sync: Column | str = "_sync_id") -> Column:
        """Index of the first run that sees a row of ``table`` from ``sync``."""
        s = F.col(sync) if isinstance(sync, str) else sync
        first = self.first_sync[SOURCE_SYSTEM[table]]
        return F.greatest(F.lit(0), F.ceil((s - F.lit(first)) / F.lit(self.sync_step))).cast("int")

    def run_ts(self, run: Column | str) -> Column:
        """Start time of run ``run`` as a timestamp."""
        r = F.col(run) if isinstance(run, str) else run
        return F.lit(self.first_run_ts) + F.make_dt_interval(days=r.cast("int"))

    def today(self) -> dt.date:
        """The business date the refresh window ends on (the day after the last run)."""
        return (self.first_run_ts + dt.timedelta(days=self.runs)).date()


DEFAULT_SCHEDULE = RunSchedule()

# Business date used by rules that compare with "today" (birth dates in the
# future, overdue lines, ages).
TODAY = dt.date(2024, 4, 1)
