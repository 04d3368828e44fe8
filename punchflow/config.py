"""Run parameters shared by the jobs.

Transforms never read the clock: the run date and the audit timestamp are
always passed in, so a re-run of the same parameters gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Site wall clocks run on Indian Standard Time, UTC+05:30 all year round.
SITE_OFFSET_MINUTES = 330

# Staff codes whose punches go to HR start with one of these characters.
HR_CODE_PREFIXES = ("5", "6", "7")

# Length of the employee code HR receives (badge text may carry a suffix).
HR_CODE_LENGTH = 5

# Activity labels of the field-sales timeline that mark the day boundaries.
DAY_START_ACTIVITY = "Day Start"
DAY_END_ACTIVITY = "Day End (Normal)"

# Name of the cursor row that remembers the last exported punch-log id.
HR_EXPORT_CURSOR = "hr_export_last_id"

# Rows read per device-import run.
IMPORT_PAGE_SIZE = 20000


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one scheduled run.

    run_date      the calendar day the job runs for (``D``)
    run_ts        audit timestamp stamped on written rows, and the fill value
                  for pairs with no time at all
    offset_minutes  site offset subtracted to get stored time
    page_size     device rows read per import run (None: no limit)
    lookback_days number of days re-fetched to catch late activities
    """

    run_date: dt.date
    run_ts: dt.datetime
    offset_minutes: int = SITE_OFFSET_MINUTES
    page_size: int | None = IMPORT_PAGE_SIZE
    lookback_days: int = 3
    hr_prefixes: tuple[str, ...] = field(default=HR_CODE_PREFIXES)
    hr_code_length: int = HR_CODE_LENGTH
    cursor_name: str = HR_EXPORT_CURSOR

    @property
    def run_year(self) -> int:
        return self.run_date.year

    @property
    def run_month(self) -> int:
        return self.run_date.month

    @property
    def month_start(self) -> dt.date:
        return self.run_date.replace(day=1)

    @property
    def yesterday(self) -> dt.date:
        return self.run_date - dt.timedelta(days=1)

    def lookback_dates(self) -> list[dt.date]:
        """The run date and the days before it, oldest first."""
        return [self.run_date - dt.timedelta(days=n) for n in range(self.lookback_days - 1, -1, -1)]

    def with_date(self, run_date: dt.date) -> "RunConfig":
        return replace(self, run_date=run_date)
