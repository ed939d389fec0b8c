"""Business constants of the staff, timesheet and payroll rules.

Two rule sets exist because the written requirements and the implemented
routines disagree in a few places.  ``CODED`` reproduces what the routines
compute and is the default; ``STATED`` follows the requirement text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Immutable bundle of every constant the jobs use."""

    # "coded" = what the routines compute, "stated" = what the requirements say.
    rules: str = "coded"
    # Lowest hourly rate a rate change may leave.
    min_rate: int = 500
    # Extra indexation points for people paid below the mean.
    below_mean_extra: int = 2
    # Share of saved hours paid as bonus: 3/4 as stated; as coded the share
    # is stored in an integer variable and becomes 1.
    bonus_share_num: int = 1
    bonus_share_den: int = 1
    # Largest bonus per participant, in hours.
    bonus_cap: int = 16
    # Hours allowed in one time entry, inclusive.
    min_entry_hours: int = 1
    max_entry_hours: int = 24
    # An entry longer than this needs review.
    long_entry_hours: int = 16
    # An entry dated more than this many days before submission needs review.
    stale_days: int = 7
    # The date the company started; the rate history begins here.
    founding_date: dt.date = dt.date(2020, 12, 26)
    # People shown in a project leaderboard.
    leaderboard_size: int = 3
    # Hours in a standard month and the multiplier for hours beyond it.
    standard_month_hours: int = 160
    overtime_factor: Decimal = Decimal("1.25")

    @property
    def stated(self) -> bool:
        return self.rules == "stated"

    def with_rules(self, rules: str) -> "Policy":
        if rules == "stated":
            return replace(self, rules="stated", bonus_share_num=3, bonus_share_den=4)
        if rules == "coded":
            return replace(self, rules="coded", bonus_share_num=1, bonus_share_den=1)
        raise ValueError(f"unknown rules {rules!r}")


CODED = Policy()
STATED = Policy().with_rules("stated")
