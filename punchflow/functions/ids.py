"""Identifier rules: numeric source ids, HR staff codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punchflow.config import HR_CODE_LENGTH, HR_CODE_PREFIXES

DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_as_number(text: Column | str) -> Column:
    """Text made only of digits as a bigint (leading zeros allowed); else null.

    Values that overflow a signed 64-bit integer are null as well.
    """
    t = _col(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def has_hr_prefix(user_id: Column | str, prefixes=HR_CODE_PREFIXES) -> Column:
    """User ids whose first character is one of the HR prefixes.

    Written as an OR of ``startswith`` so the filter reaches the Parquet scan.
    """
    u = _col(user_id)
    cond = None
    for p in prefixes:
        c = u.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def hr_code(user_id: Column | str, length: int = HR_CODE_LENGTH) -> Column:
    """The first ``length`` characters of any longer id; shorter ids unchanged."""
    return F.substring(_col(user_id), 1, length)
