"""Employee-master (roster) payloads: decode and the active filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchflow import schemas

ACTIVE_STATUS = "Active"


def is_one_json_value(body: str) -> Column:
    """Whether a text holds one JSON value and nothing after it (the parsers stop at the value's end)."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1, F.lit(False))


def decode_roster(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One typed row per employee object of every landed page.

    Each ``body`` is a JSON array of employee objects.  Decoding is strict: a
    body that is anything else, such as an error response, nothing, or an array
    with text after it, fails the job instead of yielding fewer rows.
    Missing keys and JSON nulls become empty text, 0 or false; unknown keys
    are ignored.
    """
    is_array = F.json_array_length("body").isNotNull() & is_one_json_value("body")
    body = F.when(is_array, F.col("body")).otherwise(F.raise_error(F.lit("a roster page is not a JSON array")))
    decoded = pages.select(
        *keep, F.inline(F.from_json(body, schemas.ROSTER_PAYLOAD, {"mode": "FAILFAST"}))
    )
    return decoded.select(
        *keep,
        *[F.coalesce(F.col(key), F.lit(schemas.zero_value(t)).cast(t)).alias(name)
          for key, name, t in schemas.ROSTER_FIELDS],
    )


def is_active(user_erp_id: Column | str = "user_erp_id", user_status: Column | str = "user_status",
              status: str = ACTIVE_STATUS) -> Column:
    """A non-empty id with status exactly ``Active`` (case and spaces count)."""
    uid = F.col(user_erp_id) if isinstance(user_erp_id, str) else user_erp_id
    st = F.col(user_status) if isinstance(user_status, str) else user_status
    return (uid != F.lit("")) & (st == F.lit(status))


def active_roster(employees: DataFrame) -> DataFrame:
    return employees.where(is_active())
