"""HR outbox: rows to append, skipping ids already sent, and the cursor commit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import HR_CODE_LENGTH, HR_EXPORT_CURSOR
from punchflow.functions.ids import hr_code
from punchflow.functions.times import ts_literal

OUTBOX_COLUMNS = ("id", "emp_id", "punch_date_time", "created_at", "updated_at", "is_read")


def outbox_rows(punches: DataFrame, written_at: dt.datetime | None = None,
                code_length: int = HR_CODE_LENGTH) -> DataFrame:
    """Punch-log rows in the outbox's shape, unread.

    With ``written_at`` None the audit columns are left for the writer to
    stamp (streaming batches stamp their own write time).
    """
    stamp = ts_literal(written_at) if written_at is not None else F.lit(None).cast("timestamp_ntz")
    return punches.select(
        F.col("log_id").alias("id"),
        hr_code("user_id", code_length).alias("emp_id"),
        F.col("log_date").alias("punch_date_time"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
        F.lit("0").alias("is_read"),
    )


def not_yet_sent(rows: DataFrame, outbox: DataFrame, above: int | None = None) -> DataFrame:
    """Rows whose id is not an outbox id yet.

    ``above`` bounds the outbox side to ids past the cursor: smaller ids can
    never match the backlog, and the bound reaches the outbox scan.
    """
    sent = outbox.select(F.col("id").alias("_sent_id"))
    if above is not None:
        sent = sent.where(F.col("_sent_id") > F.lit(above))
    return rows.join(sent, rows["id"] == sent["_sent_id"], "left_anti")


def last_id(backlog: DataFrame, cursor: int) -> DataFrame:
    """One row: the cursor before, the id it moves to (null: it stays), the count."""
    return backlog.agg(F.max("log_id").alias("last_id"), F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(cursor).cast("bigint").alias("previous"), "last_id", "n_rows")


def committed_cursors(cursors: DataFrame, new_value: int | None, updated_at: dt.datetime,
                      name: str = HR_EXPORT_CURSOR) -> DataFrame:
    """The cursor table after a commit: the named row set (or created), others as they are."""
    if new_value is None:
        return cursors.select("name", "value", "updated_at")
    others = cursors.where(~F.col("name").eqNullSafe(F.lit(name))).select("name", "value", "updated_at")
    row = cursors.sparkSession.createDataFrame(
        [(name, int(new_value), updated_at)], "name string, value bigint, updated_at timestamp_ntz")
    return others.unionByName(row)


def replayed_ids(outbox: DataFrame) -> DataFrame:
    """Ids sent more than once, with their first and last send and agreement."""
    return (outbox.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("created_at").alias("first_created_at"),
                 F.max("created_at").alias("last_created_at"),
                 F.count_distinct(F.struct("emp_id", "punch_date_time")).alias("_n_versions"),
                 F.count_if(F.col("emp_id").isNull() | F.col("punch_date_time").isNull()).alias("_n_null"))
            .where(F.col("n_rows") >= 2)
            .select("id", "n_rows", "first_created_at", "last_created_at",
                    ((F.col("_n_versions") == 1) & (F.col("_n_null") == 0)).alias("same_values")))
