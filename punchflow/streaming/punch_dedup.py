"""Suppress re-uploaded clock punches in a stream of device rows.

A row is dropped when a row with a lower id carries the same (user, punch
time) and arrived at most ``horizon`` before it.  The landed device table
already holds every earlier row, so it serves as the dedup state: each
micro-batch is anti-joined, on the key and the arrival window, with the
landed rows that arrived no earlier than ``horizon`` before the batch's
oldest row.  That arrival bound reaches the Parquet scan, so a batch reads
only the last few days of arrivals, and the checkpointed stream offset plus
the durable landed table survive any restart.

Each batch's output goes to its own folder, overwritten on a retry, so a
replayed batch never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.functions.times import ts_literal
from punchflow.sinks.lake import Lake
from punchflow.streaming.common import run

KEY = ["user_id", "log_date"]


def drop_reuploads(batch: DataFrame, landed: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """Rows of ``batch`` with no lower-id row of the same key within the horizon."""
    oldest = batch.agg(F.min("created_date").alias("m")).first()["m"]
    if oldest is None:
        return batch
    earlier = landed.where(F.col("created_date") >= ts_literal(oldest - horizon)).select(
        F.col("user_id").alias("_s_user"), F.col("log_date").alias("_s_date"),
        F.col("device_log_id").alias("_s_id"), F.col("created_date").alias("_s_at"))
    window = F.make_dt_interval(F.lit(horizon.days), F.lit(0), F.lit(0), F.lit(horizon.seconds))
    cond = (batch["user_id"].eqNullSafe(earlier["_s_user"]) & (batch["log_date"] == earlier["_s_date"])
            & (earlier["_s_id"] < batch["device_log_id"])
            & (earlier["_s_at"] <= batch["created_date"])
            & (earlier["_s_at"] >= batch["created_date"] - window))
    return batch.join(earlier, cond, "left_anti")


def start(lake: Lake, device_stream: DataFrame, landed: Callable[[], DataFrame], out_table: str,
          checkpoint: str, horizon: dt.timedelta = dt.timedelta(days=3), available_now: bool = True):
    """Stream ``device_stream`` into ``out_table`` without re-uploads.

    ``landed`` returns the landed device table, re-listed for every batch.
    """
    def dedup_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its oldest arrival, then the anti join); keep it once.
        batch = batch.persist()
        try:
            kept = drop_reuploads(batch, landed(), horizon)
            kept.write.mode("overwrite").parquet(f"{lake.path(out_table)}/batch={batch_id}")
        finally:
            batch.unpersist()

    return run(device_stream.writeStream.foreachBatch(dedup_batch), checkpoint, available_now)
