"""Continuous import of clock punches into the punch log.

Each micro-batch is reduced to one winner per (user, punch time) and merged like a
batch import.  The stream puts its name on the rows that it adds or confirms.  When
an older upload of such a punch arrives later, the source ids decide, so the result
is the same for any order of batches and no state has to be kept beside the log.

A batch's changes are recorded under the stream's name and the batch's number before
they are applied.  A batch that is replayed after a stop applies the recorded ones, with the
same log ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from punchflow.config import RunConfig
from punchflow.operators.upsert import device_rows_to_punches, latest_per_key
from punchflow.plans import punch_changes
from punchflow.sinks.lake import Lake
from punchflow.streaming.common import run, stream_id


def merge_batch(lake: Lake, batch: DataFrame, batch_id: int, cfg: RunConfig, checkpoint: str) -> str:
    """Merge one micro-batch of device rows; returns the import's id in the change feed."""
    stream = stream_id(lake.spark, checkpoint)
    import_id = f"{stream}-{batch_id}"
    lake.finish_rewrites("punch_log")
    if not punch_changes.is_recorded(lake, import_id):
        winners = latest_per_key(device_rows_to_punches(batch, cfg.offset_minutes))
        punch_changes.record(lake, lake.stage(winners, f"stream-import-{batch_id}"), import_id, "stream_punch_import", stream)
    punch_changes.apply(lake, import_id, stream)
    lake.clean_staging()
    return import_id


def start(lake: Lake, device_stream: DataFrame, cfg: RunConfig, checkpoint: str,
          available_now: bool = True):
    writer = device_stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_batch(lake, batch, batch_id, cfg, checkpoint) and None)
    return run(writer, checkpoint, available_now)
