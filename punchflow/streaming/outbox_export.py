"""Continuous export of new punch-log rows to the HR outbox.

The punch log's append-only feed is the source; the stream checkpoint is
the durable offset.  Each micro-batch appends its eligible rows minus ids
the outbox already holds, so a batch replayed after a crash appends
nothing twice (at-least-once delivery, no duplicates).

The stream starts after the export cursor's value at its first start, which is
kept beside the checkpoint: punches may arrive out of id order, so a restart
must not skip the ids below those already sent.  For the same reason the stream
leaves the cursor alone; a batch export that follows skips what was sent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.operators.incremental import backlog, read_cursor
from punchflow.plans.hr_export import append_to_outbox
from punchflow.sinks.lake import Lake
from punchflow.streaming.common import run


def first_start(lake: Lake, cfg: RunConfig, checkpoint: str) -> int:
    """The cursor's value when the stream of this checkpoint first started."""
    path = f"{checkpoint.rstrip('/')}-start"
    if not lake.path_exists(f"{path}/_SUCCESS"):
        value = read_cursor(lake.read("export_cursors"), cfg.cursor_name)
        lake.spark.createDataFrame([(value,)], "start_after long").write.mode("overwrite").parquet(path)
    return lake.spark.read.schema("start_after long").parquet(path).first()["start_after"]


def start(lake: Lake, punch_stream: DataFrame, cfg: RunConfig, checkpoint: str, available_now: bool = True):
    start_after = first_start(lake, cfg, checkpoint)
    eligible = backlog(punch_stream, start_after, cfg.hr_prefixes)

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        written_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch_cfg = replace(cfg, run_ts=written_at)
        staged = lake.stage(batch, f"stream-outbox-{batch_id}")
        first = staged.agg(F.min("log_id")).first()[0]
        if first is not None:
            append_to_outbox(lake, staged, batch_cfg, above=first - 1)
        lake.clean_staging()

    return run(eligible.writeStream.foreachBatch(export_batch), checkpoint, available_now)
