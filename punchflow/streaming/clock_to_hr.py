"""Clock punches through the punch log to the HR outbox, in one continuous job.

Each micro-batch is merged into the punch log, and the changes that the merge recorded
are sent on: rows added, and rows that were there already but may never have reached HR.
The export cursor moves after the append.  When the stream starts, also after a stop, it
first sends what waits above the cursor.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame

from punchflow.config import RunConfig
from punchflow.plans import hr_export, punch_changes
from punchflow.sinks.lake import Lake
from punchflow.streaming import punch_import
from punchflow.streaming.common import run


def _now(cfg: RunConfig) -> RunConfig:
    return replace(cfg, run_ts=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def start(lake: Lake, device_stream: DataFrame, cfg: RunConfig, checkpoint: str, available_now: bool = True):
    hr_export.export(lake, _now(cfg))

    def carry(batch: DataFrame, batch_id: int) -> None:
        import_id = punch_import.merge_batch(lake, batch, batch_id, cfg, checkpoint)
        hr_export.send_changes(lake, punch_changes.recorded(lake, import_id).where("change != 'delete'"), _now(cfg))
        lake.clean_staging()

    return run(device_stream.writeStream.foreachBatch(carry), checkpoint, available_now)
