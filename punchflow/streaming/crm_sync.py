"""Engineer pairs of every day, resolved, validated and shifted as they stream in.

The mapping is a static dimension.  Each micro-batch is appended to the same tables that
the scheduled syncs write: kept pairs to ``crm_daily``, dropped ones with their reason to
``crm_rejects``.  Rows carry the batch that added them, so a batch that is replayed after a
stop adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.operators.crm import classify_pairs, rejected_pairs, resolve_engineers, valid_shifted_pairs
from punchflow.sinks.lake import Lake
from punchflow.streaming.common import run, stream_id

KEPT_COLUMNS = ("employee_id", "punch_date", "in_time", "out_time", "is_mapped")


def append_once(lake: Lake, name: str, rows: DataFrame, batch: str) -> None:
    """Append a batch's rows unless the table has them; one append is one commit."""
    if lake.read(name, keep_layout=True).where(F.col("batch") == F.lit(batch)).isEmpty():
        lake.append(name, rows.withColumn("batch", F.lit(batch)))


def start(lake: Lake, pairs_stream: DataFrame, mapping: DataFrame, cfg: RunConfig, checkpoint: str,
          available_now: bool = True):
    def sync(pairs: DataFrame, batch_id: int) -> None:
        batch = f"{stream_id(lake.spark, checkpoint)}-{batch_id}"
        classified = lake.stage(classify_pairs(resolve_engineers(pairs, mapping)), f"stream-crm-{batch_id}")
        written_at = F.localtimestamp()
        kept = valid_shifted_pairs(classified, cfg.offset_minutes).select(*KEPT_COLUMNS).withColumns(
            {"created_at": written_at, "updated_at": written_at})
        append_once(lake, "crm_daily", kept, batch)
        append_once(lake, "crm_rejects", rejected_pairs(classified), batch)
        lake.clean_staging()

    return run(pairs_stream.writeStream.foreachBatch(sync), checkpoint, available_now)
