"""First-in and last-out kept up to date as field activities stream in.

The rollup is a streaming aggregation: Spark's state store holds the
running min and max per (day-start type, day, employee) and the checkpoint
keeps it across restarts.  Update mode emits only the groups a micro-batch
changed; ``foreachBatch`` merges them into a result table partitioned by
day, rewriting only the days touched.  Employee codes are attached when the
table is read, so a mapping change applies to every group at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.operators.rollup import GROUP_KEYS, first_in_last_out
from punchflow.operators.resolve import resolve_ids
from punchflow.sinks.lake import Lake
from punchflow.streaming.common import run

TABLE = "stream_rollup"


def merge_groups(lake: Lake, updated: DataFrame) -> None:
    """Replace the updated groups in the result table, touched days only."""
    days = [r["punch_date"] for r in updated.select("punch_date").distinct().collect()]
    if not days:
        return
    lake.finish_rewrites(TABLE)
    current = lake.read(TABLE).where(F.col("punch_date").isin(days))
    untouched = current.join(updated.select(*GROUP_KEYS), list(GROUP_KEYS), "left_anti")
    lake.overwrite_partitions(TABLE, untouched.unionByName(updated.select(*untouched.columns)))
    lake.clean_staging()


def start(lake: Lake, tasks_stream: DataFrame, checkpoint: str, available_now: bool = True):
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_groups(lake, lake.stage(batch, f"stream-rollup-{batch_id}"))

    writer = first_in_last_out(tasks_stream).writeStream.outputMode("update").foreachBatch(merge_batch)
    return run(writer, checkpoint, available_now)


def resolved(lake: Lake, mapping: DataFrame) -> DataFrame:
    """The current rollup labelled with employee codes (field-sales rule)."""
    groups = lake.read(TABLE)
    return resolve_ids(groups, "user_erp_id", mapping, "sales_id", one_code_per_key=True).select(
        "employee_id", "user_erp_id", "punch_date", "day_start_type", "first_in", "last_out", "is_mapped")
