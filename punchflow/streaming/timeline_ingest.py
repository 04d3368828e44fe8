"""Continuous decoding of newly landed timeline responses.

Decoding is stateless, so both outputs use Spark's file sink, whose commit
log makes each micro-batch land exactly once even when a batch is retried
after a crash: task rows partitioned by ``punch_date``, and the quarantine
of rejected responses with their reason.  Audit times are the micro-batch
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.sinks.lake import Lake
from punchflow.sources.timeline import activities_to_tasks, decode_timeline, explode_activities, rejected_documents
from punchflow.streaming.common import run

TASKS = "stream_tasks"
REJECTS = "stream_timeline_rejects"


def start(lake: Lake, docs_stream: DataFrame, cfg: RunConfig, checkpoint: str, available_now: bool = True):
    decoded = decode_timeline(docs_stream)
    batch_time = F.localtimestamp()
    tasks = activities_to_tasks(explode_activities(decoded), None, cfg.offset_minutes).withColumns(
        {"created_at": batch_time, "updated_at": batch_time})
    q_tasks = run(tasks.writeStream.format("parquet").partitionBy("punch_date").option("path", lake.path(TASKS)),
                  f"{checkpoint}/tasks", available_now)
    q_rejects = run(rejected_documents(decoded).writeStream.format("parquet").option("path", lake.path(REJECTS)),
                    f"{checkpoint}/rejects", available_now)
    return [q_tasks, q_rejects]
