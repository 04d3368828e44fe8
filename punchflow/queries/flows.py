"""The end-to-end run over every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchflow.plans import end_to_end
from punchflow.queries import RUN, lake_with, tables


def punches_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the full run appends to the HR outbox."""
    src = tables(spark, tables_dir)
    lake = lake_with(spark, src, ["device_logs", "punch_log", "daily_tasks", "export_cursors", "hr_outbox"])
    appended, _ = end_to_end.run(lake, src.roster_pages, src.timeline_docs, src.sales_mapping, src.crm_pairs,
                                 src.crm_mapping, RUN)
    return appended
