"""App punches published again once their source id has got an employee code.

A sync publishes a punch under its raw source id while the id has no mapping, and HR
never receives it.  After the mapping has changed, this job resolves the stored
punches once more and publishes those that are missing under their code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.operators.resolve import min_code_per_key
from punchflow.plans.common import publish_punches
from punchflow.sinks.lake import Lake


def resolved_again(device_logs: DataFrame, sales_mapping: DataFrame, crm_mapping: DataFrame) -> DataFrame:
    """``user_id, log_date`` of app punches under every code that their source id has now.

    A field-sales id has its smallest code, an engineer id all of its codes.
    """
    codes = min_code_per_key(sales_mapping, "sales_id", out_key="source_id", out_code="code").union(
        crm_mapping.select("employee_id", "new_e_code")).where("code is not null").distinct()
    app = device_logs.where("device_id is null").select(F.col("user_id").alias("source_id"), "log_date")
    return app.join(codes, "source_id").select(F.col("code").alias("user_id"), "log_date")


def republish(lake: Lake, sales_mapping: DataFrame, crm_mapping: DataFrame, cfg: RunConfig) -> DataFrame:
    """Publish the punches that no shard has under their code; returns them.  The old rows stay."""
    punches = resolved_again(lake.read("device_logs"), sales_mapping, crm_mapping)
    return publish_punches(lake, punches, cfg, any_shard=True)
