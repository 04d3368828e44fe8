"""Employee master to the roster: decode strictly, keep active, replace whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.functions.times import ts_literal
from punchflow.plans.common import RunReport
from punchflow.sinks.lake import Lake
from punchflow.sources.roster import decode_roster, is_active


def refresh(lake: Lake, pages: DataFrame, cfg: RunConfig) -> RunReport:
    """Replace the roster with the active employees of all landed pages.

    The snapshot is decoded and staged before the old roster is touched, so
    a page that fails to decode fails the job and the roster keeps its rows.
    """
    employees = decode_roster(pages, keep=()).withColumns(
        {"created_at": ts_literal(cfg.run_ts), "updated_at": ts_literal(cfg.run_ts)})
    staged = lake.stage(employees, "roster-snapshot")
    counts = staged.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_active()).alias("n_active")).first()
    lake.replace("roster", staged.where(is_active()))
    lake.clean_staging()
    return RunReport(job="roster", total=int(counts["n"]), skipped=int(counts["n"]) - int(counts["n_active"]))
