"""All three feeds through the shard, the punch log and on to the HR outbox.

One run, one run date and one audit time:

1. roster refresh from the landed employee-master pages;
2. timeline ingest of the landed responses into the tasks table;
3. the field-sales rollup since yesterday, published as punches;
4. the engineer pairs of yesterday, published as punches;
5. the device import, drained page by page, so clock rows and the punches
   the syncs just published reach the punch log, whose days are rewritten
   once, however many pages there are;
6. the HR export of everything past the cursor.

Punches published by the syncs are already stored time; the import is told
so, and does not shift them a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from punchflow.config import RunConfig
from punchflow.plans import crm_sync, device_import, hr_export, roster_refresh, sales_rollup, timeline_ingest
from punchflow.plans.common import RunReport
from punchflow.sinks.lake import Lake


def run(lake: Lake, roster_pages: DataFrame, timeline_docs: DataFrame, sales_mapping: DataFrame,
        crm_pairs: DataFrame, crm_mapping: DataFrame, cfg: RunConfig) -> tuple[DataFrame, list[RunReport]]:
    """Returns the rows this run appended to the outbox, and every job's counts.

    The lake must hold ``device_logs``, ``punch_log``, ``daily_tasks``,
    ``export_cursors`` and ``hr_outbox``.
    """
    reports = [roster_refresh.refresh(lake, roster_pages, cfg)]
    _, r = timeline_ingest.ingest_new(lake, timeline_docs, cfg)
    reports.append(r)
    _, _, r = sales_rollup.run(lake, lake.read("daily_tasks"), sales_mapping, cfg, "yesterday")
    reports.append(r)
    _, _, r = crm_sync.run(lake, crm_pairs, crm_mapping, cfg, "previous_day")
    reports.append(r)
    reports.extend(device_import.drain(lake, lake.read("device_logs"), cfg, app_rows_stored=True))
    appended, r = hr_export.export(lake, cfg)
    reports.append(r)
    return appended, reports
