"""Shared helpers for the tests: the test-data folder and row normalisation."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["device_logs", "punch_log", "export_cursors", "hr_outbox", "roster_pages", "timeline_docs",
          "daily_tasks", "sales_mapping", "crm_pairs", "crm_mapping"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 5)
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
