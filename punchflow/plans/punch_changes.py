"""Changes to the punch log: recorded in a feed first, then applied.

Every import has an id and one folder in ``punch_log_changes`` with the rows that
it removes and adds, log ids included.  The folder is complete before the punch log
is touched.  An import that is repeated under its id, after a stop at any point,
finds its changes there and applies them again, which changes nothing if they were.
Readers such as the HR export take the changes instead of the whole log.

An import of many pages opens a series first.  Each page is then committed by its
folder in the feed alone, which readers of the punch log take into account, and the
days are rewritten once, at the end of the series (``Lake.open_series``).
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchflow.operators.sequence import number_rows
from punchflow.operators.upsert import KEY, PUNCH_COLUMNS, VALUE_COLUMNS, after_changes, classify, max_log_id, net_changes
from punchflow.plans.common import RunReport
from punchflow.sinks.lake import Lake

FEED = "punch_log_changes"


def new_import_id() -> str:
    return uuid.uuid4().hex


def _folder(lake: Lake, import_id: str) -> str:
    return f"{lake.path(FEED)}/import_id={import_id}"


def is_recorded(lake: Lake, import_id: str) -> bool:
    return lake.path_exists(f"{_folder(lake, import_id)}/_SUCCESS")


def recorded(lake: Lake, import_id: str) -> DataFrame:
    """The changes of one import; none if it found no rows."""
    schema = T.StructType(lake.schema(FEED).fields[:-1])
    if not is_recorded(lake, import_id):
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.schema(schema).parquet(_folder(lake, import_id))


def feed(lake: Lake) -> DataFrame:
    """Every row that imports removed or added."""
    return lake.read(FEED).where(F.col("change").isin("delete", "insert"))


def rows_with_keys(lake: Lake, held: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows of the punch log that share a key with ``winners``, in the midst of a series.

    ``held`` are such rows from before the series.  Both they and the changes since are
    reduced to the keys first, so that only rows of one page are compared.
    """
    keys = winners.select(*KEY)
    same = held.join(keys, [*KEY], "left_semi")
    changes = lake.series_changes("punch_log")
    if changes is None:
        return same
    rest, added = after_changes(same, net_changes(changes.join(keys, [*KEY], "left_semi")))
    return rest.unionByName(added)


def record(lake: Lake, winners: DataFrame, import_id: str, job: str, stream: str | None = None,
           held: DataFrame | None = None) -> RunReport:
    """Find what ``winners`` (one per key, staged) change, give new rows their ids, and write it to the feed.

    Only the stored-time days that the winners fall on are read, or in a series the rows
    ``held`` for it.  One aggregate gives these days with their winner and row counts;
    nothing else reaches the driver.
    """
    per_day = (winners.groupBy(F.to_date("log_date").alias("d"))
               .agg(F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("rows")).collect())
    report = RunReport(job=job, total=sum(int(r["rows"]) for r in per_day))
    if not per_day:
        return report
    if held is None:
        touched = lake.read("punch_log", keep_layout=True).where(F.col("log_day").isin([r["d"] for r in per_day]))
    else:
        touched = rows_with_keys(lake, held, winners)
    changes = lake.stage(classify(touched, winners, stream).where("change != 'keep'"), "changes")
    inserts = changes.where("change = 'insert'").drop("log_id")
    returned = None
    if stream and lake.exists(FEED):
        # A row that an older upload replaced before comes back under its own id.
        removed = lake.read(FEED).where((F.col("change") == "delete") & F.col("import_id").startswith(stream)
                                        & F.to_date("log_date").isin([r["d"] for r in per_day])).select("log_id", *VALUE_COLUMNS)
        same = reduce(and_, (inserts[c].eqNullSafe(removed[c]) for c in VALUE_COLUMNS))
        returned = inserts.join(removed, same).select(inserts["change"], removed["log_id"], *(inserts[c] for c in VALUE_COLUMNS))
        inserts = inserts.join(removed, same, "left_anti")
    n_inserts = inserts.count()
    base = lake.reserve_ids("punch_log.log_id", n_inserts, lambda: max_log_id(lake.read("punch_log")))
    numbered = number_rows(inserts, ["_source_id"], "log_id", base=base)
    columns = ["change", *PUNCH_COLUMNS]
    found = changes.where("change != 'insert'").select(columns).unionByName(numbered.select(columns))
    found = found if returned is None else found.unionByName(returned)
    found.write.mode("overwrite").parquet(_folder(lake, import_id))
    report.skipped = report.total - n_inserts
    report.extra = {"inserted": n_inserts, "keys": sum(int(r["keys"]) for r in per_day), "base_log_id": base}
    return report


def apply(lake: Lake, import_id: str, stream: str | None = None) -> None:
    """Bring the punch log to the state after the import; only days with changes are rewritten."""
    lake.finish_rewrites("punch_log")
    lake.merge_changes("punch_log", recorded(lake, import_id), stream)
