"""The job's own tables: Parquet folders under one root, with safe rewrites.

Layouts are chosen for the writes each table receives:

* ``device_logs`` is partitioned by monthly shard, so a run-month read is a
  partition prune and published punches append to one partition;
* ``punch_log`` is partitioned by stored punch day, so an upsert rewrites
  only the days its incoming keys fall on (dynamic partition overwrite);
* ``daily_tasks`` is partitioned by ``punch_date`` for the look-back rewrite;
* append-only tables (outbox, daily pairs, quarantines) take new files.

Rewrites are staged first: the new content is materialised in a staging
folder of this run, and only then replaces the table or its partitions.  A
failure while computing the new content therefore leaves the table as it
was.  Before partitions are replaced, a note names the staged copy; if the run
stops half-way, the next writer finishes the replacement from that copy
(``finish_rewrites``).  One writer per table is assumed.

A job that changes the punch log page after page would rewrite the same days for
every page.  It opens a series instead: from then on ``read`` adds the changes that
the job records in the feed, so each page is committed as soon as it is recorded, and
``finish_rewrites`` merges them all into the partitions at once.

Tables that are small or that readers must never see half-written (the roster,
cursors, sequences) are replaced by snapshot instead: each replace writes a new folder under ``_snapshots`` and
then drops a ``_COMMITTED`` marker into it.  Readers take the newest folder
with a marker, so they see the old snapshot or the new one, never a partial
write.  Older snapshots stay where they are (readers ignore them); removing
them is left to the storage's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchflow import schemas
from punchflow.operators.upsert import after_changes, net_changes

PARTITIONS: dict[str, list[str]] = {
    "device_logs": ["shard_year", "shard_month"],
    "punch_log": ["log_day"],
    "daily_tasks": ["punch_date"],
    "sales_rollup": ["punch_date"],
    "stream_rollup": ["punch_date"],
}

# Tables replaced by publishing a new committed snapshot folder.
SNAPSHOT_TABLES = frozenset({"roster", "export_cursors", "sequences"})
SNAPSHOT_DIR = "_snapshots"
COMMITTED = "_COMMITTED"

# Notes of partition rewrites under way, and the ending of those finished by a later run.
REWRITES = "_rewrites"
DONE = ".done"

# Notes of series of changes, in the table's own folder, so that they end with it when it is replaced.
SERIES = "_series"

# The feed that a table's changes are recorded in.
FEEDS = {"punch_log": "punch_log_changes"}

# Columns that jobs keep for themselves; readers don't see them.
HIDDEN: dict[str, list[T.StructField]] = {
    "punch_log": [T.StructField("stream", T.StringType())],  # the stream that last confirmed the row
    "daily_tasks": [T.StructField("fetch_id", T.LongType())],  # the response that an activity came from
    "crm_daily": [T.StructField("punch_date", T.DateType()), T.StructField("is_mapped", T.BooleanType()),
                  T.StructField("batch", T.StringType())],  # the stream's batch that added the row
    "crm_rejects": [T.StructField("batch", T.StringType())],
}

# Layout columns derived from the data, added on write and dropped on read.
DERIVED: dict[str, dict[str, callable]] = {
    "punch_log": {"log_day": lambda: F.to_date("log_date")},
}

EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "crm_daily": schemas.DAILY_PAIRS,
    "sales_daily": schemas.DAILY_PAIRS,
    "roster": T.StructType(
        [T.StructField(name, t) for _, name, t in schemas.ROSTER_FIELDS]
        + [T.StructField("created_at", schemas.TS), T.StructField("updated_at", schemas.TS)]),
    "sales_rollup": T.StructType([
        T.StructField("employee_id", T.StringType()), T.StructField("user_erp_id", T.StringType()),
        T.StructField("punch_date", T.DateType()), T.StructField("day_start_type", T.LongType()),
        T.StructField("first_in", schemas.TS), T.StructField("last_out", schemas.TS),
        T.StructField("is_mapped", T.BooleanType()), T.StructField("in_time", schemas.TS),
        T.StructField("out_time", schemas.TS), T.StructField("is_imputed", T.BooleanType())]),
    "stream_rollup": T.StructType([
        T.StructField("day_start_type", T.LongType()), T.StructField("punch_date", T.DateType()),
        T.StructField("user_erp_id", T.StringType()), T.StructField("first_in", schemas.TS),
        T.StructField("last_out", schemas.TS)]),
    "punch_log_changes": T.StructType(
        [T.StructField("change", T.StringType())] + schemas.PUNCH_LOG.fields + [T.StructField("import_id", T.StringType())]),
    "sequences": T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.LongType())]),
    "timeline_ingested": T.StructType([T.StructField("fetch_id", T.LongType())]),
    "timeline_rejects": T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("request_erp_id", T.StringType()),
        T.StructField("request_date", T.DateType()), T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType())]),
    "crm_rejects": T.StructType([
        T.StructField("employee_id", T.StringType()), T.StructField("eng_id", T.StringType()),
        T.StructField("punch_date", T.DateType()), T.StructField("in_time", T.StringType()),
        T.StructField("out_time", T.StringType()), T.StructField("is_mapped", T.BooleanType()),
        T.StructField("reason", T.StringType())]),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder to write to")
    return root.rstrip("/")


class Lake:
    """Named tables under ``root``; every table is ``{root}/{name}``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex
        self._staged: list[str] = []

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "punchflow-lake") -> "Lake":
        """A new, empty lake in the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}")

    # -- layout -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str, hidden: bool = False) -> T.StructType:
        base = schemas.TABLES.get(name) or EXTRA_SCHEMAS.get(name)
        if base is None:
            raise KeyError(f"no declared schema for table {name!r}")
        fields = list(base.fields) + (HIDDEN.get(name, []) if hidden else [])
        for col in PARTITIONS.get(name, []):
            if col not in base.fieldNames():
                fields.append(T.StructField(col, T.DateType()))
        return T.StructType(fields)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        return self.path_exists(self.path(name))

    def path_exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def with_layout(self, name: str, df: DataFrame) -> DataFrame:
        """Add the table's derived layout columns (e.g. the partition day)."""
        derived = DERIVED.get(name, {})
        return df.withColumns({c: f() for c, f in derived.items()}) if derived else df

    # -- reads ------------------------------------------------------------
    def current_snapshot(self, name: str) -> str | None:
        """Folder of the newest committed snapshot of ``name``, if any."""
        root = f"{self.path(name)}/{SNAPSHOT_DIR}"
        fs, p = self._fs(root)
        if not fs.exists(p):
            return None
        folders = sorted((st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()), reverse=True)
        for folder in folders:
            if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}/{COMMITTED}")):
                return f"{root}/{folder}"
        return None

    def read(self, name: str, keep_layout: bool = False) -> DataFrame:
        df = self._read_files(name)
        changes = self.series_changes(name)
        if changes is not None:
            rest, added = after_changes(df, net_changes(changes))
            df = rest.unionByName(self.with_layout(name, added))
        if not keep_layout:
            drop = [*DERIVED.get(name, {}), *(field.name for field in HIDDEN.get(name, []))]
            df = df.drop(*drop)
        # Parquet puts partition columns last; give them back their declared place.
        return df.select(*[c for c in self.schema(name, hidden=True).fieldNames() if c in df.columns])

    def _read_files(self, name: str) -> DataFrame:
        schema = self.schema(name, hidden=True)
        snapshot = self.current_snapshot(name) if name in SNAPSHOT_TABLES else None
        if snapshot is not None:
            return self.spark.read.schema(schema).parquet(snapshot)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _open_notes(self, folder: str) -> list[str]:
        """Notes in ``folder`` that nobody has marked as done, oldest first."""
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        notes = {status.getPath().getName(): status.getModificationTime() for status in fs.listStatus(p)}
        return [n for n in sorted(notes, key=notes.get) if not n.endswith(DONE) and n + DONE not in notes]

    def series_changes(self, name: str) -> DataFrame | None:
        """Changes recorded in open series, which the table's partitions lack; None if there are none."""
        series = self._open_notes(f"{self.path(name)}/{SERIES}") if name in FEEDS else []
        if not series or not self.exists(FEEDS[name]):
            return None
        fs, feed = self._fs(self.path(FEEDS[name]))
        imports = [status.getPath() for status in fs.listStatus(feed)]
        folders = [p.toString() for p in imports if p.getName().removeprefix("import_id=").split("-")[0] in series
                   and self.path_exists(f"{p.toString()}/_SUCCESS")]
        if not folders:
            return None
        return self.spark.read.schema(T.StructType(self.schema(FEEDS[name]).fields[:-1])).parquet(*folders)

    # -- writes -----------------------------------------------------------
    def _writer(self, name: str, df: DataFrame, mode: str):
        cols = [c for c in self.schema(name, hidden=True).fieldNames() if c in df.columns or c in DERIVED.get(name, {})]
        df = self.with_layout(name, df).select(*cols)
        parts = PARTITIONS.get(name, [])
        if parts:
            # Let adaptive execution split large partitions before writing.
            df = df.hint("rebalance", *parts)
        w = df.write.mode(mode)
        if parts:
            w = w.partitionBy(*parts)
        return w

    def load(self, name: str, df: DataFrame) -> None:
        """Initial load of an existing table into the lake (replaces it).

        Sequences of the table start again above its new rows.
        """
        if name in SNAPSHOT_TABLES:
            self._publish_snapshot(name, df)
            return
        self._writer(name, df, "overwrite").parquet(self.path(name))
        own = F.col("name").startswith(f"{name}.")
        if self.exists("sequences") and not self.read("sequences").where(own).isEmpty():
            self.replace("sequences", self.read("sequences").where(~own))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows.  A rewrite left open is finished first, as it would take the new rows away later."""
        self.finish_rewrites(name)
        self._writer(name, df, "append").parquet(self.path(name))

    def stage(self, df: DataFrame, label: str = "stage") -> DataFrame:
        """Materialise ``df`` in a staging folder of this run and read it back."""
        path = f"{self.root}/_staging/{label}-{self.run_id}-{len(self._staged)}"
        df.write.mode("overwrite").parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a whole table with ``df``, computed completely before the swap."""
        if name in SNAPSHOT_TABLES:
            self._publish_snapshot(name, df)
            return
        staged = self.stage(self.with_layout(name, df), name)
        self._writer(name, staged, "overwrite").parquet(self.path(name))

    def _publish_snapshot(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a new snapshot folder, then mark it committed.

        The folder is new, so the write never reads or touches the snapshot
        readers are using; the marker makes the new one visible at once.
        """
        current = self.current_snapshot(name)
        number = int(current.rsplit("/", 1)[1].split("-", 1)[0]) + 1 if current else 1
        folder = f"{self.path(name)}/{SNAPSHOT_DIR}/{number:012d}-{self.run_id}"
        self._writer(name, df, "errorifexists").parquet(folder)
        fs, marker = self._fs(f"{folder}/{COMMITTED}")
        fs.create(marker, False).close()

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Rewrite only the partitions present in ``df`` (dynamic overwrite), recoverably."""
        staged = self.stage(self.with_layout(name, df), name)
        fs, note = self._fs(f"{self.root}/{REWRITES}/{name}/{self._staged[-1].rsplit('/', 1)[1]}")
        fs.create(note, False).close()
        self._swap_partitions(name, staged)
        fs.delete(note, False)

    def _swap_partitions(self, name: str, staged: DataFrame) -> None:
        (self._writer(name, staged, "overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.path(name)))

    def open_series(self, name: str) -> str:
        """Begin a series of changes; those recorded under import ids that begin with its name and ``-`` belong to it."""
        series = uuid.uuid4().hex
        fs, note = self._fs(f"{self.path(name)}/{SERIES}/{series}")
        fs.create(note, False).close()
        return series

    def merge_changes(self, name: str, changes: DataFrame, stream: str | None = None) -> None:
        """Rewrite the days of the punch log that recorded changes fall on."""
        days = [r["d"] for r in changes.select(F.to_date("log_date").alias("d")).distinct().collect()]
        if days:
            stored = self._read_files(name).where(F.col("log_day").isin(days)).drop("log_day")
            rest, added = after_changes(stored, changes, stream)
            self.overwrite_partitions(name, rest.unionByName(added))

    def finish_rewrites(self, name: str) -> None:
        """Complete the partition rewrites of ``name`` that were begun and not finished, and end its series.

        Jobs call this before they read a table that they are going to rewrite.
        The earlier run's note stays; a second one beside it says that it is done.
        """
        for note in self._open_notes(f"{self.root}/{REWRITES}/{name}"):
            self._swap_partitions(name, self.spark.read.parquet(f"{self.root}/_staging/{note}"))
            self._end_note(f"{self.root}/{REWRITES}/{name}/{note}")
        changes = self.series_changes(name)
        if changes is not None:
            self.merge_changes(name, net_changes(changes))
        for series in self._open_notes(f"{self.path(name)}/{SERIES}"):
            self._end_note(f"{self.path(name)}/{SERIES}/{series}")

    def _end_note(self, note: str) -> None:
        fs, done = self._fs(note + DONE)
        fs.create(done, False).close()

    def reserve_ids(self, name: str, count: int, current_max) -> int:
        """Reserve ``count`` new ids of sequence ``name``; returns the base (ids are base+1..base+count).

        The reservation is written before the rows that use it, so a failure
        in between leaves a gap, never a repeated id.  ``current_max`` (a
        callable) is consulted only when the sequence has no row yet, e.g.
        right after an initial load.
        """
        seqs = self.read("sequences")
        row = seqs.where(F.col("name") == F.lit(name)).agg(F.max("value").alias("v")).first()
        base = int(row["v"]) if row["v"] is not None else int(current_max())
        if count > 0:
            others = seqs.where(F.col("name") != F.lit(name))
            mine = self.spark.createDataFrame([(name, base + count)], "name string, value bigint")
            self.replace("sequences", others.unionByName(mine))
        return base

    def clean_staging(self) -> None:
        """Remove the staging folders this run created (and nothing else)."""
        for path in self._staged:
            fs, p = self._fs(path)
            if fs.exists(p):
                fs.delete(p, True)
        self._staged.clear()
