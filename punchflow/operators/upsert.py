"""Punch-log upsert keyed on (user, punch time), and new log ids.

* Incoming device rows are reduced to one winner per key (the highest
  source id) with a partial ``max_by`` aggregate;
* existing rows with an incoming key are dropped unless identical to the
  winner in every column but ``log_id``, in which case they stay and keep
  their id;
* winners without an identical existing row are inserted.

Callers restrict ``existing`` to the partitions the incoming keys can touch,
so at scale only those partitions are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchflow.config import SITE_OFFSET_MINUTES
from punchflow.functions.ids import id_as_number
from punchflow.functions.times import to_stored_time

KEY = ("user_id", "log_date")
VALUE_COLUMNS = ("device_id", "user_id", "log_date", "log_type", "source_created_date", "source_log_id")
PUNCH_COLUMNS = ("log_id",) + VALUE_COLUMNS


def device_rows_to_punches(rows: DataFrame, offset_minutes: int = SITE_OFFSET_MINUTES,
                           app_rows_stored: bool = False) -> DataFrame:
    """Device rows in the punch log's shape, shifted to stored time.

    A null badge becomes empty text; ``_source_id`` keeps the numeric source
    id for ordering.  With ``app_rows_stored`` the rows the app syncs wrote
    (no device, no direction), whose time is already stored time, are not
    shifted a second time.
    """
    shifted = to_stored_time("log_date", offset_minutes)
    if app_rows_stored:
        app_row = F.col("device_id").isNull() & F.col("log_type").isNull()
        shifted = F.when(app_row, F.col("log_date")).otherwise(shifted)
    return rows.select(
        F.col("device_id"),
        F.coalesce(F.col("user_id"), F.lit("")).alias("user_id"),
        shifted.alias("log_date"),
        F.col("log_type"),
        F.col("created_date").alias("source_created_date"),
        F.col("device_log_id").cast("string").alias("source_log_id"),
        F.col("device_log_id").alias("_source_id"),
    )


def latest_per_key(punches: DataFrame) -> DataFrame:
    """One punch per key: the one with the highest source id.

    ``_n`` counts the incoming rows per key, for the run's row counts.
    """
    packed = F.struct(*[F.col(c) for c in VALUE_COLUMNS if c not in KEY], F.col("_source_id"))
    return (punches.groupBy(*KEY).agg(F.max_by(packed, F.col("_source_id")).alias("_w"),
                                      F.count(F.lit(1)).alias("_n"))
            .select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS if c not in KEY],
                    F.col("_w._source_id").alias("_source_id"), "_n")
            .select(*VALUE_COLUMNS, "_source_id", "_n"))


def classify(existing: DataFrame, winners: DataFrame, stream: str | None = None) -> DataFrame:
    """What an upsert does to each row, as ``change`` beside the punch columns and ``_source_id``.

    'keep': the row stays; 'delete': it gives way to a winner; 'insert': a winner
    that is not there yet, without a log id.  ``existing`` and ``winners`` are read
    as one tagged set, so that one shuffle on the key decides everything.

    A ``stream`` also has to heed what it merged before: existing rows that its name
    stands on compete by source id, so that a late, older upload changes nothing.
    Rows equal to its winner are 'confirm', which puts its name on them.
    """
    mine = F.col("stream").eqNullSafe(F.lit(stream)) if stream and "stream" in existing.columns else F.lit(False)
    stored = existing.select(*PUNCH_COLUMNS, F.when(mine, id_as_number("source_log_id")).alias("_source_id"),
                             mine.alias("_mine"), F.lit(False).alias("_new"))
    new = winners.select(F.lit(None).cast("bigint").alias("log_id"), *VALUE_COLUMNS, "_source_id",
                         F.lit(False).alias("_mine"), F.lit(True).alias("_new"))
    same_key = Window.partitionBy(*KEY)
    values = F.struct(*[c for c in VALUE_COLUMNS if c not in KEY])
    best = F.max(F.when(F.col("_source_id").isNotNull(), F.struct("_source_id", values.alias("values")))).over(same_key)
    judged = (stored.unionByName(new)
              .withColumns({"_best": best, "_touched": F.max("_new").over(same_key)})
              .withColumn("_equal", values.eqNullSafe(F.col("_best.values")))
              .withColumn("_held", F.max(~F.col("_new") & F.col("_equal")).over(same_key)))
    confirmed = F.lit(stream is not None) & ~F.col("_mine") & F.col("_touched")
    change = (F.when(F.col("_new"), F.when(F.col("_equal") & ~F.col("_held"), "insert"))
              .when(~F.col("_touched"), "keep").when(~F.col("_equal"), "delete")
              .when(confirmed, "confirm").otherwise("keep"))
    return judged.select(change.alias("change"), *PUNCH_COLUMNS, "_source_id").where("change is not null")


def net_changes(changes: DataFrame) -> DataFrame:
    """Recorded changes of several imports as one: a row that came and went again is not inserted."""
    gone = changes.where("change = 'delete'")
    stays = changes.where("change = 'insert'").join(gone.select("log_id"), "log_id", "left_anti")
    return gone.unionByName(stays)


def after_changes(stored: DataFrame, changes: DataFrame, stream: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored rows that recorded changes leave, and the rows that they add.

    Log ids tell what to do, so that applying the same changes again gives the same rows.
    """
    told = changes.select("log_id", "change")
    rest = stored.join(told, "log_id", "left").where("change is null or change = 'confirm'").withColumn(
        "stream", F.when(F.col("change").isNull(), F.col("stream")).otherwise(F.lit(stream))).drop("change")
    return rest, changes.where("change = 'insert'").drop("change").withColumn("stream", F.lit(stream).cast("string"))


def max_log_id(punch_log: DataFrame) -> int:
    row = punch_log.agg(F.coalesce(F.max("log_id"), F.lit(0).cast("bigint")).alias("m")).first()
    return int(row["m"])
