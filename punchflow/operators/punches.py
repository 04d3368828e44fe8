"""Publishing derived punches into the device shard unless already there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.functions.times import ts_literal
from punchflow.operators.sequence import number_rows

KEY = ["user_id", "log_date"]


def key_counts(device_logs: DataFrame) -> DataFrame:
    """Rows per (user, punch time) across shards, and how many shards hold them."""
    return device_logs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("shard_year", "shard_month").alias("n_shards"))


def existing_punches(punches: DataFrame, shard_rows: DataFrame) -> DataFrame:
    """For each punch, whether (and how often) the shard already holds its key.

    The shard is first semi-joined to the punches, so only matching shard
    rows are shuffled and counted.
    """
    keys = punches.select(*KEY).dropDuplicates(KEY)
    hits = shard_rows.select(*KEY).join(keys, KEY, "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_existing"))
    return (keys.join(hits, KEY, "left_outer")
            .select(*KEY, F.col("n_existing").isNotNull().alias("exists"),
                    F.coalesce(F.col("n_existing"), F.lit(0).cast("bigint")).alias("n_existing")))


def absent_punches(punches: DataFrame, shard_rows: DataFrame) -> DataFrame:
    """Distinct punches whose (user, time) the shard does not hold."""
    keys = punches.select(*KEY).dropDuplicates(KEY)
    return keys.join(shard_rows.select(*KEY), KEY, "left_anti")


def as_device_rows(punches: DataFrame, base_id: int, run_ts: dt.datetime, year: int, month: int) -> DataFrame:
    """New shard rows for published punches: no device and no direction."""
    numbered = number_rows(punches, ["user_id", "log_date"], "device_log_id", base=base_id)
    return numbered.select(
        "device_log_id",
        F.lit(None).cast("bigint").alias("device_id"),
        "user_id", "log_date",
        F.lit(None).cast("string").alias("log_type"),
        ts_literal(run_ts).alias("created_date"),
        F.lit(year).cast("int").alias("shard_year"),
        F.lit(month).cast("int").alias("shard_month"),
    )


def max_device_log_id(device_logs: DataFrame) -> int:
    row = device_logs.agg(F.coalesce(F.max("device_log_id"), F.lit(0).cast("bigint")).alias("m")).first()
    return int(row["m"])
