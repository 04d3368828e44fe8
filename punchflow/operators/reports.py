"""Operational reports over the punch tables: gaps, replays, lateness, activity.

All are single-pass aggregates with map-side partial aggregation; the
approximate ones use mergeable sketches (HyperLogLog++ and quantile
summaries), so a hot badge or a hot shard never gathers raw rows in a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import SITE_OFFSET_MINUTES
from punchflow.functions.ids import has_hr_prefix, id_as_number
from punchflow.functions.times import to_local_time, to_stored_time

SHARD = ["shard_year", "shard_month"]


def daily_punch_summary(punch_log: DataFrame, offset_minutes: int = SITE_OFFSET_MINUTES) -> DataFrame:
    """First and last punch (local time) and punch count per user and local day."""
    local = to_local_time("log_date", offset_minutes)
    return (punch_log.select("user_id", local.alias("local_ts"))
            .groupBy("user_id", F.to_date("local_ts").alias("local_day"))
            .agg(F.min("local_ts").alias("first_punch"), F.max("local_ts").alias("last_punch"),
                 F.count(F.lit(1)).alias("n_punches")))


def imported_ids(punch_log: DataFrame) -> DataFrame:
    """The device row ids that the punch log holds, as one bitmap for each range of 32,768 ids.

    Bitmaps are built before the shuffle, so that it carries bits and not ids.
    """
    ids = punch_log.select(id_as_number("source_log_id").alias("_id")).where("_id is not null")
    return ids.groupBy(F.bitmap_bucket_number("_id").alias("_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_id")).alias("_bits"))


def _with_import(device_rows: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Device rows with ``_imported``: whether their id is a numeric punch-log source id."""
    joined = device_rows.join(imported_ids(punch_log), F.bitmap_bucket_number("device_log_id") == F.col("_range"), "left")
    at = F.bitmap_bit_position("device_log_id")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(bitmap_bit_position(device_log_id) div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return joined.withColumn("_imported", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_range", "_bits")


def not_imported(device_rows: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Device rows whose id is no numeric punch-log source id."""
    return _with_import(device_rows, punch_log).where(~F.col("_imported")).drop("_imported")


def import_gap_report(device_logs: DataFrame, punch_log: DataFrame) -> DataFrame:
    """Per monthly shard: its rows, those that never reached the punch log, and their range of ids."""
    missing = ~F.col("_imported")
    return _with_import(device_logs.select("device_log_id", *SHARD), punch_log).groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.min(F.when(missing, F.col("device_log_id"))).alias("min_missing_id"),
        F.max(F.when(missing, F.col("device_log_id"))).alias("max_missing_id"))


def delivery_status(device_logs: DataFrame, punch_log: DataFrame, outbox: DataFrame, cursor: int,
                    offset_minutes: int = SITE_OFFSET_MINUTES) -> DataFrame:
    """How far each clock punch got on its way to HR, and when it was sent.

    Clock rows and imports are one tagged set, aggregated once per user and time; a
    much-repeated punch is combined before the shuffle.
    """
    sent = outbox.groupBy(F.col("id").alias("log_id")).agg(F.min("created_at").alias("sent_at"), F.lit(True).alias("sent"))
    imports = punch_log.join(sent, "log_id", "left").select("user_id", "log_date", "log_id", "sent_at", "sent")
    clock = device_logs.select(F.coalesce("user_id", F.lit("")).alias("user_id"),
                               to_stored_time("log_date", offset_minutes).alias("log_date"), F.col("created_date").alias("arrival"))
    keys = clock.unionByName(imports, allowMissingColumns=True).groupBy("user_id", "log_date").agg(
        F.count("arrival").alias("n_rows"), F.min("arrival").alias("first_arrival"), F.max("log_id").alias("last_id"),
        F.max("sent").alias("sent"), F.min("sent_at").alias("sent_at"))
    status = (F.when(F.col("last_id").isNull(), "not_imported").when(F.col("sent"), "sent")
              .when(~has_hr_prefix("user_id"), "not_for_hr").when(F.col("last_id") > cursor, "waiting").otherwise("lost"))
    return keys.where("n_rows > 0").select("user_id", to_local_time("log_date", offset_minutes).alias("log_date"),
                                           "first_arrival", status.alias("status"), "sent_at")


def outbox_gap_report(punch_log: DataFrame, outbox: DataFrame, cursor: int) -> DataFrame:
    """Eligible punches at or below the cursor that the outbox lacks."""
    eligible = punch_log.where((F.col("log_id") <= F.lit(cursor)) & has_hr_prefix("user_id"))
    sent = outbox.select(F.col("id").alias("_sent_id")).where(F.col("_sent_id") <= F.lit(cursor))
    return eligible.join(sent, eligible["log_id"] == sent["_sent_id"], "left_anti").select(
        "log_id", "user_id", "log_date")


def _delay_seconds(df: DataFrame):
    return F.timestamp_diff("MICROSECOND", F.col("log_date"), F.col("created_date"))


def late_arrival_report(device_logs: DataFrame) -> DataFrame:
    """Per shard: rows, late by an hour / a day, rows of another month, worst delay."""
    micros = _delay_seconds(device_logs)
    # Whole seconds rounded toward zero.
    secs = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("bigint")
    other_month = (F.year("log_date") != F.col("shard_year")) | (F.month("log_date") != F.col("shard_month"))
    return (device_logs.select(*SHARD, secs.alias("_d"), other_month.alias("_om"))
            .groupBy(*SHARD).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("_d") > 3600).alias("n_late_hour"),
                F.count_if(F.col("_d") > 86400).alias("n_late_day"),
                F.count_if(F.col("_om")).alias("n_other_month"),
                F.max("_d").alias("max_delay_seconds")))


def upload_delay_quantiles(device_logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of upload delay (seconds, fractional) per shard."""
    delay = (_delay_seconds(device_logs) / F.lit(1_000_000.0)).alias("_delay")
    q = F.percentile_approx("_delay", [0.5, 0.9, 0.99], accuracy)
    return (device_logs.select(*SHARD, delay).groupBy(*SHARD)
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select(*SHARD, "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def daily_active_badges(device_logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct badges per calendar day of the punch time."""
    badge = F.when(F.col("user_id") != F.lit(""), F.col("user_id"))
    return (device_logs.select(F.to_date("log_date").alias("day_date"), badge.alias("_badge"))
            .groupBy("day_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("_badge", rsd).cast("double").alias("approx_users")))


def unmapped_activity(rows: DataFrame, id_col: str, mapping: DataFrame, mapping_key: str,
                      system: str) -> DataFrame:
    """Ids with activity and no mapping row: row count and day range.

    Null mapping keys are ignored here (an id never equals null), unlike the
    ``NOT IN`` resolution used by the jobs.
    """
    keys = mapping.select(F.col(mapping_key).alias("_k")).where(F.col("_k").isNotNull())
    src = rows.where(F.col(id_col).isNotNull())
    per_id = (src.groupBy(F.col(id_col).alias("source_id"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.min("punch_date").alias("first_day"),
                   F.max("punch_date").alias("last_day")))
    return (per_id.join(keys, per_id["source_id"] == keys["_k"], "left_anti")
            .select(F.lit(system).alias("system"), "source_id", "n_rows", "first_day", "last_day"))


def request_list(active: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Distinct (employee, request date) pairs a timeline run must fetch.

    The look-back dates are a short literal array exploded per employee.
    """
    return (active.select("user_erp_id").distinct()
            .select("user_erp_id", F.explode(F.array(*[F.lit(d) for d in dates])).alias("request_date")))


def timeline_coverage(requests: DataFrame, decoded_docs: DataFrame) -> DataFrame:
    """Per request: fetches landed, fetches usable, latest fetch time."""
    per_req = (decoded_docs.groupBy(F.col("request_erp_id").alias("user_erp_id"), "request_date")
               .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if("accepted").alias("n_accepted"),
                    F.max("fetched_at").alias("last_fetched_at")))
    return (requests.join(per_req, ["user_erp_id", "request_date"], "left_outer")
            .select("user_erp_id", "request_date",
                    F.coalesce("n_fetches", F.lit(0).cast("bigint")).alias("n_fetches"),
                    F.coalesce("n_accepted", F.lit(0).cast("bigint")).alias("n_accepted"),
                    "last_fetched_at"))


def export_latency(punch_log: DataFrame, outbox: DataFrame, target_minutes: int = 17) -> DataFrame:
    """Per export day: punches sent, and how long after the clock upload they reached HR.

    Latency is the outbox ``created_at`` minus the punch's arrival at the
    clock side; hand-entered punches (no arrival time) are counted but carry
    no latency.  Repeated sends of an id count each send.
    """
    arrivals = punch_log.select(F.col("log_id").alias("_lid"), "source_created_date")
    joined = outbox.select("id", "created_at").join(arrivals, F.col("id") == F.col("_lid"), "left_outer")
    secs = (F.timestamp_diff("MICROSECOND", F.col("source_created_date"), F.col("created_at")) / 1_000_000.0)
    return (joined.select(F.to_date("created_at").alias("export_day"), secs.alias("_s"))
            .groupBy("export_day")
            .agg(F.count(F.lit(1)).alias("n_sent"),
                 F.count("_s").alias("n_with_arrival"),
                 F.avg("_s").alias("avg_latency_seconds"),
                 F.max("_s").alias("max_latency_seconds"),
                 F.count_if(F.col("_s") > target_minutes * 60).alias("n_over_target")))
