"""Landed timeline responses to task rows, and the late-data look-back.

Responses are landed raw before decoding (the fetcher writes them to the
landing table), so decoding can be re-run and a rejected document is kept
with its reason instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.config import RunConfig
from punchflow.functions.times import ts_literal
from punchflow.operators.rollup import filled_pairs, resolved_rollup
from punchflow.plans.common import RunReport
from punchflow.sinks.lake import Lake
from punchflow.sources.timeline import (activities_to_tasks, decode_timeline, explode_activities,
                                        rejected_documents)


def ingest(lake: Lake, docs: DataFrame, cfg: RunConfig) -> tuple[DataFrame, RunReport]:
    """Append one task row per activity of every usable response.

    Rejected responses go to ``timeline_rejects``; task rows are appended to
    ``daily_tasks``, partitioned by ``punch_date``, with the response they came from.
    ``timeline_ingested`` remembers the responses that were taken.
    """
    decoded = lake.stage(decode_timeline(docs), "decoded")
    lake.append("timeline_rejects", rejected_documents(decoded))
    tasks = lake.stage(activities_to_tasks(explode_activities(decoded), cfg.run_ts, cfg.offset_minutes, ("fetch_id",)), "tasks")
    lake.append("daily_tasks", tasks)
    lake.append("timeline_ingested", decoded.select("fetch_id"))
    counts = decoded.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("accepted")).alias("bad")).first()
    return tasks.drop("fetch_id"), RunReport(job="timeline", total=int(counts["n"]), skipped=int(counts["bad"]))


def ingest_new(lake: Lake, docs: DataFrame, cfg: RunConfig) -> tuple[DataFrame, RunReport]:
    """``ingest`` of the responses that no earlier run has taken, wherever that run stopped.

    A response counts as taken once its tasks or its rejection are stored, also if
    the run ended before it was remembered.
    """
    new = docs.join(lake.read("timeline_ingested"), "fetch_id", "left_anti")
    stored = lake.read("daily_tasks", keep_layout=True).select("fetch_id").where("fetch_id is not null").union(
        lake.read("timeline_rejects").select("fetch_id"))
    return ingest(lake, new.join(stored, "fetch_id", "left_anti"), cfg)


def latest_activities(docs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Task rows of the look-back days from every usable fetch, latest fetch winning.

    One row per (employee, day, transaction), all values from the latest
    fetch that holds it (by fetch time, fetch id, then place in the response).  ``max_by`` is a
    partial aggregate, so repeated fetches are reduced before the shuffle.
    """
    decoded = decode_timeline(docs.where(F.col("request_date").isin(cfg.lookback_dates())))
    acts = explode_activities(decoded).withColumn("_order", F.struct("fetched_at", "fetch_id", "position"))
    values = F.struct("day_start_type", "in_time_text", "out_time_text", "latitude", "longitude",
                      "activity_type").alias("_v")
    best = (acts.select("user_erp_id", "punch_date", "transaction_id", "_order", values)
            .groupBy("user_erp_id", "punch_date", "transaction_id")
            .agg(F.max_by("_v", "_order").alias("_v"))
            .select("user_erp_id", "punch_date", "transaction_id", "_v.*"))
    return activities_to_tasks(best, None, cfg.offset_minutes)


def lookback(lake: Lake, docs: DataFrame, mapping: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rebuild the look-back days of ``daily_tasks`` and their sales rollup.

    An employee's day is replaced if a usable fetch has activities for it;
    all others keep their stored tasks.  Only the look-back day partitions are
    rewritten, so re-running with the same landed fetches gives the same table.
    """
    lake.finish_rewrites("daily_tasks")
    rebuilt = latest_activities(docs, cfg).withColumns(
        {"created_at": ts_literal(cfg.run_ts), "updated_at": ts_literal(cfg.run_ts)})
    rebuilt = lake.stage(rebuilt, "lookback")
    days = cfg.lookback_dates()
    fetched = rebuilt.select("user_erp_id", "punch_date").distinct()
    others = lake.read("daily_tasks", keep_layout=True).where(F.col("punch_date").isin(days)).join(
        fetched, ["user_erp_id", "punch_date"], "left_anti")
    lake.overwrite_partitions("daily_tasks", others.unionByName(rebuilt, allowMissingColumns=True))
    tasks = lake.read("daily_tasks").where(F.col("punch_date").isin(days))
    rollup = filled_pairs(resolved_rollup(tasks, mapping), cfg.run_ts)
    lake.overwrite_partitions("sales_rollup", rollup)
    return rebuilt
