"""Landed timeline responses: decode, accept or quarantine, flatten.

A response is usable when its body is a JSON object and every activity time
is null, the zero marker, or a well-formed calendar time.  One bad time makes
the whole document unusable; it goes to the quarantine with a reason.  The
HTTP status is not consulted: error pages fail the JSON test on their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchflow import schemas
from punchflow.config import SITE_OFFSET_MINUTES
from punchflow.functions.times import parse_timeline_time, timeline_time_is_bad, to_stored_time, ts_literal
from punchflow.sources.roster import is_one_json_value

REQUEST_COLUMNS = ("fetch_id", "request_erp_id", "request_date", "fetched_at", "http_status")


def is_json_object(body: str) -> Column:
    """Whether a text holds one JSON object and nothing after it."""
    return F.json_object_keys(body).isNotNull() & is_one_json_value(body)


def decode_timeline(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Decode each response; adds ``doc``, ``accepted`` and ``reason``, and keeps the columns ``also``.

    reason is 'not_json' when the body is not a JSON object, 'bad_time' when
    some activity time is malformed, and null for accepted documents.
    """
    keep = [c for c in (*REQUEST_COLUMNS, *also) if c in docs.columns]
    doc = F.from_json("body", schemas.TIMELINE_PAYLOAD)
    staged = docs.select(*keep, is_json_object("body").alias("_is_object"), doc.alias("doc"))
    bad = F.coalesce(
        F.exists("doc.UserTimelineDay",
                 lambda a: timeline_time_is_bad(a["InTime"]) | timeline_time_is_bad(a["OutTime"])),
        F.lit(False),
    )
    reason = F.when(~F.col("_is_object"), F.lit("not_json")).when(bad, F.lit("bad_time"))
    return (staged.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_is_object"))


def document_summary(decoded: DataFrame) -> DataFrame:
    """Acceptance and header fields per response (null header when rejected)."""
    acc = F.col("accepted")
    tl = F.col("doc.UserTimelineDay")
    return decoded.select(
        "fetch_id",
        acc.alias("accepted"),
        F.when(acc, F.coalesce(F.col("doc.ErpId"), F.lit(""))).alias("doc_erp_id"),
        F.when(acc, F.coalesce(F.col("doc.Date"), F.lit(""))).alias("doc_date"),
        F.when(acc, F.coalesce(F.col("doc.EmployeeName"), F.lit(""))).alias("employee_name"),
        F.when(acc, F.when(tl.isNull(), F.lit(0)).otherwise(F.size(tl))).cast("int").alias("n_activities"),
    )


def rejected_documents(decoded: DataFrame) -> DataFrame:
    """The quarantine: unusable responses with the reason."""
    return decoded.where(~F.col("accepted")).select(
        "fetch_id", "request_erp_id", "request_date", "http_status", "reason")


def explode_activities(decoded: DataFrame) -> DataFrame:
    """One row per activity of each accepted document, times still text.

    Rows are keyed by the request's id and date, not the document's own; an
    empty, null or absent activity array gives no row.
    """
    acts = (decoded.where("accepted")
            .select("fetch_id", "request_erp_id", "request_date", "fetched_at",
                    F.posexplode("doc.UserTimelineDay").alias("pos", "a")))
    return acts.select(
        "fetch_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("request_erp_id").alias("user_erp_id"),
        F.col("request_date").alias("punch_date"),
        "fetched_at",
        F.coalesce(F.col("a.TransactionId").try_cast("bigint"), F.lit(0).cast("bigint")).alias("transaction_id"),
        F.coalesce(F.col("a.DayStartType").try_cast("bigint"), F.lit(0).cast("bigint")).alias("day_start_type"),
        F.col("a.InTime").alias("in_time_text"),
        F.col("a.OutTime").alias("out_time_text"),
        F.coalesce(F.col("a.Latitude").try_cast("float"), F.lit(0.0).cast("float")).alias("latitude"),
        F.coalesce(F.col("a.Longitude").try_cast("float"), F.lit(0.0).cast("float")).alias("longitude"),
        F.coalesce(F.col("a.ActivityType"), F.lit("")).alias("activity_type"),
    )


TASK_COLUMNS = ("user_erp_id", "punch_date", "transaction_id", "day_start_type", "in_time", "out_time",
                "latitude", "longitude", "activity_type")


def activities_to_tasks(activities: DataFrame, run_ts: dt.datetime | None = None,
                        offset_minutes: int = SITE_OFFSET_MINUTES, also: tuple[str, ...] = ()) -> DataFrame:
    """Task rows: times parsed and shifted to stored time, plus audit times and the columns ``also``."""
    cols = [
        *also,
        "user_erp_id", "punch_date", "transaction_id", "day_start_type",
        to_stored_time(parse_timeline_time("in_time_text"), offset_minutes).alias("in_time"),
        to_stored_time(parse_timeline_time("out_time_text"), offset_minutes).alias("out_time"),
        "latitude", "longitude", "activity_type",
    ]
    out = activities.select(*cols)
    if run_ts is not None:
        out = out.withColumns({"created_at": ts_literal(run_ts), "updated_at": ts_literal(run_ts)})
    return out


def activity_time_texts(docs: DataFrame) -> DataFrame:
    """Every InTime and OutTime of every JSON-object body that is a JSON string (with repeats)."""
    days = F.try_variant_get(F.try_parse_json("body"), "$.UserTimelineDay", "array<variant>")
    times = docs.where(is_json_object("body")).select(F.explode(days).alias("a")).select(F.explode(F.array(
        *(F.try_variant_get("a", f"$.{name}", "variant") for name in ("InTime", "OutTime")))).alias("time"))
    return times.where(F.schema_of_variant("time") == "STRING").select(F.try_variant_get("time", "$", "string").alias("time_text"))


def request_ledger(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Each request with its latest landed response: ``state`` is 'answered', 'failed' or 'open'.

    A response answers if its status is 200 and it can be decoded; the latest such one
    is shown, or the latest of all if none does.  Each map task passes on one response a request.
    """
    landed = decode_timeline(docs, also=("body",))
    usable = (F.col("http_status") == 200) & F.col("accepted")
    latest = landed.groupBy(F.col("request_erp_id").alias("user_erp_id"), "request_date").agg(F.max(F.struct(
        F.coalesce(usable, F.lit(False)).alias("usable"), "fetched_at", "fetch_id", "http_status", "body")).alias("r"))
    state = F.when(F.col("r").isNull(), "open").when(F.col("r.usable"), "answered").otherwise("failed")
    return requests.join(latest, ["user_erp_id", "request_date"], "left").select(
        "user_erp_id", "request_date", state.alias("state"), "r.fetch_id", "r.fetched_at", "r.http_status", "r.body")


def still_to_fetch(ledger: DataFrame) -> DataFrame:
    """The requests that the next run must send (again)."""
    return ledger.where("state != 'answered'").select("user_erp_id", "request_date")
