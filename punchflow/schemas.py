"""Declared schemas of the tables and of the landed JSON payloads.

Schemas are fixed: nothing is inferred at read time, so a drifting source
fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

DEVICE_LOGS = T.StructType([
    T.StructField("device_log_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("log_date", TS),
    T.StructField("log_type", T.StringType()),
    T.StructField("created_date", TS),
    T.StructField("shard_year", T.IntegerType()),
    T.StructField("shard_month", T.IntegerType()),
])

PUNCH_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("log_date", TS),
    T.StructField("log_type", T.StringType()),
    T.StructField("source_created_date", TS),
    T.StructField("source_log_id", T.StringType()),
])

EXPORT_CURSORS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("updated_at", TS),
])

HR_OUTBOX = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("emp_id", T.StringType()),
    T.StructField("punch_date_time", TS),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("is_read", T.StringType()),
])

ROSTER_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", TS),
    T.StructField("body", T.StringType()),
])

TIMELINE_DOCS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_erp_id", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("fetched_at", TS),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DAILY_TASKS = T.StructType([
    T.StructField("user_erp_id", T.StringType()),
    T.StructField("punch_date", T.DateType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("day_start_type", T.LongType()),
    T.StructField("in_time", TS),
    T.StructField("out_time", TS),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
])

SALES_MAPPING = T.StructType([
    T.StructField("sales_id", T.StringType()),
    T.StructField("new_e_code", T.StringType()),
])

CRM_PAIRS = T.StructType([
    T.StructField("eng_id", T.StringType()),
    T.StructField("punch_date", T.DateType()),
    T.StructField("in_time", T.StringType()),
    T.StructField("out_time", T.StringType()),
])

CRM_MAPPING = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("new_e_code", T.StringType()),
])

DAILY_PAIRS = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("in_time", TS),
    T.StructField("out_time", TS),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
])

TABLES: dict[str, T.StructType] = {
    "device_logs": DEVICE_LOGS,
    "punch_log": PUNCH_LOG,
    "export_cursors": EXPORT_CURSORS,
    "hr_outbox": HR_OUTBOX,
    "roster_pages": ROSTER_PAGES,
    "timeline_docs": TIMELINE_DOCS,
    "daily_tasks": DAILY_TASKS,
    "sales_mapping": SALES_MAPPING,
    "crm_pairs": CRM_PAIRS,
    "crm_mapping": CRM_MAPPING,
}

# One employee object of the employee-master response: JSON key, column
# name, type.  Key names and their order are the vendor's.
ROSTER_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("UserName", "user_name", T.StringType()),
    ("UserErpId", "user_erp_id", T.StringType()),
    ("UserRank", "user_rank", T.LongType()),
    ("UserDesignation", "user_designation", T.StringType()),
    ("ManagerErpId", "manager_erp_id", T.StringType()),
    ("RegionErpId", "region_erp_id", T.StringType()),
    ("IsFieldUser", "is_field_user", T.BooleanType()),
    ("HQ", "hq", T.StringType()),
    ("IsOrderBookingAllowed", "is_order_booking_allowed", T.BooleanType()),
    ("Phone", "phone", T.StringType()),
    ("Email", "email", T.StringType()),
    ("ImeiNo", "imei_no", T.StringType()),
    ("DateOfJoining", "date_of_joining", T.StringType()),
    ("DateOfLeaving", "date_of_leaving", T.StringType()),
    ("UserType", "user_type", T.StringType()),
    ("UserStatus", "user_status", T.StringType()),
    ("IsNewEntry", "is_new_entry", T.BooleanType()),
    ("LastUpdatedAtAsEpochTime", "last_updated_at_epoch", T.LongType()),
]

ROSTER_EMPLOYEE = T.StructType([T.StructField(k, t) for k, _, t in ROSTER_FIELDS])
ROSTER_PAYLOAD = T.ArrayType(ROSTER_EMPLOYEE)

# One activity of a timeline document; times stay text until validated, and
# numbers are text because some responses quote them.
TIMELINE_ACTIVITY = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("DayStartType", T.StringType()),
    T.StructField("InTime", T.StringType()),
    T.StructField("Latitude", T.StringType()),
    T.StructField("Longitude", T.StringType()),
    T.StructField("ActivityType", T.StringType()),
    T.StructField("OutTime", T.StringType()),
])

TIMELINE_PAYLOAD = T.StructType([
    T.StructField("EmployeeName", T.StringType()),
    T.StructField("ErpId", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Designation", T.StringType()),
    T.StructField("EmailId", T.StringType()),
    T.StructField("ContactNo", T.StringType()),
    T.StructField("ManagerName", T.StringType()),
    T.StructField("UserTimelineDay", T.ArrayType(TIMELINE_ACTIVITY)),
])


def zero_value(data_type: T.DataType):
    """The value a missing JSON scalar decodes to: empty text, 0 or false."""
    if isinstance(data_type, T.StringType):
        return ""
    if isinstance(data_type, T.BooleanType):
        return False
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return 0.0
    return 0
