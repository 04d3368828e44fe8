"""Where each punch stopped on its way to HR, on small rows made up for the test."""

from pyspark.sql import functions as F

from punchflow import schemas
from punchflow.operators.reports import delivery_status
from test_fault_cases import RUN, device_rows, punches


def test_every_status_of_a_punch(spark):
    users = {1: "50001", 2: "50002", 3: "40003", 4: "50004", 5: "50005", 6: " 5000"}
    clock = device_rows(spark, *((i, f"2026-06-02 0{i}:30:00") for i in users)).withColumn(
        "user_id", F.element_at(F.create_map(*(F.lit(x) for pair in users.items() for x in pair)), F.col("device_log_id").cast("int")))
    log = punches(spark, *((i * 10, users[i], f"2026-06-01 {18 + i + 1}:00:00") for i in (2, 3, 4)), (60, users[6], "2026-06-02 01:00:00"),
                  (50, users[5], "2026-06-02 00:00:00"), (51, users[5], "2026-06-02 00:00:00"))
    outbox = spark.createDataFrame([(51, users[5], RUN.run_ts, RUN.run_ts, RUN.run_ts, "0")] * 2, schemas.HR_OUTBOX)
    found = {r.user_id: (r.status, r.sent_at) for r in delivery_status(clock.union(clock), log, outbox, 20).collect()}
    assert found == {"50001": ("not_imported", None), "50002": ("lost", None), "40003": ("not_for_hr", None),
                     "50004": ("waiting", None), "50005": ("sent", RUN.run_ts), " 5000": ("not_for_hr", None)}
