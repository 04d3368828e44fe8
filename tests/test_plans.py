"""Physical plans: filters reach the scans, no Python in the hot path, no global sort."""

from support import data_path
from punchflow.queries import device, outbox, reports, sales

SF = "sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shard_and_window_filters_are_pushed(spark):
    plan = _plan(device.monthly_shard_scan(spark, data_path(SF)))
    assert "PushedFilters: [IsNotNull(shard_year), IsNotNull(shard_month), EqualTo(shard_year,2026)" in plan
    plan = _plan(sales.day_window_filter(spark, data_path(SF)))
    assert "GreaterThanOrEqual(punch_date,2026-06-05)" in plan


def test_backlog_bound_and_prefix_reach_the_scan(spark):
    plan = _plan(outbox.id_prefix_filter(spark, data_path(SF)))
    assert "StringStartsWith(user_id,5)" in plan
    plan = _plan(outbox.batch_last_id(spark, data_path(SF)))
    assert "GreaterThan(log_id," in plan


def test_rollup_is_partial_aggregate_without_python(spark):
    plan = _plan(sales.sales_resolved_union(spark, data_path(SF)))
    assert "partial_min" in plan and "partial_max" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_columns_are_pruned(spark):
    plan = _plan(reports.daily_punch_summary(spark, data_path(SF)))
    assert "ReadSchema: struct<user_id:string,log_date:timestamp_ntz>" in plan


def test_page_is_a_bounded_top_n(spark):
    src_plan = _plan(device.top_n_by_id(spark, data_path(SF)))
    assert "TakeOrderedAndProject" in src_plan
