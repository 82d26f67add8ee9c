"""Tests that compare catalog queries with their reference SQL and check their physical plans."""

import inspect
from itertools import pairwise

import pytest

from barmill import plans
from barmill.plans import bookkeeping, market, reports
from tests.compare import assert_matches_sql

QUERIES = plans.catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES[name](spark, data_dir)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_physical_plan(result)
    assert_matches_sql(result, STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_json_export_round_trip_matches_daily_report(spark, odd_dir):
    records = reports.report_json_export(spark, odd_dir)
    assert_matches_sql(records.drop("record"), reports.DAILY_REPORT_SQL, odd_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_rebuilt_ledger_has_stored_dates_and_shared_timestamp_truncated_to_seconds(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ledger = bookkeeping.ledger_rebuild(spark, data_dir)
    assert_matches_sql(ledger.select("date"), bookkeeping.STORED_DATES_SQL, data_dir)
    (processing_time,) = {row.processing_time for row in ledger.collect()}
    assert processing_time.microsecond == 0


def test_daily_report_scans_once_and_partially_aggregates_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(reports.daily_report(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "security_desc" not in plan
    nodes = plan.splitlines()
    shuffle_inputs = [child for node, child in pairwise(nodes) if "Exchange" in node]
    assert len(shuffle_inputs) == 2 and all(
        "partial_" in node for node in shuffle_inputs
    )
    assert "Sort" not in plan[plan.rindex("Exchange") :]


def test_report_preview_pushes_down_date_filter(spark, sample_dir):
    plan = get_physical_plan(reports.report_preview(spark, sample_dir))
    assert "PushedFilters: [In(trade_date, [2021-09-13,2021-09-14])" in plan


def test_top_movers_applies_partial_window_limit_before_shuffle(spark, sample_dir):
    nodes = get_physical_plan(market.top_movers(spark, sample_dir)).splitlines()
    shuffle_input = next(child for node, child in pairwise(nodes) if "Exchange" in node)
    assert "WindowGroupLimit" in shuffle_input and "Partial" in shuffle_input
