"""Physical plans of headline jobs: scans read only the needed columns, small sides are broadcast."""

import os

import pytest

from tessera.plans import delay_series, flights


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_stats_scan_is_pruned(spark, folder):
    plan = _plan(flights.route_delay_stats(spark, folder))
    assert "ReadSchema: struct<flight_id:bigint,origin:string,dest:string,arr_delay:double>" in plan


def test_series_filter_reaches_the_scan(spark, folder):
    plan = _plan(delay_series.daily_delay_windows(spark, folder))
    assert "PushedFilters: [IsNotNull(arr_delay)]" in plan
    assert "taxi_out" not in plan


def test_group_mean_joins_back_by_broadcast(spark, folder):
    plan = _plan(flights.below_route_mean(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
