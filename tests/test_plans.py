"""Plan checks: no Python in the hot path, filters and pruning reach the scan."""

import pytest

from conftest import physical_plan
from stratus import jobs

BATCH_JOBS = [
    "current_all_cities", "latest_per_city", "daily_history_all_cities", "city_stats_all_cities",
    "enrich_observations", "raw_quality_report", "duplicate_observation_keys", "hourly_merge",
    "current_from_snapshots", "flatten_responses", "rejected_responses", "ingest_run_report",
    "ingest_quality_report", "parse_messages", "retention_partition_plan",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_in_plans(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_fresh_filter_is_pushed_into_the_scan(spark, data_root):
    plan = physical_plan(jobs.current_all_cities(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in plan


def test_latest_row_aggregates_partially_before_the_shuffle(spark, data_root):
    plan = physical_plan(jobs.latest_per_city(spark, f"{data_root}/sf0.001"))
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
    assert "Window" not in plan
