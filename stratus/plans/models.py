"""The staging model, its column tests and the daily mart built from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratus.operators.daily import daily_fact
from stratus.operators.filters import since_yesterday
from stratus.operators.latest import latest_per_key
from stratus.operators.quality import column_tests, staging_rules
from stratus.plans.storage import publish_table, publish_view
from stratus.schemas import RAW_NAMES

STAGING_NAMES = ["observation_time" if c == "timestamp" else c for c in RAW_NAMES]


def staging_current(obs: DataFrame, as_of) -> DataFrame:
    """Each city's latest reading since 00:00 UTC yesterday, all 19 columns,
    with the event time renamed ``observation_time``.

    Nothing is computed ahead, so a view of it follows the stored readings.
    """
    recent = since_yesterday(obs.select(*RAW_NAMES, *[c for c in ("yyyymm",) if c in obs.columns]), as_of)
    latest = latest_per_key(recent.select(*RAW_NAMES), ["city"], columns=RAW_NAMES, key_limit=0)
    return latest.withColumnRenamed("timestamp", "observation_time").select(*STAGING_NAMES)


def staging_quality_report(staging: DataFrame) -> DataFrame:
    """The six column tests of the staging model, one row per test."""
    return column_tests(staging, staging_rules(), unique="city")


@dataclass
class ModelBuild:
    staging: DataFrame
    tests: DataFrame
    mart: DataFrame


def build_models(obs: DataFrame, as_of, mart_root: str,
                 staging_name: str = "stg_weather_current",
                 mart_name: str = "fact_weather_daily") -> ModelBuild:
    """Build the models as they are wired.

    Staging is published as a view (recomputed on every read); its tests
    are published as ``<staging_name>_tests``, not blocking; the mart groups the staging rows by city and the
    UTC date of ``observation_time`` and replaces the mart table in full.
    """
    staging = publish_view(staging_current(obs, as_of), staging_name)
    tests = publish_table(staging_quality_report(staging), f"{staging_name}_tests", f"{mart_root}-tests")
    mart = publish_table(daily_fact(staging, time_col="observation_time"), mart_name, mart_root,
                         sort_by=("city", "date"))
    return ModelBuild(staging=staging, tests=tests, mart=mart)
