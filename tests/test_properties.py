"""Properties: merging split rollups, independence from partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from stratus.operators import current, daily
from stratus.operators.rollups import hourly_rollup, merge_hourly, rollups_per_insert
from stratus.sources.tables import read_observations


@pytest.fixture(scope="module")
def obs(spark, data_root):
    return read_observations(spark, f"{data_root}/odd/raw_weather.parquet").cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_merging_rollups_of_any_split_equals_the_whole_rollup(spark, obs, seed):
    parts = random.Random(seed).randint(2, 6)
    tagged = obs.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    stacked = None
    for i in range(parts):
        rolled = hourly_rollup(tagged.where(F.col("_part") == i).drop("_part"), "2024-01-01")
        stacked = rolled if stacked is None else stacked.unionByName(rolled)
    merged = merge_hourly(stacked).drop("created_at")
    whole = hourly_rollup(obs, "2024-01-01").drop("created_at")
    assert diff_rows(_rows(merged), _rows(whole)) == []


def test_rollups_per_insert_merge_to_the_whole_rollup(obs):
    merged = merge_hourly(rollups_per_insert(obs)).drop("created_at")
    whole = hourly_rollup(obs, "2024-01-01").drop("created_at")
    assert diff_rows(_rows(merged), _rows(whole)) == []


@pytest.mark.parametrize("query", [
    lambda df: daily.daily_fact(df),
    lambda df: current.latest_per_city(df),
    lambda df: daily.city_stats(df),
])
def test_results_do_not_depend_on_partitioning(obs, query):
    one = _rows(query(obs.coalesce(1)))
    many = _rows(query(obs.repartition(7, "ingested_at")))
    assert diff_rows(one, many) == []
