"""Hand-written boundary cases for the read queries (as_of 2024-02-01 12:00)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import raw_frame, raw_row, ts
from stratus.operators import current, daily, enrich, quality
from stratus.operators.filters import between_dates, for_city, since
from stratus.plans.models import staging_current, staging_quality_report

AS_OF = "2024-02-01 12:00:00"


@pytest.fixture(scope="module")
def obs(spark):
    rows = [
        raw_row("A", "2024-01-31 23:59:59", -5, 20, "light rain"),
        raw_row("A", "2024-02-01 00:00:00", 0, 30, "light rain"),
        raw_row("A", "2024-02-01 11:00:00", 10, 60, "heavy rain"),
        raw_row("A", "2024-02-01 11:30:00", 20, 90, "clear sky"),
        raw_row("B", "2024-02-01 11:00:00", 30, 59, "Rain"),
        raw_row("C", "2024-01-31 00:00:00", -50, 0, "snow"),
        raw_row("D", "2024-01-30 23:59:59", 50, 100, "небольшой дождь"),
        raw_row("D", "2024-01-02 12:00:00", 5, 50, "light rain"),
    ]
    return raw_frame(spark, rows)


def test_current_all_cities_excludes_a_reading_exactly_one_hour_old(obs):
    got = current.current_all_cities(obs, AS_OF).collect()
    assert [(r.city, r.temperature, r.observation_time) for r in got] == [("A", 20.0, dt.datetime(2024, 2, 1, 11, 30))]


def test_current_one_city_has_no_freshness_filter(obs):
    got = current.current_weather(obs, AS_OF, "D").collect()
    assert [(r.city, r.temperature) for r in got] == [("D", 50.0)]
    assert current.current_weather(obs, AS_OF, "d").count() == 0
    assert current.current_weather(obs, AS_OF, "").count() == 1


def test_latest_ties_are_broken_by_write_time_then_by_values(spark):
    rows = [
        raw_row("A", "2024-02-01 10:00:00", 1, ingested_at="2024-02-01 10:05:00"),
        raw_row("A", "2024-02-01 10:00:00", 2, ingested_at="2024-02-01 10:07:00"),
        raw_row("A", "2024-02-01 10:00:00", 3, ingested_at="2024-02-01 10:06:00"),
        raw_row("B", "2024-02-01 10:00:00", 4, weather_description="a"),
        raw_row("B", "2024-02-01 10:00:00", 4, weather_description="b"),
        raw_row("B", "2024-02-01 10:00:00", 4, weather_description="b"),
    ]
    got = {r.city: (r.temperature, r.weather_description) for r in current.latest_per_city(raw_frame(spark, rows)).collect()}
    assert got == {"A": (2.0, "clear sky"), "B": (4.0, "b")}


def test_staging_keeps_the_inclusive_start_of_yesterday(obs):
    got = staging_current(obs, AS_OF).orderBy("city").collect()
    assert [(r.city, r.observation_time) for r in got] == [
        ("A", dt.datetime(2024, 2, 1, 11, 30)), ("B", dt.datetime(2024, 2, 1, 11, 0)),
        ("C", dt.datetime(2024, 1, 31, 0, 0))]
    assert "observation_time" in got[0].asDict() and "timestamp" not in got[0].asDict()


def test_daily_history_of_one_city(obs):
    rows = between_dates(for_city(obs, "A"), "2024-01-02", "2024-02-01")
    got = daily.daily_history(rows, by_city=False).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 1, 31), -5.0, -5.0, -5.0, 20.0, 0.0),
        (dt.date(2024, 2, 1), 10.0, 0.0, 20.0, 60.0, 0.0)]
    assert between_dates(obs, "2024-02-02", "2024-02-01").count() == 0


def test_city_stats(obs):
    recent = since(obs, AS_OF, dt.timedelta(days=30))
    got = {r.city: r for r in daily.city_stats(recent).collect()}
    a = got["A"]
    assert (a.days_analyzed, a.avg_temperature, a.coldest_day, a.warmest_day, a.rainy_days, a.distinct_rainy_days) == (
        2, 6.25, dt.date(2024, 1, 31), dt.date(2024, 2, 1), 3, 2)
    assert got["B"].rainy_days == 0 and got["D"].rainy_days == 0
    assert got["D"].days_analyzed == 1  # the reading exactly 30 days old is out
    assert daily.city_stats(since(for_city(obs, "Z"), AS_OF, dt.timedelta(days=30))).count() == 0


def test_coldest_day_ties_go_to_the_earliest_date(spark):
    rows = [raw_row("A", "2024-01-05 10:00:00", -3), raw_row("A", "2024-01-03 10:00:00", -3),
            raw_row("A", "2024-01-04 10:00:00", 7), raw_row("A", "2024-01-06 10:00:00", 7)]
    got = daily.city_stats(raw_frame(spark, rows)).first()
    assert (got.coldest_day, got.warmest_day) == (dt.date(2024, 1, 3), dt.date(2024, 1, 4))


def test_daily_fact(obs):
    got = {(r.city, r.date): r for r in daily.daily_fact(obs).collect()}
    assert len(got) == 6
    a = got[("A", dt.date(2024, 2, 1))]
    assert (a.observations_count, a.temperature_category, a.humidity_category, a.dominant_condition) == (
        3, "Cool", "Humid", "clear sky")
    a31 = got[("A", dt.date(2024, 1, 31))]
    assert (a31.dominant_condition, a31.temperature_category, a31.humidity_category) == ("light rain", "Freezing", "Dry")


def test_enrich_categories(obs):
    got = enrich.enrich(obs.where(F.col("city").isin("A", "B"))).orderBy("timestamp", "city").collect()
    assert [r.temp_category for r in got] == ["freezing", "cold", "cool", "hot", "warm"]


def test_quality_reports(obs):
    ingest = {(r.rule, r.column_name): r.failures for r in quality.quality_report(obs, quality.ingest_rules()).collect()}
    assert ingest == {("not_null", "city"): 0, ("in_range", "temperature"): 0, ("in_range", "humidity"): 0}
    staging = {(r.rule, r.column_name): (r.failures, r.passed)
               for r in staging_quality_report(staging_current(obs, AS_OF)).collect()}
    assert staging[("in_range", "temperature")] == (1, False)
    assert all(passed for key, (_, passed) in staging.items() if key != ("in_range", "temperature"))
    assert len(staging) == 6


def test_empty_staging_passes_all_six_tests(obs):
    report = staging_quality_report(staging_current(obs, "2030-01-01 00:00:00")).collect()
    assert len(report) == 6 and all(r.passed and r.failures == 0 for r in report)


def test_gate_rejects_out_of_range_values(spark):
    bad = raw_frame(spark, [raw_row("A", temperature=50.25), raw_row("B", humidity=101)])
    with pytest.raises(quality.QualityGateError) as err:
        quality.require(bad, quality.ingest_rules())
    assert err.value.failed == [("in_range", "humidity", 1), ("in_range", "temperature", 1)]


def test_list_cities_is_exact_and_code_point_ordered(spark):
    rows = [raw_row(c) for c in ["abc", "Abc ", "Abc", "Ёлкино", "Елкино", "Abc"]]
    got = [r.city for r in daily.list_cities(raw_frame(spark, rows)).collect()]
    assert got == ["Abc", "Abc ", "abc", "Ёлкино", "Елкино"]


def test_empty_input_gives_empty_output(spark):
    empty = raw_frame(spark, [])
    assert daily.daily_fact(empty).count() == 0
    assert current.latest_per_city(empty).count() == 0
    assert daily.city_stats(empty).count() == 0
    assert ts("2024-01-01 00:00:00").tzinfo is not None


def test_city_name_variants_fold_case_padding_and_yo(spark):
    from stratus.operators.audits import city_name_variants
    rows = [raw_row(c) for c in ["Ёлкино", "елкино ", "Елкино", "Kazan", "kazan ", "Perm"]]
    got = {r.normalized_city: (r.variants, r.readings) for r in city_name_variants(raw_frame(spark, rows)).collect()}
    assert got == {"елкино": (["Ёлкино", "Елкино", "елкино "], 3), "kazan": (["Kazan", "kazan "], 2)}


def test_stale_locations_flag_missing_and_old_cities(spark):
    from stratus.operators.audits import stale_locations
    obs = raw_frame(spark, [raw_row("A", "2024-02-01 11:00:00"), raw_row("B", "2024-01-20 11:00:00")])
    locations = spark.createDataFrame([("A", "RU"), ("B", "RU"), ("C", "RU"), ("A", "KZ")], "city string, country string")
    got = {(r.city, r.country): (r.readings, r.stale) for r in stale_locations(locations, obs, AS_OF).collect()}
    assert got == {("A", "RU"): (1, False), ("B", "RU"): (1, True), ("C", "RU"): (0, True), ("A", "KZ"): (0, True)}


def test_ingest_lag_report_counts_late_and_early_writes(spark):
    from stratus.operators.audits import ingest_lag_report
    rows = [raw_row("A", "2024-02-01 10:00:00", ingested_at="2024-02-01 10:05:00"),
            raw_row("A", "2024-02-01 10:00:00", ingested_at="2024-02-03 10:00:00"),
            raw_row("A", "2024-02-01 10:00:00", ingested_at="2024-02-01 09:59:00")]
    got = ingest_lag_report(raw_frame(spark, rows)).first()
    assert (got.readings, got.late_readings, got.early_readings, got.max_lag_seconds) == (3, 1, 1, 172800.0)


def test_a_key_copied_many_times_is_counted_whole(spark):
    from stratus.operators.duplicates import duplicate_keys
    hot = [raw_row("Hot", "2024-02-01 10:00:00", 1.0)] * 3000
    other = [raw_row("Hot", "2024-02-01 10:00:00", 1.0, ingested_at="2024-02-02 00:00:00"),
             raw_row("Cold", "2024-02-01 10:00:00", 2.0)]
    rows = raw_frame(spark, hot + other).repartition(8)
    got = [(r.city, r.copies, r.versions) for r in duplicate_keys(rows, broadcast_limit=0).collect()]
    assert got == [("Hot", 3001, 2)]
    got = [(r.city, r.copies, r.versions) for r in duplicate_keys(rows).collect()]
    assert got == [("Hot", 3001, 2)]


def test_history_dates_default_from_as_of(obs):
    from stratus.operators.daily import city_history, recent_city_stats
    got = [r.date for r in city_history(obs, "D", as_of=AS_OF).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 30)]
    assert [r.date for r in city_history(obs, "D", as_of=AS_OF, days=29).collect()] == [dt.date(2024, 1, 30)]
    assert recent_city_stats(obs, AS_OF, "D").first().days_analyzed == 1
    assert recent_city_stats(obs, AS_OF).count() == 4


def test_both_latest_plans_pick_the_same_rows(spark, data_root):
    from stratus.operators.latest import latest_per_key
    from stratus.schemas import RAW_NAMES
    from stratus.sources.tables import read_observations
    obs = read_observations(spark, f"{data_root}/odd/raw_weather.parquet").select(*RAW_NAMES)
    narrow = latest_per_key(obs, ["city"], columns=RAW_NAMES)
    grouped = latest_per_key(obs, ["city"], columns=RAW_NAMES, key_limit=0)
    assert sorted(map(tuple, narrow.collect())) == sorted(map(tuple, grouped.collect()))


def test_accepted_values_rule(spark):
    rows = raw_frame(spark, [raw_row("A", icon="01d"), raw_row("B", icon="99x"), raw_row("C", icon="10n")])
    report = quality.quality_report(rows, [quality.accepted_values("icon", ["01d", "10n"])]).first()
    assert (report.rule, report.column_name, report.failures, report.passed) == ("accepted_values", "icon", 1, False)


def test_literal_sum_merge(spark):
    from stratus.operators.rollups import hourly_rollup, merge_hourly
    part = hourly_rollup(raw_frame(spark, [raw_row("A", "2024-02-01 10:00:00", 4.0)]), "2024-02-01 11:00:00")
    merged = merge_hourly(part.unionByName(part), weighted=False).first()
    assert (merged.avg_temperature, merged.record_count) == (8.0, 2)
    weighted = merge_hourly(part.unionByName(part)).first()
    assert (weighted.avg_temperature, weighted.record_count) == (4.0, 2)


def test_unique_report_counts_repeated_values_once(spark):
    rows = raw_frame(spark, [raw_row("A"), raw_row("A"), raw_row("A"), raw_row("B"), raw_row("C"), raw_row("C")])
    report = quality.unique_report(rows, "city").first()
    assert (report.rule, report.column_name, report.failures, report.passed) == ("unique", "city", 2, False)
