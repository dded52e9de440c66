"""Audits of the stored observations and the request list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import as_utc, ts_lit
from stratus.operators.joins import broadcast_if_small
from stratus.operators.responses import EMPTY_WEATHER, HTTP_ERROR, INVALID_JSON, MISSING_FIELD

# Per-city summaries hold one row per city spelling seen; above this many
# rows they are joined by shuffle instead of broadcast.
BROADCAST_LOCATION_LIMIT = 1_000_000
LATE_AFTER = dt.timedelta(hours=1)
REJECT_REASONS = [HTTP_ERROR, INVALID_JSON, EMPTY_WEATHER, MISSING_FIELD]


def normalized_city(city: F.Column) -> F.Column:
    """City name folded for comparison: no-break spaces as spaces, padding
    trimmed, lower case, ``ё`` as ``е``."""
    spaced = F.regexp_replace(city, "\u00a0", " ")
    return F.translate(F.lower(F.trim(spaced)), "ё", "е")


def city_name_variants(obs: DataFrame) -> DataFrame:
    """Stored city names that differ only in case, padding, ``ё``/``е`` or
    no-break spaces, grouped under their folded name.

    Names are first counted per exact value (partial aggregation keeps the
    shuffle at one row per name and task), then grouped by folded name; only
    folded names with two or more spellings are returned.
    """
    names = obs.groupBy("city").count()
    folded = names.groupBy(normalized_city(F.col("city")).alias("normalized_city")).agg(
        F.sort_array(F.collect_list("city")).alias("variants"),
        F.sum("count").cast("long").alias("readings"),
    )
    return folded.where(F.size("variants") > 1)


def ingest_lag_report(obs: DataFrame, late_after: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Per city: readings, readings written more than ``late_after`` after
    their event time, readings written before it, and the largest and mean
    delay in seconds."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    late_micros = int(late_after.total_seconds() * 1_000_000)
    return obs.groupBy("city").agg(
        F.count("*").cast("long").alias("readings"),
        F.count_if(lag > late_micros).cast("long").alias("late_readings"),
        F.count_if(lag < 0).cast("long").alias("early_readings"),
        (F.max(lag) / 1_000_000).alias("max_lag_seconds"),
        (F.avg(lag) / 1_000_000).alias("avg_lag_seconds"),
    )


def stale_locations(locations: DataFrame, obs: DataFrame, as_of,
                    window: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Every requested (city, country) with its latest reading, its number of
    readings, and whether it has none after ``as_of - window``.

    Readings are reduced to one row per (city, country) before the join,
    and that reduced side is broadcast when its counted size is within the
    bound (the request list is the preserved side of the outer join, which
    a broadcast join cannot build on).
    """
    latest = obs.groupBy("city", "country").agg(
        F.max("timestamp").alias("last_observation"),
        F.count("*").cast("long").alias("readings"),
    )
    requests = locations.select("city", "country").distinct()
    bound = as_utc(as_of) - window
    joined = requests.join(broadcast_if_small(latest, BROADCAST_LOCATION_LIMIT), ["city", "country"], "left")
    return joined.select(
        "city", "country", "last_observation",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.col("last_observation") <= ts_lit(bound), F.lit(True)).alias("stale"),
    )


def response_outcomes(locations: DataFrame, classified: DataFrame) -> DataFrame:
    """Per requested (city, country): responses landed, good ones, and how
    many ended in each reject reason. Requested pairs with no response at
    all appear with zero counts; responses for pairs not in the request list
    are kept too, so no response goes uncounted.

    Responses are reduced to one row per (city, country) before the join,
    so both sides of the full outer join are small.
    """
    reason = F.col("reject_reason")
    counts = classified.groupBy("city", "country").agg(
        F.count("*").cast("long").alias("responses"),
        F.count_if(reason.isNull()).cast("long").alias("good"),
        *[F.count_if(reason == r).cast("long").alias(r) for r in REJECT_REASONS],
    )
    requests = locations.select("city", "country").distinct()
    joined = requests.join(counts, ["city", "country"], "full_outer")
    measures = ["responses", "good", *REJECT_REASONS]
    return joined.select("city", "country", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m)
                                               for m in measures])
