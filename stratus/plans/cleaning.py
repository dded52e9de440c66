"""A clean observation table: one row per requested place and time.

Stored city names differ in case and padding. The spellings that occur are few, so each is matched with
the request list once, and the result goes to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.joins import broadcast_if_small
from stratus.operators.latest import latest_per_key
from stratus.operators.quality import HUMIDITY_RANGE, TEMPERATURE_RANGE
from stratus.schemas import RAW_NAMES

UNKNOWN_LOCATION, OUT_OF_RANGE = "unknown_location", "out_of_range"


def folded_name(name: Column) -> Column:
    """A name without letter case and without white space at either end."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def match_locations(spellings: DataFrame, locations: DataFrame) -> DataFrame:
    """For each distinct (city, country), the requested name it stands for (``location``).

    The country has to be equal. Of several names an equal one wins, then the smallest by code point.
    """
    places = locations.select(F.col("city").alias("location"), F.col("country").alias("_country"),
                              folded_name(F.col("city")).alias("_folded"))
    return (spellings.select("city", "country").distinct().withColumn("_name", folded_name(F.col("city")))
            .join(places, (F.col("_name") == F.col("_folded")) & (F.col("country") == F.col("_country")))
            .groupBy("city", "country")
            .agg(F.min(F.struct((F.col("location") != F.col("city")).alias("differs"), "location"))["location"].alias("location")))


@dataclass
class CleanTable:
    clean: DataFrame        # the 19 stored columns, one row per place and time
    set_aside: DataFrame    # stored rows that belong nowhere or cannot be true, with their ``reason``


def clean_observations(obs: DataFrame, locations: DataFrame) -> CleanTable:
    """Rows under their requested names, the latest of each place and time; impossible ones are set aside.

    Latest is the greatest write time, then the greatest other columns in table order. Cleaning a
    clean table gives the same table.
    """
    names = broadcast_if_small(match_locations(obs, locations).checkpoint(eager=True))
    possible = F.col("temperature").between(*TEMPERATURE_RANGE) & F.col("humidity").between(*HUMIDITY_RANGE)
    reason = (F.when(F.col("location").isNull(), UNKNOWN_LOCATION)
              .when(~F.coalesce(possible, F.lit(False)), OUT_OF_RANGE))
    placed = obs.select(*RAW_NAMES).join(names, ["city", "country"], "left").withColumn("reason", reason)
    good = placed.where(F.col("reason").isNull()).withColumn("city", F.col("location")).select(*RAW_NAMES)
    # Places and times grow with the table, so rows are compared where they lie and then by key.
    clean = latest_per_key(good, ["city", "country", "timestamp"], order=("ingested_at",), columns=RAW_NAMES, key_limit=0)
    return CleanTable(clean.select(*RAW_NAMES), placed.where(F.col("reason").isNotNull()).select(*RAW_NAMES, "reason"))
