"""Column expressions for observation values: units, flags and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the temperature classes, in degrees Celsius, and
# the class names used on single readings and on daily means.
TEMPERATURE_CUTS = [0, 10, 20, 30]
READING_CLASSES = ["freezing", "cold", "cool", "warm", "hot"]
DAILY_CLASSES = ["Freezing", "Cold", "Cool", "Warm", "Hot"]

# Upper bounds (exclusive) of the humidity classes, in percent, and their names.
HUMIDITY_CUTS = [30, 60]
HUMIDITY_CLASSES = ["Dry", "Comfortable", "Humid"]

DATA_SOURCE = "openweathermap"


def _classify(value: Column, cuts: list[float], names: list[str]) -> Column:
    """First class whose bound the value is below; a cut point belongs to the
    class above it and everything past the last cut, null included, to the last."""
    expr = None
    for bound, name in zip(cuts, names):
        expr = F.when(value < bound, name) if expr is None else expr.when(value < bound, name)
    return expr.otherwise(names[-1])


def fahrenheit(celsius: Column) -> Column:
    """Celsius to Fahrenheit: times 9, over 5, plus 32."""
    return celsius * 9 / 5 + 32


def is_daytime(ts: Column, sunrise: Column, sunset: Column) -> Column:
    """True strictly between sunrise and sunset; false at either, or when unknown."""
    return F.coalesce((ts > sunrise) & (ts < sunset), F.lit(False))


def temp_category(celsius: Column) -> Column:
    """Class of a single reading: freezing, cold, cool, warm or hot."""
    return _classify(celsius, TEMPERATURE_CUTS, READING_CLASSES)


def temperature_category(celsius: Column) -> Column:
    """Class of a daily mean temperature, with capitalised names."""
    return _classify(celsius, TEMPERATURE_CUTS, DAILY_CLASSES)


def humidity_category(percent: Column) -> Column:
    """Class of a mean humidity: Dry, Comfortable or Humid."""
    return _classify(percent, HUMIDITY_CUTS, HUMIDITY_CLASSES)


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round half up on the decimal scale: floor(x * 10^d + 0.5) / 10^d."""
    scale = 10 ** digits
    return F.floor(value * scale + 0.5) / scale


# Doubles from here on lie further apart than a hundredth, so rounding them to one changes nothing.
_COARSE = 1e15


def exact_sums(value: Column) -> list[Column]:
    """Aggregates from which :func:`mean_half_up` computes the mean of ``value``.

    Each value counts as the shortest decimal number that denotes it, to twenty decimals. Whole hundredths and what is
    left are summed apart, so neither sum can overflow, and both are exact, whatever order the rows come in.
    """
    decimal = F.when(F.abs(value) < _COARSE, value).cast("decimal(36,20)")
    hundredths = F.floor(decimal, F.lit(2)).cast("decimal(18,2)")
    return [F.sum(hundredths).alias("_hundredths"), F.sum((decimal - hundredths).cast("decimal(21,20)")).alias("_rest"),
            F.count(value).alias("_count"), F.sum(value).alias("_sum"), F.max(F.abs(value)).alias("_largest")]


def total_sums() -> list[Column]:
    """The aggregates that add up the :func:`exact_sums` of parts."""
    return [F.sum("_hundredths").cast("decimal(36,2)").alias("_hundredths"), F.sum("_rest").cast("decimal(33,20)").alias("_rest"),
            F.sum("_count").alias("_count"), F.sum("_sum").alias("_sum"), F.max("_largest").alias("_largest")]


def mean_half_up() -> Column:
    """The mean of summed values, rounded to the nearest hundredth, halves upwards.

    With the whole hundredths' quotient and remainder known, comparing twice the rest with the count
    decides the rounding. Where a value is too large to have hundredths, the mean is the plain one.
    """
    count = F.col("_count").cast("decimal(16,0)")
    whole = (F.col("_hundredths") * F.lit(100).cast("decimal(3,0)")).cast("decimal(36,0)")
    toward_zero = F.call_function("div", whole, count)
    left = (whole - toward_zero.cast("decimal(19,0)") * count).cast("decimal(17,0)")
    quotient = F.when(left < 0, toward_zero - 1).otherwise(toward_zero)
    left = F.when(left < 0, left + count).otherwise(left)
    twice = 2 * (left + F.col("_rest") * F.lit(100).cast("decimal(3,0)"))
    rounded = quotient + (twice >= count).cast("int") + (twice >= 3 * count).cast("int")
    return (F.when(F.col("_largest") >= _COARSE, F.col("_sum") / F.col("_count"))
            .when(F.col("_count") > 0, rounded / 100))


def mentions(text: Column, pattern: str) -> Column:
    """Case-sensitive substring test."""
    return text.contains(pattern)
