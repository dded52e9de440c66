"""Turn landed API responses into observation rows, setting bad ones aside.

Each response is parsed once against a declared body schema; text that is not
exactly one JSON object counts as invalid. A JSON string
where a number belongs, or a decimal where an integer belongs, parses to
null, so type errors and absent fields are both caught by one null test.
The split is decided by a single ``reject_reason`` column, so good and
rejected rows always partition the input by ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.json import parse_once, text_of, with_json_object
from stratus.functions.time import hour_start
from stratus.functions.weather import DATA_SOURCE
from stratus.schemas import BODY_SCHEMA, OBSERVATION_NAMES

# Body paths that must hold a non-null value of the declared type.
REQUIRED_PATHS = [
    "coord.lat", "coord.lon", "main.temp", "main.feels_like", "main.humidity",
    "main.pressure", "wind.speed", "clouds.all", "dt", "sys.sunrise",
    "sys.sunset", "timezone",
]

# Reject reasons, in the order they are tested.
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
EMPTY_WEATHER = "empty_weather"
MISSING_FIELD = "missing_field"


def _body(path: str) -> Column:
    return F.col(f"_body.{path}")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body (``_body``) and a ``reject_reason``
    that is null exactly for good responses."""
    parsed = with_json_object(responses, F.col("body"), BODY_SCHEMA, "_body")
    texts = [text_of(F.try_variant_get(_body("weather"), f"$[0].{name}", "variant")).alias(name) for name in ("description", "icon")]
    parsed = parse_once(parsed, F.struct(*texts), "_condition")
    complete = F.col("_condition.description").isNotNull() & F.col("_condition.icon").isNotNull()
    for path in REQUIRED_PATHS:
        complete = complete & _body(path).isNotNull()
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit(HTTP_ERROR))
        .when(complete, F.lit(None).cast("string"))
        .when(F.col("_body").isNull(), F.lit(INVALID_JSON))
        .when(F.size(F.try_variant_get(_body("weather"), "$", "array<variant>")) == 0, F.lit(EMPTY_WEATHER))
        .otherwise(F.lit(MISSING_FIELD))
    )
    return parsed.withColumn("reject_reason", reason)


def observation_columns(classified: DataFrame) -> list[Column]:
    """The 18 observation columns of a classified good response."""
    return [
        F.col("city"),
        F.col("country"),
        _body("coord.lat").alias("latitude"),
        _body("coord.lon").alias("longitude"),
        _body("main.temp").alias("temperature"),
        _body("main.feels_like").alias("feels_like"),
        _body("main.humidity").alias("humidity"),
        _body("main.pressure").alias("pressure"),
        _body("wind.speed").alias("wind_speed"),
        F.coalesce(_body("wind.deg"), F.lit(0)).alias("wind_direction"),
        _body("clouds.all").alias("clouds"),
        F.col("_condition.description").alias("weather_description"),
        F.col("_condition.icon").alias("icon"),
        F.timestamp_seconds(_body("dt")).alias("timestamp"),
        F.timestamp_seconds(_body("sys.sunrise")).alias("sunrise"),
        F.timestamp_seconds(_body("sys.sunset")).alias("sunset"),
        _body("timezone").alias("timezone"),
        F.lit(DATA_SOURCE).alias("data_source"),
    ]


def good_observations(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good responses flattened to observation rows, with ``keep`` columns first."""
    return (classified.where(F.col("reject_reason").isNull())
            .select(*[F.col(c) for c in keep], *observation_columns(classified)))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Good responses as observation rows, keeping the landing id and time."""
    out = good_observations(classify_responses(responses), keep=("response_id", "fetched_at"))
    return out.select("response_id", "fetched_at", *OBSERVATION_NAMES)


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot become observations, each with its first reason."""
    return (classify_responses(responses).where(F.col("reject_reason").isNotNull())
            .select("response_id", "city", "status", "fetched_at", "reject_reason"))


def split_rejects(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good observation rows and rejected responses from one classification;
    together they cover every ``response_id`` exactly once."""
    classified = classify_responses(responses)
    good = good_observations(classified, keep=("response_id", "fetched_at"))
    rejects = (classified.where(F.col("reject_reason").isNotNull())
               .select("response_id", "city", "status", "fetched_at", "reject_reason"))
    return good.select("response_id", "fetched_at", *OBSERVATION_NAMES), rejects


def with_run_hour(df: DataFrame, column: str = "fetched_at") -> DataFrame:
    """Tag rows with their poll run: the UTC hour start of the landing time."""
    return df.withColumn("run_hour", hour_start(F.col(column)))
