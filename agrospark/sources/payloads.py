"""Landed weather-service responses: satellite daily points and current weather.

Payloads are JSON text parsed with explicit schemas by ``from_json``. Since
``from_json`` reads a truncated document as a struct of nulls, validity is
checked separately with :func:`is_json`; a payload that does not parse or
lacks the expected path is quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrospark.schema import SATELLITE_FILL_VALUE, SATELLITE_PARAMETERS

# Values are kept as text so a non-number becomes null instead of voiding the payload.
DAILY_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("parameter", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    ])),
    T.StructField("header", T.StructType([T.StructField("fill_value", T.DoubleType())])),
])

CURRENT_WEATHER_SCHEMA = T.StructType([
    T.StructField("main", T.StructType([
        T.StructField("temp", T.StringType()),
        T.StructField("humidity", T.StringType()),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([T.StructField("description", T.StringType())]))),
    T.StructField("coord", T.StructType([T.StructField("lat", T.StringType())])),
])

_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def json_number(text) -> F.Column:
    """The double value of a JSON number token kept as text; null for anything else."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


# A parsed variant holds at most 128 MB, and takes up to about three times the room of a text of short fields.
_VARIANT_TEXT = 32_000_000


def is_json(text) -> F.Column:
    """Whether a text is a JSON document, of any size. One too long for a variant has to be an object or a list of objects."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(t, "_corrupt_record STRING", {
        **_ANY_LENGTH, "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false"})
    fits = F.octet_length(t) <= _VARIANT_TEXT
    return F.when(fits, F.try_parse_json(F.when(fits, t)).isNotNull()).otherwise(
        F.coalesce(parsed.isNotNull() & parsed["_corrupt_record"].isNull(), F.lit(False)))


def mark_quoted_numbers(payload, keys: str = "[^\"]*") -> F.Column:
    """The payload with a mark before every quoted number under ``keys`` (a pattern).

    Fields read as text lose their quotes; with the mark, ``"21.5"`` in quotes
    is text to :func:`json_number`, as it is in the payload.
    """
    return F.regexp_replace(payload, rf'("{keys}"\s*:\s*")(-?[0-9])', "$1~$2")


def parsed_weather(payload="payload") -> F.Column:
    """A current-weather body parsed with :data:`CURRENT_WEATHER_SCHEMA`, numbers kept as text."""
    return F.from_json(mark_quoted_numbers(payload, "(?:temp|humidity|lat)"), CURRENT_WEATHER_SCHEMA, _ANY_LENGTH)


def parse_daily_payloads(payloads: DataFrame,
                         parameters: Mapping[str, str] = SATELLITE_PARAMETERS,
                         persist: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split landed satellite responses into per-value rows and a quarantine.

    Returns ``(values, quarantine)``. ``values`` has one row per accepted
    payload, day key and known parameter: fetch_id, site_id, lat, fetched_at,
    date, column (the daily column name) and value (null when the payload's
    fill value, -999 or a non-number). ``quarantine`` holds
    fetch_id, site_id and reason for payloads that do not parse or have no
    ``properties.parameter``. Repeated landed rows (same fetch_id) count once.

    ``persist`` (for example a checkpoint) is applied to the parsed documents,
    so both outputs and every later use share one JSON parse.
    """
    unique = payloads.dropDuplicates(["fetch_id"])
    parsed = unique.withColumn("__p", F.from_json(mark_quoted_numbers("payload"), DAILY_PAYLOAD_SCHEMA, _ANY_LENGTH))
    params = F.col("__p.properties.parameter")
    reason = (F.when(~is_json("payload"), F.lit("unparseable json"))
              .when(params.isNull(), F.lit("no properties.parameter")))
    flagged = parsed.select("fetch_id", "site_id", "lat", "fetched_at", "__p", reason.alias("__reason"))
    if persist is not None:
        flagged = persist(flagged)
    quarantine = flagged.filter(F.col("__reason").isNotNull()).select(
        "fetch_id", "site_id", F.col("__reason").alias("reason"))
    accepted = flagged.filter(F.col("__reason").isNull())

    names = F.create_map(*[x for k, v in parameters.items() for x in (F.lit(k), F.lit(v))])
    fill = F.coalesce(F.col("__p.header.fill_value"), F.lit(SATELLITE_FILL_VALUE))
    per_param = accepted.select(
        "fetch_id", "site_id", "lat", "fetched_at", fill.alias("__fill"),
        F.explode(params).alias("__name", "__days"))
    per_param = per_param.withColumn("column", F.try_element_at(names, F.col("__name"))) \
        .filter(F.col("column").isNotNull())
    per_day = per_param.select(
        "fetch_id", "site_id", "lat", "fetched_at", "column", "__fill",
        F.explode("__days").alias("__day", "__text"))
    value = json_number(F.col("__text"))
    values = per_day.select(
        "fetch_id", "site_id", "lat", "fetched_at", "column",
        F.try_to_date(F.col("__day"), "yyyyMMdd").alias("date"),
        F.when((value != F.col("__fill")) & (value != SATELLITE_FILL_VALUE), value).alias("value"))
    return values.filter(F.col("date").isNotNull()), quarantine


def newest_values(values: DataFrame, parameters: Mapping[str, str] = SATELLITE_PARAMETERS) -> DataFrame:
    """One row per site and day seen in any accepted payload, each column the value of
    the newest fetch (largest fetched_at, then fetch_id) having one; lat from the
    site's newest accepted fetch."""
    newest = F.struct("fetched_at", "fetch_id")
    winners = values.filter(F.col("value").isNotNull()).groupBy("site_id", "date", "column").agg(
        F.max_by("value", newest).alias("value"))
    days = values.select("site_id", "date").distinct()
    wide = winners.groupBy("site_id", "date").agg(*[
        F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in parameters.values()])
    lat = values.groupBy("site_id").agg(F.max_by("lat", newest).alias("lat"))
    return days.join(wide, on=["site_id", "date"], how="left").join(lat, on="site_id", how="left")


def response_status(responses: DataFrame) -> DataFrame:
    """Each distinct (device_id, ts) response with its parsed body ``weather_body`` and ``outcome``.

    The outcome is used (status 200, a body that parses and a number in
    ``main.temp``), connection (status -1), http (other non-200) or json
    (unparseable or no temperature).
    """
    parsed = responses.dropDuplicates(["device_id", "ts"]).withColumn("weather_body", parsed_weather())
    outcome = (F.when(F.col("status") == -1, F.lit("connection"))
               .when(F.col("status") != 200, F.lit("http"))
               .when(~is_json("payload") | json_number("weather_body.main.temp").isNull(), F.lit("json"))
               .otherwise(F.lit("used")))
    return parsed.withColumn("outcome", outcome)


def parse_current_weather(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable current-weather responses and skip counts by reason (see :func:`response_status`).

    Returns ``(weather, skipped)``: weather is one row per used response with
    temp, humidity, description and lat; skipped counts the rest by reason.
    """
    judged = response_status(responses)
    body = F.col("weather_body")
    weather = judged.filter(F.col("outcome") == "used").select(
        "device_id", "ts", json_number(body["main"]["temp"]).alias("temp"),
        json_number(body["main"]["humidity"]).try_cast("int").alias("humidity"),
        F.try_element_at(body["weather"], F.lit(1))["description"].alias("description"),
        json_number(body["coord"]["lat"]).alias("lat"))
    skipped = judged.filter(F.col("outcome") != "used").groupBy(
        F.col("outcome").alias("reason")).agg(F.count(F.lit(1)).alias("responses"))
    return weather, skipped
