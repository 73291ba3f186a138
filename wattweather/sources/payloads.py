"""Flatten landed response bodies into typed rows.

Each feed's body is parsed with a fixed schema by ``from_json``; numbers are
read as text and then cast, so bare and quoted numbers both work.  Parsing is
narrow (no shuffle): a body that is null, truncated or not JSON simply yields
no rows.

Repeated landings of one response are identical copies.  The ``*_rows``
functions drop them on request after parsing: what is shuffled by response id
is the array of parsed items with the fields that a job uses, never the body.

Every parsed row carries its position inside the body (``pos``, or ``seq``
for the grid feed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweather.functions.columns import as_number, date_prefix, hour_stamp, iso_date

PAGE_STRIDE = 4294967296  # 2**32: seq = page * PAGE_STRIDE + position in the page

WEATHER_BODY = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

GRID_BODY = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("data", T.ArrayType(T.StructType([
            T.StructField("period", T.StringType()),
            T.StructField("respondent", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("value-units", T.StringType()),
        ]))),
    ])),
])

SERIES_BODY = T.StructType([
    T.StructField("series", T.ArrayType(T.StructType([
        T.StructField("units", T.StringType()),
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
    ]))),
])

FEEDS = ("weather", "grid", "series")


# Bodies are JSON as the standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_values(schema: T.DataType) -> Column:
    """The JSON values that the body holds, one after the other; null if it is not JSON.

    Parsed as a list, a body with text after its first value shows it.
    """
    return F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(schema), STRICT)


def _body(schema: T.DataType) -> Column:
    """The body as one JSON value of the schema; null if it is anything else."""
    # The list is bound to a name, so that it is parsed once for both uses.
    return F.get(F.transform(F.array(_json_values(schema)), lambda v: F.when(F.size(v) == 1, F.get(v, 0))), 0)


def _texts(*fields: str) -> T.StructType:
    """A schema that takes each field as a list of unparsed elements."""
    return T.StructType([T.StructField(f, T.ArrayType(T.StringType())) for f in fields])


def _each(elements: Column, schema: T.DataType) -> Column:
    """Parse elements one by one, so that one of another form spoils no other."""
    return F.transform(elements, lambda e: F.from_json(e, schema, STRICT))


def body_items(feed: str) -> Column:
    """The elements of a feed's body in order; null if it holds no list of them.

    All are parsed at once; only where that gives nothing are they parsed one by
    one.  For ``series`` this is the first series, as a struct of units and pairs.
    """
    if feed == "weather":
        element = WEATHER_BODY["results"].dataType.elementType
        return F.coalesce(_body(WEATHER_BODY)["results"], _each(_body(_texts("results"))["results"], element))
    if feed == "grid":
        element = GRID_BODY["response"].dataType["data"].dataType.elementType
        loose = T.StructType([T.StructField("response", _texts("data"))])
        return F.coalesce(_body(GRID_BODY)["response"]["data"], _each(_body(loose)["response"]["data"], element))
    first = F.from_json(F.get(_body(_texts("series"))["series"], 0),
                        T.StructType([T.StructField("units", T.StringType()), *_texts("data").fields]), STRICT)
    return F.coalesce(F.get(_body(SERIES_BODY)["series"], 0), F.get(F.transform(F.array(first), lambda s: F.when(
        s.isNotNull(), F.struct(s["units"].alias("units"), _each(s["data"], T.ArrayType(T.StringType())).alias("data")))), 0))


def _parsed(responses: DataFrame, keep: Sequence[str], feed: str, once: bool) -> DataFrame:
    """The kept columns and the body's ``items``; with ``once``, one row per response id."""
    parsed = responses.select(*keep, body_items(feed).alias("items"))
    # Dealt out first, so that no task sorts parsed bodies in memory while it still reads others.
    return parsed.repartition("response_id").dropDuplicates(["response_id"]) if once else parsed


def _elements(responses: DataFrame, keep: Sequence[str], feed: str, once: bool) -> DataFrame:
    """The kept columns with each element ``e`` of the body and its position ``pos``."""
    if once:
        return _parsed(responses, keep, feed, once).select(*keep, F.posexplode("items").alias("pos", "e"))
    # For a named column Spark adds a filter on its size, which would parse the body a second time.
    return responses.select(*keep, F.posexplode(body_items(feed)).alias("pos", "e"))


def _are_readings(responses: DataFrame) -> bool:
    """Whether these are stored readings, parsed earlier and free of copies, instead of responses."""
    return "body" not in responses.columns


WEATHER_ROW = ["response_id", "run_id", "city_id", "station_id", "page", "pos", "date", "datatype", "attributes", "value"]
GRID_ROW = ["response_id", "run_id", "city_id", "region_code", "page", "seq", "date", "respondent", "type", "timezone",
            "value", "value_units"]
SERIES_ROW = ["response_id", "run_id", "city_id", "series_id", "pos", "ts", "value", "value_units"]


def weather_rows(responses: DataFrame, carry: Sequence[str] = (), once: bool = False) -> DataFrame:
    """Readings of weather bodies, one per ``results`` element.

    Repeated landings count once with ``once``, else each time.  Stored readings
    are taken as they are, here and for the other feeds.

    Columns: response_id, run_id, city_id, station_id, page, pos, date,
    datatype, attributes, value, then the ``carry`` columns of the response.
    """
    if _are_readings(responses):
        return responses.select(*WEATHER_ROW, *carry)
    keys = ["response_id", "run_id", "city_id", "station_id", "page", *carry]
    return (_elements(responses, keys, "weather", once)
            .select("response_id", "run_id", "city_id", "station_id", "page", "pos",
                    date_prefix("e.date").alias("date"),
                    F.col("e.datatype").alias("datatype"),
                    F.col("e.attributes").alias("attributes"),
                    as_number("e.value").alias("value"), *carry)
            .where(F.col("date").isNotNull()))


def grid_rows(responses: DataFrame, carry: Sequence[str] = (), once: bool = False) -> DataFrame:
    """Daily items of grid bodies, one per ``response.data`` element.

    Repeated landings count once with ``once``, else each time.

    ``seq`` is ``page * 2**32 + position`` and identifies an item across copies.
    The ``carry`` columns of the response come last.
    """
    if _are_readings(responses):
        return responses.select(*GRID_ROW, *carry)
    keys = ["response_id", "run_id", "city_id", "region_code", "page", *carry]
    return (_elements(responses, keys, "grid", once)
            .select("response_id", "run_id", "city_id", "region_code", "page",
                    (F.col("page").cast("long") * PAGE_STRIDE + F.col("pos")).alias("seq"),
                    iso_date("e.period").alias("date"),
                    F.col("e.respondent").alias("respondent"),
                    F.col("e.type").alias("type"),
                    F.col("e.timezone").alias("timezone"),
                    as_number("e.value").alias("value"),
                    F.col("e").getField("value-units").alias("value_units"), *carry)
            .where(F.col("date").isNotNull()))


def series_rows(responses: DataFrame, carry: Sequence[str] = (), once: bool = False) -> DataFrame:
    """Hourly pairs of the first series of each fallback body.

    Repeated landings count once with ``once``, else each time.

    A pair whose stamp is not a ``YYYYMMDDHH`` date-hour is dropped alone.
    Units default to the empty text.  The body is parsed into a column
    first: taking the units next to the exploded pairs straight from the
    parse would run the parse again for every pair.  The ``carry`` columns of
    the response come last.
    """
    if _are_readings(responses):
        return responses.select(*SERIES_ROW, *carry)
    keys = ["response_id", "run_id", "city_id", "series_id", *carry]
    parsed = _parsed(responses, keys, "series", once).withColumnRenamed("items", "s")
    pairs = parsed.select(*keys,
                          F.coalesce(F.col("s.units"), F.lit("")).alias("value_units"),
                          F.posexplode("s.data").alias("pos", "p"))
    return (pairs
            .select("response_id", "run_id", "city_id", "series_id", "pos",
                    hour_stamp(F.get("p", 0)).alias("ts"),
                    as_number(F.get("p", 1)).alias("value"),
                    "value_units", *carry)
            .where(F.col("ts").isNotNull()))


def weather_readings(responses: DataFrame) -> DataFrame:
    """One row per reported reading; each landed response counts once."""
    return weather_rows(responses, once=True).drop("pos")


def grid_readings(responses: DataFrame) -> DataFrame:
    """One row per daily grid item; each landed response counts once."""
    return grid_rows(responses, once=True)


def fallback_hourly(responses: DataFrame) -> DataFrame:
    """One row per hour stamp of the first fallback series; copies count once."""
    return series_rows(responses, once=True).drop("pos")


def _row_count(feed: str) -> Column:
    """Number of rows a body yields in its feed's readings, computed in place."""
    items = body_items(feed)
    if feed == "weather":
        keep = F.filter(items, lambda e: date_prefix(e["date"]).isNotNull())
    elif feed == "grid":
        keep = F.filter(items, lambda e: iso_date(e["period"]).isNotNull())
    else:
        keep = F.filter(items["data"], lambda p: hour_stamp(F.get(p, 0)).isNotNull())
    return F.coalesce(F.size(keep), F.lit(0)).cast("long")


def landing_outcomes(responses: DataFrame, feed: str) -> DataFrame:
    """What each landed row gave, copies kept (usable on a stream).

    Columns: feed, response_id, run_id, city_id, http_status, has_body,
    valid_json, rows.  ``valid_json`` is false for a null body.
    """
    return responses.select(
        F.lit(feed).alias("feed"), "response_id", "run_id", "city_id", "http_status",
        F.col("body").isNotNull().alias("has_body"),
        F.coalesce(F.size(_json_values(T.StringType())) == 1, F.lit(False)).alias("valid_json"),
        _row_count(feed).alias("rows"))


def response_outcomes(responses: DataFrame, feed: str) -> DataFrame:
    """What each landed response gave, one row per response id.

    The parse is narrow; only the small outcome rows are de-duplicated.
    """
    return landing_outcomes(responses, feed).distinct()
