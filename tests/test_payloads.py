"""Parsing landed bodies: odd bodies give no rows and raise nothing.

The bodies below are made up for the tests; some are deliberately cut off
or malformed.
"""

from __future__ import annotations

import datetime as dt

from wattweather.sources import payloads

WEATHER_COLS = ("response_id bigint, run_id bigint, city_id bigint, station_id string, page int, "
                "http_status int, body string")
GRID_COLS = ("response_id bigint, run_id bigint, city_id bigint, region_code string, page int, "
             "http_status int, body string")
SERIES_COLS = ("response_id bigint, run_id bigint, city_id bigint, series_id string, "
               "http_status int, body string")


def weather_frame(spark, bodies):
    return spark.createDataFrame([(i, 1, 10, "S", 1, 200, b) for i, b in enumerate(bodies)], WEATHER_COLS)


def test_weather_bodies(spark):
    bodies = [
        '{"results":[{"date":"2023-01-01T00:00:00","datatype":"TMAX","attributes":",,W,","value":100},'
        '{"date":"2023-01-01T00:00:00","datatype":"TMIN","value":"-5"},'
        '{"date":"bad","datatype":"TMAX","value":1},'
        '{"date":"2023-01-02T00:00:00","datatype":"TMAX","value":"n/a"}]}',
        None, "{}", '{"results":[]}', '{"results":[{"date":"2023-01-03T00:00:00","data', "not json",
    ]
    rows = payloads.weather_readings(weather_frame(spark, bodies)).orderBy("date", "datatype").collect()
    got = [(r.response_id, r.date, r.datatype, r.value) for r in rows]
    assert got == [(0, dt.date(2023, 1, 1), "TMAX", 100.0), (0, dt.date(2023, 1, 1), "TMIN", -5.0),
                   (0, dt.date(2023, 1, 2), "TMAX", None)]


def test_weather_repeated_landing_counts_once_but_inner_repeats_stay(spark):
    body = ('{"results":[{"date":"2023-01-01T00:00:00","datatype":"TMAX","value":1},'
            '{"date":"2023-01-01T00:00:00","datatype":"TMAX","value":1}]}')
    df = weather_frame(spark, [body]).unionByName(weather_frame(spark, [body]))
    assert payloads.weather_readings(df).count() == 2


def test_grid_bodies_and_seq(spark):
    body = ('{"response":{"data":[{"period":"2024-01-01","respondent":"R","type":"D","timezone":"Eastern",'
            '"value":"10","value-units":"MWh"},{"period":"2024-01-01","respondent":"R","type":"TI",'
            '"timezone":"Eastern","value":-3},{"period":"nope","value":"1"}]}}')
    df = spark.createDataFrame([(1, 1, 10, "R", 2, 200, body), (2, 1, 10, "R", 1, 200, '{"response":{"data":[]}}'),
                                (3, 1, 10, "R", 1, 500, None)], GRID_COLS)
    rows = payloads.grid_readings(df).orderBy("seq").collect()
    assert [(r.seq, r.type, r.value, r.value_units) for r in rows] == [
        (2 * 4294967296, "D", 10.0, "MWh"), (2 * 4294967296 + 1, "TI", -3.0, None)]


def test_series_first_series_only_bad_stamp_dropped_alone(spark):
    body = ('{"series":[{"series_id":"A","data":[["2024010101","5"],["20240101T02Z",6],["2024010103",null],'
            '["2024010104","x"]]},{"units":"other","data":[["2024010105",1]]}]}')
    df = spark.createDataFrame([(1, 1, 10, "A", 200, body), (2, 1, 10, "A", 200, '{"series":[]}')], SERIES_COLS)
    rows = payloads.fallback_hourly(df).orderBy("ts").collect()
    assert [(r.ts.hour, r.value, r.value_units) for r in rows] == [(1, 5.0, ""), (3, None, ""), (4, None, "")]


def test_outcomes_classify_each_response_once(spark):
    bodies = ['{"results":[{"date":"2023-01-01T00:00:00","datatype":"TMAX","value":1}]}', "{}", '{"res', None]
    df = weather_frame(spark, bodies).unionByName(weather_frame(spark, bodies[:1]))
    got = {r.response_id: (r.has_body, r.valid_json, r.rows)
           for r in payloads.response_outcomes(df, "weather").collect()}
    assert got == {0: (True, True, 1), 1: (True, True, 0), 2: (True, False, 0), 3: (False, False, 0)}


def test_only_standard_json_counts_and_odd_elements_spoil_no_others(spark):
    element = '{"date":"2023-01-01T00:00:00","datatype":"TMAX","value":%s}'
    good = '{"results":[' + element % "1" + "]}"
    bodies = [good.replace('"', "'"), good + " and more", good + "," + good, good + good, '{"x":NaN,' + good[1:], "", "5",
              '{"results":[7,null,"x",' + ",".join(element % v for v in ('"NaN"', '"Infinity"', '"12f"', '" -1.5e1 "')) + "]}",
              " " + good + "\n"]
    df = weather_frame(spark, bodies)
    rows = payloads.weather_rows(df).orderBy("response_id", "pos").collect()
    assert [(r.response_id, r.pos, r.value) for r in rows] == [(7, 3, None), (7, 4, None), (7, 5, None), (7, 6, -15.0), (8, 0, 1.0)]
    outcomes = payloads.response_outcomes(df, "weather").orderBy("response_id").collect()
    assert [r.valid_json for r in outcomes] == [False] * 6 + [True] * 3
    assert [r.rows for r in outcomes] == [0] * 7 + [4, 1]


def test_odd_grid_items_and_series_pairs(spark):
    grid = '{"response":{"data":[3,{"period":"2024-01-01","type":"D","value":"7"}]}}'
    rows = payloads.grid_rows(spark.createDataFrame([(1, 1, 10, "R", 1, 200, grid)], GRID_COLS)).collect()
    assert [(r.seq, r.value) for r in rows] == [(4294967297, 7.0)]
    series = '{"series":[{"units":"MW","data":[5,["2024010101",5],{"a":1},["2024010102","6"]]},8]}'
    rows = payloads.series_rows(spark.createDataFrame([(1, 1, 10, "A", 200, series)], SERIES_COLS)).collect()
    assert [(r.value, r.value_units) for r in rows] == [(5.0, "MW"), (6.0, "MW")]
