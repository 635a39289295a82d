import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from turnflow.functions import (
    fractional_hour, geh, interval_label, local_date, stochastic_round, to_seconds, uniform_draw, utc_date,
)
from turnflow.operators import demand as dm


def test_uniform_draw_check_value(spark):
    got = spark.range(1).select(uniform_draw(42, F.lit(0), F.lit("depart"), F.lit(0)).alias("u")).first().u
    assert got == pytest.approx(0.04779467512600988, abs=1e-15)
    h = hashlib.md5(b"42|0|depart|0").hexdigest()
    assert got == int(h[:13], 16) / 2 ** 52


def test_daylight_saving_labels_and_hours(spark):
    utc = dt.timezone.utc
    df = spark.createDataFrame([(dt.datetime(2024, 11, 3, 6, 30, tzinfo=utc),),
                                (dt.datetime(2024, 11, 3, 7, 30, tzinfo=utc),)], "ts timestamp")
    rows = df.select(interval_label("ts", "America/Chicago").alias("l"),
                     fractional_hour("ts", "America/Chicago").alias("h")).collect()
    assert [r.l for r in rows] == ["2024-11-03 01:30:00-0500", "2024-11-03 01:30:00-0600"]
    assert [r.h for r in rows] == [1.5, 1.5]


def test_utc_and_local_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    r = df.select(utc_date("ts").alias("u"), local_date("ts", "America/Chicago").alias("c")).first()
    assert (r.u, r.c) == (dt.date(2024, 1, 2), dt.date(2024, 1, 1))


def test_geh_examples(spark):
    df = spark.createDataFrame([(400.0, 320.0), (400.0, 280.0), (0.0, 0.0)], "m double, a double")
    got = [r.g for r in df.select(geh("m", "a").alias("g")).collect()]
    assert got[0] == pytest.approx(4.2164, abs=1e-4) and got[1] == pytest.approx(6.5079, abs=1e-4)
    assert got[2] == 0.0


def test_time_text_and_rounding(spark):
    df = spark.createDataFrame([("3600.00",), ("1:00:00",), ("0:15:30",)], "t string")
    assert [r.s for r in df.select(to_seconds("t").alias("s")).collect()] == [3600.0, 3600.0, 930.0]
    r = spark.range(1).select(stochastic_round(F.lit(2.25), F.lit(0.1)).alias("a"),
                              stochastic_round(F.lit(2.25), F.lit(0.9)).alias("b")).first()
    assert (r.a, r.b) == (3, 2)


def _assignment(spark, rows):
    return spark.createDataFrame(rows, "corridor_id string, begin double, end double, route_idx int, n long")


def test_flow_styles(spark):
    a = _assignment(spark, [("c", 0.0, 900.0, 0, 90), ("c", 0.0, 900.0, 1, 901), ("c", 900.0, 1800.0, 0, 900)])
    grid = spark.createDataFrame([("c", 0.0), ("c", 900.0)], "corridor_id string, begin double")
    rows = {(r.begin, r.route_idx): r for r in dm.generate_flows(a, grid, "probability").collect()}
    assert rows[(0.0, 0)].probability == pytest.approx(0.1) and rows[(0.0, 0)].number is None
    assert rows[(0.0, 1)].number == 901 and rows[(0.0, 1)].probability is None
    assert rows[(900.0, 0)].probability == pytest.approx(1.0)
    assert rows[(0.0, 1)].flow_id == "0_1" and rows[(900.0, 0)].flow_id == "900_0"
    num = {(r.begin, r.route_idx): r for r in dm.generate_flows(a, grid, "number").collect()}
    r = num[(0.0, 0)]
    assert r.begin <= r.flow_begin < r.begin + 1 / r.rate
    poi = dm.generate_flows(a, grid, "poisson").collect()
    assert all(x.period.startswith("exp(") for x in poi)


def test_trip_generation_laws(spark):
    a = _assignment(spark, [("c", 0.0, 900.0, 0, 3), ("c", 0.0, 900.0, 1, 2), ("c", 900.0, 1800.0, 1, 4),
                            ("d", 0.0, 600.0, 2, 5)])
    grid = spark.createDataFrame([("c", 0.0), ("c", 900.0), ("d", 0.0)], "corridor_id string, begin double")
    routes = spark.createDataFrame([("c", 0, "r0"), ("c", 1, "r1"), ("d", 2, "r2")],
                                   "corridor_id string, route_idx int, route_id string")
    trips = dm.generate_trips(a, routes, grid).collect()
    assert len(trips) == 14
    for t in trips:
        end = 600.0 if t.corridor_id == "d" else t.begin + 900.0
        assert t.begin <= t.depart < end
    cell = sorted((t for t in trips if t.corridor_id == "c" and t.begin == 0.0), key=lambda t: t.seq)
    assert [t.seq for t in cell] == list(range(5))
    assert [t.depart for t in cell] == sorted(t.depart for t in cell)
    assert cell[0].trip_id == "0_0"
    assert {t.trip_id for t in trips if t.corridor_id == "d"} == {str(i) for i in range(5)}
