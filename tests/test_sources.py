import os
import tempfile

from pyspark.sql import functions as F

from turnflow.operators import observations as ob
from turnflow.operators.routes import route_catalog
from turnflow.plans import volumes
from turnflow.sinks import xml
from turnflow.sources import files

# All file contents below are made up for the tests.
ROUTES = """<routes>
  <route id="a" edges="x y z" probability="2"/>
  <route id="b" edges="x y z"/>
  <vehicle id="v0" depart="0"><route edges="p q"/></vehicle>
  <route id="c" edges="x y z" probability="-1">
    <stop lane="y_0" duration="30"/>
  </route>
  <walk edges="w1 w2"/>
</routes>
"""

INTERVALS = """<data>
  <interval id="i0" begin="0" end="900">
    <edgeRelation from="a" to="b" count="3"/>
    <edgeRelation from="a" to="c" via="m" count="1"/>
  </interval>
  <interval begin="0:15:00" end="1800">
    <edgeRelation from="a" to="b"/>
  </interval>
</data>
"""

ZONES = """<additional>
  <taz id="z1" edges="e1 e2"><tazSource id="s1"/><tazSink id="k1"/></taz>
  <taz id="z2"><tazSource id="s2"/></taz>
</additional>
"""

SIGNALS = """<additional>
  <tlLogic id="J1" type="actuated" programID="1" offset="5">
    <param key="cycleTime" value="90"/>
    <phase duration="30" state="GGrr" minDur="10" maxDur="45"/>
    <phase duration="4" state="yyrr"/>
  </tlLogic>
  <WAUT id="J1-weekday" refTime="0" period="86400" startProg="off">
    <wautSwitch time="18000" to="1"/>
  </WAUT>
  <wautJunction junctionID="J1" wautID="J1-weekday"/>
</additional>
"""


def _write(text, name):
    d = tempfile.mkdtemp(prefix="src-")
    p = os.path.join(d, name)
    with open(p, "w") as f:
        f.write(text)
    return p


def test_routes_xml_merge_like_table(spark):
    rc = files.read_routes_xml(spark, _write(ROUTES, "r.rou.xml"), "c1")
    assert [(r.line_no, r.element, r.edges) for r in rc.orderBy("line_no").collect()] == [
        (1, "route", "x y z"), (2, "route", "x y z"), (3, "route", "p q"), (4, "route", "x y z"), (5, "walk", "w1 w2")]
    cat = {tuple(r.edges): r for r in route_catalog(rc).collect()}
    xyz = cat[("x", "y", "z")]
    assert (xyz.route_id, xyz.weight, xyz.occurrences) == ("c", 3.0, 3)
    assert [s.lane for lst in xyz.stop_lists for s in lst] == ["y_0"]


def test_route_documents_keep_order_and_all_attributes(spark):
    document = """<routes><!-- <route id="no" edges="x"/> -->
        <route id="a" edges="x  y" probability="0.50">
          <stop lane="l_0" duration="3" note="a &gt; b &amp; 'c' &#9;t"/><stop parking='1 > 0'></stop></route>
        <vehicle id="v"><route edges=""/></vehicle><routes2 edges="no"/>
        <walk edges="null" id=""/><walk id="007 "/>
        <route
           id="é😀" edges="e" probability="-1"></route></routes>"""
    rows = files.read_route_documents(spark, _write(document, "mixed.xml")).orderBy("position").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, "route", "a", "x  y", "0.50", [{"lane": "l_0", "duration": "3", "note": "a > b & 'c' \tt"}, {"parking": "1 > 0"}], None),
        (2, "route", None, "", None, None, None), (3, "walk", "", "null", None, None, None),
        (4, "walk", "007 ", None, None, None, "no edges"),
        (5, "route", "é😀", "e", "-1", None, "probability is not positive")]


def test_unset_edge_measures_give_no_rows_or_reports(spark):
    text = '<data><interval begin="0" end="900"><edge id="e" entered="4"/><edge id="f"/></interval></data>'
    iv = files.read_intervals_xml(spark, _write(text, "e.xml"), "c1", "edgedata")
    found, report = ob.edge_observations(iv, ["entered"])
    assert [(r.kind, r.path, r.value) for r in found.collect()] == [("edge", ["e"], 4.0)]
    assert [(r.kind, r.path) for r in report.collect()] == [("edge", ["f"])]


def test_via_of_several_edges(spark):
    text = '<data><interval begin="0" end="900"><edgeRelation from="a" via="m  n" to="b" count="2"/></interval></data>'
    found = ob.turn_observations(files.read_intervals_xml(spark, _write(text, "v.xml"), "c1", "turn"))[0]
    assert found.first().path == ["a", "m", "n", "b"]


def test_interval_xml_observations(spark):
    iv = files.read_intervals_xml(spark, _write(INTERVALS, "t.xml"), "c1", "turn")
    obs, report = ob.turn_observations(iv)
    got = sorted((r.begin, r.end, tuple(r.path), r.value) for r in obs.collect())
    assert got == [(0.0, 900.0, ("a", "b"), 3.0), (0.0, 900.0, ("a", "m", "c"), 1.0)]
    assert report.filter(F.col("problem") == "missing measure").count() == 1


def test_zones_xml(spark):
    z = files.read_zones_xml(spark, _write(ZONES, "z.xml"), "c1")
    members = {(r.zone_id, r.role, r.edge) for r in ob.zone_edges(z).collect()}
    assert ("z1", "origin", "e1") in members and ("z1", "destination", "e2") in members
    assert ("z1", "destination", "k1") in members and ("z2", "origin", "s2") in members


def test_signals_xml(spark):
    p = _write(SIGNALS, "s.add.xml")
    programs = files.read_signal_programs_xml(spark, p).collect()
    assert programs[0].junction_id == "J1" and len(programs[0].phases) == 2
    schedules, bindings = files.read_signal_schedules_xml(spark, p)
    assert schedules.first().switches[0].to == "1"
    assert bindings.first().schedule_id == "J1-weekday"


def test_counts_csv_and_intersections_json(spark):
    csv = ("data_update_time,intersection_id,entrance_direction,exit_direction,vehicle_count,extra,received_at\n"
           + "".join(f"2024-01-02 {t},id-1,N,S,4,x,2024-01-02 05:00:00\n" for t in
                     ("03:00:00+00:00", "03:00:00", "03:00:00Z", "03:00:00+00", "04:30:00+0130", "02:00:00.0 -01"))
           + "2024-01-02,id-1,N,E,,y,\n"
           "soon,id-1,N,E,3,y,\n2024-01-02 03:00:00,id-1,N,E,many,y,\n2024-01-02 03:00:00,id-1,N\n,id-1,N,E,1,,\n")
    counts, rejected = files.read_counts_csv(spark, _write(csv, "c.csv"))
    at = counts.select(F.unix_seconds("data_update_time"), F.unix_seconds("received_at"), "vehicle_count").collect()
    assert [tuple(r) for r in at] == [(1704164400, 1704171600, 4)] * 6 + [(1704153600, None, None)]
    assert [(r.row[:5], r.problem) for r in rejected.collect()] == [
        ("soon,", "unreadable data_update_time"), ("2024-", "unreadable vehicle_count"),
        ("2024-", "wrong number of fields"), (",id-1", "unreadable data_update_time")]
    js = '{"signalized_intersections": {"S1": {"name": "First and Main", "id": "id-1"}}}'
    sites = files.read_intersections_json(spark, _write(js, "config.json"), "c1").collect()
    assert [(s.code, s.name, s.id) for s in sites] == [("S1", "First and Main", "id-1")]


def test_interval_documents_read_back(spark, sf001):
    mvi = volumes.movement_volume_intervals(spark, sf001)
    out = tempfile.mkdtemp(prefix="iv-")
    xml.write_interval_documents(mvi, out + "/docs")
    iv = files.read_intervals_xml(spark, out + "/docs/scenario=scenario", "hub", "turn")
    obs, _ = ob.turn_observations(iv)
    got = sorted((r.begin, r.path[0], r.path[-1], r.value) for r in obs.collect())
    want = sorted((float(r.begin), r.from_edge, r.to_edge, float(r.vehicle_count)) for r in mvi.collect())
    assert got == want
