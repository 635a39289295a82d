import glob
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from turnflow.plans import demand, exports, volumes
from turnflow.sinks import xml


def _docs(path, doc):
    out = {}
    for f in glob.glob(os.path.join(path, f"{doc}=*", "part-*")):
        key = os.path.basename(os.path.dirname(f)).split("=", 1)[1]
        text = open(f).read()
        if text.strip():
            out.setdefault(key, []).append(text)
    return out


def test_interval_documents_round_trip(spark, sf001):
    mvi = volumes.movement_volume_intervals(spark, sf001)
    out = tempfile.mkdtemp(prefix="iv-")
    xml.write_interval_documents(mvi, out + "/docs")
    docs = _docs(out + "/docs", "scenario")
    assert list(docs) == ["scenario"] and len(docs["scenario"]) == 1
    root = ET.fromstring(docs["scenario"][0].split("\n", 1)[1])
    begins = [int(iv.get("begin")) for iv in root.findall("interval")]
    assert begins == sorted(begins)
    got = sorted((int(iv.get("begin")), r.get("from"), r.get("to"), int(r.get("count")))
                 for iv in root.findall("interval") for r in iv.findall("edgeRelation"))
    want = sorted((r.begin, r.from_edge, r.to_edge, r.vehicle_count) for r in mvi.collect())
    assert got == want


def test_trip_documents_define_routes_before_use(spark, sf001):
    out = tempfile.mkdtemp(prefix="trips-")
    lines = exports.trip_file_export(spark, sf001, out_dir=out + "/docs")
    docs = _docs(out + "/docs", "corridor_id")
    assert docs
    for key, texts in docs.items():
        assert len(texts) == 1
        root = ET.fromstring(texts[0].split("\n", 1)[1])
        defined, departs = set(), []
        for el in root:
            if el.tag == "route":
                defined.add(el.get("id"))
            else:
                assert el.get("route") in defined
                departs.append(float(el.get("depart")))
        n = demand.demand_assignment(spark, sf001).filter(F.col("corridor_id") == key).agg(F.sum("n")).first()[0]
        assert len(departs) == n
    assert lines.count() > 0


def test_flow_documents_parse(spark, sf001):
    out = tempfile.mkdtemp(prefix="flows-")
    exports.flow_file_export(spark, sf001, out_dir=out + "/docs")
    for texts in _docs(out + "/docs", "corridor_id").values():
        root = ET.fromstring(texts[0].split("\n", 1)[1])
        flows = root.findall("flow")
        assert flows and all(f.get("probability") or f.get("number") for f in flows)


def test_flow_documents_with_distributions(spark, sf001):
    out = tempfile.mkdtemp(prefix="flows-")
    exports.flow_file_export(spark, sf001, style="number", distributions=True, attrs={"type": "car"}, out_dir=out + "/docs")
    docs = _docs(out + "/docs", "corridor_id")
    assert docs
    for texts in docs.values():
        weights = {}
        for el in ET.fromstring(texts[0].split("\n", 1)[1]):
            if el.tag == "routeDistribution":
                weights[el.get("id")] = sum(int(r.get("probability")) for r in el.findall("route"))
            else:
                assert el.get("type") == "car" and int(el.get("number")) == weights.pop(el.get("route"))
        assert not weights


def test_written_routes_hold_a_stop_list(spark):
    stops = "array<array<struct<lane: string, duration: double, until: double>>>"
    routes = spark.createDataFrame([("c", 0, ["a", "b"], [[("a_0", 20.0, None), ("b_0", None, 90.0)]]), ("c", 1, ["b"], [])],
                                   f"corridor_id string, route_idx int, edges array<string>, stop_lists {stops}")
    trips = spark.createDataFrame([("c", 0.0, "0", 1.0, 0), ("c", 0.0, "1", 2.0, 1)],
                                  "corridor_id string, begin double, trip_id string, depart double, route_idx int")
    lines = xml.trip_document_lines(trips, routes).filter(F.col("line").startswith("<route ")).orderBy("k").collect()
    first, second = (ET.fromstring(r.line) for r in lines)
    assert [s.attrib for s in first] == [{"lane": "a_0", "duration": "20.0"}, {"lane": "b_0", "until": "90.0"}]
    assert len(second) == 0


def test_mismatch_documents_parse(spark, sf001):
    out = tempfile.mkdtemp(prefix="mm-")
    rows = demand.mismatch_report(spark, sf001)
    xml.write_mismatch_documents(rows, out + "/docs")
    n = 0
    for texts in _docs(out + "/docs", "corridor_id").values():
        root = ET.fromstring(texts[0].split("\n", 1)[1])
        n += sum(len(iv) for iv in root.findall("interval"))
    assert n == rows.count()


@pytest.mark.parametrize("mode", ["inline", "distribution"])
def test_trip_document_route_modes(spark, sf001, mode):
    out = tempfile.mkdtemp(prefix="trips-")
    exports.trip_file_export(spark, sf001, route_mode=mode, out_dir=out + "/docs")
    for texts in _docs(out + "/docs", "corridor_id").values():
        root = ET.fromstring(texts[0].split("\n", 1)[1])
        vehicles = root.findall("vehicle")
        assert vehicles
        if mode == "inline":
            assert all(v.find("route") is not None and v.find("route").get("edges") for v in vehicles)
        else:
            ids = set()
            for el in root:
                if el.tag == "routeDistribution":
                    ids.add(el.get("id"))
                    assert sum(int(r.get("probability")) for r in el.findall("route")) > 0
                else:
                    assert el.get("route") in ids


def test_person_documents_and_extra_attributes(spark, sf001):
    from turnflow.operators import demand as dm
    d = demand.DemandInputs(spark, sf001)
    trips = dm.generate_trips(d.assignment, d.routes, d.grid)
    lines = xml.trip_document_lines(trips, d.routes, element_name="person", attrs={"type": "ped"})
    people = [r.line for r in lines.filter(F.col("_section") == 1).collect()]
    assert people and all(p.startswith("<person") and "<walk edges=" in p and 'type="ped"' in p for p in people)
    veh = xml.trip_document_lines(trips, d.routes, attrs={"type": "car"})
    assert all('type="car"' in r.line for r in veh.filter(F.col("line").startswith("<vehicle")).collect())


def test_strict_code_lookup_raises_on_unknown_id(spark):
    from turnflow.operators.volumes import resolve_codes
    sites = spark.createDataFrame([("C1", "id-1")], "code string, id string")
    ok = spark.createDataFrame([("id-1",)], "intersection_id string")
    assert resolve_codes(ok, sites).first().code == "C1"
    bad = spark.createDataFrame([("id-1",), ("id-9",)], "intersection_id string")
    with pytest.raises(Exception):
        resolve_codes(bad, sites).collect()


ROUTES = "corridor_id string, route_idx int, edges array<string>, stop_lists array<array<struct<lane: string, duration: double, until: double>>>"


def _two_routes(spark):
    return spark.createDataFrame([("c", 0, ["a", "b"], []), ("c", 1, ["b"], [])], ROUTES)


def _some_trips(spark, n=40):
    return spark.createDataFrame([("c", 900.0 * (i // 10), str(i), 90.0 * i, i % 2) for i in range(n)],
                                 "corridor_id string, begin double, trip_id string, depart double, route_idx int")


def test_persons_can_refer_to_their_route(spark):
    lines = xml.trip_document_lines(_some_trips(spark), _two_routes(spark), element_name="person", route_mode="ids", prefix="p")
    made = [ET.fromstring(r.line) for r in lines.filter("_section = 1").orderBy("begin", "k").collect()]
    defined = {e.get("id"): e.get("edges") for e in made if e.tag == "route"}
    assert defined == {"p0": "a b", "p1": "b"}
    people = [e for e in made if e.tag == "person"]
    assert len(people) == 40 and all(p.find("walk").attrib == {"route": f"p{int(p.get('id')) % 2}"} for p in people)


@pytest.mark.parametrize("name, nested", [("flow", "route"), ("personFlow", "walk")])
def test_flows_can_hold_their_route(spark, name, nested):
    flows = spark.createDataFrame([("c", 0.0, 900.0, "f0", 0, 3, None, None, 1.5), ("c", 0.0, 900.0, "f1", 1, None, 0.25, None, 0.0)],
                                  "corridor_id string, begin double, end double, flow_id string, route_idx int, number long, "
                                  "probability double, period string, flow_begin double")
    lines = xml.flow_document_lines(flows, _two_routes(spark), inline=True, element_name=name)
    got = [ET.fromstring(r.line) for r in lines.filter("_section = 1").orderBy("begin", "k").collect()]
    assert [(e.tag, e.get("id"), e.get("begin"), e.find(nested).get("edges")) for e in got] == [
        (name, "f1", "0.00", "b"), (name, "f0", "1.50", "a b")]
    assert got[1].get("number") == "3" and got[0].get("probability") == "0.2500"


def test_parts_of_a_document_make_up_the_whole(spark):
    out = tempfile.mkdtemp(prefix="parts-")
    xml.write_trip_documents(_some_trips(spark), _two_routes(spark), out + "/whole")
    xml.write_trip_documents(_some_trips(spark), _two_routes(spark), out + "/parts", part_seconds=1800)
    (whole,) = _docs(out + "/whole", "corridor_id")["c"]
    files = sorted(glob.glob(f"{out}/parts/corridor_id=c/part=*/part-*"))
    assert len(files) == 5  # header, routes, two half hours, footer
    assert "".join(open(f).read() for f in files) == whole


def test_documents_are_framed_in_one_pass(spark, sf001):
    rows = spark.read.parquet(sf001 + "/turn_counts.parquet").selectExpr("intersection_id as doc", "1 as k", "'<a/>' as line")
    lines = xml.document_lines(rows, "doc", "data", ["k"])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1
    n = rows.select("doc").distinct().count()
    assert {r["_section"]: r["count"] for r in lines.groupBy("_section").count().collect()} == {0: n, 1: rows.count(), 2: n}


def test_interval_ids_are_made_once_for_each_interval(spark):
    rows = spark.createDataFrame([("d", 0, 900, "b", "c", 2, 7), ("d", 0, 900, "a", "c", 1, 7)],
                                 "doc string, begin long, end long, from_edge string, to_edge string, vehicle_count long, at long")
    lines = [r["line"] for r in xml.interval_document_lines(rows, "doc", F.concat(F.lit("at "), F.min("at"))).filter("_section = 1").collect()]
    assert len(lines) == 1 and 'id="at 7"' in lines[0] and lines[0].index('from="a"') < lines[0].index('from="b"')
