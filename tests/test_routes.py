import os

import pytest
from pyspark.sql import functions as F
from turnflow.operators import routes as rt
from turnflow.plans import routes
from turnflow.plans.routes import CorridorInputs

JOBS = ["route_catalog", "route_turn_matches", "route_endpoint_matches", "route_zone_matches",
        "route_usage", "eligible_routes", "od_restricted_routes", "background_routes",
        "unserved_locations", "route_histograms"]


def _routes(spark, rows):
    return spark.createDataFrame(rows, "corridor_id string, route_idx int, edges array<string>")


def _locs(spark, rows):
    return spark.createDataFrame(rows, "corridor_id string, kind string, path array<string>")


def test_gap_rules(spark):
    from turnflow.operators.routes import match_paths
    r = _routes(spark, [("c", 0, ["a", "b", "c", "d"]), ("c", 1, ["a", "x", "a", "b"]), ("c", 2, ["b"])])
    loc = _locs(spark, [("c", "turn", ["a", "c"]), ("c", "turn", ["a", "b"]), ("c", "turn", ["b", "b"])])
    gap0 = {(tuple(x.path), x.route_idx) for x in match_paths(r, loc, 0).collect()}
    gap1 = {(tuple(x.path), x.route_idx) for x in match_paths(r, loc, 1).collect()}
    assert (("a", "c"), 0) not in gap0 and (("a", "c"), 0) in gap1
    assert (("a", "b"), 1) not in gap0 and (("a", "b"), 0) in gap0
    assert (("b", "b"), 2) in gap0 and (("b", "b"), 0) in gap0


def test_catalog_merge(spark):
    from turnflow.operators.routes import route_catalog
    cand = spark.createDataFrame(
        [("f", 1, "route", "p", "a b", 2.0, "c", None), ("f", 2, "route", "q", "a  b", None, "c", None),
         ("f", 3, "route", "r", "a b", -1.0, "c", None), ("f", 4, "route", "s", "", 1.0, "c", None)],
        "route_file string, line_no long, element string, route_id string, edges string, probability double,"
        " corridor_id string, stops array<struct<lane:string,duration:double,until:double>>")
    rows = route_catalog(cand).collect()
    assert len(rows) == 1
    assert (rows[0].route_id, rows[0].weight, rows[0].occurrences) == ("r", 3.0, 3)


def test_sampled_routes_histogram(spark):
    routes = spark.createDataFrame([("c", 0, 2), ("c", 1, 2), ("c", 2, 5)], "corridor_id string, route_idx int, n_edges int")
    usage = spark.createDataFrame([("c", 0, 1, 7), ("c", 2, 1, 3)], "corridor_id string, route_idx int, n_locations long, n long")
    got = {tuple(r) for r in rt.route_histograms(routes, usage, F.col("n")).collect()}
    assert got == {("c", "edges", 2, 1, 7), ("c", "edges", 5, 1, 3), ("c", "locations", 1, 2, 10)}


def test_od_counts_narrow_the_routes_unless_they_are_extra(spark, sf001):
    narrow, wide = CorridorInputs(spark, sf001), CorridorInputs(spark, sf001, extra_od=True)
    columns = ["corridor_id", "begin", "route_idx"]
    every = rt.eligible_routes(wide.targets, wide.incidence).select(*columns)
    assert wide.open_routes(wide.targets).select(*columns).exceptAll(every).isEmpty()
    assert narrow.open_routes(narrow.targets).count() < wide.open_routes(wide.targets).count() == every.count()


def test_matches_are_not_sent_to_every_executor(spark, sf001):
    c = CorridorInputs(spark, sf001)
    for joined in (rt.match_paths(c.routes, rt.distinct_locations(c.observations, rt.PATH_KINDS)),
                   rt.eligible_routes(c.targets, c.incidence), rt.cell_passes(c.targets, c.incidence)):
        plan = joined._jdf.queryExecution().sparkPlan().toString().split("InMemoryRelation")[0]
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_usage_of_routes_is_not_sent_to_every_executor(spark):
    routes = spark.createDataFrame([("c", 0, 2, 1.0), ("c", 1, 5, 1.0)], "corridor_id string, route_idx int, n_edges int, weight double")
    inc = _locs(spark, [("c", "turn", ["a", "b"]), ("c", "edge", ["a"])]).withColumn("route_idx", F.lit(1))
    found = rt.route_histograms(routes, rt.route_usage(routes, inc), F.col("weight"))
    assert {(r.measure, r.value, r.routes) for r in found.collect()} == {
        ("edges", 2, 1), ("edges", 5, 1), ("locations", 0, 1), ("locations", 2, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_matches_are_read_in_few_tasks(spark, sf001):
    assert CorridorInputs(spark, sf001).incidence.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
