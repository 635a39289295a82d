"""Laws of the end-to-end jobs, whose exact output is random or not fixed."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from tests.compare import duck
from turnflow.operators import demand as dm
from turnflow.operators import fit
from turnflow.operators import observations as ob
from turnflow.operators.observations import split_total
from turnflow.operators.routes import match_paths
from turnflow.plans import demand, observations, sampling, volumes
from turnflow.plans.routes import CorridorInputs


def _dir(folder="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_scenario_trips_respect_counts(spark):
    d = _dir()
    trips = sampling.scenario_trips(spark, d)
    mvi = volumes.movement_volume_intervals(spark, d)
    assert trips.filter((F.col("depart") < F.col("begin")) | (F.col("depart") >= F.col("begin") + 900)).count() == 0
    routes = CorridorInputs(spark, d).routes.filter(F.col("corridor_id") == "hub")
    locs = (mvi.select(F.lit("hub").alias("corridor_id"), F.lit("turn").alias("kind"),
                       F.array("from_edge", "to_edge").alias("path")).distinct())
    inc = match_paths(routes, locs, 0)
    used = (trips.groupBy("begin", "route_idx").agg(F.count(F.lit(1)).alias("n"))
            .join(inc, "route_idx")
            .groupBy("begin", "path").agg(F.sum("n").alias("used")))
    measured = mvi.select(F.col("begin").cast("double").alias("begin"),
                          F.array("from_edge", "to_edge").alias("path"), "vehicle_count")
    over = used.join(measured, ["begin", "path"]).filter(F.col("used") > F.col("vehicle_count"))
    assert over.count() == 0
    assert trips.count() > 0


def test_sampling_run_never_overflows(spark):
    d = _dir()
    fit = sampling.route_sampling_run(spark, d)
    assert fit.filter(F.col("overflow_total") != 0).count() == 0
    totals = sampling.cell_totals_from_departures(CorridorInputs(spark, d),
                                                  spark.read.parquet(os.path.join(d, "departures.parquet")))
    short = sampling.top_up_shortfall(spark, d).select("corridor_id", "begin", "shortfall")
    check = (totals.join(fit.select("corridor_id", "begin", "trips"), ["corridor_id", "begin"], "left")
             .join(short, ["corridor_id", "begin"], "left"))
    for r in check.collect():
        assert (r.trips or 0) <= r.total


def test_sampling_run_keeps_ratios_and_writes_documents(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/run"
    fit = sampling.route_sampling_run(spark, _dir(), out_dir=out)
    trips = fit.agg(F.sum("trips")).first()[0]
    lines = spark.read.text(f"{out}/trips")
    assert lines.filter(F.col("value").startswith("<vehicle")).count() == trips > 0
    assert spark.read.text(f"{out}/mismatch").filter(F.col("value").contains("measuredProbability")).count() > 0


def _plan_that_ran(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_trips_are_joined_to_nothing(spark):
    assignment = spark.createDataFrame([("c", 0.0, 900.0, 0, 2), ("c", 900.0, 1800.0, 1, 1)],
                                       "corridor_id string, begin double, end double, route_idx int, n long")
    routes = spark.createDataFrame([("c", 0, "r")], "corridor_id string, route_idx int, route_id string")
    trips = dm.generate_trips(assignment, routes, assignment.select("corridor_id", "begin"))
    assert "Join" not in _plan_that_ran(trips).split("Window [")[0]
    assert {(r.trip_id, r.route_idx, r.route_id) for r in trips.collect()} == {("0_0", 0, "r"), ("0_1", 0, "r"), ("900_0", 1, None)}


def test_scored_cells_are_not_sent_to_every_executor(spark):
    columns = "corridor_id string, begin double, end double, kind string, path array<string>, value double"
    targets = spark.createDataFrame([("c", 0.0, 900.0, "turn", ["a", "b"], 3.0), ("c", 0.0, 900.0, "ratio", ["a", "b"], 1.0)], columns)
    inc = targets.select("corridor_id", "kind", "path", F.lit(0).alias("route_idx"))
    assignment = spark.createDataFrame([("c", 0.0, 0, 2)], "corridor_id string, begin double, route_idx int, n long")
    counts, ratios = fit.assigned_counts(targets, inc, assignment), fit.ratio_fit(targets, inc, assignment)
    scored = fit.interval_fit(assignment, targets, fit.location_fit(counts), ratios)
    assert "BroadcastHashJoin" not in _plan_that_ran(scored)
    assert [(r.trips, r.measured_total, r.underflow_total, r.ratio_error_pct) for r in scored.collect()] == [(2, 3, 1, 0.0)]


def test_totals_are_split_exactly_and_reached(spark):
    cells = [("c", 0.0, 900.0, "turn", ["a", "b"], 1.0), ("c", 900.0, 1800.0, "turn", ["a", "b"], 3000000.0),
             ("none", 0.0, 900.0, "turn", ["a", "b"], 0.0)]
    targets = spark.createDataFrame(cells, "corridor_id string, begin double, end double, kind string, path array<string>, value double")
    shares = {r.begin: r.share for r in split_total(targets, 3000002).collect()}
    assert shares == {0.0: 2, 900.0: 3000001}  # 1.0000003 and 3000000.9999997 vehicles, rounded up
    free = sampling.sample_routes_uniform(spark, _dir()).groupBy("corridor_id", "begin").agg(F.sum("n").alias("free"))
    held = sampling.sample_routes_uniform(spark, _dir(), total=200).groupBy("corridor_id", "begin").agg(F.sum("n").alias("n"))
    share = observations.total_split(spark, _dir(), total=200)
    rows = free.join(held, ["corridor_id", "begin"], "left").join(share, ["corridor_id", "begin"]).collect()
    assert rows and all((r.n or 0) <= r.share for r in rows)
    assert any(r.n == r.share < r.free for r in rows)


def test_calibrated_demand_is_whole_vehicles(spark):
    out = tempfile.mkdtemp(prefix="calibrated-") + "/run"
    cells = sampling.calibrated_demand_run(spark, _dir(), out_dir=out).collect()
    assert cells
    for r in cells:
        assert r.end - r.begin == 3600 and -1e-6 <= r.min_deficit <= r.measured_total + 1e-6
        assert abs(r.trips - r.flow_total) < max(r.fractional, 1e-3)
    vehicles = spark.read.text(f"{out}/documents").filter(F.col("value").startswith("<vehicle")).count()
    assert vehicles == sum(r.trips for r in cells) > 0


def test_totals_for_each_cell_or_corridor(spark):
    c = CorridorInputs(spark, _dir(), 43200.0, 0.0, 86400.0)
    listed = ob.cell_totals(c.targets, c.grid, [5, 9]).collect()
    assert {(r.begin, r.total) for r in listed} == {(0.0, 5), (43200.0, 9)}
    with pytest.raises(Exception, match="3 vehicle totals are given"):
        ob.cell_totals(c.targets, c.grid, [5, 9, 1]).collect()
    table = spark.createDataFrame([("hub", 7)], "corridor_id string, total long")
    split = ob.cell_totals(c.targets, c.grid, table).collect()
    assert {r.corridor_id for r in split} == {"hub"} and 7 <= sum(r.total for r in split) <= 8
    given = spark.createDataFrame([("hub", 0.0, 3)], "corridor_id string, begin double, total long")
    cells = sampling.calibrated_demand_run(spark, _dir(), 43200.0, given, begin=0.0, end=86400.0).collect()
    assert next(r.flow_total for r in cells if (r.corridor_id, r.begin) == ("hub", 0.0)) <= 3 + 1e-6


def test_sampling_run_writes_flows(spark):
    out = tempfile.mkdtemp(prefix="flows-") + "/run"
    fit = sampling.route_sampling_run(spark, _dir(), out_dir=out, flow_style="number").agg(F.sum("trips")).first()[0]
    numbers = (spark.read.text(f"{out}/flows").filter(F.col("value").startswith("<flow"))
               .select(F.regexp_extract("value", 'number="([0-9]+)"', 1).cast("long").alias("n")))
    assert fit == numbers.agg(F.sum("n")).first()[0] > 0


def test_ratio_demand_keeps_shares(spark):
    out = tempfile.mkdtemp(prefix="ratios-") + "/run"
    rows = sampling.ratio_demand_run(spark, _dir(), total=3000, out_dir=out).collect()
    assert rows and any(r.assigned for r in rows)
    for r in rows:
        assert r.trips <= 3000 and r.assigned <= r.sibling_total
        assert r.target <= 0 or r.assigned < r.sibling_total * r.target + 1 + 1
    # A corridor falls short only if all of its routes pass a path that is closed or has its share.
    full = {(r.corridor_id, *r.path) for r in rows if r.target <= 0 or r.assigned >= r.sibling_total * r.target + 1}
    passed: dict = {}
    for r in spark.read.parquet(f"{out}/matches").collect():
        passed.setdefault((r.corridor_id, r.route_idx), []).append((r.corridor_id, *r.path))
    short = {r.corridor_id for r in rows if r.trips < 3000}
    for r in spark.read.parquet(f"{out}/routes").collect():
        assert r.corridor_id not in short or any(p in full for p in passed.get((r.corridor_id, r.route_idx), []))
    vehicles = spark.read.text(f"{out}/documents").filter(F.col("value").startswith("<vehicle")).count()
    assert vehicles == sum({r.corridor_id: r.trips for r in rows}.values()) > 0


def test_refresh_rebuilds_changed_scenarios_only(spark):
    out = tempfile.mkdtemp(prefix="refresh-") + "/run"
    got = {(r.corridor_id, r.local_date): r for r in volumes.refresh_changed_scenarios(spark, _dir(), out_dir=out).collect()}
    readings = duck(_dir()).execute("""
        SELECT corridor_id, CAST(timezone('America/Chicago', timezone('UTC', CAST(data_update_time AS TIMESTAMP))) AS DATE) AS day,
               count(*) FILTER (WHERE late) AS fresh, count(*) FILTER (WHERE NOT late) AS old,
               coalesce(sum(vehicle_count) FILTER (WHERE NOT late), 0) AS before, coalesce(sum(vehicle_count), 0) AS after
        FROM (SELECT *, CAST(received_at AS TIMESTAMP) > TIMESTAMP '2025-01-01' AS late FROM turn_counts) t JOIN sites s ON t.intersection_id = s.id
        WHERE entrance_direction IS NOT NULL AND exit_direction IS NOT NULL
        GROUP BY ALL HAVING fresh > 0""").fetchall()
    assert {(c, d): (f, o == 0, b, a) for c, d, f, o, b, a in readings} == {
        k: (r.new_readings, r.is_new, r.vehicles_before, r.vehicles_after) for k, r in got.items()}
    whole = volumes.daily_scenario_intervals(spark, _dir()).groupBy("corridor_id", "local_date").count().collect()
    bins = {(r.corridor_id, r.local_date): r["count"] for r in whole}
    assert got and all(r.movement_bins == bins[k] for k, r in got.items()) and len(got) < len(bins)
    written = {tuple(n[9:].replace("%7C", "|").split("|")) for n in os.listdir(f"{out}/documents") if n.startswith("scenario=")}
    assert written == {(c, str(d)) for c, d in got}
    later = volumes.refresh_changed_scenarios(spark, _dir(), as_of="2030-01-01 00:00:00+00:00")
    assert later.count() == 0


def test_daily_trips_never_move(spark):
    plan = sampling.daily_scenario_trips(spark, _dir())._jdf.queryExecution().sparkPlan().toString()
    above = plan.split("MapInPandas")[0]
    assert "MapInPandas" in plan and "Exchange" not in above and "Join" not in above


def test_daily_fit_laws(spark):
    rows = sampling.daily_scenario_fit(spark, _dir()).collect()
    days = volumes.daily_scenario_intervals(spark, _dir()).groupBy("corridor_id", "local_date").agg(
        F.sum("vehicle_count").alias("v")).collect()
    assert {(r.corridor_id, r.local_date): r.measured_total for r in rows} == {(r.corridor_id, r.local_date): r.v for r in days}
    for r in rows:
        reachable = r.measured_total - r.unreachable_total
        assert r.trips <= r.achieved_total <= reachable and (r.trips > 0) == (reachable > 0)
        assert 0 <= r.pct_geh_ok <= 100


def test_observation_report_counts_missing_measures(spark):
    d = _dir("odd")
    rep = observations.observation_report(spark, d)
    missing = rep.filter(F.col("problem") == "missing measure").count()
    con = duck(d)
    want = con.execute("""
        SELECT (SELECT count(*) FROM (SELECT unnest(edge_relations) r, file_kind FROM count_intervals
                                      WHERE file_kind IN ('turn', 'ratio'))
                WHERE (CASE WHEN file_kind = 'turn' THEN r.count ELSE r.probability END) IS NULL)
             + (SELECT count(*) FROM (SELECT unnest(edges) x FROM count_intervals WHERE file_kind = 'edgedata')
                WHERE x.entered IS NULL) + (SELECT count(*) FROM (SELECT unnest(edges) x FROM count_intervals
                WHERE file_kind = 'edgedata') WHERE x.departed IS NULL)
             + (SELECT count(*) FROM (SELECT unnest(edges) x FROM count_intervals WHERE file_kind = 'edgedata')
                WHERE x.arrived IS NULL)
             + (SELECT count(*) FROM (SELECT unnest(taz_relations) z FROM count_intervals WHERE file_kind = 'od')
                WHERE z.count IS NULL)
             + (SELECT count(*) FROM (SELECT unnest(edge_relations) r FROM count_intervals WHERE file_kind = 'od')
                WHERE r.count IS NULL)""").fetchone()[0]
    assert missing == want


def test_assignment_and_rejects_cover_every_vehicle(spark):
    d = _dir("odd")
    assigned = demand.demand_assignment(spark, d).agg(F.sum("n")).first()[0]
    rejects = demand.demand_assignment_rejects(spark, d).count()
    vehicles = spark.read.parquet(os.path.join(d, "departures.parquet")).filter(F.col("element") == "vehicle").count()
    assert assigned + rejects == vehicles


def test_daily_scenario_trips_laws(spark):
    d = _dir()
    trips = sampling.daily_scenario_trips(spark, d)
    assert trips.filter((F.col("depart") < F.col("begin")) | (F.col("depart") >= F.col("begin") + 900)).count() == 0
    per_cell = trips.groupBy("corridor_id", "local_date", "begin").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.countDistinct("trip_id").alias("ids"))
    assert per_cell.filter((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("ids") != F.col("n"))).count() == 0
    days = volumes.daily_scenario_intervals(spark, d).groupBy("corridor_id", "local_date").agg(
        F.sum("vehicle_count").alias("v"))
    made = trips.groupBy("corridor_id", "local_date").agg(F.count(F.lit(1)).alias("t"))
    assert made.join(days, ["corridor_id", "local_date"]).filter(F.col("t") > F.col("v")).count() == 0
    # Departure order follows seq within each cell.
    from pyspark.sql import Window
    w = Window.partitionBy("corridor_id", "local_date", "begin").orderBy("seq")
    assert trips.withColumn("prev", F.lag("depart").over(w)).filter(F.col("prev") > F.col("depart")).count() == 0
