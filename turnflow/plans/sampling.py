"""Demand generation jobs: sampling, top-up, calibration and end-to-end scenarios."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnflow.functions import demand_id, geh, local_date, stochastic_round, to_seconds, uniform_draw
from turnflow.operators import demand as dm
from turnflow.operators import fit
from turnflow.operators import observations as ob
from turnflow.operators import routes as rt
from turnflow.operators import sampler as sp
from turnflow.operators.volumes import BIN_SECONDS, LOCAL_TZ
from turnflow.plans.routes import CorridorInputs
from turnflow.plans.volumes import (
    DEFAULT_CORRIDOR, DEFAULT_END, DEFAULT_START, corridor_intervals, daily_filled_bins,
)
from turnflow.session import output_folder, ship_package, stored_rows
from turnflow.sinks import xml
from turnflow.sources.tables import read_table

CELL = ["corridor_id", "begin"]


def _count_targets(c: CorridorInputs) -> DataFrame:
    return c.targets.filter(F.col("kind") != "ratio")


def _eligible_counts(c: CorridorInputs) -> DataFrame:
    """Routes passing at least one measured count of a cell and no closed one,
    narrowed to OD-serving routes where OD counts exist and are no mere extra. Persisted once per
    input, since the problem and the calibration completion both use it."""
    if getattr(c, "_eligible_counts", None) is None:
        c._eligible_counts = c.open_routes(_count_targets(c)).persist(StorageLevel.MEMORY_AND_DISK)
    return c._eligible_counts


def _problem(c: CorridorInputs, totals: DataFrame | None = None, with_ratios: bool = False,
             ratio_total: float = 1.0) -> DataFrame:
    share = F.when(F.col("kind") == "ratio", F.col("value") / ratio_total).otherwise(F.col("value"))
    targets = c.targets.withColumn("value", share) if with_ratios else _count_targets(c)
    eligible = c.open_routes(c.targets) if with_ratios else _eligible_counts(c)
    return sp.sampling_problem(targets, c.incidence, eligible, c.routes, totals)


#: One vehicle total for every corridor, one for each cell in time order, or a table of either; see ``cell_totals``.
Totals = int | list[int] | DataFrame | None


def _cell_totals(c: CorridorInputs, total: Totals) -> DataFrame | None:
    return None if total is None else ob.cell_totals(c.targets, c.grid, total)


def sample_routes_uniform(spark: SparkSession, data_dir: str, seed: int = 42, total: Totals = None,
                          extra_od: bool = False) -> DataFrame:
    """Per cell, vehicles drawn onto eligible routes (open location uniformly, then an
    open route through it) until every eligible route meets a used-up count, or until
    the cell's part of the corridor's ``total`` is reached. Where there are
    origin-destination counts, only routes that serve one are eligible, unless
    ``extra_od`` makes them targets like any other."""
    c = CorridorInputs(spark, data_dir, extra_od=extra_od)
    return sp.sample_routes(_problem(c, _cell_totals(c, total)), seed)


def sample_routes_weighted(spark: SparkSession, data_dir: str, seed: int = 42, total: Totals = None,
                           extra_od: bool = False) -> DataFrame:
    """As uniform sampling, each vehicle drawn among open routes by route weight."""
    c = CorridorInputs(spark, data_dir, extra_od=extra_od)
    return sp.sample_routes(_problem(c, _cell_totals(c, total)), seed, weighted=True)


def sampled_route_histograms(spark: SparkSession, data_dir: str, seed: int = 42, total: Totals = None,
                             extra_od: bool = False) -> DataFrame:
    """How long the routes of uniformly sampled vehicles are and how many measured
    locations they pass, next to ``route_histograms`` of the candidates: many vehicles
    on short routes past one location mean that counts are met by local hops, not by
    plausible trips. ``routes`` counts the different routes, ``trips`` the vehicles."""
    c = CorridorInputs(spark, data_dir, extra_od=extra_od)
    used = sp.sample_routes(_problem(c, _cell_totals(c, total)), seed).groupBy("corridor_id", "route_idx").agg(F.sum("n").alias("n"))
    usage = rt.route_usage(c.routes, c.incidence).join(used.hint("merge"), ["corridor_id", "route_idx"])
    return rt.route_histograms(c.routes, usage, F.col("n")).withColumnRenamed("total", "trips")


def sample_routes_with_ratios(spark: SparkSession, data_dir: str, seed: int = 42,
                              abs_tolerance: float = 1.0, total: Totals = None, ratio_total: float = 1.0) -> DataFrame:
    """Sampling that also keeps turn shares near the target ratios: siblings reopen
    as their group's assigned total grows. Ratios are given as parts of ``ratio_total``."""
    c = CorridorInputs(spark, data_dir)
    return sp.sample_routes(_problem(c, _cell_totals(c, total), True, ratio_total), seed, ratio_tolerance=abs_tolerance)


def cell_totals_from_departures(c: CorridorInputs, departures: DataFrame) -> DataFrame:
    """Vehicles of an existing demand file per grid cell, as interval totals.

    Every cell has a total, 0 without departures. A departure at the very end
    of the grid belongs to the last cell.
    """
    dep = (departures.filter(F.col("element") == "vehicle")
           .select("corridor_id", to_seconds("depart").alias("depart"))
           .join(c.spec.select("corridor_id", "grid_end", F.col("step").alias("width")), "corridor_id"))
    at_end = F.col("depart") == F.col("grid_end")
    last = F.when(at_end, F.col("grid_end") - F.least(F.col("width") / 2, F.lit(1e-3))).otherwise(F.col("depart"))
    placed = dm.place_in_grid(dep.select("corridor_id", last.alias("depart")), c.spec)
    counts = (placed.filter(F.col("begin").isNotNull())
              .groupBy(*CELL).agg(F.count(F.lit(1)).alias("total")))
    return (c.grid.select(*CELL).join(counts.hint("merge"), CELL, "left")
            .select(*CELL, F.coalesce("total", F.lit(0).cast("long")).alias("total")))


def _top_up(c: CorridorInputs, sampled: DataFrame, totals: DataFrame, weighted: bool,
            seed: int) -> tuple[DataFrame, DataFrame]:
    """Fill each cell's shortfall against its total with background routes."""
    return _fill_up(rt.background_routes(c.grid, c.routes, c.targets, c.incidence), sampled, totals, weighted, seed)


def _fill_up(pool: DataFrame, sampled: DataFrame, totals: DataFrame, weighted: bool,
             seed: int) -> tuple[DataFrame, DataFrame]:
    """Fill each cell's shortfall with routes of its ``pool``."""
    have = sampled.groupBy(*CELL).agg(F.sum("n").alias("have")).hint("merge")
    short = (totals.join(have, CELL, "left")
             .withColumn("shortfall", F.col("total") - F.coalesce("have", F.lit(0).cast("long")))
             .filter(F.col("shortfall") > 0))
    if weighted:
        pool = pool.filter(F.col("weight") > 0)
    pools = (pool.groupBy(*CELL)
             .agg(F.array_sort(F.collect_list(F.struct("route_idx", "weight"))).alias("pool")).hint("merge"))
    extra = sp.draw_from_pools(short.join(pools, CELL), weighted, seed).withColumn("source", F.lit("background"))
    unmet = (short.join(pools, CELL, "left_anti")
             .select(*CELL, "total", "shortfall", F.lit("no background route").alias("problem")))
    return sampled.withColumn("source", F.lit("sampled")).unionByName(extra), unmet


def top_up_background(spark: SparkSession, data_dir: str, weighted: bool = False, seed: int = 42) -> DataFrame:
    """Sample with the demand file's vehicles per cell as totals, then fill every cell up to
    its total with routes that pass no measured location there."""
    c = CorridorInputs(spark, data_dir)
    totals = cell_totals_from_departures(c, read_table(spark, data_dir, "departures"))
    sampled = sp.sample_routes(_problem(c, totals), seed)
    return _top_up(c, sampled, totals, weighted, seed)[0]


def top_up_shortfall(spark: SparkSession, data_dir: str, weighted: bool = False, seed: int = 42) -> DataFrame:
    """Cells whose total cannot be reached because no background route exists."""
    c = CorridorInputs(spark, data_dir)
    totals = cell_totals_from_departures(c, read_table(spark, data_dir, "departures"))
    sampled = sp.sample_routes(_problem(c, totals), seed)
    return _top_up(c, sampled, totals, weighted, seed)[1]


def _calibrate_cells(c: CorridorInputs, penalty: float, priors: DataFrame | None = None,
                     bound: int | None = None, total: Totals = None, sample_seed: int | None = None) -> DataFrame:
    """Calibrate every cell with measured counts.

    The program holds only locations that some eligible route passes; each
    cell's total measured value goes along, so the objective also counts the
    locations no route can serve. Cells without any eligible route still get
    their one row, with a null route.
    """
    totals = _count_targets(c).groupBy(*CELL).agg(F.sum("value").alias("cell_total"))
    problem = _problem(c, _cell_totals(c, total)).join(totals, CELL)
    solved = sp.calibrate(problem, penalty, priors=priors, bound=bound, sample_seed=sample_seed)
    empty = (totals.join(problem.select(*CELL).distinct(), CELL, "left_anti")
             .select(*CELL, F.lit(None).cast("int").alias("route_idx"), F.lit(None).cast("double").alias("x"),
                     F.col("cell_total").alias("objective"), F.lit("no eligible route").alias("status")))
    return solved.unionByName(empty)


def calibrate_counts(spark: SparkSession, data_dir: str, penalty: float = 0.0, total: Totals = None) -> DataFrame:
    """Per cell, route flows solving the count-fitting linear program (full calibration)."""
    return _calibrate_cells(CorridorInputs(spark, data_dir), penalty, total=total).drop("status")


def calibrated_demand_run(spark: SparkSession, data_dir: str, width: float = 3600.0, total: Totals = None,
                          seed: int = 42, out_dir: str | None = None, bound: int | None = None,
                          begin: float | None = None, end: float | None = None) -> DataFrame:
    """Measured counts as whole vehicles: calibrate each cell of a ``width``-second grid
    from ``begin`` to ``end``, round every flow at random (up with the probability of
    its fraction) and write one demand document per corridor.

    With a ``bound`` the calibration starts from randomly sampled routes and keeps
    each flow within that many vehicles of them; ``min_deficit`` is then the smallest
    deficit within these bounds. ``total`` limits the vehicles.

    Gives one row per cell with a count: what was measured, the smallest deficit that
    the routes can reach, the solved flow, how many routes had a fractional flow, and
    the vehicles. Documents go to ``documents`` below ``out_dir``, by default a new
    folder of this job under the checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "calibrated_demand_run")
    c = CorridorInputs(spark, data_dir, width, begin, end)
    nearest = F.round("x")
    whole = F.abs(F.col("x") - nearest) <= 1e-6
    draw = uniform_draw(seed, "corridor_id", F.col("begin"), F.lit("round"), "route_idx")
    flows = stored_rows(
        _calibrate_cells(c, 0.0, bound=bound, total=total, sample_seed=None if bound is None else seed).select(
            *CELL, "route_idx", "x", "objective", (~whole).alias("fractional"),
            F.when(whole, nearest.cast("long")).otherwise(stochastic_round("x", draw)).alias("n")), f"{out_dir}/flows")
    trips = dm.generate_trips(flows.filter("n > 0").join(c.grid, CELL), c.routes, c.grid, seed=seed)
    xml.write_trip_documents(trips, c.routes, f"{out_dir}/documents")
    measured = (_count_targets(c).groupBy(*CELL, "end").agg(F.sum("value").cast("long").alias("measured_total")))
    solved = flows.groupBy(*CELL).agg(
        F.max("objective").alias("min_deficit"), F.coalesce(F.sum(F.nanvl("x", F.lit(0.0))), F.lit(0.0)).alias("flow_total"),
        F.count_if(F.col("route_idx").isNotNull() & F.col("fractional")).alias("fractional"),
        F.coalesce(F.sum(F.when(F.col("route_idx").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("trips"))
    return measured.join(solved, CELL).select(
        *CELL, "end", "measured_total", "min_deficit", "flow_total", "fractional", "trips")


def calibrate_input_routes(spark: SparkSession, data_dir: str, bound: int = 1, penalty: float = 0.0) -> DataFrame:
    """Calibration with each route's input occurrence count as its prior in every cell,
    each flow kept within ``bound`` of its prior."""
    c = CorridorInputs(spark, data_dir)
    priors = c.routes.select("corridor_id", "route_idx", F.col("occurrences").alias("prior"))
    return _calibrate_cells(c, penalty, priors=priors, bound=bound)


def route_sampling_run(spark: SparkSession, data_dir: str, seed: int = 42, ratio_tolerance: float = 1.0,
                       out_dir: str | None = None, flow_style: str | None = None) -> DataFrame:
    """A full sampler run per corridor: sample against all measured inputs, turn ratios
    included, with the demand file's vehicles as cell totals, top up from background
    routes, turn the assignment into trips, and score it. With a ``flow_style``
    (number, probability or poisson) it becomes flows instead.

    Returns the per-cell fit summary. The documents go to ``trips`` or ``flows``, and to
    ``mismatch``, below ``out_dir``, by default a new folder of this job under the
    checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "route_sampling_run")
    c = CorridorInputs(spark, data_dir)
    totals = stored_rows(cell_totals_from_departures(c, read_table(spark, data_dir, "departures")), f"{out_dir}/totals")
    sampled = stored_rows(sp.sample_routes(_problem(c, totals, with_ratios=True), seed, ratio_tolerance=ratio_tolerance),
                          f"{out_dir}/sampled")
    assignment = stored_rows(_top_up(c, sampled, totals, False, seed)[0]
                             .groupBy(*CELL, "route_idx").agg(F.sum("n").alias("n")).join(c.grid.hint("merge"), CELL),
                             f"{out_dir}/assignment")
    assigned = stored_rows(fit.assigned_counts(c.targets, c.incidence, assignment), f"{out_dir}/counts")
    rf = stored_rows(fit.ratio_fit(c.targets, c.incidence, assignment), f"{out_dir}/ratios")
    if flow_style is None:
        xml.write_trip_documents(dm.generate_trips(assignment, c.routes, c.grid, seed=seed), c.routes, f"{out_dir}/trips")
    else:
        flows = dm.generate_flows(assignment, c.grid, flow_style, "", seed)
        xml.write_documents(xml.flow_document_lines(flows, c.routes), "corridor_id", ["begin", "k"], f"{out_dir}/flows")
    xml.write_mismatch_documents(fit.mismatch_rows(assigned, rf)[0], f"{out_dir}/mismatch")
    return fit.interval_fit(assignment, c.targets, fit.location_fit(assigned), rf)


def _scenario_problem(bins: DataFrame, routes: DataFrame, *scenario: Column, how: str = "inner") -> DataFrame:
    """Gap-filled turn counts, their cells keyed by (corridor_id, epoch second), with the
    routes that pass each turn, and the columns of the ``scenario``.

    Routes are matched once, to the turns that routes make; the counts then need
    a single join with those matches. The sampler itself keeps routes through a
    zero count closed.
    """
    turns = (routes.filter("n_edges > 1")
             .select("corridor_id", F.lit("turn").alias("kind"),
                     F.explode(F.expr("transform(sequence(1, n_edges - 1), i -> array(edges[i - 1], edges[i]))")).alias("path"))
             .distinct())
    number = F.dense_rank().over(Window.partitionBy("corridor_id").orderBy("path")).cast("long")
    matches = (rt.match_paths(routes, turns, 0).withColumn("loc", number)
               .join(routes.select("corridor_id", "route_idx", "route_id", "weight"), ["corridor_id", "route_idx"])
               .select("corridor_id", "path", "loc", "route_idx", "route_id", "weight"))
    counts = bins.select("corridor_id", F.col("bin_sec").cast("double").alias("begin"), *scenario,
                         F.array("from_edge", "to_edge").alias("path"), F.col("vehicle_count").cast("double").alias("value"))
    return counts.join(matches, ["corridor_id", "path"], how).drop("path")


def _scenario_trips(bins: DataFrame, scenario: list[str], routes: DataFrame, seed: int, prefix: str = "") -> DataFrame:
    """Sample the cells of gap-filled turn counts and emit their trips, with begin and
    depart relative to their ``scenario``.

    trip_id = prefix + int(begin) + '_' + seq, the middle part left out for scenarios
    of one cell.
    """
    single = F.max("begin").over(Window.partitionBy(*scenario)) == 0
    problem = _scenario_problem(bins, routes, (F.col("bin_sec") - F.col("begin")).cast("double").alias("origin"),
                                single.alias("single_cell"))
    return (sp.sample_trips(problem, BIN_SECONDS, seed)
            .withColumn("trip_id", demand_id(prefix, "begin", "seq", "single_cell")))


def ratio_demand_run(spark: SparkSession, data_dir: str, total: int = 10000, ratio_total: float = 1.0,
                     tolerance: float = 1.0, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """``total`` vehicles for each corridor from turn ratios alone, where there are no counts.

    Vehicles go at random onto routes that pass ratio paths, as long as every path
    on the way stays within ``tolerance`` of its share of its siblings (the paths
    that start on the same edge). Routes that pass none fill what is then missing.
    A ratio is the sum of a path's values over all intervals, divided by
    ``ratio_total``; a ratio of 0 closes its path.

    Gives one row for each ratio path with its target and achieved share. One
    demand document per corridor, departures spread over the time of its ratio
    intervals, goes to ``documents`` below ``out_dir``, by default a new folder of
    this job under the checkpoint folder.
    """
    ship_package(spark)
    out_dir = out_dir or output_folder(spark, "ratio_demand_run")
    intervals = read_table(spark, data_dir, "count_intervals").filter(F.col("file_kind") == "ratio")
    whole = intervals.groupBy("corridor_id").agg(F.min(to_seconds("begin")).alias("begin"), F.max(to_seconds("end")).alias("end"))
    ratios = (ob.turn_observations(intervals)[0].groupBy("corridor_id", "kind", "path")
              .agg((F.sum("value") / ratio_total).alias("value")))
    targets = stored_rows(ratios.join(whole, "corridor_id"), f"{out_dir}/targets")
    routes = stored_rows(rt.route_catalog(read_table(spark, data_dir, "route_candidates")), f"{out_dir}/routes")
    inc = stored_rows(rt.match_paths(routes, targets.select("corridor_id", "kind", "path")), f"{out_dir}/matches")
    cells = targets.select(*CELL, "end").distinct()
    totals = cells.select(*CELL, F.lit(total).cast("long").alias("total"))

    problem = sp.sampling_problem(targets, inc, rt.eligible_routes(targets, inc), routes, totals)
    sampled = stored_rows(sp.sample_routes(problem, seed, ratio_tolerance=tolerance), f"{out_dir}/sampled")
    filled = _fill_up(rt.background_routes(cells, routes, targets, inc), sampled, totals, False, seed)[0]
    assignment = stored_rows(filled.join(cells, CELL), f"{out_dir}/assignment")
    xml.write_trip_documents(dm.generate_trips(assignment, routes, cells, seed=seed), routes, f"{out_dir}/documents")

    passing = (assignment.join(inc, ["corridor_id", "route_idx"]).groupBy("corridor_id", "path")
               .agg(F.sum("n").alias("passing")))
    trips = assignment.groupBy("corridor_id").agg(F.sum("n").alias("made"))
    siblings = Window.partitionBy("corridor_id", F.col("path")[0])
    none = F.lit(0).cast("long")
    return (targets.join(passing, ["corridor_id", "path"], "left").join(trips, "corridor_id", "left")
            .withColumn("assigned", F.coalesce("passing", none))
            .withColumn("sibling_total", F.sum("assigned").over(siblings))
            .select("corridor_id", "path", F.col("value").alias("target"), "assigned", "sibling_total",
                    F.when(F.col("sibling_total") > 0, F.col("assigned") / F.col("sibling_total")).otherwise(0.0).alias("share"),
                    F.coalesce("made", none).alias("trips")))


def scenario_trips(spark: SparkSession, data_dir: str, corridor: str = DEFAULT_CORRIDOR,
                   start: str = DEFAULT_START, end: str = DEFAULT_END, seed: int = 42,
                   prefix: str = "", tz: str = LOCAL_TZ, out_dir: str | None = None) -> DataFrame:
    """End to end: a corridor's readings in a window become gap-filled 15-minute turn
    counts, then trips sampled on the corridor's candidate routes, with begin and
    depart in seconds from the window's first bin.

    The demand document goes to ``documents`` below ``out_dir``, by default a new folder
    of this job under the checkpoint folder.
    """
    ship_package(spark)
    out_dir = out_dir or output_folder(spark, "scenario_trips")
    bins = corridor_intervals(spark, data_dir, corridor, start, end, tz)
    routes = rt.route_catalog(read_table(spark, data_dir, "route_candidates")
                              .filter(F.col("corridor_id") == corridor))
    trips = _scenario_trips(bins, ["corridor_id"], routes, seed, prefix)
    out = stored_rows(trips.select("corridor_id", "begin", "trip_id", "seq", "depart", "route_idx", "route_id"),
                      f"{out_dir}/rows")
    xml.write_trip_documents(out, routes, f"{out_dir}/documents")
    return out


def daily_scenario_trips(spark: SparkSession, data_dir: str, seed: int = 42, tz: str = LOCAL_TZ) -> DataFrame:
    """Trips for every corridor and local day at once, each day an independent scenario.

    Cells are keyed by (corridor, epoch second of the bin), so route matching
    happens once per corridor and all days' cells are sampled in one pass
    across the cluster. Each cell's trips are emitted and numbered where the
    cell is solved; no join or shuffle follows, so the largest table of the job
    never moves.
    """
    ship_package(spark)
    routes = rt.route_catalog(read_table(spark, data_dir, "route_candidates"))
    trips = _scenario_trips(daily_filled_bins(spark, data_dir, tz), ["corridor_id", "local_date"], routes, seed)
    return trips.select("corridor_id", local_date(F.timestamp_seconds("start"), tz).alias("local_date"),
                        "begin", "trip_id", "seq", "depart", "route_idx", "route_id")


def daily_scenario_fit(spark: SparkSession, data_dir: str, seed: int = 42, tz: str = LOCAL_TZ,
                       geh_ok_limit: float = 5.0) -> DataFrame:
    """Sample and score every corridor's every local day, to find the days whose counts
    the candidate routes cannot reproduce.

    ``unreachable_total`` is the part of the measured vehicles at turns that no open
    route passes in their interval; ``achieved_total`` adds up the sampled vehicles
    passing each turn.
    """
    ship_package(spark)
    routes = rt.route_catalog(read_table(spark, data_dir, "route_candidates"))
    # A turn that no route passes stays, without a route.
    problem = (_scenario_problem(daily_filled_bins(spark, data_dir, tz), routes, how="left").drop("route_id")
               .fillna({"route_idx": -1, "loc": -1, "weight": 0.0}))
    none = F.lit(0).cast("long")
    value, assigned = F.col("value").cast("long"), F.coalesce("assigned", none)
    hourly = 3600 // BIN_SECONDS
    return (sp.sample_fit(problem, seed)
            .groupBy("corridor_id", local_date(F.timestamp_seconds("begin"), tz).alias("local_date")).agg(
                F.sum(F.greatest(value, none)).alias("measured_total"),
                F.sum(F.when(F.col("assigned").isNull() & (value > 0), value).otherwise(none)).alias("unreachable_total"),
                F.sum("trips").alias("trips"), F.sum(assigned).alias("achieved_total"),
                (F.avg((geh(value * hourly, assigned * hourly) < geh_ok_limit).cast("int")) * 100).alias("pct_geh_ok")))
