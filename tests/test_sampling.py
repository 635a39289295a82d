import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from turnflow.plans import sampling
from turnflow.plans.routes import CorridorInputs


@pytest.fixture(scope="module")
def inputs(spark):
    return CorridorInputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _check_laws(c, assignment, weighted):
    counts = c.targets.filter(F.col("kind") != "ratio")
    eligible = sampling._eligible_counts(c)
    assert assignment.join(eligible, ["corridor_id", "begin", "route_idx"], "left_anti").count() == 0
    used = (counts.join(c.incidence, ["corridor_id", "kind", "path"])
            .join(assignment, ["corridor_id", "begin", "route_idx"], "left")
            .groupBy("corridor_id", "begin", "kind", "path", "value")
            .agg(F.sum(F.coalesce("n", F.lit(0))).alias("used")))
    assert used.filter(F.col("used") > F.col("value")).count() == 0
    full = used.filter(F.col("used") == F.col("value"))
    blocked = (counts.join(full.select("corridor_id", "begin", "kind", "path"), ["corridor_id", "begin", "kind", "path"])
               .join(c.incidence, ["corridor_id", "kind", "path"])
               .select("corridor_id", "begin", "route_idx").distinct())
    open_left = eligible
    if weighted:
        open_left = open_left.join(c.routes.filter(F.col("weight") > 0).select("corridor_id", "route_idx"),
                                   ["corridor_id", "route_idx"])
    assert open_left.join(blocked, ["corridor_id", "begin", "route_idx"], "left_anti").count() == 0


def _one_at_a_time(cell, rng, weighted):
    """Brute-force reference: one vehicle per step, open sets recomputed each time."""
    rem = cell.value.copy()
    n = np.zeros(len(cell.routes), dtype=int)
    while True:
        open_route = np.array([np.all(rem[ls] > 0) for ls in cell.route_locs])
        open_loc = np.array([rem[j] > 0 and open_route[cell.loc_routes[j]].any() for j in range(len(cell.locs))])
        if weighted:
            cand = np.flatnonzero(open_route & (cell.weight > 0))
            if cand.size == 0:
                break
            r = rng.choice(cand, p=cell.weight[cand] / cell.weight[cand].sum())
        else:
            ol = np.flatnonzero(open_loc)
            if ol.size == 0:
                break
            j = rng.choice(ol)
            through = [i for i in cell.loc_routes[j] if open_route[i]]
            r = rng.choice(through)
        n[r] += 1
        rem[cell.route_locs[r]] -= 1
    return n


def _ratios_one_at_a_time(cell, rng, tolerance):
    """One vehicle per step, with every location's remaining capacity kept up by hand."""
    room, held, n = cell.value.copy(), np.zeros(len(cell.locs)), np.zeros(len(cell.routes), dtype=int)
    while cell.total is None or n.sum() < cell.total:
        open_route = [np.all(room[ls] > 0) for ls in cell.route_locs]
        open_loc = [j for j in range(len(cell.locs)) if room[j] > 0 and any(open_route[i] for i in cell.loc_routes[j])]
        if not open_loc or (cell.total is None and cell.is_ratio[open_loc].all()):
            break
        r = rng.choice([i for i in cell.loc_routes[rng.choice(open_loc)] if open_route[i]])
        n[r] += 1
        room[cell.route_locs[r]] -= 1
        held[cell.route_locs[r]] += 1
        for group in {cell.sibling[j] for j in cell.route_locs[r] if cell.is_ratio[j]}:
            siblings = np.flatnonzero(cell.sibling == group)
            permitted = held[siblings].sum() * cell.value[siblings] + tolerance
            room[siblings] = np.where(permitted > held[siblings], permitted - held[siblings], room[siblings])
    return n


RATIO_ROUTES = [(0, "r1", "ratio", 0.6, "e", 1.0), (0, "A", "turn", 14.0, None, 1.0), (1, "r2", "ratio", 0.4, "e", 1.0),
                (1, "B", "turn", 9.0, None, 1.0), (2, "r1", "ratio", 0.6, "e", 1.0), (2, "B", "turn", 9.0, None, 1.0),
                (3, "s1", "ratio", 1.0, "f", 1.0), (3, "A", "turn", 14.0, None, 1.0), (3, "r2", "ratio", 0.4, "e", 1.0)]


def test_attach_stops_picks_an_input_list(spark, inputs):
    from turnflow.operators import demand as dm
    from turnflow.plans.demand import DemandInputs
    d = DemandInputs(spark, inputs.data_dir)
    picked = dm.attach_stops(d.assignment, d.routes).join(
        d.routes.select("corridor_id", "route_idx", "stop_lists"), ["corridor_id", "route_idx"])
    for r in picked.collect():
        if r.stops is None:
            assert not r.stop_lists
        else:
            assert r.stops in r.stop_lists


def test_calibration_objective_covers_whole_cell(spark, inputs):
    from pyspark.sql import functions as F
    out = sampling.calibrate_counts(spark, inputs.data_dir)
    per_cell = out.groupBy("corridor_id", "begin").agg(F.min("objective").alias("o"), F.max("objective").alias("p"),
                                                      F.sum(F.coalesce("x", F.lit(0.0))).alias("flow"))
    counts = inputs.targets.filter(F.col("kind") != "ratio")
    cells = counts.groupBy("corridor_id", "begin").agg(F.sum("value").alias("total"))
    joined = cells.join(per_cell, ["corridor_id", "begin"], "left").collect()
    assert all(r.o is not None for r in joined), "every cell gets a row"
    for r in joined:
        assert r.o == r.p
        # Objective = total measured minus vehicles counted at the locations they pass, never below 0.
        assert -1e-6 <= r.o <= r.total + 1e-6


def test_calibration_objective_equals_unmet_counts(spark, inputs):
    from pyspark.sql import functions as F
    out = sampling.calibrate_counts(spark, inputs.data_dir)
    counts = inputs.targets.filter(F.col("kind") != "ratio")
    passes = (counts.join(inputs.incidence, ["corridor_id", "kind", "path"])
              .groupBy("corridor_id", "begin", "route_idx").agg(F.count(F.lit(1)).alias("k")))
    served = (out.filter(F.col("route_idx").isNotNull()).join(passes, ["corridor_id", "begin", "route_idx"])
              .groupBy("corridor_id", "begin").agg(F.sum(F.col("x") * F.col("k")).alias("served")))
    totals = counts.groupBy("corridor_id", "begin").agg(F.sum("value").alias("total"))
    objective = out.groupBy("corridor_id", "begin").agg(F.first("objective").alias("objective"))
    rows = totals.join(objective, ["corridor_id", "begin"]).join(served, ["corridor_id", "begin"], "left").collect()
    assert rows
    for r in rows:
        assert r.objective == pytest.approx(r.total - (r.served or 0.0), abs=1e-6)


def test_every_cell_has_a_vehicle_total(spark, sf001):
    from turnflow.plans.routes import CorridorInputs
    from turnflow.plans.sampling import cell_totals_from_departures, top_up_background, top_up_shortfall
    from turnflow.sources.tables import read_table

    c = CorridorInputs(spark, sf001)
    totals = {(r["corridor_id"], r["begin"]): r["total"]
              for r in cell_totals_from_departures(c, read_table(spark, sf001, "departures")).collect()}
    assert len(totals) == c.grid.count() and 0 in totals.values()
    reached = dict.fromkeys(totals, 0)
    for r in top_up_background(spark, sf001).collect():
        reached[r["corridor_id"], r["begin"]] += r["n"]
    for r in top_up_shortfall(spark, sf001).collect():
        reached[r["corridor_id"], r["begin"]] += r["shortfall"]
    assert reached == totals
