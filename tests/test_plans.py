"""Plan checks: no job plans a cartesian product or nested-loop join, and no job
runs row-at-a-time Python; Python appears only in the grouped per-cell calls."""

import os

import pytest

from turnflow.plans import demand, exports, observations, routes, sampling, signals, volumes

JOBS = [
    (volumes, n) for n in (
        "load_sites", "citywide_movement_bins", "movement_volume_intervals", "daily_scenario_intervals",
        "gap_fill_report", "edge_counts_from_counts", "turn_ratios_from_counts", "daily_site_totals",
        "daily_totals_by_day_type", "hourly_site_volumes", "scenario_coverage", "time_of_day_volumes",
        "time_of_day_profile", "feed_quality_daily", "volume_percentiles_approx")
] + [
    (observations, n) for n in (
        "turn_observations", "edge_observations", "od_observations", "zone_edges", "interval_grid",
        "rebinned_targets", "total_split", "departure_totals", "ratio_sibling_check", "observation_report")
] + [
    (routes, n) for n in (
        "route_catalog", "route_turn_matches", "route_endpoint_matches", "route_zone_matches", "route_usage",
        "eligible_routes", "od_restricted_routes", "background_routes", "unserved_locations", "route_histograms")
] + [
    (demand, n) for n in (
        "demand_assignment", "demand_assignment_rejects", "route_counts", "generate_trips", "generate_flows",
        "route_distributions", "attach_stops", "assigned_counts", "location_fit", "ratio_fit", "interval_fit",
        "run_summary", "fit_threshold_sweep", "mismatch_report", "demand_fit_report")
] + [
    (signals, n) for n in ("signal_phase_table", "signal_schedule_ranges", "signal_plan_at_counts",
                           "active_plan_volumes")
] + [
    (sampling, n) for n in ("sample_routes_uniform", "sample_routes_weighted", "sample_routes_with_ratios",
                            "top_up_background", "calibrate_counts", "calibrate_input_routes",
                            "route_sampling_run", "scenario_trips", "daily_scenario_trips")
] + [(exports, n) for n in ("trip_file_export", "flow_file_export")]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_cross_join_or_row_python(spark, module, name):
    df = getattr(module, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"
