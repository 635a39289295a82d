import os

import pytest

from tests.compare import assert_same, duck
from turnflow.plans import observations
from turnflow.plans.sqltext import reference_sql

JOBS = ["turn_observations", "edge_observations", "od_observations", "zone_edges", "interval_grid",
        "rebinned_targets", "total_split", "departure_totals", "ratio_sibling_check"]


def test_rebin_truncates_each_record(spark):
    from turnflow.operators.observations import rebin
    obs = spark.createDataFrame(
        [("c", "f", "turn", 0.0, 900.0, ["a", "b"], 10.0), ("c", "f", "turn", 900.0, 1800.0, ["a", "b"], 7.0)],
        "corridor_id string, file_name string, kind string, begin double, end double, path array<string>, value double")
    spec = spark.createDataFrame([("c", 0.0, 1800.0, 600.0, 3)],
                                 "corridor_id string, grid_begin double, grid_end double, step double, n_cells long")
    got = sorted((r.begin, r.value) for r in rebin(obs, spec).collect())
    assert got == [(0.0, 6.0), (600.0, 5.0), (1200.0, 4.0)]


def test_grid_last_cell_not_clipped(spark):
    from turnflow.operators.observations import interval_grid
    iv = spark.createDataFrame([("c", "0", "600"), ("c", "0:0:400", "1000")],
                               "corridor_id string, begin string, end string")
    got = sorted((r.begin, r.end) for r in interval_grid(iv).collect())
    assert got == [(0.0, 600.0), (600.0, 1200.0)]


def test_non_numeric_measure_fails(spark):
    from turnflow.operators.observations import turn_observations
    iv = spark.createDataFrame(
        [("f", "c", "turn", None, "0", "900", [("a", "b", None, "many", None)], None, None)],
        "file_name string, corridor_id string, file_kind string, interval_id string, begin string, end string,"
        " edge_relations array<struct<from_edge:string,to_edge:string,via:string,count:string,probability:string>>,"
        " edges array<struct<edge_id:string,entered:string,departed:string,arrived:string>>,"
        " taz_relations array<struct<from_zone:string,to_zone:string,count:string>>")
    with pytest.raises(Exception):
        turn_observations(iv)[0].collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_observation_report_matches_reference_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(observations.observation_report(spark, data_dir), duck(data_dir),
                reference_sql("observation_report"))
