import os

import pytest

from tests.compare import duck
from turnflow.plans import volumes

JOBS = [
    "load_sites", "citywide_movement_bins", "movement_volume_intervals", "daily_scenario_intervals",
    "gap_fill_report", "edge_counts_from_counts", "turn_ratios_from_counts", "daily_site_totals",
    "daily_totals_by_day_type", "hourly_site_volumes", "scenario_coverage", "time_of_day_volumes",
    "time_of_day_profile", "feed_quality_daily", "typical_day_intervals",
]


def test_percentiles_within_rank_tolerance(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {(r.code, r.local_hour): r for r in volumes.volume_percentiles_approx(spark, data_dir).collect()}
    con = duck(data_dir)
    bins = con.execute("""
        SELECT s.code, CAST(hour(timezone('America/Chicago', to_timestamp(b))) AS INTEGER) AS h, v FROM (
          SELECT t.intersection_id, CAST(floor(epoch_us(t.data_update_time) / 900000000) AS BIGINT) * 900 AS b,
                 sum(coalesce(t.vehicle_count, 0)) AS v
          FROM turn_counts t GROUP BY ALL) x JOIN sites s ON s.id = x.intersection_id""").fetchall()
    groups = {}
    for code, h, v in bins:
        groups.setdefault((code, h), []).append(v)
    assert set(groups) == set(got)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = got[key]
        assert r.n_bins == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            lo = vals.index(value)
            hi = n - 1 - vals[::-1].index(value)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (key, q, value)
