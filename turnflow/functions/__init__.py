"""Column expressions shared by the operators. All are built-in Spark expressions
(no Python UDFs), so they stay inside whole-stage code generation."""

from turnflow.functions.timefn import (
    bin_seconds, bin_start, fractional_hour, interval_label, local_date, local_hour,
    local_micros, local_time_micros, utc_date,
)
from turnflow.functions.values import (
    demand_id, edge_list, geh, overlap_fraction, stochastic_round, to_seconds, uniform_draw,
)

__all__ = [
    "bin_seconds", "bin_start", "fractional_hour", "interval_label", "local_date", "local_hour",
    "local_micros", "local_time_micros", "utc_date", "demand_id", "edge_list", "geh",
    "overlap_fraction", "stochastic_round", "to_seconds", "uniform_draw",
]
