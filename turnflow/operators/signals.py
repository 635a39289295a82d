"""Signal timing programs and daily switch schedules as tables.

Schedules are short arrays (a few switches per day), so looking up the
program in force is an array expression evaluated next to each count bin
after a broadcast of the schedule, an as-of join without any range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parameter keys that state a program's cycle length, by controller type.
CYCLE_KEYS = ("cycleTime", "total-cycle-length")


def phase_table(programs: DataFrame) -> DataFrame:
    """One row per phase with its timing bounds, the program's cycle (sum of phase
    durations) and the cycle stated in the program's parameters, if any."""
    cycle = F.aggregate("phases", F.lit(0.0),
                        lambda acc, p: acc + F.coalesce(p["duration"], F.lit(0.0)))
    param = F.filter("params", lambda kv: kv["key"].isin(*CYCLE_KEYS))
    cycle_param = F.when(F.size(param) > 0, F.expr("try_cast(element_at(filter(params, kv -> kv.key IN "
                                                   "('cycleTime', 'total-cycle-length')), 1).value AS DOUBLE)"))
    return (programs.select("junction_id", "controller", "program_id", "offset",
                            F.posexplode("phases").alias("phase_idx", "p"),
                            cycle.alias("cycle"), cycle_param.alias("cycle_param"))
            .select("junction_id", "controller", "program_id", "offset",
                    F.col("phase_idx").cast("int").alias("phase_idx"),
                    *[F.col(f"p.{c}").alias(c) for c in
                      ("state", "duration", "min_dur", "max_dur", "vehext", "yellow", "red", "name")],
                    "cycle", "cycle_param"))


def sorted_switches(col: str = "switches"):
    """Switches sorted by time; equal times keep list order."""
    indexed = F.transform(col, lambda s, i: F.struct(s["time"].alias("time"), i.alias("idx"),
                                                     s["to"].alias("to")))
    return F.array_sort(indexed)


def schedule_ranges(schedules: DataFrame, bindings: DataFrame) -> DataFrame:
    """Ranges of the day with the program in force: [0, t1) runs the start program,
    [ti, ti+1) the program of switch i, the last runs to the period; empty ranges
    are left out. Each range is bound to every junction following the schedule."""
    s = sorted_switches()
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(s, lambda x: x["time"]))
    ends = F.concat(F.transform(s, lambda x: x["time"]), F.array(F.col("period")))
    progs = F.concat(F.array(F.col("start_prog")), F.transform(s, lambda x: x["to"]))
    ranges = F.arrays_zip(starts.alias("from_second"), ends.alias("to_second"), progs.alias("program"))
    flat = (schedules.select("schedule_id", F.explode(ranges).alias("r"))
            .select("schedule_id", "r.from_second", "r.to_second", "r.program")
            .filter(F.col("to_second") > F.col("from_second")))
    return (flat.join(bindings.select("schedule_id", "junction_id"), "schedule_id", "left")
            .select("schedule_id", "junction_id", "from_second", "to_second", "program"))


def program_at(local_second, switches: str = "switches", start_prog: str = "start_prog"):
    """The program in force at ``local_second``: the switch with the largest time at or
    before it (equal times: the later in the list), else the start program."""
    cand = F.filter(F.transform(switches, lambda s, i: F.struct(s["time"].alias("time"), i.alias("idx"),
                                                                s["to"].alias("to"))),
                    lambda s: s["time"] <= local_second)
    best = F.array_max(cand)
    return F.when(F.size(cand) > 0, best["to"]).otherwise(F.col(start_prog))
