"""Measurement files to flat observations, the solving grid and rebinned targets.

An observation is (corridor_id, file_name, kind, begin, end, path, value) where
``kind`` is one of turn, ratio, edge, depart, arrival, od or zone_od and
``path`` is the edge (or zone) sequence the measure refers to. The same path
under two kinds stays two locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnflow.functions import edge_list, to_seconds

OBS_COLS = ["corridor_id", "file_name", "kind", "begin", "end", "path", "value"]
REPORT_COLS = ["corridor_id", "file_name", "begin", "end", "kind", "path", "problem"]


def _timed(intervals: DataFrame) -> DataFrame:
    return (intervals.withColumn("begin", to_seconds("begin"))
            .withColumn("end", to_seconds("end")))


def _split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with a measure become observations (the text must be a number);
    records without one go to the report."""
    good = (records.filter(F.col("_measure").isNotNull())
            .withColumn("value", F.col("_measure").cast("double"))
            .select(*OBS_COLS))
    missing = (records.filter(F.col("_measure").isNull())
               .withColumn("problem", F.lit("missing measure"))
               .select(*REPORT_COLS))
    return good, missing


def turn_observations(intervals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn counts (``count`` of turn files) and turn ratios (``probability`` of
    ratio files). path = [from, the edges of via, to].

    Returns (observations, report); the report lists records missing their
    measure and intervals without records.
    """
    src = _timed(intervals.filter(F.col("file_kind").isin("turn", "ratio")))
    kind = F.when(F.col("file_kind") == "turn", F.lit("turn")).otherwise(F.lit("ratio"))
    rec = (src.select("corridor_id", "file_name", "begin", "end", kind.alias("kind"),
                      F.explode("edge_relations").alias("r"))
           .select("corridor_id", "file_name", "begin", "end", "kind",
                   F.concat(F.array("r.from_edge"), F.coalesce(edge_list("r.via"), F.array().cast("array<string>")),
                            F.array("r.to_edge")).alias("path"),
                   F.when(F.col("kind") == "turn", F.col("r.count"))
                    .otherwise(F.col("r.probability")).alias("_measure")))
    good, missing = _split(rec)
    empty = (src.filter(F.coalesce(F.size("edge_relations"), F.lit(-1)) <= 0)
             .select("corridor_id", "file_name", "begin", "end", kind.alias("kind"),
                     F.lit(None).cast("array<string>").alias("path"),
                     F.lit("interval without records").alias("problem")))
    return good, missing.unionByName(empty)


EDGE_MEASURES = {"entered": "edge", "departed": "depart", "arrived": "arrival"}


def edge_observations(intervals: DataFrame, measures=tuple(EDGE_MEASURES)) -> tuple[DataFrame, DataFrame]:
    """Edge counts: up to three observations per edge element, passing (entered,
    kind edge), starting (departed, kind depart) and ending (arrived, kind arrival).
    A measure left out of ``measures`` gives neither observations nor reports."""
    src = _timed(intervals.filter(F.col("file_kind") == "edgedata"))
    records = F.array(*(F.struct(F.lit(EDGE_MEASURES[m]).alias("kind"), F.col(f"e.{m}").alias("m")) for m in measures))
    rec = (src.select("corridor_id", "file_name", "begin", "end", F.explode("edges").alias("e"))
           .select("corridor_id", "file_name", "begin", "end",
                   F.array("e.edge_id").alias("path"), F.explode(records).alias("x"))
           .select("corridor_id", "file_name", "begin", "end", F.col("x.kind").alias("kind"),
                   "path", F.col("x.m").alias("_measure")))
    return _split(rec)


def od_observations(intervals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """OD counts: zone pairs (kind zone_od) and edge pairs (kind od, via ignored)."""
    src = _timed(intervals.filter(F.col("file_kind") == "od"))
    zones = (src.select("corridor_id", "file_name", "begin", "end", F.explode("taz_relations").alias("z"))
             .select("corridor_id", "file_name", "begin", "end", F.lit("zone_od").alias("kind"),
                     F.array("z.from_zone", "z.to_zone").alias("path"), F.col("z.count").alias("_measure")))
    edges = (src.select("corridor_id", "file_name", "begin", "end", F.explode("edge_relations").alias("r"))
             .select("corridor_id", "file_name", "begin", "end", F.lit("od").alias("kind"),
                     F.array("r.from_edge", "r.to_edge").alias("path"), F.col("r.count").alias("_measure")))
    return _split(zones.unionByName(edges))


def all_observations(intervals: DataFrame, edge_measures=tuple(EDGE_MEASURES)) -> DataFrame:
    """The bag union of every observation kind."""
    t, _ = turn_observations(intervals)
    e, _ = edge_observations(intervals, edge_measures)
    o, _ = od_observations(intervals)
    return t.unionByName(e).unionByName(o)


def grid_spec(intervals: DataFrame, width: float | None = None, begin: float | None = None,
              end: float | None = None) -> DataFrame:
    """Per corridor: grid_begin (``begin``, or else the smallest begin), grid_end
    (``end``, or else the largest end), step (``width``, or else the shortest
    interval) and the number of cells. A step that is not positive is an
    error; a corridor whose grid ends before it begins has no cells."""
    t = _timed(intervals)
    spec = (t.groupBy("corridor_id")
            .agg(F.min("begin").alias("grid_begin") if begin is None else F.lit(float(begin)).alias("grid_begin"),
                 F.max("end").alias("grid_end") if end is None else F.lit(float(end)).alias("grid_end"),
                 (F.min(F.col("end") - F.col("begin")) if width is None else F.lit(float(width))).alias("step")))
    step = F.when(F.col("step") > 0, F.col("step")).otherwise(
        F.raise_error(F.concat(F.lit("interval grid of corridor "), F.col("corridor_id"),
                               F.lit(" has no positive step"))).cast("double"))
    return (spec.withColumn("step", step)
            .withColumn("n_cells", F.greatest(F.lit(0), F.ceil((F.col("grid_end") - F.col("grid_begin")) / F.col("step")))))


def interval_grid(intervals: DataFrame, width: float | None = None, begin: float | None = None,
                  end: float | None = None) -> DataFrame:
    """Cells [grid_begin + k step, grid_begin + (k + 1) step) while the cell's begin
    is below grid_end; the last cell is not clipped."""
    return (grid_spec(intervals, width, begin, end)
            .filter("n_cells > 0")
            .withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_cells") - 1)))
            .select("corridor_id",
                    (F.col("grid_begin") + F.col("k") * F.col("step")).alias("begin"),
                    (F.col("grid_begin") + (F.col("k") + 1) * F.col("step")).alias("end")))


def rebin(observations: DataFrame, spec: DataFrame) -> DataFrame:
    """Interval-overlap join of observations onto the grid.

    Each non-ratio record [ib, ie) is expanded only to the cells it overlaps
    (an index range computed from the grid step), so the join is an equi-join
    on the cell index instead of a comparison of every record with every cell.
    A record adds floor(value x share) to each cell, truncated record by record.
    Ratios ignore time: their sums over the whole range go to every cell.
    """
    cnt = observations.filter(F.col("kind") != "ratio").filter(F.col("end") > F.col("begin"))
    g = spec.filter("n_cells > 0").select("corridor_id", "grid_begin", "step", "n_cells")
    first = F.greatest(F.lit(0).cast("long"),
                       F.floor((F.col("begin") - F.col("grid_begin")) / F.col("step")))
    last = F.least(F.col("n_cells") - 1,
                   F.ceil((F.col("end") - F.col("grid_begin")) / F.col("step")) - 1)
    cells = (cnt.join(g, "corridor_id")
             .filter(last >= first)
             .withColumn("k", F.explode(F.sequence(first, last)))
             .withColumn("cb", F.col("grid_begin") + F.col("k") * F.col("step"))
             .withColumn("ce", F.col("grid_begin") + (F.col("k") + 1) * F.col("step"))
             .withColumn("share", (F.least("ce", "end") - F.greatest("cb", "begin"))
                         / (F.col("end") - F.col("begin")))
             .filter(F.col("share") > 0)
             .groupBy("corridor_id", "cb", "ce", "kind", "path")
             .agg(F.sum(F.floor(F.col("value") * F.col("share")).cast("double")).alias("value"))
             .select("corridor_id", F.col("cb").alias("begin"), F.col("ce").alias("end"),
                     "kind", "path", "value"))
    ratio_sums = (observations.filter(F.col("kind") == "ratio")
                  .groupBy("corridor_id", "path").agg(F.sum("value").alias("value")))
    grid = (g.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_cells") - 1)))
            .select("corridor_id", (F.col("grid_begin") + F.col("k") * F.col("step")).alias("begin"),
                    (F.col("grid_begin") + (F.col("k") + 1) * F.col("step")).alias("end")))
    # Both sides grow with the input, so neither is sent to every executor.
    ratios = (grid.hint("merge").join(ratio_sums, "corridor_id")
              .select("corridor_id", "begin", "end", F.lit("ratio").alias("kind"), "path", "value"))
    return cells.unionByName(ratios)


def split_total(targets: DataFrame, total: int | DataFrame) -> DataFrame:
    """Split ``total`` vehicles over each corridor's cells in proportion to the values
    measured there (ratios included), every share rounded up.

    ``total`` is one number for all corridors or a table (corridor_id, total); a
    corridor missing from the table gets no rows.

    The quotient is a whole-number division and the remainder decides on rounding
    up, so no share is off by a rounded quotient. Values count to six decimals.
    Corridors whose values sum to 0 get no rows.
    """
    exact = "decimal(27,6)"
    w = targets.groupBy("corridor_id", "begin", "end").agg(F.sum(F.col("value").cast("decimal(17,6)")).cast(exact).alias("w"))
    whole = w.groupBy("corridor_id").agg(F.sum("w").cast(exact).alias("whole")).filter(F.col("whole") > 0)
    w = w.withColumn("total", F.lit(total)) if isinstance(total, int) else w.join(total.select("corridor_id", "total"), "corridor_id")
    wanted = F.col("w") * F.col("total").cast("decimal(10,0)")
    return (w.join(whole, "corridor_id").withColumn("wanted", wanted)
            .withColumn("quotient", F.expr("wanted div whole"))
            .select("corridor_id", "begin", "end",
                    (F.col("quotient") + (F.col("wanted") > F.col("quotient").cast("decimal(10,0)") * F.col("whole"))
                     .cast("long")).alias("share")))


def cell_totals(targets: DataFrame, grid: DataFrame, total: int | list[int] | DataFrame) -> DataFrame:
    """Vehicle totals of the grid's cells: corridor_id, begin, total.

    One number, or a table (corridor_id, total), is split over the cells of each
    corridor in proportion to what was measured. A list has one total for each cell
    in time order, the same for every corridor, and it is an error if a corridor has
    another number of cells. A table (corridor_id, begin, total) is used as given.
    """
    if isinstance(total, list):
        cells = Window.partitionBy("corridor_id")
        nth, n = F.row_number().over(cells.orderBy("begin")), F.count("*").over(cells)
        wrong = F.concat(F.lit(f"{len(total)} vehicle totals are given, but corridor "), F.col("corridor_id"), F.lit(" has "), n.cast("string"), F.lit(" cells"))
        values = F.array(*(F.lit(t).cast("long") for t in total))
        return grid.select("corridor_id", "begin", F.when(n == len(total), F.get(values, nth - 1))
                           .otherwise(F.raise_error(wrong).cast("long")).alias("total"))
    if isinstance(total, DataFrame) and "begin" in total.columns:
        return total.select("corridor_id", F.col("begin").cast("double").alias("begin"), F.col("total").cast("long").alias("total"))
    return split_total(targets, total).select("corridor_id", "begin", F.col("share").alias("total"))


def zone_edges(zones: DataFrame) -> DataFrame:
    """Zone memberships: ``edges`` are origins and destinations, ``sources``
    origins, ``sinks`` destinations; one row per distinct (zone_id, role, edge)."""
    both = edge_list("edges")
    members = F.concat(
        F.transform(F.coalesce(both, F.array().cast("array<string>")),
                    lambda e: F.struct(F.lit("origin").alias("role"), e.alias("edge"))),
        F.transform(F.coalesce(both, F.array().cast("array<string>")),
                    lambda e: F.struct(F.lit("destination").alias("role"), e.alias("edge"))),
        F.transform(F.coalesce(F.col("sources"), F.array().cast("array<string>")),
                    lambda e: F.struct(F.lit("origin").alias("role"), e.alias("edge"))),
        F.transform(F.coalesce(F.col("sinks"), F.array().cast("array<string>")),
                    lambda e: F.struct(F.lit("destination").alias("role"), e.alias("edge"))),
    )
    return (zones.select("zone_id", "corridor_id", F.explode(members).alias("m"))
            .select("zone_id", "corridor_id", F.col("m.role").alias("role"), F.col("m.edge").alias("edge"))
            .filter(F.col("edge").isNotNull())
            .dropDuplicates(["zone_id", "role", "edge"]))
