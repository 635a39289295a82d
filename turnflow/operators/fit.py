"""Fit scoring: assigned against measured counts per cell and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnflow.functions import geh
from turnflow.operators.routes import location_bits

CELL = ["corridor_id", "begin"]
LOCATION = ["corridor_id", "kind", "path"]


def assigned_through(locations: DataFrame, inc: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per cell location, the vehicles of the cell's assignment whose routes pass it.

    A cell's locations and its used routes, with the bitmaps of the locations they
    pass, meet as one row each; the sums are then made inside that row.
    """
    numbers, bits = location_bits(inc)
    places = (locations.join(numbers, LOCATION, "left").groupBy(*CELL)
              .agg(F.collect_list(F.struct("bit", F.struct(*locations.columns).alias("row"))).alias("places")))
    used = (assignment.join(bits, ["corridor_id", "route_idx"]).groupBy(*CELL)
            .agg(F.collect_list(F.struct("n", "bits")).alias("used")).hint("merge"))
    passing = F.expr("""transform(places, p -> struct(p.row as row, aggregate(coalesce(used, array()), 0L, (sum, u) ->
                        sum + if(p.bit is not null and getbit(u.bits[p.bit div 64], p.bit % 64) = 1, u.n, 0L)) as assigned))""")
    return places.join(used, CELL, "left").select(F.inline(passing)).select("row.*", "assigned")


def assigned_counts(targets: DataFrame, inc: DataFrame, assignment: DataFrame) -> DataFrame:
    """Measured, assigned and deficit (measured - assigned) of every non-ratio cell location."""
    locs = targets.filter(F.col("kind") != "ratio")
    return (assigned_through(locs, inc, assignment)
            .select("corridor_id", "begin", "end", "kind", "path",
                    F.col("value").cast("long").alias("measured"), "assigned",
                    (F.col("value").cast("long") - F.col("assigned")).alias("deficit")))


def location_fit(assigned: DataFrame, geh_ok_limit: float = 5.0) -> DataFrame:
    """Hourly flows, the GEH statistic, the pass flag (strictly below the limit),
    underflow (positive deficit) and overflow (negative deficit)."""
    h = (F.col("end") - F.col("begin")) / F.lit(3600.0)
    return (assigned.withColumn("measured_hourly", F.col("measured") / h)
            .withColumn("assigned_hourly", F.col("assigned") / h)
            .withColumn("geh", geh("measured_hourly", "assigned_hourly"))
            .select("corridor_id", "begin", "kind", "path", "measured_hourly", "assigned_hourly", "geh",
                    (F.col("geh") < F.lit(geh_ok_limit)).alias("geh_ok"),
                    F.when(F.col("deficit") > 0, F.col("deficit")).otherwise(F.lit(0).cast("long")).alias("underflow"),
                    F.when(F.col("deficit") < 0, F.col("deficit")).otherwise(F.lit(0).cast("long")).alias("overflow"),
                    "measured", "assigned", "deficit", "end"))


def ratio_fit(targets: DataFrame, inc: DataFrame, assignment: DataFrame, ratio_total: float = 1.0) -> DataFrame:
    """Achieved turn shares against target ratios; siblings share the first edge."""
    locs = targets.filter(F.col("kind") == "ratio")
    a = assigned_through(locs, inc, assignment)
    sib = F.sum("assigned").over(Window.partitionBy(*CELL, F.col("path")[0]))
    return (a.withColumn("target", F.col("value") / F.lit(ratio_total))
            .withColumn("sibling_total", sib)
            .withColumn("share", F.when(F.col("sibling_total") == 0, F.lit(0.0))
                        .otherwise(F.col("assigned") / F.col("sibling_total")))
            .select("corridor_id", "begin", "end", "path", "target", "assigned", "sibling_total", "share",
                    (F.col("share") - F.col("target")).alias("error")))


def interval_fit(assignment: DataFrame, targets: DataFrame, lfit: DataFrame, rfit: DataFrame) -> DataFrame:
    """Per cell: trips, distinct routes, measured and achieved totals, % achieved,
    % passing GEH, under- and overflow sums, GEH mean and max, ratio error."""
    cells = (assignment.select(*CELL).unionByName(targets.select(*CELL)).distinct())
    a = assignment.groupBy(*CELL).agg(F.sum("n").alias("trips"),
                                      F.count_if(F.col("n") > 0).alias("routes"))
    lf = lfit.groupBy(*CELL).agg(
        F.sum("measured").alias("measured_total"), F.sum("assigned").alias("achieved_total"),
        F.count(F.lit(1)).alias("_rows"), F.count_if("geh_ok").alias("_ok"),
        F.sum("underflow").alias("underflow_total"), F.sum("overflow").alias("overflow_total"),
        F.avg("geh").alias("geh_mean"), F.max("geh").alias("geh_max"))
    rf = rfit.groupBy(*CELL).agg((F.avg(F.abs("error")) * 100).alias("ratio_error_pct"))
    zero = F.lit(0).cast("long")
    out = cells.join(a.hint("merge"), CELL, "left").join(lf.hint("merge"), CELL, "left").join(rf.hint("merge"), CELL, "left")
    measured = F.coalesce("measured_total", zero)
    return out.select(
        *CELL, F.coalesce("trips", zero).alias("trips"), F.coalesce("routes", zero).alias("routes"),
        measured.alias("measured_total"), F.coalesce("achieved_total", zero).alias("achieved_total"),
        F.when(measured == 0, F.lit(None).cast("double"))
         .otherwise(F.col("achieved_total") * 100.0 / measured).alias("pct_achieved"),
        F.when(F.coalesce("_rows", zero) == 0, F.lit(100.0))
         .otherwise(F.col("_ok") * 100.0 / F.col("_rows")).alias("pct_geh_ok"),
        F.coalesce("underflow_total", zero).alias("underflow_total"),
        F.coalesce("overflow_total", zero).alias("overflow_total"),
        "geh_mean", "geh_max", "ratio_error_pct")


SUMMARY_METRICS = ("trips", "measured_total", "underflow_total", "overflow_total", "pct_geh_ok",
                   "ratio_error_pct")


def run_summary(ifit: DataFrame) -> DataFrame:
    """Across a corridor's cells, per metric: count, mean, extremes with the earliest
    cell holding each, and the exact median (mean of the two middle values for even n)."""
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                for m in SUMMARY_METRICS]))
    long = ifit.select("corridor_id", "begin", stack.alias("x")).select(
        "corridor_id", "begin", "x.metric", "x.v").filter(F.col("v").isNotNull())
    return (long.groupBy("corridor_id", "metric")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min_value"),
                 F.min_by("begin", F.struct("v", "begin")).alias("min_begin"), F.max("v").alias("max_value"),
                 F.min_by("begin", F.struct(-F.col("v"), F.col("begin"))).alias("max_begin"),
                 F.percentile("v", 0.5).alias("median")))


def threshold_sweep(lfit: DataFrame, thresholds=range(1, 11)) -> DataFrame:
    """Share of location-interval pairs passing GEH at each threshold, from one
    pass over the fit rows (one conditional count per threshold)."""
    agg = lfit.groupBy("corridor_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.count_if(F.col("geh") < g).alias(f"p{g}") for g in thresholds])
    stack = F.explode(F.array(*[F.struct(F.lit(g).alias("threshold"), F.col(f"p{g}").alias("passing"))
                                for g in thresholds]))
    return (agg.select("corridor_id", "pairs", stack.alias("x"))
            .select("corridor_id", F.col("x.threshold").alias("threshold"), "pairs",
                    F.col("x.passing").alias("passing"),
                    (F.col("x.passing") * 100.0 / F.col("pairs")).alias("pct")))


def mismatch_rows(assigned: DataFrame, rfit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the mismatch file (paths of one or two edges) and the longer paths,
    which the file format cannot express and are reported instead."""
    counts = assigned.select(
        "corridor_id", "begin", "end", "kind", "path", F.col("measured").cast("double").alias("measured"),
        F.col("deficit").cast("double").alias("deficit"), F.lit(None).cast("long").alias("sibling_total"))
    ratios = rfit.select("corridor_id", "begin", "end", F.lit("ratio").alias("kind"), "path",
                         F.col("target").alias("measured"), F.col("error").alias("deficit"), "sibling_total")
    rows = counts.unionByName(ratios)
    ok = rows.filter(F.size("path") <= 2).select(
        "corridor_id", "begin", "end", "kind",
        F.when(F.size("path") == 1, F.lit("edge")).otherwise(F.lit("edgeRelation")).alias("element"),
        F.col("path")[0].alias("from_edge"),
        F.when(F.size("path") == 2, F.col("path")[1]).alias("to_edge"),
        "measured", "deficit", "sibling_total")
    unsupported = rows.filter(F.size("path") > 2).select("corridor_id", "begin", "kind", "path")
    return ok, unsupported
