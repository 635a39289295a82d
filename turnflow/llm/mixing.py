"""Mixing of sources to target weights, by exact budgets over a random order.

Every row gets a hash-random key. Its leading bits name a range of keys, so
sums over the ranges of a source tell how many words come before each range,
and a running sum inside the range does the rest. No task sees more than one
range of one source, whatever the source's share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnflow.llm.common import SPACE, count_words, run_folder, stored

#: Ranges of keys of one source: 2 to this power.
RANGE_BITS = 10


def source_targets(rows: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    Sources take the ``weights`` in turn, ordered by name, null last. No source
    gives more than ``most`` times its words; the others share the rest by weight.
    """
    everything = Window.orderBy("no_source", "name")  # one row for each source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(everything) - 1) % len(weights) + 1)
    sources = (rows.groupBy("no_source", "name").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
               .withColumn("fills_at", F.col("cap") / F.col("weight")))
    # By the level at which they fill up: a source is full if the level that
    # is left for it and all later ones reaches its own.
    order = Window.orderBy("fills_at", "no_source", "name")
    whole = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    leveled = sources.withColumn("level", level)
    is_open = F.col("fills_at") > F.col("level")  # the first open source in the window's order has the right level
    open_level = F.min_by(F.when(is_open, F.col("level")),
                          F.when(is_open, F.struct("fills_at", "no_source", "name"))).over(whole)
    return leveled.withColumn("open_level", open_level).select(
        "no_source", "name", "source_size",
        F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), "cap")).alias("target"))


def mix(rows: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 7) -> DataFrame:
    """Add source_size, target and taken (words taken, repeats counted) to ``rows``.

    ``rows`` has doc_id, source and size (words) and may carry a struct
    ``row``. A source's whole epochs take every row once each; the rest of its
    budget goes to rows in random order until it is used up to the word, so one
    row a source is taken in part. Null is a source of its own. Equal rows are
    taken one by one; rows without words are never taken. The same rows give
    the same mix however they are partitioned.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 1)
    keyed = (rows.withColumn("no_source", F.col("source").isNull())
             .withColumn("name", F.coalesce("source", F.lit(""))).withColumn("key", key)
             .withColumn("range", F.shiftright("key", 63 - RANGE_BITS)))
    earlier = Window.partitionBy("no_source", "name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (keyed.groupBy("no_source", "name", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).drop("range_size"))
    budget = F.floor("target")
    targets = source_targets(keyed, weights, share, most).withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)})
    plan = ranges.join(targets.withColumn("rest", budget - F.col("epochs") * F.col("source_size")),
                       ["no_source", "name"])
    within = (Window.partitionBy("no_source", "name", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("before") + F.sum("size").over(within) - F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - start))
    return (keyed.join(plan, ["no_source", "name", "range"])
            .withColumn("taken", (F.col("epochs") * F.col("size") + part).cast("long"))
            .drop("no_source", "name", "range", "key", "before", "epochs", "rest"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")),
                   f"{run_folder(spark, 'mixing')}/sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")


def _first_words(text: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(F.ltrim(F.regexp_replace(text, SPACE, " ")), " "), F.lit(1), n.cast("int")), " ")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated, left out or, once a source, cut.

    A cut row keeps its first words; a column n_chars then counts the new text.
    """
    rows = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct("*").alias("row"))
    words = F.expr("if(copy < taken div size, size, taken % size)")
    out = (mix(rows).filter("taken > 0")
           .withColumn("copy", F.explode(F.expr("sequence(0L, (taken - 1) div size)")))
           .withColumn("words", words)
           .withColumn("new_text", F.when(F.col("words") < F.col("size"), _first_words(F.col("row.text"), F.col("words")))))
    new = {"text": F.coalesce("new_text", "row.text"),
           "n_chars": F.when(F.col("new_text").isNull(), F.col("row.n_chars")).otherwise(
               F.length("new_text").cast("long")) if "n_chars" in docs.columns else None}
    return out.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
