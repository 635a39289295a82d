"""Quality rules as a short-circuit cascade of DataFrame expressions.

A text is dropped by the first rule that it fails, so the order of the rules
changes the cost and never the verdict. Each rule is timed on a small sample;
rules that reject the most texts for their cost come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.llm.common import SPACE, WORD, run_folder, stored

#: A rule is true for texts to drop. It sees the text and the measures of :func:`measures`.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") * 10 > F.col("n_words"),
    "word_length": lambda: ~F.col("word_chars").between(3 * F.col("n_words"), 12 * F.col("n_words")),
    "repeated_lines": lambda: (F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") * 10 > 3 * F.size(F.split("text", "\n"))),
    "capitals": lambda: F.regexp_count("text", F.lit(r"\p{Lu}")) * 10 > 3 * F.col("word_chars"),
    "letters": lambda: F.regexp_count("text", F.lit(r"\p{L}")) * 10 < 6 * F.col("word_chars"),
}


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), then)[0]


def repeat_words(words: Column) -> Column:
    """Number of words that lie in a window of three found twice or more.

    Windows are sorted by hash with their places, so equal ones are neighbours.
    """
    def places(found: Column) -> Column:
        alike = F.filter(found, lambda x, i: (F.get(found, i - 1)["h"] == x["h"]) | (F.get(found, i + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(alike, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        fresh = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(fresh, F.lit(0), lambda a, b: a + b)

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")))

    return _let(_let(_let(words, lambda w: F.sort_array(windows(w))), places), covered).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, text and counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed.

    Null texts count as empty. A text fails the base rule with fewer than 50
    words, or if over half of them are in repeated windows. Other columns of
    ``docs`` are ignored.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    both = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeat_words(w).alias("n_repeat_words")))
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", both.alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    n, repeats = F.col("words.n_words"), F.col("words.n_repeat_words")
    return counted.select("doc_id", "text", n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                          repeats.alias("n_repeat_words"), ((n < 50) | (100 * repeats > 50 * n)).alias("base_failed"))


def cascade_order(sample: DataFrame, rules: dict[str, Callable[[], Column]]) -> list[str]:
    """Rule names by the share of ``sample`` they reject per second they take, highest first.

    What a rule that does nothing takes is no part of its cost.
    """
    def timed(rule: Column) -> tuple[float, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.avg(rule.cast("int"))).first()[0] or 0.0
        return rejected, time.perf_counter() - began

    nothing = min(timed(F.col("n_words") < 0)[1] for _ in range(3))
    gain = {}
    for name, rule in rules.items():
        rejected, seconds = timed(rule())
        gain[name] = rejected / max(seconds - nothing, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def judged(docs: DataFrame, work: str, rules: dict[str, Callable[[], Column]] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Measures of each row of ``docs`` and ``kept``: false if the base rule or any of ``rules`` drops it.

    About ``sample_rows`` rows, drawn from the whole table, set the order of the rules and nothing else.
    """
    some = docs.filter(F.rand(7) < sample_rows / max(docs.count(), 1))
    sample = stored(measures(some).filter("NOT base_failed"), f"{work}/sample")
    dropped = F.col("base_failed")
    for name in cascade_order(sample, rules):  # OR stops at the first rule that holds
        dropped = dropped | F.coalesce(rules[name](), F.lit(False))
    return measures(docs).withColumn("kept", ~dropped)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "quality")).drop("text")
