"""Secret scans over every version of every file, with a ledger of what was scanned.

A version's content is known by its SHA-256, so a blob that many paths or
versions share is scanned once. The ledger records which blob was scanned with
which version of which rule: a later scan reads only blobs and rules that are
new, and findings are joined back to all paths that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnflow.llm.common import run_folder, stored


@dataclass(frozen=True)
class Rule:
    """A pattern whose match counts if its ``group`` has at least ``least`` characters.

    A change of any part needs a new ``version``.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


class Ledger:
    """Two tables in ``folder``: what was scanned, and the spans found (code points, end exclusive)."""

    SCANNED = "blob binary, rule string, version int"
    FOUND = "blob binary, rule string, version int, start long, end long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], self.SCANNED).write.mode("append").parquet(f"{folder}/scanned")
        spark.createDataFrame([], self.FOUND).write.mode("append").parquet(f"{folder}/found")

    def scanned(self) -> DataFrame:
        return self.spark.read.schema(self.SCANNED).parquet(f"{self.folder}/scanned")

    def found(self) -> DataFrame:
        """Findings, each once: a scan that was cut short may have left some to be found again."""
        return self.spark.read.schema(self.FOUND).parquet(f"{self.folder}/found").distinct()


def blob_id(content):
    return F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256))


def _matches(rule: Rule):
    """The parts between matches, the matches and the groups that decide; null without a match."""
    content, pattern = F.col("content"), F.lit(rule.pattern)
    hits = F.regexp_extract_all(content, pattern, F.lit(0))
    groups = F.regexp_extract_all(content, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(content, rule.pattern, -1).alias("gap"), hits.alias("hit"), groups.alias("value"))
    todo = F.array_contains("rules", rule.name) & content.rlike(rule.pattern)
    return F.when(todo, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"),
                                 F.lit(rule.least).alias("least"), parts.alias("parts")))


def scan(versions: DataFrame, ledger: Ledger, rules: tuple[Rule, ...], work: str) -> DataFrame:
    """Scan what the ledger lacks of ``versions`` (path, content); returns path and blob of every version.

    Null content counts as empty. Equal rows are scanned together and returned
    each. Findings are in the ledger afterwards.
    """
    paths = stored(versions.select("path", blob_id(F.col("content")).alias("blob")), f"{work}/paths")
    known = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules))
    pairs = (paths.groupBy("blob").agg(F.min("path").alias("path"))
             .select("blob", "path", F.explode(known).alias("r")).select("blob", "path", "r.rule", "r.version")
             .join(ledger.scanned(), ["blob", "rule", "version"], "left_anti"))
    todo = stored(pairs.groupBy("blob", "path").agg(F.collect_set("rule").alias("rules")), f"{work}/todo")
    content = versions.select("path", F.coalesce("content", F.lit("")).alias("content")).withColumn(
        "blob", blob_id(F.col("content")))
    unseen = content.alias("c").join(todo.alias("t"), (F.col("c.blob") == F.col("t.blob"))
                                     & F.col("c.path").eqNullSafe(F.col("t.path"))).select("c.blob", "content", "rules")
    spans = (unseen.select("blob", F.explode(F.array_compact(F.array(*map(_matches, rules)))).alias("m"))
             .select("blob", "m.rule", "m.version", "m.least", F.posexplode("m.parts").alias("nth", "part")).distinct())
    # Gaps and matches alternate, so their lengths add up to the places of the matches.
    order = Window.partitionBy("blob", "rule", "version").orderBy("nth")
    size = F.length("part.gap") + F.coalesce(F.length("part.hit"), F.lit(0))
    spans = (spans.withColumn("end", F.sum(size).over(order))
             .filter(F.length("part.value") >= F.col("least"))
             .select("blob", "rule", "version", (F.col("end") - F.length("part.hit")).alias("start"), "end"))
    spans.write.mode("append").parquet(f"{ledger.folder}/found")
    # Only after the findings are stored do their blobs count as scanned.
    (todo.select("blob", F.explode("rules").alias("rule")).withColumn("version", _current_version(rules))
     .write.mode("append").parquet(f"{ledger.folder}/scanned"))
    return paths


def _current_version(rules: tuple[Rule, ...]):
    """The version in force of the rule in column ``rule``; null for other rules."""
    return F.create_map(*(x for r in rules for x in (F.lit(r.name), F.lit(r.version))))[F.col("rule")]


def _count(rule: Rule, spans: str):
    return F.size(F.filter(spans, lambda s: s["rule"] == rule.name))


def _joined(rules: tuple[Rule, ...], spans: str):
    """Spans of ``rules`` as rule:start:end, by start and then in the order of the rules."""
    names = F.array(*(F.lit(r.name) for r in rules))
    own = F.filter(spans, lambda s: F.array_contains(names, s["rule"]))
    placed = F.sort_array(F.transform(own, lambda s: F.struct(
        s["start"], F.array_position(names, s["rule"]).alias("place"), s["end"], s["rule"])))
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def findings_by_path(paths: DataFrame, ledger: Ledger, base: tuple[Rule, ...] = BASE_RULES,
                     more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row for each row of ``paths``: path, a count for each base rule, base_sha256 and spans."""
    found = (ledger.found().filter(F.col("version") == _current_version((*base, *more)))
             .groupBy("blob").agg(F.collect_list(F.struct("rule", "start", "end")).alias("all")))
    found = found.select("blob", _joined(base, "all").alias("base"),
                         _joined((*base, *more), "all").alias("spans"),
                         *(_count(r, "all").alias(f"n_{r.name}") for r in base))
    return paths.join(found, "blob", "left").select(
        "path", *(F.coalesce(f"n_{r.name}", F.lit(0)).cast("long").alias(f"n_{r.name}") for r in base),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document, with a new ledger."""
    work = run_folder(spark, "secrets")
    ledger = Ledger(spark, f"{work}/ledger")
    versions = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("path"), F.col("text").alias("content"))
    return findings_by_path(scan(versions, ledger, (*BASE_RULES, *MORE_RULES), work), ledger).withColumnRenamed("path", "doc_id")
