"""Ranked search for many queries at once, skipping documents by bounds on pairs of terms.

Documents stay where they are: each task ranks its own and only the best of each
query meet. A first pass keeps, for every document, how often it has the queries'
terms. A second one goes through the documents that two terms of a query share and
notes the highest joint score, which is often well below the sum of both terms'
highest scores. With these bounds most documents can be left out of the third pass,
as their terms together cannot reach the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnflow.llm.common import run_folder, stored, text_slices
from turnflow.session import ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes outside terms become blanks, A to Z lower case.
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Terms of all queries that are searched together, about.
TERMS_AT_ONCE = 200_000
NO_ID = -2**63


def term_counts(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All terms of each text, and (text, number of the term, occurrences) for those among ``terms``."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]].tobytes().translate(FOLD)
    folded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)])
    words = pc.ascii_split_whitespace(folded)
    coded = words.flatten().dictionary_encode()
    number = pc.fill_null(pc.index_in(coded.dictionary, terms.cast(pa.large_string())), -1).to_numpy().astype(np.int64)
    indices = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    is_term = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[indices]
    asked = number[indices] >= 0
    pairs, counts = np.unique(text[asked] * len(terms) + number[indices][asked], return_counts=True)
    return np.bincount(text[is_term], minlength=len(texts)), *np.divmod(pairs, max(len(terms), 1)), counts


def index_documents(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For every document its number of terms and which of ``terms`` it has how often."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(shared.value, pa.string())
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for a, b in text_slices(texts):
                size, text, term, count = term_counts(texts[a:b], asked)
                ends = pa.array(np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32))
                yield pa.record_batch([batch.column("doc_id")[a:b].cast(pa.int64()), pa.array(size.astype(np.int64)),
                                       pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                                       pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int32)))],
                                      names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def documents_with(index: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(found)
        yield pa.record_batch([pa.array(term), pa.array(found[term])], names=["term", "n"])

    found = np.zeros(n_terms, np.int64)
    for row in index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]  # at most one row for each term asked for
    return found


@dataclass
class Plan:
    """What every task has to know: term weights, document counts, and the pairs that cover each query's terms."""

    weight: np.ndarray
    documents: int
    all_terms: int
    pairs: np.ndarray  # two terms; the same one twice if it has no partner
    queries: list[np.ndarray]  # numbers of each query's pairs
    keep: int
    bound: np.ndarray | None = None  # highest score that a pair's terms reach in any document
    floor: np.ndarray | None = None  # for each query, a score that ``keep`` documents reach


def pair_up(queries: list[list[int]], weight: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pair each query's terms with those next in weight, so that common words limit each other."""
    number: dict[tuple[int, int], int] = {}
    chosen = []
    for terms in queries:
        order = sorted(terms, key=lambda t: (weight[t], t))
        pairs = [(a, b) for a, b in zip(order[::2], order[1::2] + order[-1:] * (len(order) % 2))]
        chosen.append(np.array([number.setdefault(p, len(number)) for p in pairs], np.int64))
    return np.array(list(number), np.int64).reshape(-1, 2), chosen


class Block:
    """Scores of one batch of documents, by term."""

    def __init__(self, batch: pa.RecordBatch, plan: Plan):
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        term = terms.flatten().to_numpy()
        doc = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
        length = 10 + 90 * batch.column("n_terms").to_numpy() * plan.documents // max(plan.all_terms, 1)
        score = plan.weight[term] * (10**9 * counts // (1000 * counts + 8 * length[doc]))
        order = np.argsort(term, kind="stable")
        self.size, self.doc, self.score = len(batch), doc[order], score[order]
        self.ends = np.searchsorted(term[order], np.arange(len(plan.weight) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with ``term``, ascending, and what it adds to their scores."""
        a, b = self.ends[term], self.ends[term + 1]
        return self.doc[a:b], self.score[a:b]


def largest(values: np.ndarray, keep: int) -> tuple[int, int]:
    """The highest of ``values`` and the one in place ``keep``; 0 where there is none."""
    if len(values) < keep:
        return int(values.max(initial=0)), 0
    top = np.partition(values, len(values) - keep)[-keep:]
    return int(top.max()), int(top.min())


def joint_scores(index: DataFrame, plan: Plan) -> None:
    """Fill in the plan's bounds from the documents that the terms of each pair share."""
    shared = index.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        best = np.zeros((len(plan.pairs), 2), np.int64)
        for batch in batches:
            block, other = Block(batch, plan), np.full(len(batch), -1, np.int64)
            alone = [largest(block.of(t)[1], plan.keep) for t in range(len(plan.weight))]
            for n, (a, b) in enumerate(plan.pairs.tolist()):
                found = np.maximum(alone[a], alone[b])
                if a != b:
                    docs, score = block.of(a)
                    other[docs] = score
                    docs_b, score_b = block.of(b)
                    both = other[docs_b] >= 0
                    found = np.maximum(found, largest(other[docs_b][both] + score_b[both], plan.keep))
                    other[docs] = -1
                best[n] = np.maximum(best[n], found)
        yield pa.record_batch([pa.array(np.arange(len(best))), pa.array(best[:, 0]), pa.array(best[:, 1])],
                              names=["pair", "most", "reached"])

    plan.bound, reached = np.zeros((2, len(plan.pairs)), np.int64)
    highest = (index.mapInArrow(run, "pair long, most long, reached long")
               .groupBy("pair").agg(F.max("most").alias("most"), F.max("reached").alias("reached")))
    for row in highest.collect():  # one row for each pair of the queries
        plan.bound[row["pair"]], reached[row["pair"]] = row["most"], row["reached"]
    plan.floor = np.array([reached[q].max(initial=0) for q in plan.queries], np.int64)


def candidates(block: Block, plan: Plan, query: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of ``block`` that reach the score ``least`` for a query, with their scores.

    The pairs with the lowest bounds, which together stay below ``least``, cannot
    bring a document up alone: only documents with another term are looked at, and
    only as long as the pairs still to come can lift them far enough.
    """
    pairs = plan.queries[query]
    pairs = pairs[np.argsort(plan.bound[pairs], kind="stable")]
    together = np.cumsum(plan.bound[pairs])
    skipped = int(np.searchsorted(together, least))
    total, seen = np.zeros(block.size, np.int64), np.zeros(block.size, bool)
    for term in {t for p in pairs[skipped:] for t in plan.pairs[p].tolist()}:
        docs, score = block.of(term)
        total[docs] += score
        seen[docs] = True
    found = np.flatnonzero(seen)
    total = total[found]
    for n in reversed(range(skipped)):
        enough = total + together[n] >= least
        found, total = found[enough], total[enough]
        for term in set(plan.pairs[pairs[n]].tolist()):
            docs, score = block.of(term)
            if len(docs) and len(found):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total += np.where(docs[at] == found, score[at], 0)
    enough = total >= max(least, 1)
    return found[enough], total[enough]


def best_documents(index: DataFrame, plan: Plan) -> DataFrame:
    """The best documents of every task for every query: query, doc_id, score."""
    shared = index.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        least, best = plan.floor.copy(), [np.empty((2, 0), np.int64) for _ in plan.queries]
        for batch in batches:
            block, ids = Block(batch, plan), pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            for q in range(len(plan.queries)):
                docs, score = candidates(block, plan, q, int(least[q]))
                if len(docs):
                    both = np.concatenate([best[q], [ids[docs], score]], axis=1)
                    best[q] = both[:, np.lexsort((both[0], -both[1]))[:plan.keep]]
                    if best[q].shape[1] == plan.keep:
                        least[q] = max(least[q], best[q][1, -1])
        query = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
        doc, score = np.concatenate([np.empty((2, 0), np.int64), *best], axis=1)
        yield pa.record_batch([pa.array(query), pa.array(doc), pa.array(score)], names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, work: str, keep: int = 10) -> DataFrame:
    """The ``keep`` highest-scoring documents of ``docs`` for each query: item_id, rank, doc_id, score.

    ``queries`` has item_id and text; texts under one item_id are one query with
    the terms of all. A score sums, over the query's terms, the term's weight times
    a share that grows with its occurrences and falls with the document's length.
    Only scores above 0 count, and equal ones are ordered by doc_id. Null texts have
    no terms, a null doc_id counts as the smallest, equal rows are ranked one by one,
    and a query without terms, or without documents, has no rows.
    """
    spark, result = docs.sparkSession, None
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    asked = stored(queries.select("item_id", F.explode(words).alias("term")).distinct(), f"{work}/queries")
    blocks = max(1, math.ceil(asked.count() / TERMS_AT_ONCE))
    for block in range(blocks):
        rows = (asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                .groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect())
        terms = sorted({t for r in rows for t in r["terms"]})
        number = {t: n for n, t in enumerate(terms)}
        index = stored(index_documents(docs, terms), f"{work}/index-{block}")
        size = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weight = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * n + 1)))
                           for n in documents_with(index, len(terms)).tolist()], np.int64)
        plan = Plan(weight, size[0], size[1], *pair_up([[number[t] for t in r["terms"]] for r in rows], weight), keep)
        joint_scores(index, plan)
        items = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)],
                                      f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = best_documents(index, plan).join(items, "query")
        result = found if result is None else result.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (result.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            spark.read.parquet(f"{sf_dir}/benchmark.parquet"), run_folder(spark, "lexical_search"))
