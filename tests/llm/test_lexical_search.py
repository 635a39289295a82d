"""Search results against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from turnflow.llm import lexical_search
from turnflow.llm.common import run_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, terms string, counts long, score string, rank long"


def words_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, keep):
    found = [(i, Counter(words_of(t))) for i, t in docs]
    n_docs, n_all = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item in {i for i, _ in queries}:
        scores = []
        for doc, terms in found:
            score = 0
            for t in {t for i, text in queries if i == item for t in words_of(text)} & set(terms):
                m = 100 - 90 + 90 * terms.total() * n_docs // n_all
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (
                    1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        out += [(item, r + 1, doc if known else None, -score) for r, (score, known, doc) in enumerate(sorted(scores)[:keep])]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [30, 200_000])
def test_best_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcéд7İ") for _ in range(rng.randint(1, 5))) for _ in range(80)]
    common = [1 / (n + 1) for n in range(80)]
    text = lambda k: rng.choice(" .\n\x7f-").join(rng.choices(vocabulary, common, k=k))
    docs = [(i, text(rng.choice([0, 3, 20, 200])).upper() if i % 7 == 0 else text(rng.randint(1, 60))) for i in range(-5, 400)]
    docs += [(500, None), (501, ""), (502, " .\t"), (503, "only here"), (None, text(30)), (504, docs[9][1]), (504, docs[9][1]),
             (505, text(90_000))]
    queries = [(f"q{i}", text(rng.randint(1, 30))) for i in range(25)]
    queries += [("none", None), ("rare", "here, HERE"), ("unknown", "zzzz"), ("q1", "more of it"), (None, text(4))]
    df = spark.createDataFrame([(*d, "x", 1, "x", 3) for d in docs], SCHEMA).repartition(6)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    found = lexical_search.ranked_documents(df, asked, run_folder(spark, "test"), keep=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(docs, queries, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for docs, queries in ((none, items), (some, items.filter("false")), (none, items.filter("false"))):
        assert lexical_search.ranked_documents(docs, queries, run_folder(spark, "test")).count() == 0
