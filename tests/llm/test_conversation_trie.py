"""The trie of small made-up conversations against one built in plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from turnflow.llm import conversation_trie as ct
from turnflow.llm.common import run_folder

SCHEMA = "conv_id long, turn long, role string, text string, size string, place string, depth long, n_convs long"


def made_up():
    # Invented chat turns: a few common openings, then turns of their own.
    rng = random.Random(3)
    openings = [[(rng.choice(["user", "assistant", None]), rng.choice(["hi", "é😀", "", None, "x" * 40]) or f"opening {n}")
                 for _ in range(11)] for n in range(3)]
    rows = []
    for conv in range(-3, 90):
        turns = openings[conv % 3][:rng.randrange(12)] + [("user", f"own {rng.randrange(3)}") for _ in range(rng.randrange(4))]
        rows += [(conv, None if n == 0 else n, role, text) for n, (role, text) in enumerate(turns)]
    rows += [(200, n, "user", "again") for n in range(301)] + [(201, n, "user", "again") for n in range(150)]
    rows += [(202, 5, "user", "same turn")] * 3 + [(None, 1, "user", "nobody's")]
    return [(*r, "x", "y", 9, None) for r in rows]


def expected(turns):
    """Nodes and ends by comparing whole prefixes."""
    paths = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            paths[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(p)) for c, p in paths.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    nodes = {(min(c), len(p), min(members[p[:-1]]) if p else None, len(c), children[p], leaves[p], saved[p])
             for p, c in members.items()}
    return nodes, {(c, min(members[p]), len(p)) for c, p in paths.items()}


@pytest.mark.parametrize("chunk", [1, 1024])
def test_nodes_and_ends(spark, monkeypatch, chunk):
    monkeypatch.setattr(ct, "CHUNK", chunk)
    rows = made_up()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    trie, ends = ct.conversation_trie(df, run_folder(spark, "test"))
    nodes, last = expected([r[:4] for r in rows])
    found = [tuple(r) for r in trie.collect()]
    assert len(found) == len(nodes) and set(found) == nodes
    assert {tuple(r) for r in ends.collect()} == last


def test_no_conversations(spark):
    trie, ends = ct.conversation_trie(spark.createDataFrame([], SCHEMA), run_folder(spark, "test"))
    assert trie.count() == ends.count() == 0
