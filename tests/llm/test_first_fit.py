"""Packing by first fit: the same places as a plain search, and every id in exactly one piece."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from turnflow.llm import first_fit
from turnflow.llm.common import run_folder


def test_tree_finds_the_first_sequence_with_room():
    rng = random.Random(1)
    tree, room = first_fit.OpenSequences(500, 100), [100] * 500
    for _ in range(500):
        length = rng.randint(1, 100)
        first = next(i for i, r in enumerate(room) if r >= length)
        assert tree.first_fit(length) == (first, room[first])
        room[first] -= length


def test_gaps_are_filled_and_the_rest_needs_no_padding():
    rng = np.random.default_rng(2)
    lengths, kept = rng.integers(1, 101, 3000), rng.random(3000) < 0.05
    used = defaultdict(int)
    for _, _, length, sequence, offset in sorted(first_fit.pack_group(lengths, kept, 100), key=lambda p: p[3:]):
        assert offset == used[sequence]
        used[sequence] += length
    assert sum(used.values()) == lengths.sum() and max(used.values()) == 100
    assert all(n == 100 or n & (n - 1) == 0 for n in used.values())


def test_every_id_once(spark, monkeypatch):
    monkeypatch.setattr(first_fit, "GROUP", 150)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["one", "Two,", "três", "😀", "four-five"], k=rng.choice([1, 9, 60]))) for _ in range(400)]
    texts += [None, "", " \n", "long " * 100_000, "A" * 3000, texts[3], texts[3]]
    docs = spark.createDataFrame([(i if i else None, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, length long").repartition(4)
    rows = first_fit.first_fit_rows(docs, run_folder(spark, "test"), limit=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert len(by_doc) == len(texts)
    for doc, parts in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc or 0] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128


def test_no_documents(spark):
    assert first_fit.first_fit_rows(spark.createDataFrame([], "doc_id long, text string"), run_folder(spark, "test")).count() == 0
