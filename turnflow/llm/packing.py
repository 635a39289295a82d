"""Packing of tokenized documents into full training sequences.

What fits together depends on lengths alone, and there are no more different
lengths than a sequence has places. One small table of length counts therefore
holds all that the packing has to know. For the longest piece left, a
subset-sum over the lengths left finds the fullest sequence, which is taken as
often as the counts allow. Pieces then look up their place by their rank among
the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnflow.llm.common import run_folder, stored, text_slices
from turnflow.session import ship_package


#: Bytes of text that are tokenized at once. Their words and ids take over ten times that room.
ENCODE_BYTES = 1 << 20


class WordEncoder:
    """Encodes the words of texts, each part of a word once while it is remembered.

    A letter and the punctuation after it never share a token, so most words
    fall into a stem and an ending, and the stems repeat.
    """

    ENDINGS = ".,;:!?|&$%*#"

    def __init__(self, tokenizer, most: int = 400_000):
        self.tokenizer, self.most = tokenizer, most
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _parts(self, words: list[str]) -> np.ndarray:
        """Numbers of each word's stem and ending; new ones are encoded first."""
        if len(self.number) > self.most:
            self._forget()
        known, new, parts = self.number, [], []
        for word in words:
            stem = word.rstrip(self.ENDINGS)
            # The capital I with a dot ends in a mark, not in a letter, once it is lower case.
            whole = not stem or not stem[-1].lower()[-1].isalpha()
            for part in (word, "") if whole else (stem, word[len(stem):]):
                at = known.setdefault(part, len(known))
                if at == len(self.ends) - 1 + len(new):
                    new.append(part)
                parts.append(at)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(e) for e in encoded], dtype=np.int64))
        return np.array(parts, np.int64).reshape(-1, 2)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; white space has none."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        parts = self._parts(coded.dictionary.to_pylist())[coded.indices.to_numpy()].ravel()
        sizes = np.diff(self.ends)[parts]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.ends[parts] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[2 * (words.offsets.to_numpy()[1:-1] - words.offsets[0].as_py())])


def pieces(docs: DataFrame, tokenizer_file: str, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and cut it after every ``limit`` ids.

    The tokenizer has to leave white space out and never join words across it.
    Null counts as empty; an empty text is its ``end_id`` alone.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        from tokenizers import Tokenizer

        encoder = WordEncoder(Tokenizer.from_str(definition.value))
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for a, b in text_slices(texts, ENCODE_BYTES):
                rows = []
                for doc, ids in zip(batch.column("doc_id")[a:b].to_pylist(), encoder.encode(texts[a:b])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc, k // limit, k, min(limit, len(ids) - k), zlib.crc32(ids[k:k + limit].tobytes()))
                             for k in range(0, len(ids), limit)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with their numbers, whose sum comes closest to ``room``; longer ones are preferred.

    Bit s of ``sums`` says that some choice among the lengths seen so far adds up to s.
    """
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, size = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            size = min(size, left)
            steps.append((sums, length, size))
            sums |= sums << length * size & mask
            left, size = left - size, 2 * size
        if sums >> room & 1:
            break
    at, chosen = sums.bit_length() - 1, {}
    for before, length, size in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + size
            at -= length * size
    return chosen


def plan_sequences(counts: dict[int, int], limit: int) -> np.ndarray:
    """Places for all pieces, given how many there are of each length.

    Rows are (length, first rank, copies in one sequence, first sequence,
    offset): the pieces of a length from that rank on fill the sequences from
    that one on. Every step uses up a length, so there are at most ``limit``.
    """
    left, used, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {k: v - (k == longest) for k, v in left.items() if v > (k == longest)}
        chosen = fullest(rest, limit - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, n in chosen.items():
            places.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(cut: DataFrame, limit: int = 2048) -> DataFrame:
    """Give each row of ``cut`` (length: 1 to ``limit``) a sequence_id and an offset in it.

    Sequences have no gaps and hold ``limit`` at most. Equal rows get places of
    their own. No rows give no rows.
    """
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most ``limit`` rows
    places = cut.sparkSession.sparkContext.broadcast(plan_sequences(counts, limit))
    keyed = cut.withColumn("range", F.pmod(F.xxhash64(*cut.columns), F.lit(1024)))
    ranges = (keyed.groupBy("length", "range").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("range")) - F.col("n")).drop("n"))
    order = Window.partitionBy("length", "range").orderBy(*(c for c in cut.columns if c != "length"))
    ranked = (keyed.join(ranges, ["length", "range"])
              .select(*cut.columns, (F.col("before") + F.row_number().over(order) - 1).alias("rank")))

    columns = cut.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, copies, sequence, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            nth = rank - first
            yield pa.record_batch(
                [*(batch.column(c) for c in columns), pa.array(sequence + nth // copies),
                 pa.array(offset + nth % copies * length)], names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in cut.dtypes)
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_rows(docs: DataFrame, work: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs``: one row for each piece with its sequence and offset."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(pieces(docs, tokenizer_file, limit), f"{work}/pieces"), limit)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in the packed sequences."""
    return packed_rows(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "packing"))
