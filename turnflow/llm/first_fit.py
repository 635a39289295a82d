"""Packing of tokenized documents by first fit, longest first.

Documents are dealt at random to groups of a bounded size, each packed by one
task. A tournament tree over the room left in a group's sequences finds the
first one that takes the next document. A few short documents are kept back with
their token ids; they are cut to fill the gaps that remain, and what is left of
them after that goes to sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.llm.common import run_folder, stored, text_slices
from turnflow.llm.packing import WordEncoder
from turnflow.session import ship_package

#: Pieces in a group, on average.
GROUP = 20_000
#: One of so many documents is kept back to fill gaps.
SPARE = 32

PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, limit: int, end_id: int, seed: int = 7) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and cut those over ``limit`` ids.

    ``draw`` is a random number for dealing pieces to groups. ``ids`` is filled
    for the documents kept back, which are never longer than ``limit``.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        from tokenizers import Tokenizer

        encoder = WordEncoder(Tokenizer.from_str(definition.value))
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for a, b in text_slices(texts):
                rows, spare = [], rng.integers(SPARE, size=b - a) == 0
                for doc, ids, keep in zip(batch.column("doc_id")[a:b].to_pylist(), encoder.encode(texts[a:b]), spare):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc, k, min(limit, len(ids) - k), zlib.crc32(ids[k:k + limit]), len(ids),
                              ids.tobytes() if keep and len(ids) <= limit else None) for k in range(0, len(ids), limit)]
                *columns, kept = zip(*rows)
                yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(rng.random(len(rows))),
                                       pa.array(kept, pa.binary())], names=[*PIECES, "draw", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, ", ".join(f"{c} long" for c in PIECES) + ", draw double, ids binary")


class OpenSequences:
    """Room left in every sequence of a group; each node of the tree has the larger room of the two below it."""

    def __init__(self, most: int, limit: int):
        self.leaves = 1 << max(most - 1, 0).bit_length()
        self.room = [limit] * (2 * self.leaves)

    def first_fit(self, length: int) -> tuple[int, int]:
        """Take ``length`` from the first sequence with that much room; gives it and its room before."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence, before = node - self.leaves, room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return sequence, before


def gaps(used: np.ndarray, spare: int, limit: int) -> Iterator[tuple[int, int, int]]:
    """Places for ``spare`` ids: (sequence, offset, size), the largest gaps of the ``used`` sequences first.

    A sequence that is as long as a power of two needs no padding and stays as
    it is. Ids left over get new sequences: full ones, then powers of two.
    """
    open_ = np.flatnonzero((used < limit) & (used & (used - 1) != 0))
    for sequence in open_[np.argsort(used[open_], kind="stable")]:
        if spare <= 0:
            return
        size = min(spare, limit - int(used[sequence]))
        yield int(sequence), int(used[sequence]), size
        spare -= size
    sequence = len(used)
    while spare > 0:
        size = limit if spare >= limit else 1 << (spare.bit_length() - 1)
        yield sequence, 0, size
        sequence, spare = sequence + 1, spare - size


def pack_group(lengths: np.ndarray, kept: np.ndarray, limit: int) -> list[tuple[int, int, int, int, int]]:
    """Pack one group; gives (piece, start in the piece, length, sequence, offset) for every part of a piece.

    ``kept`` marks the pieces that may be cut.
    """
    whole = np.flatnonzero(~kept)
    tree, parts, last = OpenSequences(len(whole), limit), [], 0
    for piece in whole[np.argsort(-lengths[whole], kind="stable")].tolist():
        length = int(lengths[piece])
        sequence, before = tree.first_fit(length)
        parts.append((piece, 0, length, sequence, limit - before))
        last = max(last, sequence + 1)
    used = limit - np.array(tree.room[tree.leaves:tree.leaves + last], np.int64)
    places = gaps(used, int(lengths[kept].sum()), limit)
    size = 0
    for piece in np.flatnonzero(kept).tolist():
        start = 0
        while start < lengths[piece]:
            if not size:
                sequence, offset, size = next(places)
            take = min(size, int(lengths[piece]) - start)
            parts.append((piece, start, take, sequence, offset))
            start, offset, size = start + take, offset + take, size - take
    return parts


def pack_by_first_fit(pieces: DataFrame, limit: int) -> DataFrame:
    """Give every piece of the stored table ``pieces`` its sequence_id and offset; those kept back may be cut."""
    groups = max(1, round(pieces.count() / GROUP))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        lengths, kept = rows["length"].to_numpy(), rows["ids"].is_valid().to_numpy()
        piece, start, length, sequence, offset = np.array(pack_group(lengths, kept, limit), np.int64).T
        out = rows.take(pa.array(piece))
        crc = out["ids_crc32"].to_numpy().copy()
        for i in np.flatnonzero(length < lengths[piece]).tolist():  # only pieces kept back are cut
            crc[i] = zlib.crc32(out["ids"][i].as_py()[4 * start[i]:4 * (start[i] + length[i])])
        return pa.table([out["doc_id"], pc.add(out["start"], pa.array(start)), pa.array(length), pa.array(crc),
                         out["doc_tokens"], pa.array((key[0].as_py() << 32) + sequence), pa.array(offset)],
                        names=[*PIECES, "sequence_id", "offset"])

    ship_package(pieces.sparkSession)
    return (pieces.select(*PIECES, "ids", F.floor(F.col("draw") * groups).cast("long").alias("group"))
            .groupBy("group").applyInArrow(run, ", ".join(f"{c} long" for c in [*PIECES, "sequence_id", "offset"])))


def first_fit_rows(docs: DataFrame, work: str, tokenizer_file: str | None = None, limit: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """Tokenize and pack ``docs``: one row for each piece with its sequence and its offset there.

    Null texts count as empty; an empty text is its ``end_id`` alone. Equal rows
    and rows without an id are packed one by one like all others, other columns
    are ignored, and no documents give no rows.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_by_first_fit(stored(tokenized_pieces(docs, tokenizer_file, limit, end_id), f"{work}/pieces"), limit)


def document_first_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in padded sequences of at most 4,096 tokens."""
    return first_fit_rows(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "first_fit"))
