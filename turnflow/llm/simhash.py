"""Near-duplicate detection by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most three bits agree, but for at most one
bit, in one of their two halves. Each half is therefore indexed once for every
bit with that bit blanked out; fingerprints that meet under such a key are
compared in full. Whatever the fingerprints are, no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.llm.common import keep_rows, run_folder, stored
from turnflow.llm.components import connected_components
from turnflow.session import ship_package

#: Fingerprints of one key that a task compares at once; larger keys are cut into blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words.

    ``A-Z`` count as ``a-z``. A bit is set if more than half of the shingles'
    XXH64 values (seed 42) have it. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: both are ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _near(one: int, others: np.ndarray, bit: int, distance: int) -> np.ndarray:
    """Which ``others`` link to ``one`` under the key that blanks ``bit``.

    Halves that agree meet under all of their keys; only the first key counts them.
    """
    differ = np.bitwise_xor(others, np.int64(one))
    near = np.bitwise_count(differ.view(np.uint64)) <= distance  # of a signed number it would count the absolute value
    blank = (differ >> np.int64(bit)) & np.int64(1) == 1
    return near & (blank | (bit % 32 == 0))


def _spanning_links(values: np.ndarray, bit: int, distance: int) -> list[tuple[int, int]]:
    """Links that join whatever belongs together among ``values``, without listing all pairs."""
    found, rest = [], values
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = _near(one, rest, bit, distance)
            if near.any():
                hits = rest[near].tolist()
                found += [(one, x) for x in hits]
                queue += hits
                rest = rest[~near]
    return found


def _link_keys(distance: int, most: int):
    """Reads rows (key, value) sorted by key; gives links (a, b, -1), or (value, key, block) of larger keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, block, out = np.empty(0, np.int64), np.empty(0, np.int64), 0, []

        def spill(part: np.ndarray, key: int, at: int) -> None:
            out.append(np.stack([part, np.full(len(part), key), np.full(len(part), at)], axis=1))

        def close(end: int) -> None:
            nonlocal block
            edges = np.flatnonzero(np.diff(keys[:end])) + 1
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [end]])
            if block:  # the first key has blocks already
                spill(values[:ends[0]], int(keys[0]), block)
                starts, ends, block = starts[1:], ends[1:], 0
            for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                if e - s > most:
                    for n, at in enumerate(range(s, e, most)):
                        spill(values[at:min(at + most, e)], int(keys[s]), n)
                elif links := _spanning_links(values[s:e], int(keys[s]) >> 32, distance):
                    out.append(np.array([(a, b, -1) for a, b in links], np.int64))

        def flush():
            rows = np.concatenate(out) if out else np.empty((0, 3), np.int64)
            out.clear()
            return pa.record_batch([pa.array(rows[:, i].copy()) for i in range(3)], names=["a", "b", "block"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            values = np.concatenate([values, batch.column("value").to_numpy()])
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # this key may go on in the next batch
            if last:
                close(last)
                keys, values = keys[last:], values[last:]
            while len(keys) > most:
                spill(values[:most], int(keys[0]), block)
                keys, values, block = keys[most:], values[most:], block + 1
            yield flush()
        if len(keys):
            close(len(keys))
        yield flush()

    return run


def near_links(values: DataFrame, distance: int, work: str, most: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct 64-bit ``value`` rows within ``distance`` (3 at most) bits."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one blank bit find distances up to 3")
    half = F.when(F.col("bit") < 32, F.col("value").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("value", 32))
    blanked = half.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit % 32)")))
    keyed = (values.select("value", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
             .select((F.expr("shiftleft(cast(bit AS bigint), 32)") + blanked).alias("key"), "value"))
    kind = "a long, b long, block long"
    found = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link_keys(distance, most), kind),
                   f"{work}/found")
    links = found.filter("block < 0").select("a", "b")
    large = found.filter("block >= 0").select(F.col("a").alias("value"), F.col("b").alias("large"), "block")
    if large.isEmpty():
        return links
    # Each pair of blocks of a large key is one small comparison of its own.
    blocks = large.groupBy("large").agg(F.max("block").alias("top"))
    pairs = (large.join(blocks, "large")
             .withColumn("other", F.explode(F.expr("sequence(0L, top)")))
             .filter("top = 0 OR other <> block")
             .select("value", "large", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")))
    more = pairs.repartition("large", "lo", "hi").sortWithinPartitions("large", "lo", "hi").mapInArrow(
        _link_blocks(distance), "a long, b long")
    return links.union(more)


def _link_blocks(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def links(rows: np.ndarray):
            found = _spanning_links(rows[:, 3], int(rows[0, 0]) >> 32, distance)
            found = np.array(found, np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(found[:, i].copy()) for i in range(2)], names=["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("large", "lo", "hi", "value")], axis=1)
            rows = rows if rest is None else np.concatenate([rest, rows])
            edges = (np.flatnonzero((np.diff(rows[:, :3], axis=0) != 0).any(axis=1)) + 1).tolist()
            for s, e in zip([0, *edges], edges):
                yield links(rows[s:e])
            rest = rows[edges[-1]:] if edges else rows
        if rest is not None and len(rest):
            yield links(rest)

    return run


def near_duplicates(docs: DataFrame, work: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by chains of near-equal fingerprints.

    Returns one row for each row of ``docs``: doc_id, fingerprint (16 hex
    digits), component_id (smallest doc_id of the group), value and group_key
    (fingerprint and group as numbers) and text_hash. Null, empty and blank
    texts have fingerprint 0. A null doc_id joins its group but never names it
    unless all lack one. No rows give no rows; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(values, pa.int64())],
                                  names=["doc_id", "text_hash", "value"])

    ship_package(docs.sparkSession)
    marks = stored(docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
                   .mapInArrow(run, "doc_id long, text_hash long, value long"), f"{work}/marks")
    values = stored(marks.groupBy("value").agg(F.min("doc_id").alias("least")), f"{work}/values")
    groups = connected_components(near_links(values.select("value"), distance, work), f"{work}/components")
    named = (values.join(groups.withColumnRenamed("node", "value"), "value", "left")
             .select("value", "least", F.coalesce("component", "value").alias("group_key")))
    named = stored(named, f"{work}/named")
    heads = named.groupBy("group_key").agg(F.min("least").alias("component_id"))
    return (marks.join(named.join(heads, "group_key").drop("least"), "value")
            .select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
                    "component_id", "value", "group_key", "text_hash"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    out = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "simhash"))
    return out.select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, work: str) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each near-duplicate group."""
    groups = near_duplicates(docs, work)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    heads = groups.groupBy("group_key").agg(first.alias("first")).select("first.doc_id", "first.text_hash")
    return keep_rows(docs, {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(F.coalesce("text", F.lit("")))}, heads)
