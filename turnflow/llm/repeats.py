"""Removal of passages that an earlier document already has.

Every 50-byte string belongs to the smallest hash among its 16-byte parts. Neighbouring
strings mostly share that hash, so a text falls into tiles, and equal strings of any two
documents lie in tiles of the same hash. Tiles meet by hash; nothing else has to be compared.

Where tiles of one hash differ, a Burrows-Wheeler transform of their texts tells which
strings they share: starting from the empty string, all intervals of suffixes with a common
beginning are extended backwards by one byte at a time, an interval with a single suffix is
dropped, and what is left after 50 steps are the repeated strings.

A passage that very many documents have makes buckets too large for one task. Their tiles
are cut into blocks; the strings of all blocks meet in a distributed aggregation, and each
block learns which of its strings an earlier document has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.llm.common import run_folder, stored
from turnflow.session import ship_package

#: Length in bytes of the strings that count as repeated, and of the parts that name their tile.
LENGTH, PART = 50, 16
#: Bytes of text whose tiles a task sends together, and bytes of text for each bucket of tiles.
SENT_BYTES, BUCKET_BYTES = 4 << 20, 3 << 20
#: Bytes of tiles that a task compares at once; buckets usually have about 11 MB. Larger ones go on in blocks.
LARGE_BYTES, BLOCK_BYTES = 16 << 20, 4 << 20
#: Bits of a tile's hash that tell it from others of its bucket. A chance match costs a comparison, no more.
HASH_BITS = (1 << 24) - 1
#: A missing doc_id counts as the latest.
LAST_ID = (1 << 63) - 1
TILE = "bucket int, ids binary, marks binary, starts binary, sizes binary, hashes binary, text binary"
RANGE = "id long, mark long, start long, end long"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def part_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each 16-byte part of ``data``."""
    parts, size = _mixed(np.arange(1, 257, dtype=np.uint64))[data], 1
    while size < PART:  # a power of two
        parts, size = parts[:-size] * np.uint64(2 * size * 0x9E3779B97F4A7C15 + 1 & 0xFFFFFFFFFFFFFFFF) + parts[size:], 2 * size
    return _mixed(parts)


def tile_hashes(data: np.ndarray) -> np.ndarray:
    """For each 50-byte string of ``data`` the smallest hash of its 16-byte parts."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64)
    least, reach, window = part_hashes(data), 1, LENGTH - PART + 1
    while 2 * reach <= window:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[:len(least) - (window - reach)], least[window - reach:])


def _tiles(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Tiles of some texts: number of the text, start, size and hash, and the texts as one."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]])
    hashes = tile_hashes(data)
    inside = np.zeros(len(data) + 1, np.int8)  # starts whose string ends in the same text
    long = ends - begins >= LENGTH
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, ends[long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    own = hashes[starts]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts)) - 1
    at = starts[first]
    text = np.searchsorted(ends, at, "right")
    return text, at - begins[text], starts[last] - at + LENGTH, own[first], at, data


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed byte by byte: the lowest byte of all comes first, then the next.

    High bytes are mostly alike and then take hardly any room.
    """
    columns = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=3).compress(columns.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(columns.T).view(np.int64).ravel()


def _send(buckets: int):
    """Cuts texts (id, mark, text) into tiles and packs those of each bucket.

    Of equal texts at hand only the one with the smallest id is cut; the others
    are repeated as a whole and go to bucket -1 as they are.
    """
    def pack(rows: dict[bytes, tuple[int, int]], copies: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
        zip_ = zstandard.ZstdCompressor(level=3).compress
        texts, owners = list(rows), np.array(list(rows.values()), np.int64).reshape(-1, 2)
        text, start, size, hashes, at, data = _tiles(texts)
        bucket = (_mixed(hashes) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        raw, out = data.tobytes(), []
        for some in np.split(order, cuts) if len(order) else []:
            joined = b"".join([raw[a:b] for a, b in zip(at[some].tolist(), (at[some] + size[some]).tolist())])
            ids = np.diff(owners[text[some], 0], prepend=0)  # ids often rise, so their steps are small
            columns = ids, owners[text[some], 1], start[some], size[some], hashes[some] & np.uint64(HASH_BITS)
            out.append((int(bucket[some[0]]), *map(_pack, columns), zip_(joined)))
        if copies:
            ids, marks, sizes = np.array(copies, np.int64).T
            none = np.empty(0, np.int64)
            out.append((-1, *map(_pack, (np.diff(ids, prepend=0), marks, np.zeros_like(ids), sizes, none)), zip_(b"")))
        if out:
            yield pa.record_batch([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*out))],
                                  names=[c.split()[0] for c in TILE.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, copies, size = {}, [], 0
        for batch in batches:
            for owner, mark, text in zip(*(batch.column(c) for c in ("id", "mark", "text"))):
                text, own = text.as_py().encode("utf-8", "surrogatepass"), (owner.as_py(), mark.as_py())
                if len(text) < LENGTH:
                    continue
                other = rows.get(text)
                if other is None:
                    size += len(text)
                if other is None or own[0] < other[0]:
                    rows[text], own = own, other
                elif own[0] == other[0]:  # neither is earlier
                    own = None
                if own:
                    copies.append((*own, len(text)))
                if size >= SENT_BYTES:
                    yield from pack(rows, copies)
                    rows, copies, size = {}, [], 0
        if rows:
            yield from pack(rows, copies)

    return run


def related(texts: list[bytes]) -> np.ndarray:
    """Which of some different tiles may share a 50-byte string with another.

    All strings of a tile hold the part that named it, and with it the 16 bytes
    before or the 16 bytes after. Tiles that have neither in common with any
    other tile share no string. A tile that holds its part twice always stays.
    """
    parts = part_hashes(np.frombuffer(b"".join(texts) + bytes(PART), np.uint8))
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    tile = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(tile)) <= (begins + sizes - PART)[tile]
    named = np.where(inside, parts[:len(tile)], np.uint64(0xFFFFFFFFFFFFFFFF))
    at = np.flatnonzero(named == np.minimum.reduceat(named, begins)[tile])
    stays = np.bincount(tile[at], minlength=len(texts)) > 1
    for step in (-PART, PART):
        near = at + step
        fits = (near >= begins[tile[at]]) & (near + PART <= (begins + sizes)[tile[at]])
        key = parts[at[fits]] * np.uint64(0x9E3779B97F4A7C15) + parts[near[fits]]
        _, same, counts = np.unique(key, return_inverse=True, return_counts=True)
        stays[tile[at[fits]][counts[same] > 1]] = True
    return stays


def repeated_strings(texts: list[bytes], ids: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each byte of the joined ``texts`` the smallest id with the string that starts there.

    ``ids`` has one id for each text. Strings end where their text ends;
    places too close to that have their own text's id.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    text = np.zeros(sizes.sum(), np.int64)  # a 0 ends each text, bytes count from 1
    real = np.ones(len(text), bool)
    real[np.cumsum(sizes) - 1] = False
    text[real] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    room = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(text))
    owner = np.repeat(ids, sizes)

    # Order of the suffixes by their first bytes, at least ``length`` of them; seven fit into one number.
    rank, width = text, 7
    for i in range(1, width):
        rank = (rank << 9) + np.append(text[i:], np.zeros(min(i, len(text)), np.int64))
    while True:
        order = np.argsort(rank)
        fresh = np.concatenate([[0], np.cumsum(np.diff(rank[order]) != 0)])
        rank = np.empty(len(text), np.int64)
        rank[order] = fresh
        if width >= length or fresh[-1] == len(text) - 1:
            break
        rank = rank * (len(text) + 1) + np.concatenate([rank[width:] + 1, np.zeros(min(width, len(text)), np.int64)])
        width *= 2
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    transform = text[order - 1]  # the byte before each suffix
    step = place[order - 1]
    first_byte, ahead = text[order], room[order]

    # ``group`` names the interval of each suffix that still shares its beginning with another.
    active, group = np.arange(len(text)), np.zeros(len(text), np.int64)
    for reached in range(1, length + 1):
        before = transform[active]
        at = step[active]
        fits = (before > 0) & (ahead[at] >= reached)
        slot = np.full(len(text), -1)
        slot[at[fits]] = group[fits]
        at = np.flatnonzero(slot >= 0)
        group, before = slot[at], first_byte[at]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (before[1:] != before[:-1])
        shared = ~(new[:-1] & new[1:])
        active, group = at[shared], np.cumsum(new[:-1])[shared]
        if not len(active):
            break
    least = owner.copy()
    if len(active):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        smallest = np.minimum.reduceat(owner[order[active]], first)
        least[order[active]] = np.repeat(smallest, np.diff(np.append(first, len(active))))
    return least[real]


def _read_tiles(rows: list[dict]) -> tuple:
    """Ids, marks, starts, sizes and hashes of packed tiles, and their texts as one."""
    unzip = zstandard.ZstdDecompressor().decompress
    return (np.concatenate([np.cumsum(_unpack(r["ids"])) for r in rows]),
            *(np.concatenate([_unpack(r[c]) for r in rows]) for c in ("marks", "starts", "sizes", "hashes")),
            b"".join(unzip(r["text"]) for r in rows))


def _find(rows: list[dict]) -> pa.RecordBatch:
    """Ranges (id, mark, start, end) of one bucket's tiles that an earlier text has."""
    ids, marks, starts, sizes, hashes, joined = _read_tiles(rows)
    if rows[0]["bucket"] < 0:
        return _ranges(ids, marks, starts, starts + sizes)
    ends = np.cumsum(sizes)

    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
    counts = np.diff(np.append(first, len(order)))
    several = np.minimum.reduceat(ids[order], first) < np.maximum.reduceat(ids[order], first)
    keep = order[np.repeat(several, counts)]
    if not len(keep):
        return _ranges(*[np.empty(0, np.int64)] * 4)
    ids, marks, starts, sizes, hashes, ends = (x[keep] for x in (ids, marks, starts, sizes, hashes, ends))

    # Equal tiles are looked at once, under the smallest id.
    number: dict[bytes, int] = {}
    kind = np.fromiter((number.setdefault(joined[e - n:e], len(number)) for e, n in zip(ends.tolist(), sizes.tolist())),
                       np.int64, len(ends))
    texts = list(number)
    owner = np.full(len(texts), LAST_ID)
    np.minimum.at(owner, kind, ids)
    of_kind = np.zeros(len(texts), np.int64)
    of_kind[kind] = hashes
    same = np.unique(of_kind, return_inverse=True, return_counts=True)
    differ = np.flatnonzero(same[2][same[1]] > 1)  # kinds that share their hash with another
    if len(differ):
        differ = differ[related([texts[i] for i in differ.tolist()])]

    whole = np.ones(len(texts), bool)
    whole[differ] = False
    gone = whole[kind] & (owner[kind] < ids)
    found = [np.stack([ids[gone], marks[gone], starts[gone], (starts + sizes)[gone]])]
    if len(differ):
        least = repeated_strings([texts[i] for i in differ.tolist()], owner[differ])
        length = np.array([len(texts[i]) for i in differ.tolist()])
        begin = np.zeros(len(texts), np.int64)
        begin[differ] = np.cumsum(length) - length
        part = np.flatnonzero(~whole[kind])
        nth, tile = _each_string(sizes[part])
        tile = part[tile]
        hit = least[begin[kind[tile]] + nth] < ids[tile]
        found.append(_runs(nth[hit], tile[hit], ids, marks, starts))
    return _ranges(*np.concatenate(found, axis=1))


def _each_string(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in its tile and number of the tile, for each 50-byte string of tiles of these ``sizes``."""
    n = sizes - LENGTH + 1
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n), np.repeat(np.arange(len(n)), n)


def _runs(nth: np.ndarray, tile: np.ndarray, ids: np.ndarray, marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ids, marks, starts and ends of the runs that neighbouring strings of a tile make up."""
    new = np.ones(len(nth), bool)
    new[1:] = (tile[1:] != tile[:-1]) | (nth[1:] != nth[:-1] + 1)
    a = np.flatnonzero(new)
    b = np.append(a[1:], len(nth))[:len(a)] - 1
    return np.stack([ids[tile[a]], marks[tile[a]], starts[tile[a]] + nth[a], starts[tile[a]] + nth[b] + LENGTH])


def _ranges(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], names=["id", "mark", "start", "end"])


def _find_all(most: int):
    """Reads packed tiles sorted by bucket, one bucket at a time; gives ranges, or the tiles of larger buckets by block."""
    kinds = {"bucket": pa.int32(), "block": pa.int64()}
    tiles = [*(c.split()[0] for c in TILE.split(", ")), "block"]

    def batch_of(ranges: pa.RecordBatch | None, rows: list[dict]) -> pa.RecordBatch:
        ranges = ranges or pa.record_batch([pa.nulls(len(rows), pa.int64())] * 4, names=["id", "mark", "start", "end"])
        rows = rows or [{}] * ranges.num_rows
        columns = [pa.array([r.get(c) for r in rows], kinds.get(c, pa.binary())) for c in tiles]
        return pa.record_batch([*ranges.columns, *columns], names=[*ranges.schema.names, *tiles])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket, size = [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket or bucket < 0:
                    if held:
                        yield batch_of(_find(held), [])
                    held, bucket, size = [], row["bucket"], 0
                held.append(row | {"block": size // min(most, BLOCK_BYTES)})
                size += zstandard.frame_content_size(row["text"])
                if size > most:
                    yield batch_of(None, held)
                    held = []
        if held:
            yield batch_of(_find(held), [])

    return run


def _strings(sizes: np.ndarray, joined: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Place, tile and bytes of each 50-byte string of some tiles."""
    nth, tile = _each_string(sizes)
    at = (np.cumsum(sizes) - sizes)[tile] + nth
    data = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), LENGTH)[at]
    ends = np.arange(len(at) + 1, dtype=np.int32) * np.int32(LENGTH)
    return nth, tile, pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different strings of packed tiles, each with its smallest and largest id."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, _, _, sizes, _, joined = _read_tiles([row])
            _, tile, strings = _strings(sizes, joined)
            own = pa.table({"string": strings, "id": ids[tile]}).group_by("string").aggregate([("id", "min"), ("id", "max")])
            columns = {"bucket": pa.array([row["bucket"]] * len(own), pa.int32()), "block": pa.array([row["block"]] * len(own), pa.int64()),
                       "string": own["string"], "least": own["id_min"], "last": own["id_max"]}
            yield from pa.table(columns).to_batches(max_chunksize=1 << 16)


def _find_in_block(tiles: pa.Table, shared: pa.Table) -> pa.Table:
    """Ranges of a block's tiles; ``shared`` has the smallest id of each string that several texts have."""
    ids, marks, starts, sizes, _, joined = _read_tiles(tiles.to_pylist())
    nth, tile, strings = _strings(sizes, joined)
    known = pc.fill_null(pc.index_in(strings, value_set=shared["string"].combine_chunks()), len(shared)).to_numpy()
    hit = np.append(shared["least"].to_numpy(), LAST_ID)[known] < ids[tile]
    return pa.Table.from_batches([_ranges(*_runs(nth[hit], tile[hit], ids, marks, starts))])


def _find_across_blocks(tiles: DataFrame) -> DataFrame:
    """Ranges of the tiles of large buckets, whatever block the earlier text is in."""
    strings = tiles.repartition("bucket", "block").mapInArrow(
        _list_strings, "bucket int, block long, string binary, least long, last long")
    shared = (strings.groupBy("bucket", "string")
              .agg(F.min("least").alias("least"), F.max("last").alias("last"), F.collect_set("block").alias("blocks"))
              .filter("least < last").select("bucket", F.explode("blocks").alias("block"), "string", "least"))
    return tiles.groupBy("bucket", "block").cogroup(shared.groupBy("bucket", "block")).applyInArrow(_find_in_block, RANGE)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, to move less."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = pa.array([pack(t.as_py().encode("utf-8", "surrogatepass")) for t in batch.column("text")], pa.binary())
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "id", "mark")), texts],
                              names=["doc_id", "id", "mark", "packed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the ranges out of each text."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for doc, text, ranges in zip(*(batch.column(c) for c in ("doc_id", "packed", "ranges"))):
            data, kept, at, removed, spans = unpack(text.as_py()), hashlib.sha256(), 0, 0, 0
            for r in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                if r[0] > at or not spans:  # a new run; touching ones are one
                    kept.update(data[at:r[0]])
                    spans, at = spans + 1, r[0]
                removed += max(0, r[1] - at)
                at = max(at, r[1])
            kept.update(data[at:])
            rows.append((doc.as_py(), len(data), removed, spans, kept.hexdigest()))
        yield pa.record_batch([pa.array(c, pa.string() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows) if rows else [[]] * 5)],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame, work: str, most: int = LARGE_BYTES) -> DataFrame:
    """Size, removed bytes, removed runs and hash of the rest for each row of ``docs`` (doc_id, text).

    A byte goes if it lies in a 50-byte string that also starts in a text with a
    smaller doc_id. Rows with the same doc_id don't count against each other,
    and a missing doc_id counts as the largest. Null texts are empty; other
    columns are ignored. Buckets with over ``most`` bytes of tiles are compared in blocks.
    """
    ship_package(docs.sparkSession)
    owner = F.coalesce("doc_id", F.lit(LAST_ID)).alias("id")
    # Rows that share a doc_id are told apart by a hash of their text; others need none.
    shared = not docs.select(owner).groupBy("id").count().filter("count > 1").isEmpty()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), owner).select(
        "doc_id", "text", "id", (F.xxhash64("text") if shared else F.lit(0).cast("long")).alias("mark"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tiles = rows.select("id", "mark", "text").mapInArrow(_send(size // BUCKET_BYTES + 1), TILE)
    found = stored(tiles.repartition("bucket").sortWithinPartitions("bucket")
                   .mapInArrow(_find_all(most), f"{RANGE}, {TILE}, block long"), f"{work}/ranges")
    large = found.filter("block IS NOT NULL").drop("id", "mark", "start", "end")
    found = found.filter("block IS NULL").select("id", "mark", "start", "end")
    if not large.isEmpty():
        found = found.union(_find_across_blocks(large))
    ranges = found.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    packed = rows.mapInArrow(_compress, "doc_id long, id long, mark long, packed binary")
    return packed.join(ranges, ["id", "mark"], "left").select("doc_id", "packed", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to documents before it."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "repeats"))
