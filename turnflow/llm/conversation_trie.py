"""Prefix trie of conversations: which ones open alike, and how much text they share.

Every turn gets a mark made from its place and content; the marks of the first d
turns together name a prefix. Conversations are first grouped by whole blocks of
turns. Only where blocks after the same prefix differ are their turns compared one
by one; elsewhere a block's turns all belong to the same conversations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnflow.llm.common import stored

#: Turns in a block.
BLOCK = 4
#: Blocks of one conversation whose marks are added up at once.
CHUNK = 1024


def turn_contents(turns: DataFrame, work: str) -> DataFrame:
    """Number the turns of each conversation: conv_id, place (from 1), content (two hashes), size (code points).

    Turns are ordered by ``turn``, null first, then by content; null roles and
    texts count as empty. Rows without a conv_id belong to no conversation and are
    left out. Sorted ranges of rows are numbered side by side, so a long
    conversation needs no task of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    hashed = (turns.filter(F.col("conv_id").isNotNull())
              .select(F.col("conv_id").cast("long"), "turn", content.alias("content"), F.length(text).cast("long").alias("size")))
    order = ["conv_id", "turn", "content"]
    ranged = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    # Row numbers are gapless within a partition, whose number stands above them.
    rows = stored(ranged.withColumn("row", F.monotonically_increasing_id()), f"{work}/ordered")
    rows = rows.withColumn("range", F.shiftright("row", 33))
    ranges = rows.groupBy("conv_id", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("range")) - F.col("n")
    return (rows.join(ranges.select("conv_id", "range", "first", before.alias("before")), ["conv_id", "range"])
            .select("conv_id", (F.col("before") + F.col("row") - F.col("first") + 1).alias("place"), "content", "size"))


def _both(marks: list[Column]) -> Column:
    return F.struct(*(reduce(lambda x, y: x.bitwiseXOR(y), (m[k] for m in marks)).alias(k) for k in "ab"))


def _total(mark: str) -> Column:
    """Mark of all rows of a group together; the order of the rows plays no part, as marks include the place."""
    return F.struct(*(F.bit_xor(F.col(mark)[k]).alias(k) for k in "ab"))


def _blocks(numbered: DataFrame) -> DataFrame:
    """One row for each conversation and block: its turns, and the prefix marks before and after it."""
    mark = F.struct(F.xxhash64("place", "content.a", "content.b").alias("a"),
                    F.xxhash64("content.b", "content.a", "place").alias("b"))
    own = (numbered.select("conv_id", F.expr(f"(place - 1) div {BLOCK}").alias("block"), "place", "size", mark.alias("mark"))
           .groupBy("conv_id", "block")
           .agg(_total("mark").alias("own"), F.sort_array(F.collect_list(F.struct("place", "mark", "size"))).alias("turns"))
           .withColumn("chunk", F.expr(f"block div {CHUNK}")))
    chunks = own.groupBy("conv_id", "chunk").agg(_total("own").alias("all"))
    to_here = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = chunks.select("conv_id", "chunk", _both([_over("all", to_here), F.col("all")]).alias("earlier"))
    in_chunk = Window.partitionBy("conv_id", "chunk").orderBy("block")
    after = _both([F.col("earlier"), _over("own", in_chunk)])
    return (own.join(chunks, ["conv_id", "chunk"]).withColumn("after", after)
            .select("conv_id", "block", "turns", _both([F.col("after"), F.col("own")]).alias("before"), "after"))


def _over(mark: str, window) -> Column:
    return F.struct(*(F.bit_xor(F.col(mark)[k]).over(window).alias(k) for k in "ab"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """Distinct prefixes: depth, mark, parent_mark, n_convs, conv_id (the smallest member) and size of the last turn."""
    same = (blocks.groupBy("block", "before", "after")
            .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")))
    siblings = same.groupBy("block", "before").agg((F.count("*") > 1).alias("differ"))

    def after(turns: Column, k: str) -> Column:
        return F.aggregate(turns, F.col("before")[k], lambda mark, turn: mark.bitwiseXOR(turn["mark"][k]))

    steps = F.transform("turns", lambda turn, i: F.struct(
        turn["place"].alias("depth"), turn["size"].alias("size"),
        *(after(F.slice("turns", 1, i + more), k).alias(f"{name}_{k}")
          for name, more in (("parent", 0), ("mark", 1)) for k in "ab")))
    turns = (same.join(siblings, ["block", "before"]).select("differ", "n_convs", "conv_id", F.inline(steps))
             .select("differ", "depth", "n_convs", "conv_id", "size",
                     F.struct(F.col("mark_a").alias("a"), F.col("mark_b").alias("b")).alias("mark"),
                     F.struct(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).alias("parent_mark")))
    columns = ["depth", "mark", "parent_mark", "size", "n_convs", "conv_id"]
    compared = (turns.filter("differ").groupBy(*columns[:4])
                .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    return compared.union(turns.filter("not differ").select(columns))


def _with_subtrees(nodes: DataFrame, work: str) -> DataFrame:
    """Add up ``leaf`` and ``saved`` over everything below each node, in as many rounds as the depth has bits.

    After round k a node holds the sums of all nodes less than 2^k steps below it,
    and knows its ancestor 2^k steps above. One more round adds what the nodes
    exactly 2^k steps below hold.
    """
    deepest, step = nodes.agg(F.max("depth")).first()[0] or 0, 1
    sums = nodes.select("depth", "mark", F.col("parent_mark").alias("up"), F.col("leaf").alias("n_leaves"),
                        F.col("saved").alias("saved_tokens"))
    while step <= deepest:
        below = (sums.filter(F.col("depth") >= step).groupBy((F.col("depth") - step).alias("depth"), F.col("up").alias("mark"))
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")))
        above = sums.filter(F.col("depth") >= step).select(F.col("depth").alias("up_depth"), F.col("mark").alias("up"),
                                                           F.col("up").alias("next"))
        far = sums.filter(F.col("depth") >= 2 * step).withColumn("up_depth", F.col("depth") - step)
        moved = (far.join(above, ["up_depth", "up"]).drop("up_depth", "up").withColumnRenamed("next", "up")
                 .unionByName(sums.filter(F.col("depth") < 2 * step).withColumn("up", F.lit(None).cast(sums.schema["up"].dataType))))
        sums = stored(moved.join(below, ["depth", "mark"], "left").select(
            "depth", "mark", "up", *((F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
                                     for a, b in (("n_leaves", "more_leaves"), ("saved_tokens", "more_saved")))), f"{work}/sums-{step}")
        step *= 2
    return sums.drop("up")


def trie_of(numbered: DataFrame, conversations: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """The trie of ``numbered`` turns, as ``turn_contents`` gives them, and where each conversation ends.

    ``conversations`` lists every conv_id once; those without turns belong to the
    root alone. Nodes: conv_id (the smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in the subtree) and saved_tokens
    (code points that the subtree's prefixes would spare if stored once). Ends:
    member, conv_id and depth of the node where it ends. conv_id and depth name a
    node. Without conversations there is not even a root.
    """
    blocks = stored(_blocks(numbered), f"{work}/blocks")
    none = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    root = (conversations.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0")
            .select(F.lit(0).cast("long").alias("depth"), none.alias("mark"), F.lit(None).cast("struct<a:long,b:long>").alias("parent_mark"),
                    F.lit(0).cast("long").alias("size"), "n_convs", "conv_id"))
    nodes = stored(root.union(_nodes(blocks)), f"{work}/nodes")
    children = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_mark").alias("mark"))
                .agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, ["depth", "mark"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), f"{work}/family")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent_mark"), F.col("conv_id").alias("parent_conv_id"))
    trie = (nodes.join(_with_subtrees(nodes, work), ["depth", "mark"]).join(parents, ["depth", "parent_mark"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    last = (blocks.groupBy(F.col("conv_id").alias("member"))
            .agg(F.max_by(F.struct(F.element_at("turns", -1)["place"].alias("depth"), F.col("after").alias("mark")), "block").alias("end")))
    ends = (conversations.select(F.col("conv_id").alias("member")).join(last, "member", "left")
            .select("member", F.coalesce("end.depth", F.lit(0)).alias("depth"), F.coalesce("end.mark", none).alias("mark"))
            .join(nodes.select("depth", "mark", "conv_id"), ["depth", "mark"]).select("member", "conv_id", "depth"))
    return trie, ends


def conversation_trie(turns: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text) and where each conversation ends; see ``trie_of``.

    Equal rows are turns of their own, and other columns are ignored.
    """
    numbered = stored(turn_contents(turns, work), f"{work}/numbered")
    return trie_of(numbered, numbered.select("conv_id").distinct(), work)
