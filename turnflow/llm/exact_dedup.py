"""Exact deduplication against a persistent index of text digests.

The index is a table with one row for each distinct text, bucketed and sorted
by digest. A new delivery is reduced to its distinct texts, an anti-join on the
buckets finds the ones the index lacks, and those are appended. Only the new
delivery is shuffled, however large the index has grown. Each digest carries its
delivery's name, so a delivery that is repeated after a failure finds its own
texts still new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.llm.common import SPACE, keep_rows, run_folder, stored


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space, as binary; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, ""), 256))


def bucket_count(texts: int) -> int:
    """Buckets for an index that will hold about this many texts: two million in each."""
    return max(64, -(-texts // 2_000_000))


class DigestIndex:
    """A digest table in ``folder``; a later session continues it with the same folder.

    ``buckets`` has to stay the same for the life of the folder. ``close`` takes
    the table's name out of the catalog again; the folder stays.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, keep_chars BIGINT, delivery STRING) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{folder}'")

    def unseen(self, groups: DataFrame, delivery: str) -> DataFrame:
        """The rows of ``groups`` (one for each digest) that the index lacks, or has from this ``delivery``."""
        others = self.spark.table(self.table).filter(F.col("delivery") != delivery)
        return groups.join(others.select("digest").hint("merge"), "digest", "left_anti")

    def append(self, groups: DataFrame, delivery: str) -> None:
        """Add ``groups``, but for those that an earlier attempt of the ``delivery`` has added."""
        own = self.spark.table(self.table).filter(F.col("delivery") == delivery)
        (groups.join(own.select("digest").hint("merge"), "digest", "left_anti")
         .select("digest", "keep_id", "keep_chars", F.lit(delivery).alias("delivery"))
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))

    def rows(self) -> DataFrame:
        """The index as plain files: joins on it may then split a hot digest."""
        return self.spark.read.schema(self.spark.table(self.table).schema).parquet(self.folder).drop("delivery")

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")


def deduplicate(docs: DataFrame, index: DigestIndex, work: str, delivery: str | None = None) -> DataFrame:
    """Mark each row of ``docs`` (doc_id, text) as kept or as a copy, and extend the index.

    Of equal texts the row with the most characters stays, then the one with
    the smallest doc_id; a text the index already has stays with its earlier
    row. Returns doc_id, keep_id, group_size (rows of this delivery with the
    text), kept, digest and n_chars, one row for each row of ``docs``. Give the
    ``delivery`` a name to be able to repeat it: under the same name the same rows
    are kept again.

    Null and blank texts are equal to each other. A null doc_id is kept only
    if all copies lack one. Rows that repeat a kept row's doc_id and length are
    all marked kept; :func:`keep_first_copies` leaves one. No rows give no
    rows, and other columns are ignored.
    """
    delivery = delivery or uuid.uuid4().hex
    keys = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                              F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars")),
                  f"{work}/keys")
    first = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = stored(keys.groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first"))
                    .select("digest", "group_size", F.col("first.doc_id").alias("keep_id"),
                            (-F.col("first.less")).alias("keep_chars")), f"{work}/groups")
    new = stored(index.unseen(groups, delivery).withColumn("is_new", F.lit(True)), f"{work}/new")
    index.append(new, delivery)
    owners = (groups.select("digest", "group_size").join(index.rows(), "digest")
              .join(new.select("digest", "is_new"), "digest", "left"))
    kept = (F.col("is_new").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))
            & (F.col("n_chars") == F.col("keep_chars")))
    return keys.join(owners, "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"),
                                              "digest", "n_chars")


def _alone(docs: DataFrame, work: str) -> DataFrame:
    """``deduplicate`` against a new index of its own."""
    index = DigestIndex(docs.sparkSession, f"{work}/index", bucket_count(docs.count()))
    marks = deduplicate(docs, index, work)
    index.close()
    return marks


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keeper and the group size of every document's text, from a new index."""
    return _alone(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "exact_dedup")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def keep_first_copies(docs: DataFrame, work: str) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    return keep_rows(docs, {"doc_id": F.col("doc_id"), "digest": text_digest(F.col("text")),
                            "n_chars": F.length(F.coalesce("text", F.lit(""))).cast("long")},
                     _alone(docs, work).filter("kept"))
