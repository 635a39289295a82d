"""Shared helpers of the corpus operators: stored intermediates, words and row selection."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.session import checkpoint_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


#: Bytes of text that a Python task works on at once; a longer text goes alone.
SLICE_BYTES = 8 << 20


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/turnflow/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to the shared ``folder`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never makes the steps before run again.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def keep_rows(docs: DataFrame, keys: dict[str, Column], chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``keys`` are among ``chosen``, one for each key.

    ``chosen`` has one column for each entry of ``keys``, under its name. Rows
    travel as one struct, so no column of ``docs`` can clash with a key. Nulls
    equal nulls.
    """
    rows = docs.select(F.struct("*").alias("row"), *(c.alias(k) for k, c in keys.items()))
    want = chosen.select(*(F.col(k).alias(f"want_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"want_{k}")) for k in keys]
    return rows.join(want, same, "left_semi").dropDuplicates(list(keys)).select("row.*")


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut non-null ``texts`` into ranges of at most ``most`` bytes, or of one longer text."""
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(size):
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + most, "right")))
        yield start, end
        start = end
