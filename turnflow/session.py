"""Session helpers: recommended settings and the shared folder for durable state."""

from __future__ import annotations

import hashlib
import os
import pathlib
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions and coalesces
# small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Durable tables, streaming checkpoints and lineage cuts go there, so that a
    job survives the loss of an executor or a restart of the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors, once for each application.

    Functions that run in Python on the executors import it there, wherever the
    driver found it.
    """
    context = spark.sparkContext
    if getattr(context, "_turnflow_shipped", False):
        return
    root = pathlib.Path(__file__).parent
    archive = pathlib.Path(tempfile.mkdtemp(prefix="turnflow-")) / "turnflow_package.zip"
    with zipfile.ZipFile(archive, "w") as package:
        for file in sorted(root.rglob("*.py")):
            package.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    context._turnflow_shipped = True


def state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder under the checkpoint root that belongs to one job and one input.

    The name is derived from the job and its input paths, so a rerun on the
    same input finds the state of the earlier run and can resume from it.
    """
    key = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p
                                for p in inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/turnflow/{job}/{key}"


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the checkpoint root for the documents of one run of a job."""
    return f"{checkpoint_root(spark)}/turnflow/{job}/run-{uuid.uuid4().hex}"


def stored_rows(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back, so that a job's table and its
    documents come from one computation."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
