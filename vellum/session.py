"""Where jobs keep the tables they write, and small helpers for reading inputs.

Jobs that persist results (cleaned tables, quarantines, models, factor tables) write
under the shared folder that the cluster names in ``spark.checkpoint.dir``.  The same
folder serves ``DataFrame.checkpoint`` and ALS checkpoints, so every executor can reach
it and written tables survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Whether Spark deletes the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SLICE_ROWS = 5_000_000  # rows of a large table that are shuffled at a time


def shared_dir(spark: SparkSession) -> str:
    """Base of the shared folder configured for this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder set at
    runtime).  Raises when neither is set: a machine-local temporary folder would not
    be visible to other executors of a real cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs that write tables"
        )
    return base.rstrip("/")


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one job over one input folder (holds its runs, or a resumable table)."""
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.md5(place.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/vellum/{job}/{tag}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A fresh folder for one run of a job: ``<job_root>/run-<time>-<id>``.

    Runs never write into each other's folders and nothing is deleted; a rerun over the
    same input writes the same tables into its own folder.  Names sort by start time.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{job_root(spark, job, source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, job: str, source: str) -> str | None:
    """Folder of the most recent run of ``job`` over ``source`` (None when it never ran)."""
    names = [n for n in list_dir(spark, job_root(spark, job, source)) if n.startswith("run-")]
    return f"{job_root(spark, job, source)}/{max(names)}" if names else None


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system ([] when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One input table stored as ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that start in this context leave no shuffle files behind.

    Spark else keeps these files until the driver happens to collect its garbage, so the disks
    of a job of many steps would hold the shuffles of all of them.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet into a new folder and return it read back.

    The folder must not exist yet (run folders are fresh), so no earlier output is ever
    replaced.  Reading the written files back cuts the lineage: later stages start from
    stored data instead of recomputing the whole plan after a lost executor, and the shuffle
    files of the write are deleted when it ends.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def slices(rows: int, key: str) -> list[Column]:
    """Conditions that split a table of so many ``rows`` by its ``key``; equal keys of any table share a slice."""
    n = 1 + rows // SLICE_ROWS
    return [F.pmod(F.xxhash64(key), F.lit(n)) == i for i in range(n)] if n > 1 else [F.lit(True)]


def write_parts(parts: Iterable[DataFrame], path: str) -> DataFrame:
    """Like :func:`write_table`, for a table that comes in parts.

    Parts are written one after the other, so disks hold the shuffles of one part at a time.
    """
    for i, part in enumerate(parts):
        with shuffles_freed(part.sparkSession):
            part.write.mode("append" if i else "errorifexists").parquet(path)
    return part.sparkSession.read.parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Otherwise it is returned as is and the planner shuffles both sides (adaptive
    execution still splits skewed partitions).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def number_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` plus ``number``, the place of each row in the given order, from 0.

    Tasks number ranges of the order on their own, and each range begins where the counts of
    those before it end.  The ranges are stored first, so that lost tasks number them alike.
    """
    ranges = checkpoint(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    first = F.sum("n").over(Window.orderBy("_range")) - F.col("n")
    firsts = ranges.groupBy("_range").agg(F.count("*").alias("n")).select("_range", first.alias("_first"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranges.join(F.broadcast(firsts), "_range").withColumn("number", F.col("_first") + within).drop("_range", "_first")
