"""Restartable ingestion of rating events: streaming state and batch-by-batch upserts.

These jobs keep "the latest valid rating per (user, movie)" as events arrive:

* :func:`start_latest_ratings` - Structured Streaming aggregation whose state (one small
  struct per key) lives in the checkpoint; every micro-batch writes the keys it changed
  into a new attempt folder under its ``batch_id``; a batch replayed after a restart
  writes its rows again, which changes no maximum, even if the first attempt was cut off.
* :func:`movie_rating_stats_table` - per-movie counts and means over what that stream wrote.
* :func:`merge_rating_batches` - a plain batch job that merges daily load batches into a
  stored table, recording merged batches in a manifest and resuming after a stop;
  table versions are written once into new folders and never replaced.

"Latest" means the latest ``rated_at``; equal times go to the higher rating, so exact
duplicates and late arrivals never change the outcome and nothing is dropped for lateness.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.session import list_dir
from vellum.sources.ratings import KEY, is_valid, latest_rating

EVENT_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"
CURRENT_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, last_loaded_at timestamp"
MANIFEST_SCHEMA = "loaded_at timestamp, data_dir string, whole boolean, version int, attempt string"
COMPACT_EVERY = 20  # folders that a reader of the upserted table has to fold at most


def event_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Rating events arriving as parquet files in ``landing_dir`` (oldest files first)."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


# ---------------------------------------------------------------- latest rating per key


def start_latest_ratings(events: DataFrame, checkpoint_dir: str, output_dir: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest valid rating per (user, movie) from a stream of events.

    Each micro-batch writes the keys whose latest rating changed to
    ``<output_dir>/changes/batch_id=<n>/attempt=<id>``; a batch replayed after a restart
    adds an identical attempt.  :func:`latest_ratings_table` folds the changes into the
    result table (repeated changes are harmless to a maximum).
    """
    latest = events.where(is_valid()).groupBy(*KEY).agg(latest_rating().alias("best"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select(*KEY, "best.rating", "best.rated_at").write.mode("errorifexists").parquet(
            _attempt_dir(f"{output_dir}/changes", batch_id)
        )

    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_changes)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_ratings_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at``: the newest change of every key (equals the stream's state)."""
    changes = spark.read.parquet(f"{output_dir}/changes").drop("batch_id", "attempt")
    best = changes.groupBy(*KEY).agg(latest_rating().alias("best"))
    return best.select(*KEY, "best.rating", "best.rated_at")


# ---------------------------------------------------------------- per-movie statistics


def movie_rating_stats_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """``movie_id, n_ratings, mean_rating`` over the latest ratings that the stream has written.

    Counts and sums are combined before the shuffle, so a movie with a large share of the
    ratings costs no more than any other.
    """
    latest = latest_ratings_table(spark, output_dir)
    return latest.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def store_result(table: DataFrame, output_dir: str) -> DataFrame:
    """Write a folded result table to a new ``<output_dir>/result/<id>`` folder and return it read back."""
    path = f"{output_dir}/result/{uuid.uuid4().hex}"
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


def _attempt_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- batch-by-batch upserts


def _best_of(rows: DataFrame) -> DataFrame:
    """Latest rated_at, then higher rating, then earliest load, per key."""
    order = F.struct(
        F.col("rated_at").alias("rated_at"),
        F.col("rating").alias("rating"),
        (-F.unix_micros("last_loaded_at")).alias("neg_loaded"),
        F.col("last_loaded_at").alias("last_loaded_at"),
    )
    return rows.groupBy(*KEY).agg(F.max(order).alias("b")).select(
        *KEY, "b.rating", "b.rated_at", "b.last_loaded_at"
    )


def _committed(spark: SparkSession, table_dir: str) -> tuple[int, list[str], set]:
    """Highest committed version, the folders that make up the table, and the load times (in microseconds) merged so far."""
    manifest_dir = f"{table_dir}/manifest"
    attempts = [f"{manifest_dir}/{v}/{a}" for v in list_dir(spark, manifest_dir) for a in list_dir(spark, f"{manifest_dir}/{v}")]
    # A manifest without its success marker was cut off while it was written.
    complete = [path for path in attempts if "_SUCCESS" in list_dir(spark, path)]
    if not complete:
        return 0, [], set()
    manifest = spark.read.schema(MANIFEST_SCHEMA).option("basePath", manifest_dir).parquet(*complete)
    # One manifest attempt per version (the first), in case a version was recorded twice.
    entries: dict[int, tuple] = {}
    merged: dict[int, set] = {}
    for r in manifest.withColumn("micros", F.unix_micros("loaded_at")).orderBy("version", "attempt").collect():
        if entries.setdefault(r["version"], (r["attempt"], r["data_dir"], r["whole"]))[0] == r["attempt"]:
            merged.setdefault(r["version"], set()).add(r["micros"])
    folders: list[str] = []
    for version in sorted(entries):
        _, folder, whole = entries[version]
        folders = [folder] if whole else [*folders, folder]
    return max(entries), folders, set().union(*merged.values())


def merge_rating_batches(events: DataFrame, table_dir: str, batches_per_commit: int = 100,
                         max_commits: int | None = None) -> DataFrame:
    """Merge load batches (one per ``loaded_at``) into the table at ``table_dir``, oldest first.

    Invalid events are skipped.  A stored row is replaced only by a later ``rated_at``, or
    an equal one with a higher rating; equal rows keep the earliest ``last_loaded_at``.

    A daily run finds one new batch and commits it.  A backlog is merged in commits of at
    most ``batches_per_commit`` consecutive batches: each commit reads the events once, and a
    stop costs at most the commit under way; the rule is a total order, so the table is the one that single batches would give.
    A commit writes only the winning rows of its batches into a new folder, then a manifest
    entry that names the folder and the batches.  Readers fold the folders by the same rule,
    and every ``COMPACT_EVERY``-th folder holds the whole table, so that few are read.  A
    folder without a complete manifest entry is an interrupted commit: it is ignored and its
    batches are merged again, so no key appears twice and nothing is overwritten.

    A merged batch is closed: events that are added to it later are not read.  Events without
    a load time belong to no batch.

    Returns the table after the last commit.
    """
    spark = events.sparkSession
    version, folders, merged = _committed(spark, table_dir)
    valid = events.where(is_valid()).select(*KEY, "rating", "rated_at", F.col("loaded_at").alias("last_loaded_at"))
    loads = events.where("loaded_at IS NOT NULL").select(F.unix_micros("loaded_at").alias("micros")).distinct()
    pending = sorted({r["micros"] for r in loads.collect()} - merged)
    commits = 0
    while pending and (max_commits is None or commits < max_commits):
        chunk, pending = pending[:batches_per_commit], pending[batches_per_commit:]
        # The range reaches the scan; the list leaves out what is merged already.
        first, last = (F.timestamp_micros(F.lit(micros)) for micros in (chunk[0], chunk[-1]))
        rows = valid.where(F.col("last_loaded_at").between(first, last) & F.unix_micros("last_loaded_at").isin(chunk))
        whole = len(folders) + 1 >= COMPACT_EVERY
        if whole:
            rows = rows.unionByName(_stored(spark, folders))
        version, attempt = version + 1, uuid.uuid4().hex
        data_dir = f"{table_dir}/versions/v={version}/attempt={attempt}"
        _best_of(rows).write.mode("errorifexists").parquet(data_dir)
        entry = spark.range(0, 1, 1, 1).select(F.explode(F.lit(chunk)).alias("micros"), F.lit(data_dir).alias("data_dir"), F.lit(whole).alias("whole"))
        entry.withColumn("loaded_at", F.timestamp_micros("micros")).drop("micros").write.mode("errorifexists").parquet(f"{table_dir}/manifest/version={version}/attempt={attempt}")
        folders = [data_dir] if whole else [*folders, data_dir]
        commits += 1
    return _best_of(_stored(spark, folders))


def _stored(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The rows of the given table folders, not folded."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CURRENT_SCHEMA)
