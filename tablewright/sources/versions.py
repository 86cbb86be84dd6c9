"""Versioned table writes in the cluster's shared storage folder.

Plain Parquet folders have no UPDATE, DELETE or MERGE, so every job that changes a table writes the
table's next version to a new folder and never overwrites a path that its own plan reads (Spark would
delete the input before failing). Versions live under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder holds checkpoints that cut long lineages.

A version becomes current through a commit record, one small file that Spark publishes whole. Tables
that must change together (an order entry changes lines and stock) share one record, so a reader
finds all of their new versions or none.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


_COMMITS = "version string, table string, path string"


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same for every application.

    If only the running context has a checkpoint folder, that is a random folder inside the one that
    was set, and the folder around it is returned. The library never invents a machine-local folder:
    without either setting it fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rpartition("/")[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
    )


def _version_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh folder for the next version of ``table``; nothing is ever written there twice."""
    return f"{storage_root(spark)}/tables/{table}/{_version_id()}"


def write_table(df: DataFrame, table: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a version of ``table`` that is not current yet; returns its path."""
    path = new_version_path(df.sparkSession, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, paths: dict[str, str]) -> None:
    """Make the written versions of several tables current, all together.

    ``paths`` maps table names to completely written folders. The record is a single file, so a job
    that ends before or during this call leaves all the earlier versions current.
    """
    version = _version_id()
    record = spark.createDataFrame([(version, table, path) for table, path in paths.items()], _COMMITS)
    record.coalesce(1).write.mode("append").parquet(f"{storage_root(spark)}/commits")


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the new current version of ``table`` and return its path."""
    path = write_table(df, table)
    commit(df.sparkSession, {table: path})
    return path


def write_and_read(df: DataFrame, table: str) -> DataFrame:
    """Write a new version of ``table`` and return a DataFrame reading that version back."""
    return df.sparkSession.read.parquet(write_version(df, table))


def write_together(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write new versions of several tables that become current together; returns them read back."""
    spark = next(iter(frames.values())).sparkSession
    paths = {table: write_table(df, table) for table, df in frames.items()}
    commit(spark, paths)
    return {table: spark.read.parquet(path) for table, path in paths.items()}


def read_current(spark: SparkSession, *tables: str) -> list[DataFrame]:
    """The current versions of ``tables`` at one moment, whichever applications wrote them.

    All are looked up in the same state of the commit records, so tables that were committed together
    are read together. Fails if one of them was never committed.
    """
    commits = spark.read.schema(_COMMITS).parquet(f"{storage_root(spark)}/commits")
    newest = commits.where(F.col("table").isin(*tables)).groupBy("table").agg(F.max_by("path", "version").alias("path"))
    paths = {row["table"]: row["path"] for row in newest.collect()}  # one row per named table
    missing = [table for table in tables if table not in paths]
    if missing:
        raise LookupError(f"no version of {', '.join(missing)} was ever committed")
    return [spark.read.parquet(paths[table]) for table in tables]


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current version of ``table``; fails if none was ever committed."""
    return read_current(spark, table)[0]


def append_run(df: DataFrame, log: str) -> DataFrame:
    """Add ``df`` to the table ``log``, which grows with every run; returns this run's rows.

    ``read_log`` reads the rows of all runs. A run is part of the log once its rows are all stored.
    """
    return write_and_read(df.withColumn("run", F.lit(_version_id())), f"logs/{log}").drop("run")


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All rows that any completed run added to ``log``, with the column ``run``."""
    commits = spark.read.schema(_COMMITS).parquet(f"{storage_root(spark)}/commits")
    runs = commits.where(F.col("table") == f"logs/{log}").select("path").collect()  # one row per run
    return spark.read.parquet(*[row["path"] for row in runs])


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Cut a long lineage by writing ``df`` to the shared folder and reading it back.

    Used by iterative jobs (hierarchy levels) so each step plans against a short, stored input. With
    ``partition_by``, a later filter on that column reads only the files it needs.
    The data stays reachable for the rest of the run, unlike a local checkpoint.
    """
    path = f"{storage_root(df.sparkSession)}/work/{name}/{_version_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer.partitionBy(partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the number of rows written.

    The count is observed while the rows are written, so it costs no second pass.
    """
    seen = Observation(name)
    path = f"{storage_root(df.sparkSession)}/work/{name}/{_version_id()}"
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), int(seen.get["rows"])


def stage_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a fresh snapshot table and point the session view ``name`` at it.

    An earlier snapshot of the same name is replaced for readers of the view; its files stay where
    they are. Returns the view, which reads the stored rows rather than recomputing ``df``.
    """
    write_and_read(df, name).createOrReplaceTempView(name)
    return df.sparkSession.table(name)
