"""Running Structured Streaming jobs over arriving table files.

A stream reads the Parquet files of a table as they arrive in a folder. Each run of a job owns a
checkpoint folder and a sink folder under the shared storage folder; restarting with the same
``StreamRun`` resumes from the checkpoint, so no input file is processed twice and no output is
lost. Sinks are either Spark's Parquet file sink (append-only, exactly once through its commit
log) or change logs written by ``foreachBatch`` into one folder per batch id, where a retried batch
rewrites exactly its own folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.sources.tables import table_path
from tablewright.sources.versions import storage_root

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamRun:
    """Where one run of a streaming job keeps its progress and its output."""

    checkpoint: str
    sink: str


def new_run(spark: SparkSession, job: str) -> StreamRun:
    """A fresh checkpoint and sink for ``job`` in the shared storage folder."""
    base = f"{storage_root(spark)}/streams/{job}/run-{uuid.uuid4().hex[:12]}"
    return StreamRun(checkpoint=f"{base}/checkpoint", sink=f"{base}/sink")


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``table`` of ``data_dir`` read as a stream of its files.

    A table is one file or a folder of files. The stream takes a pattern in place of the path, since
    Spark accepts a single file only that way.
    """
    path = table_path(data_dir, table)
    return read_stream(spark, path.removesuffix(".parquet") + "[.]parquet", spark.read.parquet(path).schema,
                       max_files_per_trigger)


def append_to_files(df: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to the run's Parquet sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", run.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(run.sink)


def read_appended(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    """The rows that a run appended to its sink; none if nothing has arrived."""
    return spark.read.schema(schema).parquet(run.sink)


def start_batches(df: DataFrame, run: StreamRun, write_batch: Callable[[DataFrame, int], None], mode: str,
                  available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch of a stream and its number to ``write_batch``."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_changes(df: DataFrame, run: StreamRun, mode: str = "update",
                  available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``<sink>/batch_id=<n>``.

    A retried batch overwrites only the folder of its own batch id, which this run created, so the
    log holds every batch exactly once.
    """
    sink = run.sink

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    return start_batches(df, run, write_batch, mode, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that batches wrote to ``folder``, with their ``batch_id``; none before the first batch."""
    columns = f"{schema}, {BATCH} bigint"
    try:
        return spark.read.schema(columns).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def read_changes(spark: SparkSession, run: StreamRun, schema: str) -> DataFrame:
    """The change log of a run, of columns ``schema``, with its ``batch_id`` column."""
    return read_batches(spark, run.sink, schema)


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values written by the latest batch (keys compare NULL equal to NULL)."""
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("__latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values])


def run_job(spark: SparkSession, job: str, start: Callable[[StreamRun], StreamingQuery]) -> StreamRun:
    """Start a job on a fresh run, wait for it to consume everything available, return the run."""
    run = new_run(spark, job)
    run_to_end(start(run))
    return run

