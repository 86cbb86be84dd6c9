"""Streaming epidemic job: global case and death totals kept current as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.epidemic import percent
from tablewright.streaming.runner import StreamRun, read_changes, run_job, table_stream, write_changes


def start_global_numbers(reports: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep the running sums of new cases and deaths as state; log the totals after every batch."""
    totals = reports.agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
    return write_changes(totals, run, "complete", available_now)


def global_numbers_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The totals of the latest batch with their ratio; NULL totals before any report."""
    changes = read_changes(spark, run, "total_cases double, total_deaths double")
    latest = changes.agg(F.max_by(F.struct("total_cases", "total_deaths"), F.col("batch_id")).alias("t"))
    return latest.select(F.col("t.total_cases").alias("total_cases"),
                         F.col("t.total_deaths").alias("total_deaths"),
                         percent(F.col("t.total_deaths"), F.col("t.total_cases")).alias("death_percentage"))


def stream_global_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global totals over the stream of daily report rows."""
    stream = table_stream(spark, data_dir, "covid_deaths")
    run = run_job(spark, "global_numbers", lambda r: start_global_numbers(stream, r))
    return global_numbers_result(spark, run)
