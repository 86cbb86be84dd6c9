"""Streaming housing jobs: removing repeated sales and cleaning sales as records arrive.

Sale records may arrive in any order. Deduplication keeps, per duplicate group, the record with the
lowest ``unique_id`` as state in Spark's state store; whenever a batch lowers a group's kept id, the
new choice is logged, and the latest choice per group is the answer. Exact deduplication over an
unbounded stream keeps one state row per group for good: there is no event time after which a
group could be forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.plans.housing import DUPLICATE_KEYS, clean_sales
from tablewright.streaming.runner import (
    StreamRun,
    append_to_files,
    latest_per_key,
    read_appended,
    read_changes,
    run_job,
    table_stream,
    write_changes,
)

KEPT = ["unique_id", "sold_as_vacant"]
KEPT_SCHEMA = ("parcel_id string, property_address string, sale_price double, sale_date timestamp_ntz, "
               "legal_reference string, unique_id bigint, sold_as_vacant string")


def start_housing_dedup(sales: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Per duplicate group, the lowest-id record so far (a minimum over a struct led by the id)."""
    kept = sales.groupBy(*DUPLICATE_KEYS).agg(F.min(F.struct(*KEPT)).alias("kept"))
    return write_changes(kept.select(*DUPLICATE_KEYS, *[F.col(f"kept.{c}").alias(c) for c in KEPT]),
                         run, "update", available_now)


def housing_dedup_result(spark: SparkSession, run: StreamRun) -> DataFrame:
    changes = read_changes(spark, run, KEPT_SCHEMA)
    latest = latest_per_key(changes, DUPLICATE_KEYS, KEPT)
    return latest.select("unique_id", "parcel_id", "property_address", "sale_date", "sale_price",
                         "legal_reference", "sold_as_vacant")


STREAM_HOUSING_DEDUP_SQL = """
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference, sold_as_vacant
FROM housing_sales QUALIFY row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                                              legal_reference ORDER BY unique_id) = 1
"""


def stream_housing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated sales dropped as records arrive, keeping the lowest id of each group."""
    stream = table_stream(spark, data_dir, "housing_sales")
    run = run_job(spark, "housing_dedup", lambda r: start_housing_dedup(stream, r))
    return housing_dedup_result(spark, run)


# --- cleaning as records arrive -----------------------------------------------------------------

def start_housing_clean(sales: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append arriving sales to the sink that ``housing_clean_result`` reads."""
    return append_to_files(sales, run, available_now)


def housing_clean_result(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    """All sales that have arrived, cleaned.

    An address is filled from whatever sales of the parcel are there when the result is read, so a
    donor that arrives late still fills earlier sales, and the order of arrival does not matter.
    """
    return clean_sales(read_appended(spark, run, schema))


def stream_housing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales collected as they arrive and cleaned when read."""
    stream = table_stream(spark, data_dir, "housing_sales")
    run = run_job(spark, "housing_clean", lambda r: start_housing_clean(stream, r))
    return housing_clean_result(spark, run, stream.schema)
