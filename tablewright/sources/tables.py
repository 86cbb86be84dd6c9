"""Reading the workload tables.

Each table is stored as Parquet under a data folder, one entry per table named ``<table>.parquet``.
Reads never infer types: the declared schemas below are what the jobs rely on, and
``read_declared`` checks a stored table against them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.versions import new_version_path

# Declared column types of the raw tables, as DDL.
DECLARED_SCHEMAS: dict[str, str] = {
    "customer_account": "customer_id string, customer_name string, credit_limit int",
    "customer_order": "customer_order_id string, customer_id string",
    "customer_order_line_item": "customer_order_id string, merchandise_item_id string, quantity int",
    "merchandise_item": (
        "merchandise_item_id string, description string, unit_price int, qoh int, bundle_id string"
    ),
    "line_item_insert": (
        "insert_seq bigint, customer_order_id string, merchandise_item_id string, quantity int, "
        "requested_at timestamp_ntz"
    ),
    "customer_name_update": (
        "update_seq bigint, customer_id string, customer_name string, updated_at timestamp_ntz"
    ),
    "credit_request": (
        "request_id bigint, customer_id string, request_amount int, requested_at timestamp_ntz"
    ),
    "order_placement": "placement_seq bigint, customer_order_id string, placed_at timestamp_ntz",
    "covid_deaths": (
        "iso_code string, continent string, location string, date timestamp_ntz, population double, "
        "total_cases double, new_cases double, total_deaths double, new_deaths double"
    ),
    "covid_vaccinations": (
        "iso_code string, continent string, location string, date timestamp_ntz, "
        "total_vaccinations double, people_vaccinated double, people_fully_vaccinated double, "
        "new_vaccinations double"
    ),
    "housing_sales": (
        "unique_id bigint, parcel_id string, land_use string, property_address string, "
        "sale_date timestamp_ntz, sale_price double, legal_reference string, sold_as_vacant string, "
        "owner_name string, owner_address string, acreage double, tax_district string, "
        "land_value double, building_value double, total_value double, year_built int, "
        "bedrooms int, full_bath int, half_bath int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def declared_schema(name: str) -> T.StructType:
    """The declared schema of a raw table as a StructType."""
    return T.StructType.fromDDL(DECLARED_SCHEMAS[name])


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema, failing on a missing column.

    Columns are matched by name; extra stored columns are dropped. A value that does not fit its
    declared type fails the read rather than turning into NULL.
    """
    df = read_table(spark, data_dir, name)
    return df.to(declared_schema(name))


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_text_files(df: DataFrame, path: str) -> None:
    """Write ``df`` as ``;``-separated text files that ``csv_scan`` reads back unchanged.

    Every file starts with the column names. Names and texts are in double quotes, a quote within
    them is doubled, and anything else, line breaks included, stands as it is. Numbers are bare; NULL
    is an empty field, and an empty text a pair of quotes.
    """
    fields = [_quoted(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string")
              for f in df.schema]
    line = F.concat_ws(";", *[F.coalesce(field, F.lit("")) for field in fields])
    header = ";".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    # The lower 33 bits of this id count the rows of a partition, and each partition becomes a file.
    starts_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    df.select(F.when(starts_file, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value")) \
        .write.mode("errorifexists").text(path)


def csv_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``;``-separated text with a header, quoted strings and bare numbers as table ``name``.

    The header must name the declared columns; a value that does not parse as its declared type
    fails the read. A field with nothing in it is NULL; a pair of quotes is an empty text. Texts keep
    their spaces, semicolons, doubled quotes, backslashes and line breaks. A file is read by one task.
    """
    schema = declared_schema(name)
    empty = f"empty-{uuid.uuid4().hex}"  # stands for a pair of quotes until NULL is told apart
    rows = spark.read.csv(path, schema=schema, sep=";", header=True, quote='"', escape='"', multiLine=True,
                          lineSep="\n", emptyValue=empty, mode="FAILFAST", enforceSchema=False)
    return rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema])


def create_table(df: DataFrame, name: str, table: str, bucket_by: Sequence[str] = (), replace: bool = False) -> DataFrame:
    """Store ``df`` as the catalog table ``table`` with the declared schema of ``name``.

    Columns are matched by name and cast to the declared types. Unless ``replace`` is set, the table
    must not exist yet; the rows of a replaced one stay where they are. With ``bucket_by``, rows are
    stored by these columns, in as many buckets as the session's shuffles have partitions: joins
    of tables stored alike and grouping by these columns then need no shuffle.
    """
    spark, typed = df.sparkSession, df.to(declared_schema(name))
    if bucket_by:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = typed.repartition(buckets, *bucket_by).write.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    else:
        writer = typed.write
    writer.mode("overwrite" if replace else "errorifexists").option("path", new_version_path(spark, name)).saveAsTable(table)
    return spark.table(table)
