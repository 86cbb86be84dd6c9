"""Housing jobs: cleaning property sales and profiling them.

A sale is one row of ``housing_sales``, keyed by ``unique_id``; the sales of one property share a
``parcel_id``. The cleaning steps are the ones a data team runs on such a table: convert the sale
date, fill missing property addresses from other sales of the parcel, split addresses into parts,
recode the vacancy flag, list and remove repeated sales, and drop the raw columns. Every step is a
column expression or an aggregate, and the full cleaning is one plan written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.address import split_first_comma
from tablewright.functions.address import split_owner_address as owner_address_parts
from tablewright.functions.text import VACANCY_CODES, calendar_date, recode
from tablewright.operators.cleaning import (
    fill_from_group,
    fill_preview,
    find_duplicates,
    number_duplicates,
    remove_duplicates,
    value_counts,
)
from tablewright.operators.ordered import month_bucket, previous_in_sequence
from tablewright.sources.tables import read_table
from tablewright.sources.versions import write_and_read

DUPLICATE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
DUPLICATE_COLUMNS = ["unique_id", "parcel_id", "property_address", "sale_date", "sale_price",
                     "legal_reference"]
RAW_COLUMNS = ["owner_address", "tax_district", "property_address", "sale_date"]


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_sales")


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Missing property addresses filled from the lowest-id sale of the parcel that has one."""
    return fill_from_group(sales, "parcel_id", "unique_id", "property_address")


def missing_property_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose property address is NULL (an empty string is not missing)."""
    sales = _sales(spark, data_dir)
    return sales.where(F.col("property_address").isNull()).select(
        "unique_id", "parcel_id", "property_address")


MISSING_PROPERTY_ADDRESSES_SQL = """
SELECT unique_id, parcel_id, property_address FROM housing_sales WHERE property_address IS NULL
"""


def address_fill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of address filling: per sale lacking an address, its candidates and chosen donor."""
    return fill_preview(_sales(spark, data_dir), "parcel_id", "unique_id", "property_address")


ADDRESS_FILL_PREVIEW_SQL = """
WITH g AS (
  SELECT parcel_id, count(*) AS n, count(property_address) AS donors,
         arg_min(unique_id, CASE WHEN property_address IS NOT NULL THEN unique_id END) AS donor_id
  FROM housing_sales GROUP BY parcel_id)
SELECT s.unique_id, s.parcel_id, s.property_address, CAST(g.n - 1 AS BIGINT) AS candidate_count,
       CAST(g.donors AS BIGINT) AS donor_count, d.unique_id AS donor_unique_id,
       d.property_address AS donor_address, coalesce(s.property_address, d.property_address) AS filled_address
FROM housing_sales s JOIN g USING (parcel_id)
LEFT JOIN housing_sales d ON d.unique_id = g.donor_id
WHERE s.property_address IS NULL
"""


def fill_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale, with missing property addresses filled; written as a new table version."""
    return write_and_read(fill_addresses(_sales(spark, data_dir)), "housing_sales_filled")


_FILLED_SQL = """
SELECT s.* REPLACE (coalesce(s.property_address, d.property_address) AS property_address)
FROM housing_sales s
LEFT JOIN (SELECT parcel_id, arg_min(property_address, unique_id) AS property_address
           FROM housing_sales WHERE property_address IS NOT NULL GROUP BY parcel_id) d
       USING (parcel_id)
"""
FILL_PROPERTY_ADDRESS_SQL = _FILLED_SQL


def standardize_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's date without its time of day, beside the stored timestamp."""
    sales = _sales(spark, data_dir)
    return sales.select("unique_id", "sale_date",
                        calendar_date(F.col("sale_date")).alias("sale_date_converted"))


STANDARDIZE_SALE_DATE_SQL = (
    "SELECT unique_id, sale_date, CAST(sale_date AS DATE) AS sale_date_converted FROM housing_sales"
)


def split_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored property address split at its first comma into street and city."""
    sales = _sales(spark, data_dir)
    street, city = split_first_comma(F.col("property_address"))
    return sales.select("unique_id", "property_address", street.alias("property_split_address"),
                        city.alias("property_split_city"))


SPLIT_PROPERTY_ADDRESS_SQL = """
SELECT unique_id, property_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, 1, strpos(property_address, ',') - 1) END AS property_split_address,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, strpos(property_address, ',') + 1)
            ELSE property_address END AS property_split_city
FROM housing_sales
"""


def split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner address split into street, city and state, counting parts from the right."""
    sales = _sales(spark, data_dir)
    street, city, state = owner_address_parts(F.col("owner_address"))
    return sales.select("unique_id", "owner_address", street.alias("owner_split_address"),
                        city.alias("owner_split_city"), state.alias("owner_split_state"))


_OWNER_PARTS = """
  CASE WHEN len(p) <= 4 THEN nullif(CASE WHEN len(p) >= 3 THEN p[len(p) - 2] END, '') END AS owner_split_address,
  CASE WHEN len(p) <= 4 THEN nullif(CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END, '') END AS owner_split_city,
  CASE WHEN len(p) <= 4 THEN nullif(p[len(p)], '') END AS owner_split_state
"""
SPLIT_OWNER_ADDRESS_SQL = f"""
WITH t AS (SELECT unique_id, owner_address, regexp_split_to_array(owner_address, '[,.]') AS p FROM housing_sales)
SELECT unique_id, owner_address, {_OWNER_PARTS} FROM t
"""


def recode_sold_as_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vacancy flag with exactly 'Y' and 'N' recoded to 'Yes' and 'No'."""
    sales = _sales(spark, data_dir)
    return sales.select("unique_id", recode(F.col("sold_as_vacant"), VACANCY_CODES).alias("sold_as_vacant"))


_RECODE = "CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No' ELSE sold_as_vacant END"
RECODE_SOLD_AS_VACANT_SQL = f"SELECT unique_id, {_RECODE} AS sold_as_vacant FROM housing_sales"


def sold_as_vacant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored vacancy flag value with its count; NULL counts 0. Smallest count first."""
    return value_counts(_sales(spark, data_dir), "sold_as_vacant")


SOLD_AS_VACANT_COUNTS_SQL = """
SELECT sold_as_vacant, count(sold_as_vacant) AS value_count FROM housing_sales
GROUP BY sold_as_vacant ORDER BY value_count
"""


def number_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale numbered within its group of equal parcel, address, price, date and reference."""
    numbered = number_duplicates(_sales(spark, data_dir).select(*DUPLICATE_COLUMNS), DUPLICATE_KEYS,
                                 "unique_id")
    return numbered.select(*DUPLICATE_COLUMNS, "row_num")


_NUMBERED_SQL = """
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference,
       CAST(row_number() OVER (PARTITION BY parcel_id, property_address, sale_price, sale_date,
                               legal_reference ORDER BY unique_id) AS INTEGER) AS row_num
FROM housing_sales
"""
NUMBER_DUPLICATE_SALES_SQL = _NUMBERED_SQL


def find_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated sales: every row after the first of its group, sorted by address."""
    found = find_duplicates(_sales(spark, data_dir).select(*DUPLICATE_COLUMNS), DUPLICATE_KEYS,
                            "unique_id")
    return found.select(*DUPLICATE_COLUMNS, "row_num").orderBy(
        F.col("property_address").asc_nulls_first(), "unique_id")


FIND_DUPLICATE_SALES_SQL = f"""
SELECT * FROM ({_NUMBERED_SQL}) WHERE row_num > 1 ORDER BY property_address NULLS FIRST, unique_id
"""


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """One sale per duplicate group, the one with the lowest ``unique_id``."""
    return remove_duplicates(sales, DUPLICATE_KEYS, "unique_id")


def remove_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales without their repeats; written as a new table version."""
    return write_and_read(deduplicate_sales(_sales(spark, data_dir)), "housing_sales_deduplicated")


REMOVE_DUPLICATE_SALES_SQL = """
SELECT * FROM housing_sales QUALIFY row_number() OVER (PARTITION BY parcel_id, property_address,
    sale_price, sale_date, legal_reference ORDER BY unique_id) = 1
"""


def clean_sales(sales: DataFrame, deduplicate: bool = False, keep_city: bool = False) -> DataFrame:
    """The cleaning steps in order: date, address fill, address splits, recode, drop raw columns.

    The splits read the filled address. Repeated sales are kept unless ``deduplicate``; the
    property city is dropped with the raw address unless ``keep_city``.
    """
    dated = sales.withColumn("sale_date_converted", calendar_date(F.col("sale_date")))
    filled = fill_addresses(dated)
    street, city = split_first_comma(F.col("property_address"))
    owner_street, owner_city, owner_state = owner_address_parts(F.col("owner_address"))
    parts = {"property_split_address": street}
    if keep_city:
        parts["property_split_city"] = city
    parts.update({
        "owner_split_address": owner_street,
        "owner_split_city": owner_city,
        "owner_split_state": owner_state,
        "sold_as_vacant": recode(F.col("sold_as_vacant"), VACANCY_CODES),
    })
    cleaned = filled.withColumns(parts)
    if deduplicate:
        cleaned = deduplicate_sales(cleaned)
    return cleaned.drop(*RAW_COLUMNS)


def housing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned property sales, written as a new table version; the input is left unchanged."""
    return write_and_read(clean_sales(_sales(spark, data_dir)), "housing_sales_clean")


HOUSING_CLEAN_SQL = f"""
WITH f AS ({_FILLED_SQL}),
t AS (SELECT *, regexp_split_to_array(owner_address, '[,.]') AS p FROM f)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference, {_RECODE} AS sold_as_vacant,
       owner_name, acreage, land_value, building_value, total_value, year_built, bedrooms, full_bath,
       half_bath, CAST(sale_date AS DATE) AS sale_date_converted,
       CASE WHEN strpos(property_address, ',') > 0
            THEN substr(property_address, 1, strpos(property_address, ',') - 1) END AS property_split_address,
       {_OWNER_PARTS}
FROM t
"""


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel: number of sales, first and last sale dates and the highest price."""
    sales = _sales(spark, data_dir)
    day = calendar_date(F.col("sale_date"))
    return sales.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.min(day).alias("first_sale_date"),
        F.max(day).alias("last_sale_date"),
        F.max("sale_price").alias("max_sale_price"),
    )


PARCEL_SALE_HISTORY_SQL = """
SELECT parcel_id, count(*) AS sale_count, min(CAST(sale_date AS DATE)) AS first_sale_date,
       max(CAST(sale_date AS DATE)) AS last_sale_date, max(sale_price) AS max_sale_price
FROM housing_sales GROUP BY parcel_id
"""


def city_sale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per property city of the filled address: number of sales, total and mean price."""
    filled = fill_addresses(_sales(spark, data_dir).select("unique_id", "parcel_id",
                                                           "property_address", "sale_price"))
    _street, city = split_first_comma(F.col("property_address"))
    return filled.groupBy(city.alias("property_split_city")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_price").alias("total_sale_price"),
        F.avg("sale_price").alias("mean_sale_price"),
    )


CITY_SALE_SUMMARY_SQL = f"""
WITH f AS ({_FILLED_SQL})
SELECT CASE WHEN strpos(property_address, ',') > 0 THEN substr(property_address, strpos(property_address, ',') + 1)
            ELSE property_address END AS property_split_city,
       count(*) AS sale_count, sum(sale_price) AS total_sale_price, avg(sale_price) AS mean_sale_price
FROM f GROUP BY 1
"""


def approx_sale_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per land use, estimated quartiles and median of the known sale prices.

    ``percentile_approx`` keeps a bounded summary per group and partition; with accuracy 10000 the
    rank error is at most 0.01% of the group, and every value returned is a price of the group.
    """
    sales = _sales(spark, data_dir).where(F.col("sale_price").isNotNull())
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], 10000)
    return sales.groupBy("land_use").agg(q.alias("__q")).select(
        "land_use", F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"))


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner name (exact text, NULL as one group): distinct parcels, sales and summed value.

    Distinct parcels are counted with two aggregates, (owner, parcel) pairs first, so an owner
    with many sales is combined before the shuffle rather than collected into one set.
    """
    sales = _sales(spark, data_dir).select("owner_name", "parcel_id", "total_value")
    per_parcel = sales.groupBy("owner_name", "parcel_id").agg(
        F.count(F.lit(1)).alias("__sales"), F.sum("total_value").alias("__value"))
    return per_parcel.groupBy("owner_name").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.sum("__sales").cast("bigint").alias("sales"),
        F.sum("__value").alias("total_value"))


OWNER_PORTFOLIO_SQL = """
SELECT owner_name, count(DISTINCT parcel_id) AS parcels, count(*) AS sales, sum(total_value) AS total_value
FROM housing_sales GROUP BY owner_name
"""


def parcel_resale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resale of a parcel, the price change and the days since the sale before it.

    Addresses are filled and sales recorded twice are removed first, so a repeated record is no resale.
    """
    sales = deduplicate_sales(fill_addresses(_sales(spark, data_dir))).select(
        "unique_id", "parcel_id", "property_address", "sale_date", "sale_price",
        F.struct("sale_date", "unique_id").alias("__at"))
    linked = previous_in_sequence(sales, ["parcel_id"], "__at", F.struct("unique_id", "sale_price", "sale_date"),
                                  "before", bucket=month_bucket("sale_date"))
    change = F.col("sale_price") - F.col("before.sale_price")
    return linked.where("before_exists").select(
        "unique_id", "parcel_id", "property_address", "sale_date", "sale_price",
        F.col("before.unique_id").alias("previous_unique_id"), F.col("before.sale_price").alias("previous_price"),
        F.datediff("sale_date", "before.sale_date").alias("days_held"), change.alias("price_change"),
        (F.try_divide(change, F.col("before.sale_price")) * F.lit(100.0)).alias("percent_change"))


PARCEL_RESALE_GAINS_SQL = f"""
WITH s AS (SELECT * FROM ({FILL_PROPERTY_ADDRESS_SQL}) QUALIFY row_number() OVER (
             PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id) = 1),
     p AS (SELECT *, lag(unique_id) OVER w AS previous_unique_id, lag(sale_price) OVER w AS previous_price,
                  lag(sale_date) OVER w AS previous_date
           FROM s WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id))
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, previous_unique_id, previous_price,
       date_diff('day', previous_date, sale_date) AS days_held, sale_price - previous_price AS price_change,
       (sale_price - previous_price) / nullif(previous_price, 0) * 100 AS percent_change
FROM p WHERE previous_unique_id IS NOT NULL
"""


def address_conflicts(sales: DataFrame) -> DataFrame:
    """The addresses of every parcel that is recorded under several, with their sales.

    Addresses that differ only in white space at the ends, in its amount or in case are the same; blank
    ones are left out. Sales are summed up per address first, so only those sums meet per parcel.
    """
    same = F.lower(F.trim(F.regexp_replace("property_address", r"\s+", " ")))
    day = calendar_date(F.col("sale_date"))
    addresses = sales.withColumn("__same", same).where("__same != ''").groupBy("parcel_id", "__same").agg(
        F.min_by("property_address", "unique_id").alias("property_address"),
        F.count(F.lit(1)).alias("sale_count"),
        F.min(day).alias("first_sale_date"),
        F.max(day).alias("last_sale_date"))
    found = addresses.withColumn("__addresses", F.count(F.lit(1)).over(Window.partitionBy("parcel_id")))
    return found.where("__addresses > 1").drop("__same", "__addresses")


def parcel_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels whose sales carry different property addresses, which makes filling addresses unsafe."""
    return address_conflicts(_sales(spark, data_dir))


PARCEL_ADDRESS_CONFLICTS_SQL = r"""
WITH s AS (SELECT *, lower(trim(regexp_replace(property_address, '\s+', ' ', 'g'))) AS same FROM housing_sales)
SELECT parcel_id, arg_min(property_address, unique_id) AS property_address, count(*) AS sale_count,
       CAST(min(sale_date) AS DATE) AS first_sale_date, CAST(max(sale_date) AS DATE) AS last_sale_date
FROM s WHERE same <> '' GROUP BY parcel_id, same QUALIFY count(*) OVER (PARTITION BY parcel_id) > 1
"""
