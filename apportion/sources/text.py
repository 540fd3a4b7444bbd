"""Reading headed comma-separated extracts into typed tables.

Values are read as text first and converted inside Spark with ``try_cast``:
id codes keep their leading zeros, and text that is not a number (``NA``, an
empty field, junk) becomes null instead of failing the job.  Spark splits the
files into input partitions, so large extracts are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Id columns of the block estimates extract; every later column is a measure.
ESTIMATE_ID_COLUMNS = ("GEOID10", "STATEFP10", "COUNTYFP10", "TRACTCE10", "BLOCKCE10")

# Decimal numbers; a cast alone would also take 5D, 0x1p3 and NaN.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Columns and types of the buildings inventory.
BUILDING_COLUMNS = (
    ("building_id", "bigint"),
    ("parcel_id", "bigint"),
    ("residential_units", "bigint"),
    ("building_type_id", "int"),
    ("year_built", "int"),
    ("non_residential_sqft", "bigint"),
    ("stories", "int"),
)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV as text; an empty field is null."""
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("mode", "PERMISSIVE").csv(path))


def read_estimates_csv(spark: SparkSession, path: str,
                       id_columns: tuple[str, ...] = ESTIMATE_ID_COLUMNS) -> DataFrame:
    """Block estimates: id codes as text, every other column as a double."""
    raw = read_text_csv(spark, path)
    return raw.select(*[
        F.col(c) if c in id_columns else F.when(F.col(c).rlike(NUMBER), F.col(c).try_cast("double")).alias(c)
        for c in raw.columns
    ])


def read_typed_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """A headed CSV with the named columns converted to the given types."""
    raw = read_text_csv(spark, path)
    return raw.select(*[F.col(name).try_cast(t).alias(name) for name, t in columns])


def read_buildings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The buildings inventory with integer columns; NA, empty or junk becomes null."""
    return read_typed_csv(spark, path, BUILDING_COLUMNS)
