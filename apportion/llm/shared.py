"""Intermediate results in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_by_count(rows: DataFrame, keys: DataFrame, key: str, count: str, most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row per key and says how many ``rows`` have it.

    Keys with at least one in ``most`` of all rows are broadcast, so that no task gets
    all rows of a common key; there are never more than ``most`` of them.  Both tables
    are read more than once and should be written ones.
    """
    common = F.col(count) * most >= F.lit(rows.count())
    few, many = F.broadcast(keys.where(common)), keys.where(~common)
    others = rows.join(few.select(key), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(many, key))


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores in front until no column of ``df`` has it."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
        taken.add(name.lower())
    return out
