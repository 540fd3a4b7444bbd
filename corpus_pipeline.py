"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and returns
the documents that it keeps, with unchanged columns; the last one returns the place of
every token piece.  ``run`` writes what each stage returns to the shared folder and
gives it to the next one.

A missing text counts as an empty one, and the quality stage judges it like any other.  A
document without doc_id is never a duplicate.  Of equal rows one stays; of near duplicates the one with the
smallest doc_id does.  Rows that share a doc_id but not a text all stay.  Further columns
keep their names and values, and an empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm import decontaminate, lines, near_duplicates, packing, quality
from apportion.llm.shared import table, unused, written
from apportion.llm.tokens import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or toxic than good."""
    return quality.good_documents(docs, table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove long lines that five or more documents share; a document left without any text goes."""
    counts, = unused(docs, "_lines")
    out = lines.drop_repeated_lines(docs, counts=counts)
    out = out.where((F.col(counts)["n_dropped"] == 0) | (F.trim("text") != "")).drop(counts)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.clean_documents(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, default_tokenizer()).drop("ids")


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
