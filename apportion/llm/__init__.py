"""Preparing text corpora for language-model training: filters, deduplication, scoring, packing.

Each operator is a module with a general function on DataFrames and, where the
job over a folder of tables is useful by itself, a function of
``(spark, tables_dir)`` that applies it to the whole table with production
parameters.  Tables are Parquet datasets: ``documents`` (doc_id, text, lang,
source, n_chars), ``pages`` (page_id, url), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text).
"""
