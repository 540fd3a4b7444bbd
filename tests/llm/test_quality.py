"""Quality classifier: held-out accuracy, shrinkage of sparse groups, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from apportion.llm import quality


def test_held_out_accuracy(spark, data_root):
    d = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    good = quality.good_documents(docs.select("doc_id", "text", "source", "lang"), labels.where(~held_out)).select("doc_id", F.lit(True).alias("kept"))
    rows = labels.where(held_out).join(good, "doc_id", "left").select("quality", "toxic", F.coalesce("kept", F.lit(False)).alias("kept")).collect()
    clean = [r.kept for r in rows if r.quality == 1 and r.toxic == 0]
    junk = [r.kept for r in rows if r.quality == 0]
    toxic = [r.kept for r in rows if r.toxic == 1]
    assert sum(clean) > 0.98 * len(clean)
    assert sum(junk) < 0.05 * len(junk)
    assert sum(toxic) < 0.25 * len(toxic)


def test_sparse_groups_take_the_rate_above(spark):
    # site a is good throughout, b is bad; c has one bad document only
    rows = [("a", "x", 0.95)] * 400 + [("b", "x", 0.05)] * 400 + [("c", "x", 0.05)]
    rates = {r.site: r for r in quality.group_rates(spark.createDataFrame(rows, "site string, path string, p double")).collect()}
    assert rates["a"].path_rate > 0.9 and rates["b"].path_rate < 0.1
    assert 0.05 < rates["c"].path_rate < 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, "k"), (2, "", "s", None, "k"), (None, "some words", "s", "en", "k"), (2, "", "s", None, "k")],
                                 "doc_id long, text string, source string, lang string, good string")
    labels = spark.createDataFrame([(1, 1, 0), (9, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        out = quality.judged(docs, known)
        assert out.count() == 4 and out.where(F.col("_quality.good").isNull()).count() == 0
        assert quality.good_documents(docs, known).columns == docs.columns
        assert quality.good_documents(docs.limit(0), known).count() == 0


def test_columns_of_the_caller_stay(spark, data_root):
    d = f"{data_root}/sf0.001"
    docs, labels = (spark.read.parquet(f"{d}/{name}.parquet") for name in ("documents", "labels"))
    plain = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    more = {name: F.concat(F.lit(name), F.col("doc_id")) for name in ("_site", "_path", "_odds", "_evidence", "_quality", "site_rate", "n")}
    left = quality.good_documents(docs.withColumns(more), labels)
    rows = left.collect()
    assert left.columns == [*docs.columns, *more] and {r.doc_id for r in rows} == plain and plain
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in more)
