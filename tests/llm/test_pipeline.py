"""The corpus pipeline: each stage keeps the columns and removes what it should."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """Documents of the small table and some invented ones: copies, a leaked benchmark item, odd rows."""
    source, out = f"{data_root}/sf0.01", tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    leaked = spark.read.parquet(f"{source}/benchmark.parquet").first().text
    clean = docs.where("doc_id = 1").first().text
    row = lambda i, text: (i, text, "en", "src1", None if text is None else len(text))
    extra = [row(10 ** 6, clean + " end"), row(10 ** 6 + 1, f"{clean[:300]} {leaked}"), row(10 ** 6 + 2, None), row(None, "a text without id")]
    kinds = {f.name: f.dataType for f in docs.schema.fields}
    more = spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars long")
    more = more.select(*[F.col(c).cast(kinds[c]) for c in docs.columns])
    docs.unionByName(more).write.parquet(f"{out}/documents.parquet")
    return str(out)


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.dtypes
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.dtypes == columns
    assert 10 ** 6 not in left["near duplicates"]
    assert 10 ** 6 + 1 not in left["decontamination"]
    assert left["packing"] == left["decontamination"]
    assert len(left["packing"]) > 500


def test_whole_run_with_odd_rows(spark, folder, tmp_path):
    """Documents with missing values, copies under one id, and columns named like the stages' own; the texts are made up."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    a, b, c = docs.where("lang = 'en' and n_chars > 1500").join(good, "doc_id").orderBy("doc_id").select(docs.columns).limit(3).collect()
    rows = [(-1, a), (-1, a), (-2, b), (-2, c), (None, b)]
    odd = spark.createDataFrame([tuple(i if k == "doc_id" else r[k] for k in docs.columns) for i, r in rows], docs.schema)
    missing = odd.where("doc_id = -2").limit(1).withColumns({"doc_id": F.lit(-3).cast(docs.schema["doc_id"].dataType)} | {
        k: F.lit(None).cast(t) for k, t in docs.dtypes if k != "doc_id"})
    odd = odd.unionByName(missing)
    clash = {name: F.lit(name) for name in ("_lines", "_site", "_odds", "_quality", "n")}
    docs.unionByName(odd).withColumns(clash).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0").groupBy("doc_id").count().collect()
    found = {r.doc_id: r["count"] for r in pieces}
    assert (found.get(-1), found.get(-2), found.get(a.doc_id)) == (1, 2, None) and found.get(None) and len(found) > 500
