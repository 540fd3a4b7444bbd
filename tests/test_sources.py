"""Readers and writers: dBASE, CSV, results of runs and the input column check.

The files are written by the tests themselves with made-up rows.
"""

from __future__ import annotations

import struct
import tempfile
from pathlib import Path

import pytest
from apportion.sources.dbf import read_dbf
from apportion.sources.tables import scan_inputs
from apportion.sources.text import read_buildings_csv, read_estimates_csv


def write_dbf(path: Path, fields, records) -> None:
    """A dBASE III file; ``records`` holds (deleted, [text of each field])."""
    record_length = 1 + sum(w for _, _, w, _ in fields)
    header_length = 32 + 32 * len(fields) + 1
    head = struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(records), header_length, record_length)
    for name, kind, width, dec in fields:
        head += struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), width, dec)
    body = b""
    for deleted, values in records:
        body += b"*" if deleted else b" "
        for (_, kind, width, _), v in zip(fields, values):
            raw = (v or "").encode("utf-8")
            body += raw + b" " * (width - len(raw)) if kind == "C" else b" " * (width - len(raw)) + raw
    path.write_bytes(head + b"\r" + body + b"\x1a")


FIELDS = [("parcel_id", "N", 15, 0), ("GEOID10", "C", 15, 0), ("CNTYNAME", "C", 14, 0),
          ("CityID", "N", 10, 0), ("land_use_t", "N", 4, 0), ("parcel_sqf", "N", 20, 3)]
COLUMNS = [("parcel_id", "bigint"), ("GEOID10", "string"), ("CNTYNAME", "string"),
           ("CityID", "bigint"), ("land_use_type_id", "int"), ("parcel_sqft", "double")]


def test_dbf_reader(spark):
    folder = Path(tempfile.mkdtemp(prefix="dbf-"))
    write_dbf(folder / "a.dbf", FIELDS, [
        (False, ["930010001001000", "930010001001000", "Doña Wilmar", "21", "7", "1234.5"]),
        (True, ["1", "x", "deleted row", "1", "1", "1"]),
        (False, ["999999999999999", "", "", "", "12", "0.1"]),
        (False, ["42", "930010001001001", "Casis", "3", "", "7"]),
    ])
    write_dbf(folder / "b.dbf", FIELDS, [
        (False, ["42", "930010001001001", "Casis", "3", "", "7"]),
    ])
    df = read_dbf(spark, str(folder), COLUMNS, records_per_partition=2)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == COLUMNS
    assert df.rdd.getNumPartitions() >= 3
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows == sorted([
        (930010001001000, "930010001001000", "Doña Wilmar", 21, 7, 1234.5),
        (999999999999999, None, None, None, 12, 0.1),
        (42, "930010001001001", "Casis", 3, None, 7.0),
        (42, "930010001001001", "Casis", 3, None, 7.0),
    ], key=repr)


def test_dbf_reader_takes_long_columns(spark, tmp_path):
    """A column of 17 MB of text in one partition."""
    n, path = 70_000, tmp_path / "long.dbf"
    fields = [("id", "N", 5, 0), ("note", "C", 250, 0)]
    write_dbf(path, fields, [(False, ["7", "x" * 250])])
    one = path.read_bytes()
    at = 32 + 32 * len(fields) + 1
    path.write_bytes(one[:4] + struct.pack("<I", n) + one[8:at] + one[at:-1] * n + b"\x1a")
    got = read_dbf(spark, str(path)).groupBy("id", "note").count().collect()
    assert [tuple(r) for r in got] == [(7, "x" * 250, n)]


def test_estimates_csv_keeps_ids_and_nulls_junk(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    (folder / "est.csv").write_text(
        "GEOID10,STATEFP10,COUNTYFP10,TRACTCE10,BLOCKCE10,POP2010,HHP2010\n"
        "530330001001000,53,033,000100,1000,12.5,NA\n"
        "530330001001001,53,033,000100,1001,,abc\n"
        "530330001001002,53,033,000100,1002,1e3,7\n")
    rows = {r.GEOID10: r for r in read_estimates_csv(spark, str(folder)).collect()}
    assert rows["530330001001000"].COUNTYFP10 == "033"
    assert rows["530330001001000"].TRACTCE10 == "000100"
    assert rows["530330001001000"].POP2010 == 12.5 and rows["530330001001000"].HHP2010 is None
    assert rows["530330001001001"].POP2010 is None and rows["530330001001001"].HHP2010 is None
    assert rows["530330001001002"].POP2010 == 1000.0


def test_buildings_csv_types(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    (folder / "b.csv").write_text(
        "building_id,parcel_id,residential_units,building_type_id,year_built,non_residential_sqft,stories\n"
        "1,7777777701,NA,4,1990,100,2\n1,7777777701,NA,4,1990,100,2\n2,NA,3,1,,0,NA\n")
    df = read_buildings_csv(spark, str(folder))
    assert [f.dataType.simpleString() for f in df.schema.fields] == \
        ["bigint", "bigint", "bigint", "int", "int", "bigint", "int"]
    rows = sorted(tuple(r) for r in df.collect() if r.building_id == 1)
    assert rows == [(1, 7777777701, None, 4, 1990, 100, 2)] * 2
    other = [r for r in df.collect() if r.building_id == 2][0]
    assert other.parcel_id is None and other.year_built is None and other.residential_units == 3


def test_scan_inputs_rejects_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="staged-")
    spark.createDataFrame([("1", "033")], "GEOID10 string, COUNTYFP10 string") \
        .write.parquet(f"{folder}/block_estimates.parquet")
    spark.createDataFrame([(1, 2)], "parcel_id long, residential_units long") \
        .write.parquet(f"{folder}/buildings.parquet")
    spark.createDataFrame([(1, "1")], "parcel_id long, GEOID10 string") \
        .write.parquet(f"{folder}/parcels.parquet")
    with pytest.raises(ValueError, match="POP2010"):
        scan_inputs(spark, folder)


def test_scan_inputs_on_tables(spark):
    from compare import data_dir
    rows = {r.table: (r.rows, r.missing) for r in scan_inputs(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == {"block_estimates", "buildings", "parcels"}
    assert all(m == [] for _, m in rows.values())


def test_only_decimal_numbers_are_numbers(spark, tmp_path):
    from apportion.sources.text import read_estimates_csv

    texts = ["5D", "0x1p3", "NaN", "NA", "1.5", "-2e1", ".5", " 7 "]
    (tmp_path / "a.csv").write_text("GEOID10,POP2010\n" + "".join(f"0{i},{t}\n" for i, t in enumerate(texts)))
    got = {r.GEOID10: r.POP2010 for r in read_estimates_csv(spark, str(tmp_path / "a.csv")).collect()}
    assert [got[f"0{i}"] for i in range(8)] == [None, None, None, None, 1.5, -20.0, 0.5, 7.0]


def test_run_reads_staged_tables(spark, data_root):
    from apportion.plans import ingest, runs
    from apportion.sources.workspace import output_root

    source = f"{data_root}/sf0.001"
    ingest.stage_tables(spark, source)
    rows = lambda d: sorted(map(str, runs.run_allocation(spark, d, 6, project="007").allocation.collect()))
    assert rows(f"{output_root(spark)}/staged") == rows(source)


def test_ratio_sums_on_the_boundary(spark):
    from apportion.operators.audit import audit_ratio_closure

    rows = [("a", 0.33)] * 3 + [("b", 0.505)] * 2 + [("c", 0.989)]
    table = spark.createDataFrame([(k, x, 0.0, 0.0) for k, x in rows], "GEOID10 string, rxHHpop double, rxGQpop double, GQ2010 double")
    assert {r.GEOID10: r.status for r in audit_ratio_closure(table, "GQ2010").collect()} == {"a": "ok", "b": "ok", "c": "off"}
