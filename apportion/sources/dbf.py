"""Parallel reader for dBASE (.dbf) attribute tables, as a Spark Python data source.

GIS tools export attribute tables (parcel overlays, block lists, lookups) as
dBASE files: a header describing fixed-width fields, then fixed-width records,
each starting with a deletion flag.  The driver reads only the headers; every
input partition is a range of whole records that an executor reads with one
seek.  Fields are cut from the records with numpy and decoded with Arrow, so a
task handles its records in batches, not row by row.

The source returns every field as text with its padding removed (a blank field
is null); :func:`read_dbf` then casts the fields to their types inside Spark
(``try_cast``), so 15-digit numeric ids convert exactly to ``bigint`` without
passing through floating point.  A path may name one file or a folder of
``.dbf`` files (for example one per writer task).
"""

from __future__ import annotations

import struct
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

# Records per input partition; about 64 MB for 500-byte records.
RECORDS_PER_PARTITION = 131072


@dataclass(frozen=True)
class Field:
    name: str
    kind: str       # dBASE type letter: C, N, F, L, D
    length: int
    decimals: int
    offset: int     # byte offset inside the record (after the deletion flag)


@dataclass(frozen=True)
class Header:
    records: int
    header_length: int
    record_length: int
    fields: tuple[Field, ...]


def file_system(path: str):
    """The file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def read_header(path: str) -> Header:
    """Parse the header of one dBASE file (version 3 layout)."""
    files, name = file_system(path)
    with files.open_input_file(name) as f:
        head = f.read(32)
        records, header_length, record_length = struct.unpack("<IHH", head[4:12])
        fields = []
        offset = 1
        while True:
            desc = f.read(32)
            if not desc or desc[0] == 0x0D:
                break
            name = desc[:11].split(b"\x00", 1)[0].decode("ascii").strip()
            kind = chr(desc[11])
            length, decimals = desc[16], desc[17]
            fields.append(Field(name, kind, length, decimals, offset))
            offset += length
    return Header(records, header_length, record_length, tuple(fields))


def read_records(path: str, header: Header, start: int, count: int, names: list[str]):
    """Which of ``count`` records from ``start`` on aren't deleted, and their fields as text (blank: null)."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    files, name = file_system(path)
    with files.open_input_file(name) as f:
        f.seek(header.header_length + start * header.record_length)
        buf = f.read(count * header.record_length)
    if len(buf) < count * header.record_length:
        raise ValueError(f"{path} is cut short: its header names {header.records} records")
    records = np.frombuffer(buf, dtype=np.uint8).reshape(count, header.record_length)
    by_name = {fd.name: fd for fd in header.fields}
    arrays = []
    for fd in map(by_name.__getitem__, names):
        raw = np.ascontiguousarray(records[:, fd.offset: fd.offset + fd.length])
        cells = pa.array(raw.view(f"S{fd.length}").ravel(), type=pa.binary())
        if isinstance(cells, pa.ChunkedArray):  # Arrow splits columns of more than 16 MB, which a batch can't hold
            cells = cells.combine_chunks()
        text = pc.cast(cells, pa.string())
        # text is padded on the right, numbers on the left
        text = pc.utf8_rtrim(text, " \x00") if fd.kind == "C" else pc.utf8_trim(text, " \x00")
        arrays.append(pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text))
    return pa.array(records[:, 0] != ord("*")), arrays


def spark_type(field: Field) -> str:
    """Spark type of a dBASE field."""
    if field.kind == "N":
        if field.decimals > 0:
            return "double"
        return "int" if field.length < 10 else "bigint"
    if field.kind == "F":
        return "double"
    if field.kind == "L":
        return "boolean"
    if field.kind == "D":
        return "date"
    return "string"


def files_of(path: str, suffix: str = ".dbf") -> list[str]:
    """The file itself, or the files of a folder that end in ``suffix``, named like ``path``."""
    from pyarrow import fs

    files, name = file_system(path)
    if files.get_file_info(name).type != fs.FileType.Directory:
        return [path]
    found = files.get_file_info(fs.FileSelector(name))
    return sorted(f"{path.rstrip('/')}/{x.base_name}" for x in found if x.base_name.lower().endswith(suffix))


class RecordRange(InputPartition):
    def __init__(self, path: str, start: int, count: int):
        super().__init__((path, start, count))
        self.path = path
        self.start = start
        self.count = count


class DbfReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, per_partition: int):
        self.path = path
        self.schema = schema
        self.per_partition = per_partition

    def partitions(self):
        parts = []
        for f in files_of(self.path):
            n = read_header(f).records
            for start in range(0, n, self.per_partition):
                parts.append(RecordRange(f, start, min(self.per_partition, n - start)))
        return parts or [RecordRange("", 0, 0)]

    def read(self, partition: RecordRange):
        import pyarrow as pa

        if partition.count:
            names = [f.name for f in self.schema.fields]
            live, arrays = read_records(partition.path, read_header(partition.path), partition.start, partition.count, names)
            yield pa.RecordBatch.from_arrays(arrays, names=names).filter(live)


class DbfDataSource(DataSource):
    """``spark.read.format("dbf").load(path)``: every field as trimmed text."""

    @classmethod
    def name(cls):
        return "dbf"

    def schema(self):
        files = files_of(self.options["path"])
        fields = read_header(files[0]).fields if files else ()
        return StructType([StructField(fd.name, StringType(), True) for fd in fields])

    def reader(self, schema: StructType):
        per = int(self.options.get("recordsPerPartition", RECORDS_PER_PARTITION))
        return DbfReader(self.options["path"], schema, per)


def register(spark: SparkSession) -> None:
    """Register the ``dbf`` format with the session.

    The module is shipped to the Python workers by value, so executors can run
    the reader without this package being installed where they run.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(DbfDataSource)


def read_dbf(spark: SparkSession, path: str, columns: list[tuple[str, str]] | None = None,
             records_per_partition: int = RECORDS_PER_PARTITION) -> DataFrame:
    """Read dBASE file(s) into typed columns.

    Without ``columns`` every field keeps its (at most ten-letter) dBASE name and
    the type of its declaration.  With ``columns``, a list of (name, Spark type)
    matched to the fields by position, the fields take those names and types;
    GIS exports keep the column order but cut long names.  Text that does not
    parse as the type becomes null.
    """
    register(spark)
    files = files_of(path)
    header = read_header(files[0])
    if columns is not None and len(columns) != len(header.fields):
        raise ValueError(f"{path}: {len(header.fields)} fields, {len(columns)} columns given")
    targets = columns or [(fd.name, spark_type(fd)) for fd in header.fields]
    raw = (spark.read.format("dbf").option("path", path)
           .option("recordsPerPartition", str(records_per_partition)).load())
    return raw.select(*typed_columns(header, targets))


def typed_columns(header: Header, targets: list[tuple[str, str]]) -> list[Column]:
    """The fields read as text, as columns of the given names and Spark types."""
    cols = []
    for fd, (name, t) in zip(header.fields, targets, strict=True):
        c = F.col(fd.name)
        if t == "string":
            cols.append(c.alias(name))
        elif t == "boolean":
            cols.append(F.upper(c).isin("T", "Y").alias(name))
        elif t == "date":
            cols.append(F.try_to_timestamp(c, F.lit("yyyyMMdd")).cast("date").alias(name))
        else:
            cols.append(c.try_cast(t).alias(name))
    return cols
