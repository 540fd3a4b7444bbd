"""Parallel reader for polygon shapefiles, as a Spark Python data source.

A shapefile is three files: shapes of varying length (.shp), the place and length of
each (.shx), and one attribute record per shape in the same order (.dbf).  The driver
reads only headers and sizes.  Every input partition is a range of records; a task reads
that part of the index, the bytes of the shapes it names, and the attribute records of
the same numbers, so shapes and attributes never need a join.

Sizes are checked against the headers before anything is read: a file that is cut short,
or files with different numbers of records, raise an error.  A path names one .shp file
or a folder of them, as large layers are exported in several.
"""

from __future__ import annotations

import struct
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from apportion.sources import dbf

HEADER = 100
#: Bytes of shapes that one partition, and one batch within it, holds about.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
#: Types of polygons: plain, with heights and with measures, of which only x and y are read.
POLYGONS = (5, 15, 25)
RINGS = "rings"
RING_TYPE = ArrayType(ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])))


def _sibling(path: str, suffix: str) -> str:
    return path[:-len("shp")] + suffix


def _size(path: str) -> int:
    files, name = dbf.file_system(path)
    return files.get_file_info(name).size or 0


def _checked_size(path: str) -> int:
    """Size of a .shp or .shx file, which its header repeats in words of two bytes."""
    files, name = dbf.file_system(path)
    with files.open_input_file(name) as f:
        head, size = f.read(HEADER), f.size()
    if len(head) < HEADER or 2 * struct.unpack(">i", head[24:28])[0] != size:
        raise ValueError(f"{path} is cut short or no shapefile")
    return size


def record_count(path: str) -> int:
    """Number of records of a .shp file whose three files fit together."""
    _checked_size(path)
    count = (_checked_size(_sibling(path, "shx")) - HEADER) // 8
    table = _sibling(path, "dbf")
    header = dbf.read_header(table)
    if _size(table) < header.header_length + header.records * header.record_length:
        raise ValueError(f"{table} is cut short: its header names {header.records} records")
    if header.records != count:
        raise ValueError(f"{path} has {count} shapes and {header.records} attribute records")
    return count


@dataclass
class Shapes(InputPartition):
    path: str
    start: int
    count: int


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self.path, self.schema, self.partition_bytes = path, schema, partition_bytes

    def partitions(self):
        parts = []
        for path in dbf.files_of(self.path, ".shp"):
            records = record_count(path)
            per = max(1, records * self.partition_bytes // max(1, _size(path)))
            parts += [Shapes(path, first, min(per, records - first)) for first in range(0, records, per)]
        return parts or [Shapes("", 0, 0)]

    def read(self, partition: Shapes):
        import numpy as np
        import pyarrow as pa

        if not partition.count:
            return
        files, name = dbf.file_system(_sibling(partition.path, "shx"))
        with files.open_input_file(name) as f:
            f.seek(HEADER + 8 * partition.start)
            index = 2 * np.frombuffer(f.read(8 * partition.count), ">i4").reshape(-1, 2).astype(np.int64)
        header = dbf.read_header(_sibling(partition.path, "dbf"))
        names = [f.name for f in self.schema.fields]
        ends = np.cumsum(index[:, 1] + 8)
        cuts = [0, *np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1, partition.count]
        files, name = dbf.file_system(partition.path)
        with files.open_input_file(name) as f:
            for first, last in zip(cuts, cuts[1:]):
                live, columns = dbf.read_records(_sibling(partition.path, "dbf"), header, partition.start + int(first), int(last - first),
                                                 [n for n in names if n != RINGS])
                if RINGS in names:
                    columns.insert(names.index(RINGS), _rings(f, index[first:last], partition.path))
                yield pa.RecordBatch.from_arrays(columns, names=names).filter(live)


def _rings(file, index, path: str):
    """Rings of the shapes at the given places; a null shape has none."""
    import numpy as np
    import pyarrow as pa

    ring_ends, shape_ends, points, missing, rings, corners = [0], [0], [], [], 0, 0
    at, held = 0, b""
    for start, length in index.tolist():
        if start < at or start + 8 + length > at + len(held):  # shapes follow each other unless the file was edited
            file.seek(start)
            at, held = start, file.read(max(8 + length, min(BATCH_BYTES, int(index[:, 1].sum()) + 8 * len(index))))
        shape = held[start - at + 8:start - at + 8 + length]
        if len(shape) < length or length < 4:
            raise ValueError(f"{path} is cut short at byte {start}")
        kind = struct.unpack("<i", shape[:4])[0]
        missing.append(kind == 0)
        if kind:
            if kind not in POLYGONS:
                raise ValueError(f"{path} holds shapes of type {kind}, not polygons")
            parts, count = struct.unpack("<2i", shape[36:44])
            firsts = np.frombuffer(shape, "<i4", parts, 44)
            points.append(np.frombuffer(shape, "<f8", 2 * count, 44 + 4 * parts))
            ring_ends += [*(corners + firsts[1:]).tolist(), corners + count] if parts else []
            rings, corners = rings + parts, corners + count
        shape_ends.append(rings)
    flat = np.concatenate(points).reshape(-1, 2) if points else np.zeros((0, 2))
    corner = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], names=["x", "y"])
    offsets = pa.array(shape_ends, pa.int32(), mask=np.array([*missing, False]))
    return pa.ListArray.from_arrays(offsets, pa.ListArray.from_arrays(pa.array(ring_ends, pa.int32()), corner))


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(path)``: attributes as trimmed text, and ``rings``."""

    @classmethod
    def name(cls):
        return "shapefile"

    def schema(self):
        fields = dbf.read_header(_sibling(dbf.files_of(self.options["path"], ".shp")[0], "dbf")).fields
        return StructType([*(StructField(f.name, StringType()) for f in fields), StructField(RINGS, RING_TYPE)])

    def reader(self, schema: StructType):
        return ShapefileReader(self.options["path"], schema, int(self.options.get("partitionBytes", PARTITION_BYTES)))


def read_shapefile(spark: SparkSession, path: str, columns: list[tuple[str, str]] | None = None,
                   partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """Read polygon shapefile(s): typed attributes, then ``rings`` with every part in stored order.

    ``columns`` (name, Spark type) are matched to the attribute fields by position, as in
    :func:`apportion.sources.dbf.read_dbf`.
    """
    from pyspark import cloudpickle

    dbf.register(spark)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ShapefileDataSource)
    files = dbf.files_of(path, ".shp")
    if not files:
        raise ValueError(f"{path} holds no .shp file")
    header = dbf.read_header(_sibling(files[0], "dbf"))
    raw = spark.read.format("shapefile").option("path", path).option("partitionBytes", str(partition_bytes)).load()
    targets = columns or [(f.name, dbf.spark_type(f)) for f in header.fields]
    return raw.select(*dbf.typed_columns(header, targets), RINGS)
