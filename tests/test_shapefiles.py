"""Polygon shapefiles that the tests write themselves, with made-up shapes."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pytest

from apportion.sources.shapefile import read_shapefile

COLUMNS = [("GEOID10", "string"), ("zone_id", "bigint")]


def _shape(rings, kind=5) -> bytes:
    if rings is None:
        return struct.pack("<i", 0)
    points = [p for r in rings for p in r]
    firsts = [sum(map(len, rings[:k])) for k in range(len(rings))]
    out = struct.pack("<i4d2i", kind, 0, 0, 0, 0, len(rings), len(points)) + struct.pack(f"<{len(rings)}i", *firsts)
    out += b"".join(struct.pack("<2d", *p) for p in points)
    return out + b"\0" * (16 + 8 * len(points)) * (kind == 15)  # heights


def write(folder: Path, name: str, rows, deleted=()) -> None:
    """Rows are (text, number as text, rings, type of the shape)."""
    shapes = [_shape(rings, kind) for _, _, rings, kind in rows]
    main, index, at = b"", b"", 100
    for k, shape in enumerate(shapes, 1):
        main += struct.pack(">2i", k, len(shape) // 2) + shape
        index += struct.pack(">2i", at // 2, len(shape) // 2)
        at = 100 + len(main)
    for suffix, body in (("shp", main), ("shx", index)):
        head = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2) + struct.pack("<2i8d", 1000, 5, *[0.0] * 8)
        (folder / f"{name}.{suffix}").write_bytes(head + body)
    head = struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), 32 + 64 + 1, 1 + 20 + 8)
    for field, kind, width in (("GEOID10", "C", 20), ("zone_id", "N", 8)):
        head += struct.pack("<11sc4xBB14x", field.encode(), kind.encode(), width, 0)
    body = b"".join((b"*" if k in deleted else b" ") + text.encode().ljust(20) + number.encode().rjust(8)
                    for k, (text, number, _, _) in enumerate(rows))
    (folder / f"{name}.dbf").write_bytes(head + b"\r" + body)


def _layer(n: int, seed: int):
    rng = random.Random(seed)
    ring = lambda: [(rng.uniform(-1e6, 1e6), rng.random()) for _ in range(rng.randint(1, 40))]
    return [(f"0{k}é", str(k), [ring() for _ in range(rng.randint(0, 4))], rng.choice([5, 15])) for k in range(n)]


@pytest.mark.parametrize("size", [300, 1 << 20])
def test_shapes_and_attributes_stay_together(spark, tmp_path, size):
    rows = [_layer(50, 1), _layer(7, 2) + [(" ", "", None, 5)], []]
    for k, part in enumerate(rows):
        write(tmp_path, f"part-{k}", part, deleted={3} if k == 0 else ())
    layer = read_shapefile(spark, str(tmp_path), COLUMNS, partition_bytes=size)
    got = [(r.GEOID10, r.zone_id, r.rings and [[tuple(p) for p in ring] for ring in r.rings]) for r in layer.collect()]
    want = [(text.rstrip() or None, int(number) if number else None, rings)
            for k, part in enumerate(rows) for j, (text, number, rings, _) in enumerate(part) if (k, j) != (0, 3)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert layer.select("zone_id").distinct().count() == 51  # attributes alone


@pytest.mark.parametrize("suffix", ["shp", "shx", "dbf"])
def test_a_file_cut_short_is_an_error(spark, tmp_path, suffix):
    write(tmp_path, "layer", _layer(20, 3))
    path = tmp_path / f"layer.{suffix}"
    path.write_bytes(path.read_bytes()[:-40])
    with pytest.raises(Exception, match="cut short"):
        read_shapefile(spark, str(tmp_path / "layer.shp"), COLUMNS).collect()


def test_files_that_do_not_fit_together(spark, tmp_path):
    write(tmp_path, "a", _layer(20, 3))
    write(tmp_path, "b", _layer(19, 3))
    (tmp_path / "a.dbf").write_bytes((tmp_path / "b.dbf").read_bytes())
    with pytest.raises(Exception, match="20 shapes and 19"):
        read_shapefile(spark, str(tmp_path / "a.shp"), COLUMNS).collect()
