"""Writing single datasets that a rerun replaces.

The tables of a run are written by :mod:`apportion.sources.versions` instead, which
keeps the earlier run until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


# Characters Spark writes as %XX in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}


def partition_folder(name: str, value) -> str:
    """Folder name Spark gives a partition value (special characters as %XX)."""
    text = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in str(value))
    return f"{name}={text}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole dataset, replacing any earlier copy at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)
