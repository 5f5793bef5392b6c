"""Writers for one table, and read-back helpers.

Writes replace what was at the target path. Avro needs the ``spark-avro``
module; when its short name is not registered the file format class that
ships with it is used instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")
_EXTENSIONS = {"parquet": "parquet", "avro": "avro", "json": "jsonl", "orc": "orc"}


def _missing_source(err: Exception) -> bool:
    text = str(err)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text


def _with_format(fmt: str, action):
    """Run ``action(format_name)``; for Avro fall back to the file format class if the short name is unknown."""
    if fmt != "avro":
        return action(fmt)
    try:
        return action(_AVRO_FORMATS[0])
    except Exception as err:
        if not _missing_source(err):
            raise
        return action(_AVRO_FORMATS[1])


def output_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{_EXTENSIONS.get(fmt, fmt)}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``path``, replacing earlier contents by default."""

    def save(name: str) -> None:
        writer = df.write.mode(mode).format(name)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)

    _with_format(fmt, save)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _with_format(fmt, lambda name: spark.read.format(name).load(path))
