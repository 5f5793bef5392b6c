"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from workforce.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later readers neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
