"""De-duplication: latest row per key, repeated deliveries, version counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (exact copies are interchangeable).

    ``row_number() = 1`` becomes a partial ``WindowGroupLimit`` below the
    shuffle, so a key delivered many times sends one row per map task.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def tasks_for(table: DataFrame) -> int:
    """Into how many partitions to deal the rows of ``table``, which is read as it is or filtered.

    It grows with the table, so a task's share doesn't. Spark's own number of shuffle partitions is fixed.
    """
    return 4 * table.rdd.getNumPartitions()


def once_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key where rows equal in the key are identical copies.

    Copies are few, so rows are dealt out before they are compared: a task then holds
    the keys of a bounded number of rows, however large the table is.
    """
    return df.repartition(tasks_for(df), *key).dropDuplicates(list(key))


def duplicate_keys(df: DataFrame, key: str, identity: Column) -> DataFrame:
    """Keys delivered more than once: ``row_count`` and distinct ``versions``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(identity).alias("versions"))
        .filter(F.col("row_count") > 1)
    )
