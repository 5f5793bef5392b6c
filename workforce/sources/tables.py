"""Readers for the workforce tables.

A table root is a folder holding one ``<name>.parquet`` file or folder per
table. Readers only declare the scan; Catalyst prunes the columns a query
does not use and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.schema import SCHEMAS, conform


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, typed: bool = True) -> DataFrame:
    """Read table ``name`` under ``root``; conform it when its schema is declared."""
    df = spark.read.parquet(table_path(root, name))
    if typed and name in SCHEMAS:
        df = conform(df, SCHEMAS[name])
    return df


def employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def logins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logins")


def employee_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employee_updates")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")
