"""Seeded, distributed generator of synthetic employee snapshots.

Rows come from ``spark.range(n)``; every random draw is a hash of
``(seed, field, id)``, so the output is the same for any number of
partitions and any cluster, and generation runs on the executors. Value
ranges: age 18..80, salary 30,000..200,000 with two decimals, join dates in
the five years from 2020-01-01, last logins in the year before ``as_of``
spread over the day, ratings 1.00..5.00, bonus 0..50,000 or NULL (30%),
projects 0..50, satisfaction 1.0..10.0 in steps of 0.1.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.schema import EMPLOYEE_SCHEMA, conform

# Skill lists, departments, office codes and cities the synthetic rows draw from.
SKILL_SETS = (
    ("Bookkeeping", "Payroll"),
    ("Welding", "Blueprint reading", "Forklift"),
    ("Python", "Terraform", "Incident response"),
    ("Negotiation", "Contract law"),
    ("Graphic design", "Copywriting", "Photography"),
)
DEPARTMENTS = ("Finance", "Manufacturing", "Platform", "Procurement", "Brand")
LOCATIONS = ("OSL", "LIS", "YYZ", "SGP", "NBO")
CITIES = ("Oslo", "Lisbon", "Toronto", "Singapore", "Nairobi")

_FIELDS = {name: i for i, name in enumerate(
    ["age", "salary", "active", "join", "login_day", "login_second", "rating", "skills", "department",
     "level", "location", "street", "city", "zip", "bonus_null", "bonus", "projects", "satisfaction"]
)}
_SCALE = 2**53


def _uniform(seed: int, field: str) -> Column:
    """A draw in [0, 1) determined by (seed, field, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(_FIELDS[field]), F.col("id"))
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def _int_between(seed: int, field: str, lo: int, hi: int) -> Column:
    """A whole number in [lo, hi]."""
    return (F.lit(lo) + F.floor(_uniform(seed, field) * F.lit(hi - lo + 1))).cast("long")


def _pick(seed: int, field: str, values) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_int_between(seed, field, 0, len(values) - 1) + 1).cast("int"))


def generate_employees(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    as_of: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc),
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic employees with ids 1..n in the declared employee schema."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    as_of_micros = int(as_of.timestamp() * 1_000_000)
    login_micros = (
        F.lit(as_of_micros)
        - _int_between(seed, "login_day", 0, 365) * F.lit(86_400_000_000)
        - _int_between(seed, "login_second", 0, 86_399) * F.lit(1_000_000)
    )
    skill_sets = F.array(*[F.array(*[F.lit(s) for s in group]) for group in SKILL_SETS])
    rows = ids.select(
        F.col("id"),
        F.concat(F.lit("User_"), (F.col("id") - 1).cast("string")).alias("name"),
        _int_between(seed, "age", 18, 80).cast("int").alias("age"),
        ((F.lit(3_000_000) + F.floor(_uniform(seed, "salary") * F.lit(17_000_001))) / F.lit(100.0)).cast("float").alias("salary"),
        (_uniform(seed, "active") < 0.5).alias("is_active"),
        F.date_add(F.lit(_dt.date(2020, 1, 1)), _int_between(seed, "join", 0, 1825).cast("int")).alias("join_date"),
        F.timestamp_micros(login_micros).alias("last_login"),
        (_int_between(seed, "rating", 100, 500).cast("decimal(10,2)") / 100).cast("decimal(10,2)").alias("rating"),
        F.element_at(skill_sets, (_int_between(seed, "skills", 0, len(SKILL_SETS) - 1) + 1).cast("int")).alias("skills"),
        F.create_map(
            F.lit("department"), _pick(seed, "department", DEPARTMENTS),
            F.lit("level"), _int_between(seed, "level", 1, 10).cast("string"),
            F.lit("location"), _pick(seed, "location", LOCATIONS),
        ).alias("metadata"),
        F.struct(
            F.concat(_int_between(seed, "street", 100, 999).cast("string"), F.lit(" Main St")).alias("street"),
            _pick(seed, "city", CITIES).alias("city"),
            _int_between(seed, "zip", 10_000, 99_999).cast("string").alias("zip_code"),
        ).alias("address"),
        F.when(_uniform(seed, "bonus_null") < 0.3, F.lit(None))
        .otherwise(F.round(_uniform(seed, "bonus") * F.lit(50_000.0), 2))
        .cast("float")
        .alias("bonus"),
        _int_between(seed, "projects", 0, 50).cast("int").alias("projects_completed"),
        (_int_between(seed, "satisfaction", 10, 100).cast("double") / 10).cast("float").alias("satisfaction_score"),
    )
    return conform(rows, EMPLOYEE_SCHEMA)


def write_employees(spark: SparkSession, n: int, path: str, seed: int = 42) -> DataFrame:
    """Generate ``n`` employees and write them to ``path`` (replacing it) as Parquet."""
    generate_employees(spark, n, seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
