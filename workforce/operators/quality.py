"""Data-quality operators: NULL profile, completeness filter, rule checks.

Each profile is one aggregate over the table (a single pass with partial
aggregation per partition), never a count per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.columns import CRITICAL_COLUMNS, is_complete


def null_profile_columns(columns: Sequence[str] = CRITICAL_COLUMNS) -> list[Column]:
    """Aggregates: ``rows`` and ``<c>_null_fraction`` (NaN is not NULL; empty input gives NULL)."""
    rows = F.count(F.lit(1))
    out = [rows.alias("rows")]
    for c in columns:
        out.append(F.try_divide(F.count_if(F.col(c).isNull()), rows).alias(f"{c}_null_fraction"))
    return out


def null_profile(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    return df.agg(*null_profile_columns(columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS, float_columns: Sequence[str] = ("salary",)) -> DataFrame:
    """Keep rows whose critical columns are non-NULL and whose float ones are not NaN."""
    return df.filter(is_complete(columns, float_columns))


def quality_report_columns(columns: Sequence[str] = CRITICAL_COLUMNS, float_columns: Sequence[str] = ("salary",)) -> list[Column]:
    original = F.count(F.lit(1))
    cleaned = F.count_if(is_complete(columns, float_columns))
    return [
        original.alias("original_count"),
        cleaned.alias("cleaned_count"),
        (original - cleaned).alias("removed_count"),
    ]


def quality_report(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    return df.agg(*quality_report_columns(columns))


def employee_rules() -> dict[str, Column]:
    """Default integrity rules: inclusive age and salary ranges (NaN breaks the salary rule)."""
    return {
        "age_range": F.col("age").between(18, 80),
        "salary_range": F.col("salary").between(30_000, 200_000) & ~F.isnan(F.col("salary")),
    }


def identity_rules() -> dict[str, Column]:
    return {"id_present": F.col("id").isNotNull(), "name_present": F.col("name").isNotNull()}


def broken(rule: Column) -> Column:
    """A rule is broken when its predicate is false or NULL."""
    return ~F.coalesce(rule, F.lit(False))


def validate(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` and ``checked`` (all rows), in one pass."""
    rules = dict(rules or employee_rules())
    counts = df.agg(
        F.count(F.lit(1)).alias("_checked"),
        *[F.count_if(broken(pred)).alias(f"_v{i}") for i, pred in enumerate(rules.values())],
    )
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"_v{i}").alias("violations"), F.col("_checked").alias("checked"))
            for i, name in enumerate(rules)
        ]
    )
    return counts.select(F.inline(entries))


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Ascending array of the names of the rules a row breaks (empty if none)."""
    names = F.array(*[F.when(broken(pred), F.lit(name)) for name, pred in rules.items()])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def split_by_rules(df: DataFrame, rules: Mapping[str, Column], reasons_col: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, broken rows with an ascending ``reasons`` array)."""
    tagged = df.withColumn(reasons_col, broken_rules(rules))
    valid = tagged.filter(F.size(reasons_col) == 0).drop(reasons_col)
    quarantined = tagged.filter(F.size(reasons_col) > 0)
    return valid, quarantined
