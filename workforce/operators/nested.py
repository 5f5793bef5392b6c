"""Operators over nested columns: maps, structs and arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_map(
    df: DataFrame,
    map_col: str,
    fields: Mapping[str, tuple[str, Column | None]],
    drop: bool = True,
) -> DataFrame:
    """Lift map keys into columns.

    ``fields`` maps an output column to ``(key, parser)``; the parser turns
    the text value into the wanted type (``None`` keeps the text). A NULL map
    or a missing key gives NULL.
    """
    cols = {}
    for name, (key, parser) in fields.items():
        value = F.col(map_col).getItem(key)
        cols[name] = parser(value) if parser is not None else value
    out = df.withColumns(cols)
    return out.drop(map_col) if drop else out


def flatten_struct(df: DataFrame, struct_col: str, keep: Sequence[str] = (), drop: bool = True) -> DataFrame:
    """Lift every field of a struct into a plain column (a NULL struct gives NULLs)."""
    fields = [f.name for f in df.schema[struct_col].dataType.fields]
    base = [F.col(c) for c in (keep or df.columns) if not (drop and c == struct_col)]
    return df.select(*base, *[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def explode_positions(df: DataFrame, array_col: str, keep: Sequence[str], value_name: str, pos_name: str = "pos") -> DataFrame:
    """One row per array element with its 0-based position; NULL or empty arrays give none."""
    return df.select(*keep, F.posexplode(array_col).alias(pos_name, value_name))


def explode_elements(df: DataFrame, array_col: str, value_name: str, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per element, duplicates and NULL elements kept."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != array_col]
    return df.select(*keep, F.explode(array_col).alias(value_name))


def distinct_non_null(array_col: str | Column) -> Column:
    """Sorted distinct non-NULL elements of an array."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.array_sort(F.array_distinct(F.filter(c, lambda x: x.isNotNull())))


def unordered_pairs(sorted_set: Column) -> Column:
    """Array of ``struct(a, b)`` for every pair a < b of a sorted, distinct array.

    The pairs come from one row's own list, so their number is bounded by the
    list length, not by the table.
    """
    return F.flatten(
        F.transform(
            sorted_set,
            lambda x, i: F.transform(
                F.slice(sorted_set, i + 2, F.greatest(F.size(sorted_set) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
