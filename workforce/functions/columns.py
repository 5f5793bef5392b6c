"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar parts of timestamps are computed from the instant
itself (microseconds since the epoch), so they are in UTC whatever the
session time zone is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Critical employee columns: a row missing any of them is incomplete.
CRITICAL_COLUMNS = ("id", "name", "age", "salary")

# Age groups: upper bounds are exclusive; everything else, NULL included, is the last label.
AGE_EDGES = (25, 40, 60)
AGE_LABELS = ("Young", "Adult", "Middle-aged", "Senior")

# Salary categories: upper bounds are exclusive; everything else, NULL and NaN included, is "High".
SALARY_EDGES = (50_000, 100_000)
SALARY_LABELS = ("Low", "Medium", "High")

# Leading or trailing white space, Unicode-aware (covers no-break spaces).
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_FALL_THROUGH = object()


def bucketize(
    value: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label=_FALL_THROUGH,
) -> Column:
    """Label ``value`` by exclusive upper ``edges``; len(labels) == len(edges) + 1.

    A value that is not below any edge, NULL included, takes the last label,
    unless ``null_label`` is given (a label, or ``None`` for NULL).
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs one more label than edges")
    v = col_(value)
    expr = F.when(v < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(v < F.lit(edge), F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    if null_label is not _FALL_THROUGH:
        expr = F.when(v.isNull(), F.lit(null_label)).otherwise(expr)
    return expr


def not_nan(c: str | Column) -> Column:
    return ~F.isnan(col_(c))


def is_complete(columns: Sequence[str] = CRITICAL_COLUMNS, float_columns: Sequence[str] = ("salary",)) -> Column:
    """True when every critical column is non-NULL and no float one is NaN.

    Written as ``isNotNull`` terms so that they reach the Parquet scan as
    pushed filters.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    for c in float_columns:
        cond = cond & ~F.isnan(F.col(c))
    return cond


def full_name(name: str | Column = "name") -> Column:
    """``name`` followed by ' User'; NULL stays NULL (``concat`` propagates it)."""
    return F.concat(col_(name), F.lit(" User"))


def age_group(age: str | Column = "age") -> Column:
    return bucketize(age, AGE_EDGES, AGE_LABELS)


def salary_category(salary: str | Column = "salary") -> Column:
    return bucketize(salary, SALARY_EDGES, SALARY_LABELS)


def high_performer_flag(
    projects: str | Column = "projects_completed",
    satisfaction: str | Column = "satisfaction_score",
    min_projects: int = 20,
    min_satisfaction: float = 7.0,
) -> Column:
    """Three-valued: NULL only when a NULL leaves the conjunction undecided."""
    return (col_(projects) > F.lit(min_projects)) & (col_(satisfaction) > F.lit(min_satisfaction))


def trim_space(c: str | Column) -> Column:
    """Trim Unicode white space, no-break spaces included, from both ends."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def fold(c: str | Column) -> Column:
    """Trimmed and lower-cased text, for case- and padding-insensitive matching."""
    return F.lower(trim_space(c))


def parse_int(c: str | Column, strict: bool = False) -> Column:
    """Whole number from text after trimming; NULL for 'n/a', '3.5' and the like.

    With ``strict`` a malformed value fails the query instead (ANSI cast).
    """
    trimmed = trim_space(c)
    return trimmed.cast("int") if strict else trimmed.try_cast("int")


def map_value(map_col: str, key: str) -> Column:
    """``map[key]``; NULL for a NULL map or a missing key."""
    return F.col(map_col).getItem(key)


def floor_div(c: Column, divisor: int) -> Column:
    """Exact floor division of a long by a positive constant.

    ``c - pmod(c, d)`` is an exact multiple of ``d``; for epoch microseconds it
    stays below 2**53, so the double quotient is exact.
    """
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col_(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0..23) of an instant, in UTC."""
    return floor_div(F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant, in UTC."""
    return F.date_from_unix_date(floor_div(epoch_micros(ts), MICROS_PER_DAY).cast("int"))


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def weekday_name(d: str | Column) -> Column:
    """English three-letter weekday ('Mon'..'Sun') of a date."""
    return F.date_format(col_(d), "E")


def local_hour(ts: str | Column, time_zone: str | Column) -> Column:
    """Hour of day of an instant on the wall clock of ``time_zone`` (DST aware).

    ``from_utc_timestamp`` shifts the instant so that its UTC wall clock reads
    the local time, which ``utc_hour`` then takes apart.
    """
    return utc_hour(F.from_utc_timestamp(col_(ts), col_(time_zone)))


def truncate_micros(ts: str | Column, step_micros: int) -> Column:
    """The instant rounded down to a multiple of ``step_micros`` since the epoch."""
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def nan_to_null(c: str | Column) -> Column:
    v = col_(c)
    return F.when(F.isnan(v), F.lit(None).cast("float")).otherwise(v)


def sortable_map(c: str | Column) -> Column:
    """A map as its entries sorted by key, comparable and hashable."""
    return F.array_sort(F.map_entries(col_(c)))


def row_identity(columns: Sequence[str], map_columns: Sequence[str] = ("metadata",)) -> Column:
    """A struct that is equal for two rows exactly when all ``columns`` are equal.

    Map columns compare as sets of entries. Used as a grouping key, NaN
    equals NaN and NULL equals NULL.
    """
    return F.struct(*[sortable_map(c).alias(c) if c in map_columns else F.col(c) for c in columns])
