"""Change-feed operators: normalise a feed and fold it into current records.

A feed row carries a key (``changed_at``, ``update_id``) that orders the
changes of one entity, an operation (upsert or delete) and nullable field
values; an upsert sets the fields it gives and keeps the rest.

The fold is expressed as order-independent aggregates, so it needs no sort
and no per-entity window:

* ``last``: the greatest change key, with its operation;
* ``last_delete``: the greatest key among deletes;
* for every field, the greatest (key, value) among upserts that give it.

A field's current value is its last given value if that came after the last
delete; otherwise NULL after a delete, or the starting record's value when
there was none. Every aggregate is a ``max``, so the fold has partial
aggregation (a hot entity costs one row per task), is commutative (late
arrivals are harmless) and idempotent (repeated deliveries change nothing).
The same aggregates therefore serve batch merges, point-in-time replays and
incremental (streaming) merges: merging two folds is again a ``max``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.columns import fold

UPSERT = "upsert"
DELETE = "delete"
FIELDS = ("department", "level", "salary", "is_active", "location")


def normalized_op(op: str | Column = "op") -> Column:
    """Operation trimmed and case-folded; NULL or unknown values stay as they are."""
    return fold(op)


def valid_changes(feed: DataFrame, key: str = "update_id") -> DataFrame:
    """One copy per change id, with ``op`` normalised and only upserts and deletes kept."""
    return (
        feed.dropDuplicates([key])
        .withColumn("op", normalized_op("op"))
        .filter(F.col("op").isin(UPSERT, DELETE))
    )


def change_key() -> Column:
    return F.struct(F.col("changed_at").alias("at"), F.col("update_id").alias("id"))


def fold_columns(fields: Sequence[str] = FIELDS) -> list[Column]:
    """The aggregates of a fold (see the module docstring)."""
    key = change_key()
    is_upsert = F.col("op") == F.lit(UPSERT)
    cols = [
        F.max(F.struct(key.alias("k"), F.col("op").alias("op"))).alias("last"),
        F.max(F.when(F.col("op") == F.lit(DELETE), key)).alias("last_delete"),
    ]
    for f in fields:
        cols.append(F.max(F.when(is_upsert & F.col(f).isNotNull(), F.struct(key.alias("k"), F.col(f).alias("v")))).alias(f"last_{f}"))
    return cols


def fold_changes(changes: DataFrame, entity: str = "employee_id", fields: Sequence[str] = FIELDS) -> DataFrame:
    """One row per entity holding the fold of its changes."""
    return changes.groupBy(entity).agg(*fold_columns(fields))


def merge_folds(folds: DataFrame, entity: str = "employee_id", fields: Sequence[str] = FIELDS) -> DataFrame:
    """Combine several folds of the same entity (e.g. from successive stream batches)."""
    names = ["last", "last_delete"] + [f"last_{f}" for f in fields]
    return folds.groupBy(entity).agg(*[F.max(n).alias(n) for n in names])


def apply_fold(
    start: DataFrame,
    folded: DataFrame,
    start_key: str = "id",
    entity: str = "employee_id",
    fields: Sequence[str] = FIELDS,
    keep_removed: bool = False,
) -> DataFrame:
    """Current records: the starting records with the folded changes applied.

    ``start`` has one row per ``start_key`` and the ``fields`` columns. The
    result has one row per entity present at the end: entities whose last
    change is an upsert, and starting records without changes. The join is
    between two tables with unique keys, so no key is hot. With
    ``keep_removed``, removed entities are kept too and a ``present`` column
    tells them apart (for incremental tables that need deletion markers).
    """
    s = start.select(F.col(start_key).alias("_sid"), *[F.col(f).alias(f"_s_{f}") for f in fields])
    joined = s.join(folded, s["_sid"] == folded[entity], "full_outer")
    has_changes = F.col("last").isNotNull()
    present = F.when(has_changes, F.col("last.op") == F.lit(UPSERT)).otherwise(F.col("_sid").isNotNull())
    out = [F.coalesce(F.col("_sid"), F.col(entity)).alias(start_key)]
    for f in fields:
        last = F.col(f"last_{f}")
        after_delete = last.isNotNull() & (F.col("last_delete").isNull() | (last.getField("k") > F.col("last_delete")))
        value = (
            F.when(after_delete, last.getField("v"))
            .when(F.col("last_delete").isNull(), F.col(f"_s_{f}"))
        )
        out.append(value.alias(f))
    out.append(F.col("last.k.at").alias("last_change_at"))
    if keep_removed:
        return joined.select(*out, present.alias("present"))
    return joined.filter(present).select(*out)
