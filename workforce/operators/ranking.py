"""Ranking operators: standing within a group, top-k per group, global top-k flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from workforce.operators.scan import running


@dataclass(frozen=True)
class SortKey:
    """One sort key: an expression, its direction and where NULLs go."""

    expr: Column
    descending: bool = False
    nulls_last: bool | None = None

    def order(self, expr: Column | None = None) -> Column:
        e = self.expr if expr is None else expr
        nulls_last = self.descending if self.nulls_last is None else self.nulls_last
        if self.descending:
            return e.desc_nulls_last() if nulls_last else e.desc_nulls_first()
        return e.asc_nulls_last() if nulls_last else e.asc_nulls_first()


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
    rank_fn=F.row_number,
) -> DataFrame:
    """Rows ranked 1..n within each group.

    The ``rank <= n`` filter lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task sends at most ``n`` rows per group:
    a hot group costs no more than a small one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, rank_fn().over(w)).filter(F.col(rank_name) <= n)


def value_bucket(value: str, width: float) -> Column:
    """A non-decreasing bucket number for a numeric column; extreme values are clamped to fit a long."""
    clamped = F.least(F.greatest(F.col(value).cast("double"), F.lit(-1e15)), F.lit(1e15))
    return F.floor(clamped / F.lit(float(width))).cast("long")


def lower_quantiles(
    df: DataFrame, by: Sequence[str], value: str, shares: Mapping[str, float], bucket_width: float = 1000.0
) -> DataFrame:
    """Exact quantiles per group: the smallest value with at least the given share of the group at or below it.

    Returns the ``by`` columns (NULL is a group of its own) and one column for each entry of ``shares``.
    See ``quantiles_of_counts``. ``value`` must be non-NULL and not NaN.
    """
    return quantiles_of_counts(value_counts(df, by, value), value, shares, bucket_width)


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows ``_n`` for each ``_key``, a struct of the ``by`` columns, and ``value``."""
    return df.groupBy(F.struct(*by).alias("_key"), value).agg(F.count(F.lit(1)).alias("_n"))


def quantiles_of_counts(counts: DataFrame, value: str, shares: Mapping[str, float], bucket_width: float = 1000.0) -> DataFrame:
    """``lower_quantiles`` of the rows that ``value_counts`` counted.

    The counts are summed per bucket of values first. Only the buckets in which a quantile lies are then searched
    value by value, so no task holds all values of a group. Both steps
    read the same columns of the counts, so Spark counts the rows once.
    """
    # NULL values count as no rows; a filter would reach the scan, which other readers of the counts then couldn't share
    placed = counts.withColumns({
        "_bucket": F.coalesce(value_bucket(value, bucket_width), F.lit(0)), "_n": F.when(F.col(value).isNull(), 0).otherwise(F.col("_n"))
    })
    of_key = Window.partitionBy("_key")
    buckets = placed.groupBy("_key", "_bucket").agg(F.sum("_n").alias("_in")).select(
        "_key", "_bucket", "_in", F.sum("_in").over(of_key.orderBy("_bucket")).alias("_upto"), F.sum("_in").over(of_key).alias("_rows")
    )
    before = F.col("_upto") - F.col("_in")
    holds = [(F.col("_upto") >= F.lit(s) * F.col("_rows")) & ((before < F.lit(s) * F.col("_rows")) | (before == 0)) for s in shares.values()]
    wanted = buckets.where(reduce(or_, holds)).select("_key", "_bucket", before.alias("_before"), "_rows")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_key", "_bucket").orderBy(value))
    near = placed.join(wanted, ["_key", "_bucket"]).withColumn("_upto", upto)
    found = [F.min(F.when(F.col("_upto") >= F.lit(s) * F.col("_rows"), F.col(value))).alias(name) for name, s in shares.items()]
    return near.groupBy("_key").agg(*found).select("_key.*", *shares)


def group_standing(
    df: DataFrame,
    group: str,
    value: str,
    bucket_width: float = 1000.0,
    rank: str = "rank_in_group",
    percentile: str = "percentile_in_group",
    mean: str = "group_mean",
    vs_mean: str = "vs_group_mean",
) -> DataFrame:
    """Add a value's standing in its group, without a per-group window over rows.

    ``rank``: 1 + rows of the group with a strictly higher value (ties share a
    rank, gaps follow); ``percentile``: (rank - 1) / (rows - 1), 0.0 for a
    one-row group, so the top value has 0.0; ``mean``: the group's mean;
    ``vs_mean``: (value - mean) / mean, NULL for a zero mean.

    Rows are first counted per (group, value); the count of higher values is a
    ``running`` sum over that smaller table, bucketed by value so that a large
    group is scanned in parallel; the result is joined back on (group, value)
    with a NULL-safe group key, so a NULL group is a group of its own.
    ``value`` must be non-NULL and not NaN.
    """
    counts = (
        df.groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_gk", F.coalesce(F.col(group).cast("string"), F.lit("")))
        .withColumn("_gnull", F.col(group).isNull())
    )
    higher = running(
        counts,
        by=["_gk", "_gnull"],
        order=[F.col(value).desc()],
        bucket=-value_bucket(value, bucket_width),
        values={"_above": ("sum", F.col("_n"))},
        direction="preceding",
        inclusive=False,
    )
    totals = df.groupBy(F.col(group).alias("_tg")).agg(
        F.count(F.lit(1)).alias("_rows"), F.avg(value).alias(mean)
    )
    above = F.coalesce(F.col("_above"), F.lit(0))
    standing = higher.join(totals, higher[group].eqNullSafe(totals["_tg"])).select(
        F.col(group).alias("_sg"),
        F.col(value).alias("_sv"),
        (above + 1).cast("int").alias(rank),
        F.when(F.col("_rows") > 1, above.cast("double") / (F.col("_rows") - 1).cast("double"))
        .otherwise(F.lit(0.0))
        .alias(percentile),
        F.col(mean),
    )
    out = df.join(standing, df[group].eqNullSafe(standing["_sg"]) & (df[value] == standing["_sv"]))
    out = out.drop("_sg", "_sv")
    return out.withColumn(vs_mean, F.try_divide(F.col(value).cast("double") - F.col(mean), F.col(mean)))


def flag_top_k(
    df: DataFrame,
    order: Sequence[SortKey],
    k: int,
    flag: str,
    identity: Column,
    extra: Column | None = None,
) -> DataFrame:
    """Flag the first ``k`` rows of the whole table in ``order``; every row is kept.

    A flag computed with ``row_number()`` over an unpartitioned window would
    move the whole table into one task. Instead, the sort keys of the first
    ``k + 1`` rows are looked up at once, with a per-partition top-k that reads only the
    columns of ``order``. A row is then recognised by its keys while the
    table is read, without a join.

    If the last place is shared by several rows, ``identity`` (equal exactly for
    identical copies) breaks the tie, so the result is stable. Only such rows are grouped
    by it. ``extra`` is a further condition a flagged row must meet.
    """
    keys = [key.expr.alias(f"_o{i}") for i, key in enumerate(order)]
    first = df.select(*keys).orderBy(*[key.order(F.col(f"_o{i}")) for i, key in enumerate(order)]).limit(k + 1).collect()
    types = [f.dataType for f in df.select(*keys).schema.fields]

    def among(rows: Sequence[Row]) -> Column:
        found = F.lit(False)
        for row in {repr(r): r for r in rows}.values():
            same = [key.expr.eqNullSafe(F.lit(v).cast(t)) for key, v, t in zip(order, row, types)]
            found = found | reduce(and_, same)
        return found

    cond = F.lit(True) if extra is None else F.coalesce(extra, F.lit(False))
    if len(first) <= k or repr(first[k]) != repr(first[k - 1]):
        return df.withColumn(flag, among(first[:k]) & cond)
    before = [row for row in first[:k] if repr(row) != repr(first[k])]
    tied = among([first[k]])
    rest = df.filter(~tied).withColumn(flag, among(before) & cond)
    return rest.unionByName(_flag_tied(df.filter(tied), k - len(before), flag, identity, cond))


def _flag_tied(df: DataFrame, k: int, flag: str, identity: Column, cond: Column) -> DataFrame:
    """Flag ``k`` of the rows, the first by ``identity``, with copies collapsed and expanded again."""
    keyed = df.withColumn("_fp", identity)
    slots = keyed.select("_fp").orderBy("_fp").limit(k).groupBy("_fp").agg(F.count(F.lit(1)).alias("_slots"))
    copies = keyed.groupBy("_fp").agg(F.any_value(F.struct(*df.columns)).alias("_row"), F.count(F.lit(1)).alias("_copies"))
    copies = copies.join(F.broadcast(slots), "_fp", "left").fillna(0, "_slots")  # at most k rows
    expanded = copies.select("_row", "_slots", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_i"))
    return expanded.select("_row.*", "_i", "_slots").withColumn(flag, (F.col("_i") <= F.col("_slots")) & cond).drop("_i", "_slots")


def first_k(df: DataFrame, order: Sequence[SortKey], k: int, identity: Column) -> DataFrame:
    """The first ``k`` rows of the table in ``order`` (fingerprint breaks ties)."""
    return df.orderBy(*[key.order() for key in order], identity.asc()).limit(k)
