"""Running aggregates along an order within a key, split so hot keys stay parallel.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into
one task; when one key (a kiosk account, a large department) holds a third of
the table, that task is the whole job. ``running`` instead partitions by
``(key, bucket)``, where the bucket is a coarse, order-preserving function of
the order column (a day of ``changed_at``, an hour of ``login_at``):

1. the rows are hash-partitioned once by ``(key, bucket)``;
2. from that same exchange, an aggregate per ``(key, bucket)`` (no further
   shuffle) and the in-bucket running values (a window that needs no further
   shuffle either);
3. a carry per bucket, the aggregate over all earlier (or later) buckets of
   the key, from a window over the small bucket table;
4. the carry joined back on ``(key, bucket)``: only the small side moves
   (adaptive execution broadcasts it when it is small enough).

Only associative aggregates are supported (``max``, ``min``, ``sum``), so the
carry composes exactly with the in-bucket part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}
_COMBINE = {"max": F.greatest, "min": F.least}


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    values: Mapping[str, tuple],
    direction: str = "preceding",
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per entry of ``values``: ``name -> (agg, expression)``.

    ``direction='preceding'`` aggregates the rows before the current one in
    ``order`` within its ``by`` key (``'following'``: the rows after it);
    ``inclusive`` also counts the current row. An entry may override both as
    ``(agg, expression, direction, inclusive)``, so values looking backward
    and forward share one pass. ``bucket`` must be non-decreasing along
    ``order`` and the ``by`` columns non-NULL. NULL expression values are
    ignored, as in the plain aggregate.
    """
    specs = {}
    for name, spec in values.items():
        agg, expr, *rest = spec
        d = rest[0] if rest else direction
        inc = rest[1] if len(rest) > 1 else inclusive
        if d not in ("preceding", "following"):
            raise ValueError("direction must be 'preceding' or 'following'")
        specs[name] = (agg, expr, d, inc)
    by = list(by)
    names = list(specs)
    keyed = (
        df.withColumn("_bucket", bucket)
        .withColumns({f"_v_{n}": expr for n, (_, expr, _, _) in specs.items()})
        .repartition(*by, "_bucket")
    )

    per_bucket = keyed.groupBy(*by, "_bucket").agg(*[_AGGS[specs[n][0]](f"_v_{n}").alias(f"_b_{n}") for n in names])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    carry = per_bucket.select(
        *[F.col(c).alias(f"_k_{c}") for c in by],
        F.col("_bucket").alias("_k_bucket"),
        *[
            _AGGS[specs[n][0]](f"_b_{n}").over(earlier if specs[n][2] == "preceding" else later).alias(f"_c_{n}")
            for n in names
        ],
    )

    w = Window.partitionBy(*by, "_bucket").orderBy(*order)

    def frame(d: str, inc: bool):
        if d == "preceding":
            return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inc else -1)
        return w.rowsBetween(Window.currentRow if inc else 1, Window.unboundedFollowing)

    inside = keyed.select(
        *df.columns,
        "_bucket",
        *[_AGGS[agg](f"_v_{n}").over(frame(d, inc)).alias(f"_i_{n}") for n, (agg, _, d, inc) in specs.items()],
    )

    cond = [inside[c] == carry[f"_k_{c}"] for c in by] + [inside["_bucket"] == carry["_k_bucket"]]
    joined = inside.join(carry, cond, "left")
    out = []
    for n in names:
        agg = specs[n][0]
        a, b = F.col(f"_i_{n}"), F.col(f"_c_{n}")
        if agg == "sum":
            value = F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
        else:
            value = _COMBINE[agg](a, b)
        out.append(value.alias(n))
    return joined.select(*df.columns, *out)


def time_bucket(ts: str | Column, step_micros: int) -> Column:
    """An order-preserving bucket number for a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    m = F.unix_micros(c)
    return ((m - F.pmod(m, F.lit(step_micros))) / F.lit(step_micros)).cast("long")
