"""Connected components of a distributed edge table, and of links within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` holds two columns of ids of one type; direction, repeated edges
    and loops don't matter. Returns ``node`` and ``component``. Alternates two
    steps that replace edges by edges to smaller neighbours until every
    component is a star around its smallest node; the number of steps grows
    with the logarithm of the longest path.
    """
    a, b = edges.columns
    now = stored(_ordered(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))), "components")
    state = _state(now)
    while state[0]:
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        hung = both.join(least, "u").where("v > u").select("v", "m")  # larger neighbours hang on the smallest one
        hung = _ordered(hung.select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        smaller = hung.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(_ordered(smaller.unionAll(least.select("u", F.col("m").alias("v")))), "components")
        if (after := _state(now)) == state:
            break
        state = after
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionAll(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for two steps only if they hold the same edges."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())


def smallest_reachable(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that the links ``a`` - ``b`` between rows lead to."""
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, label[a])
        if (label == before).all():
            return label
