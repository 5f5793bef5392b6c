"""Link embeddings whose cosine reaches a threshold, with cover trees.

Equal vectors are first collapsed into one. The rest is dealt into blocks of
about equal size, and each block becomes a tree of nested levels, in which every
node covers the vectors below it within a radius that halves from level to
level. A task descends the trees of two blocks together and drops a pair of
nodes as soon as their distance exceeds both radii and the threshold's; pairs
of vectors that remain are decided by their cosine in double precision. Every
two blocks meet, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.components import components, smallest_reachable
from workforce.llm.storage import stored

BLOCK = 4096
ROWS_AT_ONCE = 512
#: Pairs of nodes with up to so many pairs of children are compared together, so many nodes at a time.
FEW_PAIRS, NODES_AT_ONCE = 64, 4096
RADII = (1.0, 0.5, 0.25)
#: Centres are compared in single precision; this covers its error.
SLACK = 1e-3


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares stay finite and above zero
    return x / np.sqrt((x * x).sum(1, keepdims=True))


class CoverTree:
    """``levels`` from coarse to fine: the reach of each node, and its children in the next level.

    Nodes are named by the row of their centre; the children of node ``c`` are
    ``kids[start[c]:start[c + 1]]``. The last level holds every vector.
    """

    def __init__(self, x: np.ndarray):
        self.x, self.fast = x, x.astype(np.float32)
        n = len(x)
        chosen, over = [np.zeros(1, int)], [np.zeros(n, int)]
        cosines = self.fast @ self.fast.T
        np.fill_diagonal(cosines, 1)
        for radius in RADII:
            near = cosines >= 1 - radius * radius / 2
            covered = near.sum(1) == 1  # vectors without neighbours are centres of their own
            centres, above = np.flatnonzero(covered).tolist(), np.arange(n)
            for c in [*chosen[-1].tolist(), *np.flatnonzero(~covered).tolist()]:  # centres of the level above come first, which nests the levels
                if not covered[c]:
                    new = near[c] & ~covered
                    above[new] = c
                    covered |= new
                    centres.append(c)
            chosen.append(np.array(centres))
            over.append(above)
        chosen.append(np.arange(n))
        over.append(np.arange(n))
        self.levels, at = [], np.arange(n)  # at: the ancestor of each vector, one level down
        for level in range(len(chosen) - 1, -1, -1):
            lower, at = chosen[min(level + 1, len(chosen) - 1)], over[level][at]
            parents = over[level][lower]
            order = np.argsort(parents, kind="stable")
            start = np.searchsorted(parents[order], np.arange(n + 1))
            reach = np.zeros(n)
            np.maximum.at(reach, at, np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", x, x[at]), 0)))
            self.levels.insert(0, (reach, start, lower[order]))


def linked(a: CoverTree, b: CoverTree, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``threshold``.

    Goes down both trees level by level. Pairs of nodes with many children are
    compared by a matrix product, the others together, child by child.
    """
    apart = sqrt(2 - 2 * threshold) + SLACK
    i = j = np.zeros(1, int)
    for level in range(len(a.levels) - 1):
        last = level == len(a.levels) - 2
        x, y = (a.x, b.x) if last else (a.fast, b.fast)
        reach, other_reach = a.levels[level + 1][0], b.levels[level + 1][0]
        (_, start, kids), (_, other_start, other_kids) = a.levels[level], b.levels[level]

        def near(cosine: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
            if last:
                return np.nonzero(cosine >= threshold)
            bound = np.minimum(apart + reach[left] + other_reach[right], 2.0)
            return np.nonzero(cosine >= 1 - bound * bound / 2 - SLACK)

        found = [(np.zeros(0, int), np.zeros(0, int))]
        sizes, other_sizes = np.diff(start)[i], np.diff(other_start)[j]
        many = sizes * other_sizes > FEW_PAIRS
        for c, d in zip(i[many].tolist(), j[many].tolist()):
            left, right = kids[start[c] : start[c + 1]], other_kids[other_start[d] : other_start[d + 1]]
            for k in range(0, len(left), ROWS_AT_ONCE):
                rows = left[k : k + ROWS_AT_ONCE]
                p, q = near(x[rows] @ y[right].T, rows[:, None], right)
                found.append((rows[p], right[q]))
        few = np.flatnonzero(~many)
        for k in range(0, len(few), NODES_AT_ONCE):
            own = few[k : k + NODES_AT_ONCE]
            count = sizes[own] * other_sizes[own]
            pair = np.repeat(own, count)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            left = kids[start[i[pair]] + nth // other_sizes[pair]]
            right = other_kids[other_start[j[pair]] + nth % other_sizes[pair]]
            (p,) = near(np.einsum("ij,ij->i", x[left], y[right]), left, right)
            found.append((left[p], right[p]))
        i, j = (np.concatenate(side) for side in zip(*found))
    return i, j


def compare_blocks(classes: DataFrame, threshold: float) -> DataFrame:
    """Links among distinct vectors: ``id``, ``links`` (weighted) and ``least``, for each pair of blocks.

    ``classes`` holds ``id``, ``v`` (array of double) and ``n``, how many rows
    share the vector. Joining each id with its ``least`` gives the same
    components as all links.
    """
    blocks = max(1, -(-classes.count() // BLOCK))

    def gather(_: tuple, table: pa.Table) -> pa.Table:
        x = np.array(table["v"].combine_chunks().flatten(), float)
        row = [table["size"][0].as_py(), table["block"][0].as_py(), table["id"].to_numpy().tobytes(), table["n"].to_numpy().tobytes(), x.tobytes()]
        return pa.table([[c] for c in row], schema=pa.schema([("size", pa.int32()), ("block", pa.int32()), ("ids", pa.binary()), ("n", pa.binary()), ("x", pa.binary())]))

    def meet(_: tuple, table: pa.Table) -> pa.Table:
        trees, ids, weights = [], [], []
        for r in table.sort_by("block").to_pylist():
            trees.append(CoverTree(unit(np.frombuffer(r["x"]).reshape(-1, r["size"]))))
            ids.append(np.frombuffer(r["ids"], np.int64))
            weights.append(np.frombuffer(r["n"], np.int64))
        if len(trees) == 1 and table["low"][0] != table["high"][0]:
            trees = []  # its partner has no vectors of this size
        a = b = np.zeros(0, int)
        if trees:
            a, b = linked(trees[0], trees[-1], threshold)
            if len(trees) == 1:
                a, b = a[a != b], b[a != b]
            b = b + (len(ids[0]) if len(trees) > 1 else 0)
        ids, weights = np.concatenate(ids), np.concatenate(weights)
        links = np.bincount(a, weights[b], len(ids)).astype(np.int64)
        if len(trees) > 1:
            links += np.bincount(b, weights[a], len(ids)).astype(np.int64)
        least, some = smallest_reachable(a, b, ids), links > 0
        return pa.table([ids[some], links[some], least[some]], names=["id", "links", "least"])

    size = F.size("v")
    dealt = classes.select("id", "v", "n", size.alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    gathered = stored(
        dealt.groupBy("size", "block").applyInArrow(gather, "size int, block int, ids binary, n binary, x binary"), "embedding-blocks"
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    pairs = gathered.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return pairs.groupBy("size", "low", "high").applyInArrow(meet, "id bigint, links bigint, least bigint")


def link_embeddings(embeddings: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and components of all vectors.

    Returns the id column, ``n_links`` (other rows with a cosine of at least
    ``threshold``), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own). NULL, empty and zero
    vectors, and vectors with a NULL or non-finite component, have no links, as
    have vectors of a different length. Rows without an id are left out; of
    repeated ids each row counts as a vector. Other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    finite = F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("v", lambda c: c != 0), F.lit(False))
    classes = stored(rows.where(usable).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n")), "embedding-classes")
    links = stored(compare_blocks(classes, threshold), "embedding-links")
    found = components(links.select("id", "least"))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.join(totals, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    judged = rows.where(usable).join(of_class, "v").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return judged.unionAll(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings below ``root``."""
    return link_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
