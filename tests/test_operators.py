"""Operators against brute-force answers on small, skewed inputs built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from workforce.operators.dedupe import once_per_key
from workforce.operators.ranking import SortKey, first_k, flag_top_k, group_standing, lower_quantiles, top_n_per_group
from workforce.operators.scan import running
from plan_text import physical_plan


def skewed_rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((i, key, rnd.randint(0, 200), rnd.choice([None, rnd.randint(-5, 50)])))
    return rows


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(skewed_rows(), "id long, k string, t long, v long").filter(F.col("k").isNotNull())


@pytest.mark.parametrize("direction,inclusive", [("preceding", True), ("preceding", False), ("following", True), ("following", False)])
@pytest.mark.parametrize("agg", ["max", "min", "sum"])
def test_running_matches_window(events, direction, inclusive, agg):
    order = [F.col("t").asc(), F.col("id").asc()]
    bucket = F.floor(F.col("t") / 17).cast("long")
    got = running(events, ["k"], order, bucket, {"r": (agg, F.col("v"))}, direction, inclusive)
    w = Window.partitionBy("k").orderBy(*order)
    if direction == "preceding":
        w = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    else:
        w = w.rowsBetween(0 if inclusive else 1, Window.unboundedFollowing)
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[agg]
    want = events.withColumn("r", fn("v").over(w))
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(map(tuple, want.select("id", "r").collect()))


def test_group_standing_matches_rank(spark):
    rows = [(i, k, float(v)) for i, k, v, _ in skewed_rows(500, 3)]
    df = spark.createDataFrame(rows, "id long, g string, value double")
    got = group_standing(df, "g", "value", bucket_width=7.0)
    w = Window.partitionBy("g").orderBy(F.col("value").desc())
    want = df.select("id", F.rank().over(w).alias("r"), F.percent_rank().over(w).alias("p"),
                     F.avg("value").over(Window.partitionBy("g")).alias("m"))
    g = {r.id: (r.rank_in_group, round(r.percentile_in_group, 9), round(r.group_mean, 6)) for r in got.collect()}
    w_ = {r.id: (r.r, round(r.p, 9), round(r.m, 6)) for r in want.collect()}
    assert g == w_


def test_top_n_per_group_uses_partial_limit(spark):
    df = spark.createDataFrame([(i, "hot" if i % 3 else "cold", i % 11) for i in range(300)], "id long, g string, v long")
    top = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3)
    plan = physical_plan(top)
    assert "WindowGroupLimit" in plan
    assert {(r.g, r.rank) for r in top.collect()} == {(g, k) for g in ("hot", "cold") for k in (1, 2, 3)}


def test_flag_top_k_counts_copies(spark):
    rows = [(1, 10), (2, 50), (2, 50), (2, 50), (3, 50), (4, 30)]
    df = spark.createDataFrame(rows, "id long, p int")
    order = [SortKey(F.col("p"), descending=True), SortKey(F.col("id"))]
    flagged = flag_top_k(df, order, 2, "top", F.xxhash64("id", "p"))
    assert flagged.count() == 6
    assert sorted(r.id for r in flagged.collect() if r.top) == [2, 2]
    one = flag_top_k(df, order, 4, "top", F.xxhash64("id", "p"), extra=F.col("p") > 40)
    assert sorted(r.id for r in one.collect() if r.top) == [2, 2, 2, 3]
    assert [r.id for r in first_k(df, order, 2, F.xxhash64("id", "p")).collect()] == [2, 2]


def test_flag_top_k_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).withColumn("p", F.col("id") % 37)
    flagged = flag_top_k(df, [SortKey(F.col("p"), descending=True)], 2, "top", F.xxhash64("id"))
    plan = physical_plan(flagged)
    assert "SinglePartition" not in plan
    assert "TakeOrderedAndProject" in plan


def test_group_standing_extreme_values(spark):
    df = spark.createDataFrame(
        [(1, "a", 3.0e38), (2, "a", 5.0), (3, "a", -3.0e38), (4, "b", 1.0), (5, "a", float("inf"))],
        "id long, g string, value float",
    )
    got = {r.id: r.rank_in_group for r in group_standing(df, "g", "value").collect()}
    assert got == {5: 1, 1: 2, 2: 3, 3: 4, 4: 1}


def test_running_mixes_directions_in_one_pass(events):
    order = [F.col("t").asc(), F.col("id").asc()]
    bucket = F.floor(F.col("t") / 13).cast("long")
    got = running(events, ["k"], order, bucket,
                  {"before": ("max", F.col("v"), "preceding", False), "after": ("min", F.col("v"), "following", False)})
    w = Window.partitionBy("k").orderBy(*order)
    want = events.select(
        "id",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("v").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    assert sorted(map(tuple, got.select("id", "before", "after").collect())) == sorted(map(tuple, want.collect()))


def test_lower_quantiles_equal_spark_quantiles(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, id % 2) g", "cast(pmod(hash(id), 97) * 131.5 - 4000 as float) v")
    rows = rows.unionAll(spark.sql("select 7L, cast(1e30 as float)"))
    got = lower_quantiles(rows, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q9": 0.9}, bucket_width=500)
    disc = lambda p: f"cast(percentile_disc({p}) within group (order by v) as float)"
    want = rows.groupBy("g").agg(*[F.expr(disc(p)) for p in (0.25, 0.5, 0.9)])
    key = lambda r: str(r[0])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_once_per_key_gives_large_tables_more_tasks(spark):
    small, large = (spark.range(1000, numPartitions=n).select((F.col("id") % 700).alias("k"), F.lit("a").alias("v")) for n in (2, 20))
    assert once_per_key(small, ["k"]).count() == once_per_key(large, ["k"]).count() == 700
    assert once_per_key(large, ["k"]).rdd.getNumPartitions() == 10 * once_per_key(small, ["k"]).rdd.getNumPartitions()
