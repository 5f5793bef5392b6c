"""The generic operators on tables other than the workforce ones, against DuckDB."""

import duckdb
import pytest
from pyspark.sql import functions as F

import oracle
from workforce.operators.ranking import group_standing, top_n_per_group
from workforce.operators.scan import running, time_bucket


def test_standing_of_customer_balances(spark, data_dir):
    path = str(data_dir / "sf0.01" / "customer.parquet")
    df = spark.read.parquet(path).select("c_custkey", "c_mktsegment", "c_acctbal")
    got = group_standing(df, "c_mktsegment", "c_acctbal", bucket_width=500.0).select(
        "c_custkey", "rank_in_group", "percentile_in_group", "group_mean"
    )
    want = duckdb.sql(
        f"""SELECT c_custkey, CAST(rank() OVER w AS INTEGER), coalesce(percent_rank() OVER w, 0.0),
                   avg(c_acctbal) OVER (PARTITION BY c_mktsegment)
            FROM read_parquet('{path}') WINDOW w AS (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC)"""
    ).fetchall()
    oracle.assert_same_rows(oracle.rows_of_spark(got), want)


def test_running_total_of_orders_per_customer(spark, data_dir):
    path = str(data_dir / "sf0.01" / "orders.parquet")
    df = spark.read.parquet(path).select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    ts = F.col("o_orderdate").cast("timestamp")
    got = running(
        df.withColumn("_ts", ts),
        ["o_custkey"],
        [F.col("o_orderdate").asc(), F.col("o_orderkey").asc()],
        time_bucket("_ts", 30 * 86_400_000_000),
        {"spent_before": ("sum", F.col("o_totalprice"))},
        "preceding",
        inclusive=False,
    ).select("o_orderkey", "spent_before")
    want = duckdb.sql(
        f"""SELECT o_orderkey, sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) FROM read_parquet('{path}')"""
    ).fetchall()
    got_rows = dict(oracle.rows_of_spark(got))
    want_rows = dict(want)
    assert got_rows.keys() == want_rows.keys()
    for key, value in want_rows.items():
        assert (got_rows[key] is None) == (value is None)
        if value is not None:
            assert got_rows[key] == pytest.approx(value, rel=1e-9)


def test_top_orders_per_priority(spark, data_dir):
    path = str(data_dir / "sf0.01" / "orders.parquet")
    df = spark.read.parquet(path)
    got = top_n_per_group(
        df, ["o_orderpriority"], [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()], 3
    ).select("o_orderpriority", "rank", "o_orderkey")
    want = duckdb.sql(
        f"""SELECT o_orderpriority, rn, o_orderkey FROM (
              SELECT *, CAST(row_number() OVER (PARTITION BY o_orderpriority ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) rn
              FROM read_parquet('{path}')) WHERE rn <= 3"""
    ).fetchall()
    oracle.assert_same_rows(oracle.rows_of_spark(got), want)
