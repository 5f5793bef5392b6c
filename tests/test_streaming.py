"""Streaming jobs: restarts from the checkpoint reach the batch answers."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import oracle
from workforce.plans import changes as CH
from workforce.schema import LOGIN_SCHEMA, UPDATE_SCHEMA, conform
from workforce.sources import tables
from workforce.streaming import updates as SU


def arrival_files(df, source, parts):
    micros = F.unix_micros("received_at")
    lo, hi = df.agg(F.min(micros), F.max(micros)).first()
    step = (hi - lo) // parts + 1
    chunks = [df.filter(F.floor((micros - lo) / step) == i) for i in range(parts)]
    return [lambda c=c: c.coalesce(1).write.mode("append").parquet(source) for c in chunks]


def made_up_events(spark, ids, day):
    """Made-up events that arrive one per second from the start of a day of May 2024."""
    t0 = dt.datetime(2024, 5, day, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, 10, t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(seconds=i + 1), "web", True, None) for i in ids], LOGIN_SCHEMA
    ).coalesce(1)


def test_update_stream_equals_batch_merge(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    feed = conform(spark.read.parquet(f"{root}/employee_updates.parquet"), UPDATE_SCHEMA)
    writes = arrival_files(feed, f"{scratch}/src", 5)
    for w in writes[:2]:
        w()
    emp = tables.employees(spark, root)
    SU.merge_update_stream(spark, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt", max_files_per_trigger=1, employees=emp)
    for w in writes[2:]:
        w()
    SU.merge_update_stream(spark, f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt", max_files_per_trigger=1, employees=emp)
    streamed = oracle.rows_of_spark(SU.current_records(spark, f"{scratch}/state", emp))
    incremental = oracle.rows_of_spark(SU.current_table(spark, f"{scratch}/state", emp))
    batch = oracle.rows_of_spark(CH.apply_employee_updates(emp, tables.employee_updates(spark, root)))
    oracle.assert_same_rows(streamed, batch)
    oracle.assert_same_rows(incremental, batch)
