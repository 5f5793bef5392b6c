"""Streaming merge of the HR change feed into the current employee records.

Each micro-batch of changes is folded (``workforce.operators.changes``) and
the fold is written to ``folds/batch_id=<n>``; a replayed batch overwrites
its own fold. Folds combine with ``max``, so the current records equal the
batch merge over the same changes whatever the arrival order, and a repeated
delivery changes nothing.

The current employee table is kept incrementally on plain Parquet: each
batch writes, to ``current/batch_id=<n>``, the current record (or a deletion
marker) of only the employees that batch touched, computed from their folds.
``current_table`` reads the snapshot overridden by each employee's latest
entry. A batch therefore costs in proportion to the employees it touches,
not to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce.operators import changes as CH
from workforce.plans.changes import snapshot_start
from workforce.schema import UPDATE_SCHEMA


def read_update_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def merge_update_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    employees: DataFrame | None = None,
) -> StreamingQuery:
    """Fold each batch of changes; with ``employees``, also rewrite the current table each batch.

    The incremental current table is read with ``current_table``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        CH.fold_changes(CH.valid_changes(batch)).write.mode("overwrite").parquet(
            f"{state_root}/folds/batch_id={batch_id}"
        )
        if employees is not None:
            touched_records(batch.sparkSession, state_root, employees, batch_id).write.mode("overwrite").parquet(
                f"{state_root}/current/batch_id={batch_id}"
            )

    query = (
        read_update_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def compact(spark: SparkSession, state_root: str, target: str) -> DataFrame:
    """Merge all batch folds into one fold table at ``target`` (for long-running streams)."""
    merged = CH.merge_folds(spark.read.parquet(f"{state_root}/folds").drop("batch_id"))
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current_records(spark: SparkSession, state_root: str, employees: DataFrame) -> DataFrame:
    """The current employee records: the snapshot with every folded batch applied."""
    folds = spark.read.parquet(f"{state_root}/folds").drop("batch_id")
    return CH.apply_fold(snapshot_start(employees), CH.merge_folds(folds))


def touched_records(spark: SparkSession, state_root: str, employees: DataFrame, batch_id: int) -> DataFrame:
    """Current record, or deletion marker, of each employee changed in batch ``batch_id``."""
    folds = spark.read.parquet(f"{state_root}/folds")
    touched = folds.filter(F.col("batch_id") == batch_id).select("employee_id")
    mine = folds.filter(F.col("batch_id") <= batch_id).drop("batch_id").join(touched, "employee_id", "left_semi")
    start = snapshot_start(employees).join(touched.withColumnRenamed("employee_id", "id"), "id", "left_semi")
    return CH.apply_fold(start, CH.merge_folds(mine), keep_removed=True)


def current_table(spark: SparkSession, state_root: str, employees: DataFrame) -> DataFrame:
    """Current records: the snapshot, overridden by each employee's latest incremental entry.

    The latest entry per employee is a ``max_by`` aggregate over the batch
    entries (at most one per batch), then deletion markers are dropped.
    """
    entries = spark.read.parquet(f"{state_root}/current")
    cols = ["id", *CH.FIELDS, "last_change_at", "present"]
    latest = entries.groupBy(F.col("id").alias("_id")).agg(
        F.max_by(F.struct(*cols), "batch_id").alias("_r")
    ).select("_r.*")
    base = snapshot_start(employees).withColumns(
        {"last_change_at": F.lit(None).cast("timestamp"), "present": F.lit(True)}
    )
    untouched = base.join(latest.select("id"), "id", "left_anti")
    return untouched.unionByName(latest).filter(F.col("present")).drop("present")
