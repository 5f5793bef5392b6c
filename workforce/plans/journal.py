"""Run journal: one record per stage with status, metrics and details.

Records are a few small dicts kept on the Spark driver while the job runs;
they are written with Spark as JSON lines (one object per line, one part
file) so the journal lands on the same shared storage as the tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

JOURNAL_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("seq", IntegerType()),
        StructField("timestamp", TimestampType()),
        StructField("operation", StringType()),
        StructField("status", StringType()),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("details", MapType(StringType(), StringType())),
    ]
)

SUCCESS = "success"
FAILED = "failed"


@dataclass
class Journal:
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    records: list[dict] = field(default_factory=list)

    def log(self, operation: str, status: str, metrics: dict | None = None, details: dict | None = None) -> None:
        self.records.append(
            {
                "run_id": self.run_id,
                "seq": len(self.records) + 1,
                "timestamp": _dt.datetime.now(_dt.timezone.utc),
                "operation": operation,
                "status": status,
                "metrics": {k: (None if v is None else float(v)) for k, v in (metrics or {}).items()},
                "details": {k: str(v) for k, v in _flatten(details or {}).items()},
            }
        )

    def failed(self, operation: str, error: BaseException, details: dict | None = None) -> None:
        self.log(operation, FAILED, details={**(details or {}), "error": f"{type(error).__name__}: {error}"})

    @contextmanager
    def stage(self, operation: str, details: dict | None = None):
        """Log ``success`` with the metrics the block fills in, or ``failed`` and re-raise."""
        metrics: dict = {}
        try:
            yield metrics
        except Exception as err:
            self.failed(operation, err, details)
            raise
        self.log(operation, SUCCESS, metrics, details)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.records, JOURNAL_SCHEMA)

    def write_unfinished(self, spark: SparkSession, path: str, operation: str) -> None:
        """Overwrite the journal at ``path`` with the records so far and a failure of ``operation``, which stands until the next write."""
        so_far = Journal(self.run_id, list(self.records))
        so_far.log(operation, FAILED, details={"error": "not finished"})
        so_far.write(spark, path)

    def write(self, spark: SparkSession, path: str, history_root: str | None = None) -> None:
        """Overwrite the journal at ``path``; also append it to ``history_root`` by run id."""
        frame = self.to_frame(spark).coalesce(1)
        frame.write.mode("overwrite").json(path)
        if history_root:
            frame.write.mode("append").partitionBy("run_id").json(history_root)


def _flatten(d: dict, prefix: str = "") -> dict:
    out = {}
    for k, v in d.items():
        key = f"{prefix}{k}"
        if isinstance(v, dict):
            out.update(_flatten(v, key + "."))
        else:
            out[key] = v
    return out


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """The saved journal of one run in record order."""
    return spark.read.schema(JOURNAL_SCHEMA).json(path)


def journal_view(journal: DataFrame) -> DataFrame:
    """seq, operation, status and metrics of each record."""
    return journal.select("seq", "operation", "status", "metrics")
