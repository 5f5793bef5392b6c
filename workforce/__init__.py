"""Batch and streaming analytics for workforce data on Apache Spark.

The package is organised as:

* ``workforce.schema``      declared table schemas and ``conform``;
* ``workforce.sources``     readers and writers (Parquet, Avro, JSON lines);
* ``workforce.functions``   column expressions (buckets, calendar parts, text clean-up);
* ``workforce.operators``   reusable ``DataFrame -> DataFrame`` operators
                            (quality checks, nested flattening, ranking, scans,
                            de-duplication, change-feed merges);
* ``workforce.plans``       the reports and jobs built from those operators;
* ``workforce.streaming``   Structured Streaming jobs over the login log and HR feed.

Every operator builds a lazy Catalyst plan from built-in expressions; only the
jobs in ``workforce.plans`` and ``workforce.streaming`` run actions.
"""

__version__ = "0.1.0"
