"""The employee reporting job: read, check, enrich, fan out to eight reports, write.

Shape of a run (each stage journaled in this order):

1. ``read_input_data`` and ``data_quality_checks``: one aggregate over the
   input gives the row count, NULL fractions and the complete-row count.
2. The report stages write their tables. Nothing is cached: each report is its
   own scan that reads only the columns it needs and filters while reading, and
   enriching a row costs less than storing it. ``basic_transformations`` (complete,
   enriched rows) succeeds once a table made from them is written.
3. Row counts for the journal and a checksum of each table's rows are
   observed during the writes (``DataFrame.observe``), so no extra action
   re-reads anything, and the files can be verified at any later time.
4. ``save_outputs`` and then the journal. A journal ending in
   ``save_outputs`` success therefore marks a complete set of tables.

A failure is journaled against the stage that raised it, the journal is still
written, and the error is re-raised. Every write replaces its target, so a
re-run after a run stopped part-way leaves exactly what one uninterrupted
run leaves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from workforce.functions.columns import sortable_map
from workforce.operators import quality
from workforce.plans import employees as E
from workforce.plans.journal import SUCCESS, Journal, read_journal
from workforce.schema import EMPLOYEE_SCHEMA, conform
from workforce.sources.sinks import output_path, read_back, write_table

JOURNAL_NAME = "processing_journal.jsonl"
HISTORY_NAME = "_journal_history"

# Report tables in write order, with the stage that produces them.
REPORTS: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("department_aggregations", "aggregations_and_grouping", E.department_aggregations),
    ("skill_statistics", "complex_transformations", E.skill_statistics),
    ("flattened_employee_data", "complex_transformations", E.flattened_employee_data),
    ("high_performers", "filtering_and_joins", E.high_performers),
    ("underperformers", "filtering_and_joins", E.underperformers),
    ("employee_with_mentor_flags", "filtering_and_joins", E.employee_with_mentor_flags),
    ("hiring_trends", "time_series_analysis", E.hiring_trends),
    ("login_patterns", "time_series_analysis", E.login_patterns),
]
REPORT_NAMES = [name for name, _, _ in REPORTS]
# Optional ninth table: the window-function stage's per-row salary standing.
RANKINGS = ("salary_rankings", "window_functions_example", E.salary_rankings)

# Journal metric names of each stage, from the observed row counts of its tables.
STAGE_METRICS = {
    "aggregations_and_grouping": {"records": "department_aggregations"},
    "complex_transformations": {"skill_stats_count": "skill_statistics", "records_flattened": "flattened_employee_data"},
    "filtering_and_joins": {
        "high_performers_count": "high_performers",
        "underperformers_count": "underperformers",
        "senior_employees_count": "employee_with_mentor_flags.senior",
    },
    "time_series_analysis": {"hiring_trends_records": "hiring_trends", "login_patterns_records": "login_patterns"},
    "window_functions_example": {"records": "salary_rankings"},
}
STAGE_ORDER = [
    "aggregations_and_grouping",
    "window_functions_example",
    "complex_transformations",
    "filtering_and_joins",
    "time_series_analysis",
]


def read_input(spark: SparkSession, path: str, journal: Journal) -> DataFrame:
    """Read and conform the employee snapshot; a bad path or schema is journaled and raised."""
    try:
        return conform(spark.read.parquet(path), EMPLOYEE_SCHEMA)
    except Exception as err:
        journal.failed("read_input_data", err, {"input_path": path})
        raise


def profile_input(df: DataFrame, journal: Journal, input_path: str) -> None:
    """One aggregate: rows read, NULL fractions and complete-row counts."""
    with journal.stage("read_input_data", {"input_path": input_path}) as m:
        row = df.agg(*quality.null_profile_columns(), *quality.quality_report_columns()).first()
        m["records"] = row["rows"]
    with journal.stage("data_quality_checks") as m:
        m.update(
            original_count=row["original_count"],
            cleaned_count=row["cleaned_count"],
            removed_count=row["removed_count"],
        )
        for c in ("id", "name", "age", "salary"):
            m[f"null_fraction.{c}"] = row[f"{c}_null_fraction"]


def report_specs(include_rankings: bool = False) -> list[tuple[str, str, Callable[[DataFrame], DataFrame]]]:
    """The report tables in write order with their stages; the rankings table is optional."""
    return REPORTS + ([RANKINGS] if include_rankings else [])


def build_reports(employees: DataFrame, include_rankings: bool = False) -> dict[str, DataFrame]:
    """The report tables (eight, or nine with the salary rankings) of an employee snapshot."""
    return {name: build(employees) for name, _, build in report_specs(include_rankings)}


def content_checksum(df: DataFrame) -> Column:
    """An aggregate that is equal for two tables with the same rows in any order, and practically only for them.

    It sums up two independent 64-bit hashes of every row. Map entries count in any order; a
    repeated row counts each time.
    """
    row = [sortable_map(f.name) if isinstance(f.dataType, MapType) else F.col(f.name) for f in df.schema.fields]
    # NULL leaves a hash as it is, so each column's NULL is hashed as a value of its own
    row = [part for c in row for part in (c, c.isNull())]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)")), F.lit(0)).cast("string") for seed in (1, 2)]
    return F.concat_ws(" ", *sums)


def _write_observed(df: DataFrame, name: str, path: str, fmt: str) -> dict[str, int | str]:
    """Write one table and return the row counts and the checksum observed while writing it."""
    obs = Observation(name)
    measures = [F.count(F.lit(1)).alias("rows"), content_checksum(df).alias("checksum")]
    if name == "employee_with_mentor_flags":
        measures.append(F.count_if(F.col("is_senior_employee")).alias("senior"))
    write_table(df.observe(obs, *measures), path, fmt)
    got = obs.get
    out = {name: got["rows"], f"{name}.checksum": got["checksum"]}
    if "senior" in got:
        out[f"{name}.senior"] = got["senior"]
    return out


def write_reports(
    tables: dict[str, DataFrame], root: str, fmt: str, journal: Journal, parallelism: int = 4
) -> dict[str, str]:
    """Write the tables and journal each stage, in stage order, with observed counts.

    The writes are independent Spark jobs and are submitted concurrently (at
    most ``parallelism`` at a time) so that small aggregate tables do not
    leave the cluster idle; each worker thread inherits the caller's job
    group and local properties. The first failure, in stage order, is
    journaled against its stage, followed by ``save_outputs`` failed, and
    re-raised.
    """
    from concurrent.futures import FIRST_EXCEPTION, CancelledError, ThreadPoolExecutor, wait

    from pyspark.util import inheritable_thread_target

    specs = report_specs("salary_rankings" in tables)
    paths = {name: output_path(root, name, fmt) for name, _, _ in specs}
    session = next(iter(tables.values())).sparkSession
    write = inheritable_thread_target(session)(_write_observed)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(write, tables[name], name, paths[name], fmt) for name, _, _ in specs}
        for waiting in wait(futures.values(), return_when=FIRST_EXCEPTION).not_done:
            waiting.cancel()  # after a failure no further write starts
        outcomes = {}
        for name, fut in futures.items():
            try:
                outcomes[name] = fut.result()
            except CancelledError:
                continue
            except Exception as err:
                outcomes[name] = err
    observed: dict[str, int | str] = {}
    for name, result in outcomes.items():
        if not isinstance(result, Exception):
            observed.update(result)
    if observed:
        journal.log("basic_transformations", "success")
    for stage in STAGE_ORDER:
        names = [n for n, st, _ in specs if st == stage]
        errors = [outcomes[n] for n in names if isinstance(outcomes.get(n), Exception)]
        if errors:
            journal.failed(stage, errors[0])
            journal.failed("save_outputs", errors[0], {"output_path": root})
            raise errors[0]
        if not all(n in outcomes for n in names):
            continue
        metrics = {m: observed[src] for m, src in STAGE_METRICS.get(stage, {}).items() if src in observed}
        checksums = {f"checksum.{n}": observed[f"{n}.checksum"] for n in names}
        journal.log(stage, "success", metrics, {"outputs": ",".join(names), **checksums} if names else None)
    journal.log("save_outputs", "success", {"total_outputs": len(paths)}, {"output_path": root})
    return paths


def run_reports(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    fmt: str = "parquet",
    include_rankings: bool = False,
    parallelism: int = 4,
) -> dict[str, str]:
    """Run the whole job; returns the written table paths by name.

    ``include_rankings`` also writes ``salary_rankings`` (the window stage's
    per-row salary standing) as a ninth table.

    The journal is written to ``<output_root>/processing_journal.jsonl`` in
    every case, after the tables, and appended to the run history. Before the
    first table is replaced, that of an earlier run gives way to one that ends in
    failure, so a killed run never leaves a success beside half-written tables.
    """
    journal = Journal()
    root = output_root.rstrip("/")
    try:
        raw = read_input(spark, input_path, journal)
        profile_input(raw, journal, input_path)
        journal.write_unfinished(spark, f"{root}/{JOURNAL_NAME}", "save_outputs")
        paths = write_reports(build_reports(raw, include_rankings), root, fmt, journal, parallelism)
    except BaseException as err:
        try:
            journal.write(spark, f"{root}/{JOURNAL_NAME}", f"{root}/{HISTORY_NAME}")
        except Exception as unwritten:
            err.add_note(f"The journal could not be written either: {unwritten}")
        raise
    journal.write(spark, f"{root}/{JOURNAL_NAME}", f"{root}/{HISTORY_NAME}")
    return paths


def written_counts(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per report table: its name and the rows read back from it."""
    frames = [
        read_back(spark, output_path(root, name, fmt), fmt).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("output_table"), "row_count"
        )
        for name in REPORT_NAMES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def round_trip_check(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Per report table: rows read back, and whether they are the rows that were written.

    The written rows are known by the checksums that the run left in its journal, so no report is computed again.
    """
    details = journal_records(spark, root).where(F.col("status") == SUCCESS).select(F.explode("details"))
    written = {r.key.removeprefix("checksum."): r.value for r in details.where("key like 'checksum.%'").collect()}
    frames = []
    for name in REPORT_NAMES:
        back = read_back(spark, output_path(root, name, fmt), fmt)
        same = content_checksum(back).eqNullSafe(F.lit(written.get(name)))
        frames.append(back.agg(F.lit(name).alias("output_table"), F.count(F.lit(1)).alias("row_count"), same.alias("same_content")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def journal_records(spark: SparkSession, root: str) -> DataFrame:
    """The journal saved under an output root."""
    return read_journal(spark, f"{root.rstrip('/')}/{JOURNAL_NAME}")


def read_employees_typed(spark: SparkSession, path: str, journal: Journal | None = None) -> DataFrame:
    """Read and conform employee files, journaling the rows read (or the failure)."""
    journal = journal if journal is not None else Journal()
    df = read_input(spark, path, journal)
    with journal.stage("read_input_data", {"input_path": path}) as m:
        m["records"] = df.count()
    return df


def quarantine(spark: SparkSession, input_path: str, root: str, journal: Journal | None = None) -> tuple[str, str]:
    """Write valid rows and rule-breaking rows (with reasons) as two tables; journal both counts."""
    journal = journal if journal is not None else Journal()
    df = read_input(spark, input_path, journal)
    valid, bad = E.split_valid(df)
    valid_path, bad_path = f"{root}/valid_employees", f"{root}/quarantined_employees"
    with journal.stage("quarantine_invalid_employees", {"output_path": root}) as m:
        from concurrent.futures import ThreadPoolExecutor

        from pyspark.util import inheritable_thread_target

        write = inheritable_thread_target(spark)(lambda df, name, path: _write_observed(df, name, path, "parquet"))
        with ThreadPoolExecutor(max_workers=2) as pool:
            good = pool.submit(write, valid, "valid", valid_path)
            broken = pool.submit(write, bad, "quarantined", bad_path)
            m["valid_count"] = good.result()["valid"]
            m["quarantined_count"] = broken.result()["quarantined"]
    journal.write(spark, f"{root}/{JOURNAL_NAME}")
    return valid_path, bad_path


# ----------------------------------------------------------------- jobs over a table root


def employee_report_run_job(spark: SparkSession, root: str) -> DataFrame:
    from workforce.session import fresh_folder

    out = fresh_folder(spark, "employee_reports")
    run_reports(spark, f"{root}/employees.parquet", out)
    return written_counts(spark, out)


def processing_journal_job(spark: SparkSession, root: str) -> DataFrame:
    from workforce.plans.journal import journal_view
    from workforce.session import fresh_folder

    out = fresh_folder(spark, "employee_reports")
    run_reports(spark, f"{root}/employees.parquet", out)
    return journal_view(journal_records(spark, out))


def employee_reports_avro_job(spark: SparkSession, root: str) -> DataFrame:
    from workforce.session import fresh_folder

    out = fresh_folder(spark, "employee_reports_avro")
    run_reports(spark, f"{root}/employees.parquet", out, fmt="avro")
    return round_trip_check(spark, out, "avro")


def read_employees_typed_job(spark: SparkSession, root: str) -> DataFrame:
    """Read and conform the snapshot; the journal of the read is saved in a fresh folder."""
    from workforce.session import fresh_folder

    journal = Journal()
    try:
        return read_employees_typed(spark, f"{root}/employees.parquet", journal)
    finally:
        journal.write(spark, f"{fresh_folder(spark, 'typed_read')}/{JOURNAL_NAME}")


def quarantine_invalid_employees_job(spark: SparkSession, root: str) -> DataFrame:
    from workforce.session import fresh_folder

    out = fresh_folder(spark, "employee_quarantine")
    _, bad_path = quarantine(spark, f"{root}/employees.parquet", out)
    return read_back(spark, bad_path).select("id", "name", "reasons")


__all__ = ["run_reports", "written_counts", "round_trip_check", "journal_records"]
