"""The reporting job: laws between its tables, the journal, failures, re-runs and Avro."""

import pytest
from pyspark.sql import functions as F

from workforce.plans import pipeline as P
from workforce.plans.journal import Journal
from workforce.sources.sinks import output_path, read_back, write_table


@pytest.fixture(scope="module")
def run(spark, data_dir):
    from workforce.session import fresh_folder

    root = fresh_folder(spark, "report_run")
    src = str(data_dir / "sf0.001" / "employees.parquet")
    P.run_reports(spark, src, root)
    return src, root


def test_tables_and_laws(spark, run):
    src, root = run
    counts = {r.output_table: r.row_count for r in P.written_counts(spark, root).collect()}
    assert list(counts) == P.REPORT_NAMES
    complete = P.E.complete(P.conform(spark.read.parquet(src), P.EMPLOYEE_SCHEMA)).count()
    assert counts["flattened_employee_data"] == complete
    assert counts["employee_with_mentor_flags"] == complete
    read = lambda n: spark.read.parquet(f"{root}/{n}.parquet")
    assert read("department_aggregations").agg(F.sum("employee_count")).first()[0] == complete
    assert read("login_patterns").agg(F.sum("login_count")).first()[0] == complete
    assert read("hiring_trends").agg(F.sum("hires_that_month")).first()[0] == complete


def test_journal_records(spark, run):
    src, root = run
    rows = P.journal_records(spark, root).orderBy("seq").collect()
    assert [r.operation for r in rows] == [
        "read_input_data", "data_quality_checks", "basic_transformations", "aggregations_and_grouping",
        "window_functions_example", "complex_transformations", "filtering_and_joins", "time_series_analysis",
        "save_outputs",
    ]
    assert all(r.status == "success" for r in rows)
    m = {r.operation: r.metrics for r in rows}
    raw = spark.read.parquet(src)
    assert m["read_input_data"]["records"] == raw.count()
    dq = m["data_quality_checks"]
    assert dq["original_count"] - dq["cleaned_count"] == dq["removed_count"]
    assert dq["null_fraction.id"] == pytest.approx(raw.filter("id is null").count() / raw.count())
    assert m["filtering_and_joins"]["senior_employees_count"] <= 2
    assert m["save_outputs"]["total_outputs"] == 8
    assert m["aggregations_and_grouping"]["records"] == spark.read.parquet(f"{root}/department_aggregations.parquet").count()


def test_missing_input_is_journaled_and_raised(spark, scratch):
    with pytest.raises(Exception):
        P.run_reports(spark, f"{scratch}/does-not-exist", f"{scratch}/out")
    rows = P.journal_records(spark, f"{scratch}/out").collect()
    assert rows[-1].operation == "read_input_data" and rows[-1].status == "failed"
    assert "error" in rows[-1].details


def test_rerun_leaves_the_same_tables(spark, run, scratch):
    src, _ = run
    # leftovers of an earlier, stopped run: junk files inside two report folders
    for name in ("department_aggregations", "login_patterns"):
        spark.range(3).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
    journal = Journal()
    journal.failed("complex_transformations", RuntimeError("stopped"))
    journal.write(spark, f"{scratch}/{P.JOURNAL_NAME}")
    P.run_reports(spark, src, scratch)
    first = {r.output_table: r.row_count for r in P.written_counts(spark, scratch).collect()}
    P.run_reports(spark, src, scratch)
    second = {r.output_table: r.row_count for r in P.written_counts(spark, scratch).collect()}
    assert first == second
    a = spark.read.parquet(f"{scratch}/skill_statistics.parquet")
    assert a.schema.names == ["skill", "skill_count", "avg_salary_for_skill", "departments_using_skill"]
    assert P.journal_records(spark, scratch).orderBy(F.desc("seq")).first().operation == "save_outputs"


def test_avro_round_trip(spark, run, scratch):
    src, _ = run
    P.run_reports(spark, src, scratch, fmt="avro")
    rows = P.round_trip_check(spark, scratch, "avro").collect()
    assert [r.output_table for r in rows] == P.REPORT_NAMES
    assert all(r.same_content for r in rows)
    # one changed value, one row too many and one too few
    change = {
        "skill_statistics": lambda df: df.withColumn("skill_count", F.col("skill_count") + F.when(F.col("skill") == df.first().skill, 1).otherwise(0)),
        "high_performers": lambda df: df.unionAll(df.limit(1)),
        "login_patterns": lambda df: df.where(F.col(df.columns[0]) != df.first()[0]),
    }
    for name, changed in change.items():
        path = output_path(scratch, name, "avro")
        table = read_back(spark, path, "avro").toLocalIterator
        rows = spark.createDataFrame(list(table()), read_back(spark, path, "avro").schema)
        write_table(changed(rows), path, "avro")
    assert {r.output_table for r in P.round_trip_check(spark, scratch, "avro").collect() if not r.same_content} == set(change)


def test_checksum_tells_rows_apart(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a int, b string, m map<string, int>").agg(P.content_checksum(spark.createDataFrame([], "a int, b string, m map<string, int>"))).first()[0]
    one, two = (1, None, {"x": 1, "y": 2}), (None, "1", None)
    assert table(one, two) == table(two, (1, None, {"y": 2, "x": 1}))
    assert len({table(), table(one), table(one, one), table(one, two), table((None, "1", {})), table(two)}) == 6


def test_quarantine_law(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001" / "employees.parquet")
    valid, bad = P.quarantine(spark, src, scratch)
    total = spark.read.parquet(src).count()
    assert spark.read.parquet(valid).count() + spark.read.parquet(bad).count() == total
    journal = P.journal_records(spark, scratch).first()
    assert journal.metrics["valid_count"] + journal.metrics["quarantined_count"] == total


def test_typed_read_names_missing_column(spark, data_dir, scratch):
    spark.read.parquet(str(data_dir / "sf0.001" / "employees.parquet")).drop("salary").write.parquet(scratch)
    journal = Journal()
    with pytest.raises(Exception, match="salary"):
        P.read_employees_typed(spark, scratch, journal)
    assert journal.records[-1]["status"] == "failed"
    with pytest.raises(Exception):
        P.read_employees_typed(spark, f"{scratch}-missing", journal)


def test_optional_rankings_table(spark, run, scratch):
    src, _ = run
    paths = P.run_reports(spark, src, scratch, include_rankings=True)
    assert len(paths) == 9
    ranked = spark.read.parquet(paths["salary_rankings"])
    assert ranked.count() == spark.read.parquet(paths["flattened_employee_data"]).count()
    rows = {r.operation: r for r in P.journal_records(spark, scratch).collect()}
    assert rows["window_functions_example"].metrics["records"] == ranked.count()
    assert rows["save_outputs"].metrics["total_outputs"] == 9
