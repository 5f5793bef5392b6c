"""Physical plans: filters reach the scan, no Python UDFs, no whole-table single partitions."""

import pytest

from workforce.plans import changes, employees, logins
from plan_text import physical_plan


def plan_of(df) -> str:
    return physical_plan(df)


def test_complete_rows_filter_is_pushed(spark, data_dir):
    df = employees.department_aggregations_job(spark, str(data_dir / "sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(id), IsNotNull(name), IsNotNull(age), IsNotNull(salary)" in plan


def test_column_pruning(spark, data_dir):
    df = employees.login_patterns_job(spark, str(data_dir / "sf0.001"))
    scan = [line for line in plan_of(df).splitlines() if "FileScan" in line][0]
    assert "address" not in scan and "skills" not in scan


@pytest.mark.parametrize(
    "module,name",
    [(employees, n) for n in ("salary_rankings", "employee_with_mentor_flags", "top_earners_per_department",
                              "skill_statistics", "mentor_pairs", "skill_cooccurrence", "dedupe_employees")]
    + [(logins, n) for n in ("login_sessions", "failed_login_bursts", "department_login_activity", "local_login_hours",
                             "login_volume_outliers", "dormant_accounts")]
    + [(changes, n) for n in ("salary_changes", "department_transfers", "headcount_as_of")],
)
def test_no_python_and_no_single_partition(spark, data_dir, module, name):
    plan = plan_of(getattr(module, f"{name}_job")(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            # Only per-task partial aggregates (one row per task) may meet in one partition.
            assert "HashAggregate" in child and "partial_" in child, child


def test_dedupe_limits_before_shuffle(spark, data_dir):
    plan = plan_of(employees.dedupe(employees.tables.employees(spark, str(data_dir / "sf0.001"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_level_salaries_are_counted_once(spark):
    """Means and medians share one pass over the employees."""
    rows = spark.range(500).selectExpr("cast(id % 4 as int) level", "cast(id * 37 % 9000 as float) salary")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(employees.level_salary_stats(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Range (") == 1, plan
