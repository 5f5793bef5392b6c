"""Log reports over an already distinct event table skip the login_id shuffle and agree."""

import pytest

import oracle
from plan_text import physical_plan
from workforce.plans import logins as L
from workforce.sources import tables

LOG_ONLY = ["login_patterns_from_events", "daily_active_employees", "login_channel_mix", "login_volume_outliers",
            "login_sessions", "failed_login_bursts", "login_failure_rate_by_channel_hour"]
WITH_EMPLOYEES = ["department_login_activity", "logins_by_inactive_employees", "dormant_accounts", "last_login_from_events"]


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    root = str(data_dir / "sf0.001")
    raw = tables.logins(spark, root)
    distinct = spark.createDataFrame(raw.dropDuplicates(["login_id"]).collect(), raw.schema)
    return raw, distinct, tables.employees(spark, root), tables.locations(spark, root)


@pytest.mark.parametrize("name", LOG_ONLY + WITH_EMPLOYEES + ["local_login_hours"])
def test_same_answer_without_the_shuffle(inputs, name):
    raw, distinct, employees, locations = inputs
    fn = getattr(L, name)
    extra = (employees,) if name in WITH_EMPLOYEES else (employees, locations) if name == "local_login_hours" else ()
    plain = fn(raw, *extra)
    skipped = fn(distinct, *extra, deduplicated=True)
    oracle.assert_same_rows(oracle.rows_of_spark(skipped), oracle.rows_of_spark(plain))
    assert "hashpartitioning(login_id" not in physical_plan(skipped)
