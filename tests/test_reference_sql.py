"""Every report with reference SQL returns the same rows as DuckDB over the same files."""

import pytest

import oracle
from workforce.plans import changes, employees, logins
from workforce.plans.sql import available

MODULES = (employees, logins, changes)


def job(name):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_sf0001(spark, data_dir, name):
    root = str(data_dir / "sf0.001")
    got = oracle.rows_of_spark(job(name)(spark, root))
    want = oracle.duck(root).execute(oracle.sql_text(name)).fetchall()
    oracle.assert_same_rows(got, want)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_irregular_rows(spark, data_dir, name):
    if not (data_dir / "odd").exists():
        pytest.skip("no irregular copy of the tables")
    root = str(data_dir / "odd")
    got = oracle.rows_of_spark(job(name)(spark, root))
    want = oracle.duck(root).execute(oracle.sql_text(name)).fetchall()
    oracle.assert_same_rows(got, want)
