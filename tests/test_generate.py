from pyspark.sql import functions as F

from workforce.sources.generate import generate_employees
from workforce.schema import EMPLOYEE_SCHEMA


def test_same_rows_for_any_partitioning(spark):
    a = generate_employees(spark, 500, seed=7, partitions=1)
    b = generate_employees(spark, 500, seed=7, partitions=7)
    key = lambda df: sorted((r.id, r.salary, r.age, r.last_login, r.bonus, tuple(r.skills)) for r in df.collect())
    assert key(a) == key(b)
    assert key(a) != key(generate_employees(spark, 500, seed=8))


def test_schema_and_ranges(spark):
    df = generate_employees(spark, 2000, seed=1)
    assert [f.name for f in df.schema] == EMPLOYEE_SCHEMA.names
    s = df.agg(
        F.min("age"), F.max("age"), F.min("salary"), F.max("salary"), F.min("projects_completed"),
        F.max("projects_completed"), F.min("satisfaction_score"), F.max("satisfaction_score"),
        F.avg(F.col("bonus").isNull().cast("double")), F.countDistinct("id"), F.count(F.lit(1)),
        F.countDistinct(F.hour("last_login")),
    ).first()
    assert 18 <= s[0] and s[1] <= 80
    assert 30000 <= s[2] and s[3] <= 200000
    assert 0 <= s[4] and s[5] <= 50
    assert 1.0 <= s[6] and s[7] <= 10.0
    assert 0.25 < s[8] < 0.35
    assert s[9] == s[10] == 2000
    assert s[11] == 24
