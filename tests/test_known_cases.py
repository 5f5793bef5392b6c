"""A small invented team with known answers, including boundary and NULL cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from workforce.plans import changes as CH
from workforce.plans import employees as E
from workforce.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, SchemaMismatch, conform

# Made up for these tests: ages and salaries sit on and next to the edges of the reports' groups.
TEAM = """
101 Noor   24  48000 yes 2016-05-02 Finance  6 OSL 2024-03-04T07:10 9.1 33
102 Tomasz 41 120000 yes 2017-05-20 Finance  8 OSL 2024-03-05T07:45 7.4 12
103 Ifeoma 63  51000 no  2012-09-14 Brand    2 LIS 2024-03-05T16:00 8.6 45
104 Wei    39 100000 yes 2017-05-31 Platform 5 SGP 2024-03-09T22:30 3.2 21
105 Salma  25  75000 yes 2020-12-01 Platform 4 NBO 2024-03-09T16:20 8.4  2
106 Jonas  58  52000 yes 2012-09-01 Finance  1 LIS 2024-03-10T00:05 6.0 26
"""


def person(line, changes):
    id_, name, age, salary, active, joined, dept, level, office, login, score, projects = line.split()
    row = dict.fromkeys(EMPLOYEE_COLUMNS) | dict(
        id=int(id_), name=name, age=int(age), salary=float(salary), is_active=active == "yes",
        join_date=dt.date.fromisoformat(joined),
        last_login=dt.datetime.fromisoformat(login).replace(tzinfo=dt.timezone.utc),
        metadata={"department": dept, "level": level, "location": office},
        satisfaction_score=float(score), projects_completed=int(projects),
    )
    return tuple((row | changes.get(row["id"], {})).values())


@pytest.fixture()
def team(spark):
    def make(**changes):
        by_id = {int(k[1:]): v for k, v in changes.items()}
        return spark.createDataFrame([person(line, by_id) for line in TEAM.strip().splitlines()], EMPLOYEE_SCHEMA)

    return make


def ids(df):
    return sorted(r.id for r in df.collect())


def test_department_figures(team):
    rows = {r.department: r for r in E.department_aggregations(team()).collect()}
    assert set(rows) == {"Finance", "Brand", "Platform"}
    finance = rows["Finance"]
    assert (finance.employee_count, finance.max_salary, finance.min_salary, finance.total_projects) == (3, 120000.0, 48000.0, 71)
    assert finance.avg_salary == pytest.approx(220000 / 3)
    assert finance.avg_satisfaction == pytest.approx(7.5)


def test_cohorts(team):
    assert ids(E.high_performers(team())) == [101]
    assert ids(E.underperformers(team())) == [104, 105]
    assert ids(E.senior_employees(team())) == [101, 103]
    assert ids(E.employee_with_mentor_flags(team()).where("is_senior_employee")) == [101, 103]


def test_enrichment_at_group_edges(team):
    rows = {r.id: (r.age_group, r.salary_category, r.is_high_performer) for r in E.enrich(team()).collect()}
    assert rows == {
        101: ("Young", "Low", True), 102: ("Middle-aged", "High", False), 103: ("Senior", "Medium", True),
        104: ("Adult", "High", False), 105: ("Adult", "Medium", False), 106: ("Middle-aged", "Medium", False),
    }


def test_calendar_reports(team):
    assert [tuple(r) for r in E.hiring_trends(team()).collect()] == [
        (2012, 9, 2, 51500.0), (2016, 5, 1, 48000.0), (2017, 5, 2, 110000.0), (2020, 12, 1, 75000.0)
    ]
    hours = [(r[0], r[1], round(r[2], 3)) for r in E.login_patterns(team()).collect()]
    assert hours == [(0, 1, 6.0), (7, 2, 8.25), (16, 2, 8.5), (22, 1, 3.2)]
    assert {r.login_day_of_week for r in E.time_parts(team()).collect()} == {"Mon", "Tue", "Sat", "Sun"}


def test_rankings(team):
    got = {r.id: (r.rank_in_dept, r.salary_percentile, round(r.salary_vs_dept_avg, 6)) for r in E.salary_rankings(team()).collect()}
    assert got == {
        102: (1, 0.0, round(7 / 11, 6)), 106: (2, 0.5, round(-16 / 55, 6)), 101: (3, 1.0, round(-19 / 55, 6)),
        104: (1, 0.0, round(1 / 7, 6)), 105: (2, 1.0, round(-1 / 7, 6)), 103: (1, 0.0, 0.0),
    }


def test_missing_values(team):
    df = team(_102={"name": None}, _103={"age": None}, _106={"salary": None})
    assert ids(E.complete(df)) == [101, 104, 105]
    profile = E.null_profile(df).first()
    assert profile.rows == 6 and profile.id_null_fraction == 0
    assert profile.name_null_fraction == profile.age_null_fraction == profile.salary_null_fraction == pytest.approx(1 / 6)
    assert tuple(E.quality_report(df).first()) == (6, 3, 3)


def test_skills_without_departments(team):
    df = team(_101={"skills": ["Payroll", "Tax"], "metadata": {"level": "7"}}, _102={"skills": ["Payroll"], "metadata": {}})
    stats = {r.skill: r for r in E.skill_statistics(df).collect()}
    assert {s: (r.skill_count, r.avg_salary_for_skill, r.departments_using_skill) for s, r in stats.items()} == {
        "Payroll": (2, 84000.0, []), "Tax": (1, 48000.0, [])
    }


def test_salary_filter_leaves_out_nan(team):
    df = team(_106={"salary": math.nan})
    assert ids(E.department_salary_filter(df, "Finance", 40_000)) == [101, 102]


@pytest.mark.parametrize("one, other", [({"skills": None}, {"skills": []}), ({"rating": None, "bonus": 3.0}, {"rating": 3, "bonus": None})])
def test_rows_that_differ_only_in_nulls_stay_apart(spark, team, one, other):
    import decimal

    fix = lambda d: {k: decimal.Decimal(v) if k == "rating" and v else v for k, v in d.items()}
    df = team(_103=fix(one)).where("id = 103").unionAll(team(_103=fix(other)).where("id = 103"))
    flagged = E.employee_with_mentor_flags(df)
    assert flagged.count() == 2
    assert {str((r.skills, r.rating, r.bonus)) for r in flagged.collect()} == {str((r.skills, r.rating, r.bonus)) for r in df.collect()}
    assert E.top_earners_per_department(df).count() == 2


def test_recreated_employee_has_only_the_fields_given_since(spark, team):
    at = lambda day: dt.datetime(2024, 6, day, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame(
        [(1, 101, at(1), at(1), "Delete ", None, None, None, None, None), (2, 101, at(2), at(2), "upsert", "Brand", None, 50000.0, True, None)],
        "update_id long, employee_id long, changed_at timestamp, received_at timestamp, op string, department string, level string,"
        " salary float, is_active boolean, location string",
    )
    rows = {r.id: r for r in CH.current_employee_table(team(), feed).collect()}
    assert (rows[101].name, rows[101].age, rows[101].department, rows[101].salary) == (None, None, "Brand", 50000.0)
    assert rows[102].name == "Tomasz"


def test_nested_fields_are_matched_by_name(spark, team):
    df = team(_101={"address": ("Elm 1", "Oslo", "0150")})
    moved = df.withColumn("address", F.expr("named_struct('zip_code', address.zip_code, 'floor', 3, 'city', address.city, 'street', address.street)"))
    assert conform(moved, EMPLOYEE_SCHEMA).where("id = 101").first().address.asDict() == {"street": "Elm 1", "city": "Oslo", "zip_code": "0150"}
    with pytest.raises(SchemaMismatch, match="address.city"):
        conform(df.withColumn("address", F.expr("named_struct('zip_code', '1', 'street', 'x')")), EMPLOYEE_SCHEMA)
