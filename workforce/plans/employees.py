"""Reports over the employee snapshot.

Each report is a function of DataFrames that returns a lazy DataFrame; the
``*_job(spark, root)`` functions read the tables under ``root`` and apply it.
"Complete" rows have non-NULL id, name, age and salary and a salary that is
not NaN; repeated rows count as often as they occur unless a report says
otherwise. Departments, levels and locations come from the ``metadata`` map
as stored (case and spaces significant); a NULL value is a group of its own.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions import columns as C
from workforce.operators import nested, quality, ranking
from workforce.operators.dedupe import duplicate_keys, latest_per_key
from workforce.operators.joins import broadcast_if_small
from workforce.operators.ranking import SortKey
from workforce.schema import EMPLOYEE_COLUMNS
from workforce.sources import tables

ENRICHED_COLUMNS = EMPLOYEE_COLUMNS + ["full_name", "age_group", "salary_category", "is_high_performer"]



@dataclass(frozen=True)
class Cohorts:
    """Thresholds of the performance cohorts (all bounds are strict)."""

    high_min_projects: int = 25
    high_min_satisfaction: float = 8.0
    under_max_projects: int = 5
    under_max_satisfaction: float = 4.0
    senior_top_k: int = 2
    senior_min_projects: int = 25
    flag_min_projects: int = 20
    flag_min_satisfaction: float = 7.0


COHORTS = Cohorts()


def department() -> Column:
    """``metadata['department']`` as stored."""
    return C.map_value("metadata", "department")


def level_text() -> Column:
    """``metadata['level']`` as stored (text)."""
    return C.map_value("metadata", "level")


def location() -> Column:
    """``metadata['location']`` as stored."""
    return C.map_value("metadata", "location")


# ----------------------------------------------------------------- building blocks


def complete(df: DataFrame) -> DataFrame:
    """Rows with id, name, age and salary present and a salary that is not NaN."""
    return quality.drop_incomplete(df)


def enrich(df: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Add full_name, age_group, salary_category and is_high_performer (one projection)."""
    return df.withColumns(
        {
            "full_name": C.full_name("name"),
            "age_group": C.age_group("age"),
            "salary_category": C.salary_category("salary"),
            "is_high_performer": C.high_performer_flag(
                min_projects=cohorts.flag_min_projects, min_satisfaction=cohorts.flag_min_satisfaction
            ),
        }
    )


def complete_enriched(df: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Complete rows with the four enrichment columns."""
    return enrich(complete(df), cohorts)


def fingerprint() -> Column:
    """All fourteen columns as one value, equal only for identical rows; the final tie-break."""
    return C.row_identity(EMPLOYEE_COLUMNS)


def dedupe(df: DataFrame) -> DataFrame:
    """One row per non-NULL id: latest last_login, then highest salary, then smallest name.

    NULL last_login counts as oldest, NULL and NaN salary as lowest, NULL name
    sorts last. Rows that still tie are compared column by column, and the first
    difference decides for the greater value, with NaN below every number and
    NULL below everything.
    """
    ranked = lambda c: F.when(F.col(c).isNotNull(), F.struct(C.not_nan(c), F.col(c))) if c in ("salary", "bonus", "satisfaction_score") else F.col(c)
    greatest = F.struct(*[(C.sortable_map(c) if c == "metadata" else ranked(c)).alias(c) for c in EMPLOYEE_COLUMNS])
    order = [
        F.col("last_login").desc_nulls_last(),
        C.nan_to_null("salary").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        greatest.desc(),
    ]
    return latest_per_key(df.filter(F.col("id").isNotNull()), ["id"], order)


def _dept_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("projects_completed").alias("total_projects"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    ]


# ----------------------------------------------------------------- quality


def null_profile(employees: DataFrame) -> DataFrame:
    """One row: ``rows`` and the NULL fraction of id, name, age and salary."""
    return quality.null_profile(employees)


def quality_report(employees: DataFrame) -> DataFrame:
    """One row: original, cleaned (complete) and removed row counts."""
    return quality.quality_report(employees)


def validate_rules(employees: DataFrame) -> DataFrame:
    """Violations of the default age and salary range rules, one row per rule."""
    return quality.validate(employees, quality.employee_rules())


def quarantine_rules() -> dict[str, Column]:
    """The rules a valid snapshot row must meet: id and name present, age and salary in range."""
    return {**quality.identity_rules(), **quality.employee_rules()}


def split_valid(employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, rows breaking a rule with ``reasons``)."""
    return quality.split_by_rules(employees, quarantine_rules())


def duplicate_employee_ids(employees: DataFrame) -> DataFrame:
    """Ids delivered more than once, with their row count and number of distinct versions."""
    return duplicate_keys(employees, "id", C.row_identity(EMPLOYEE_COLUMNS))


# ----------------------------------------------------------------- projections


def enrich_employees(employees: DataFrame) -> DataFrame:
    """Every row with full_name, age_group, salary_category and is_high_performer."""
    return enrich(employees)


def explode_skills(employees: DataFrame) -> DataFrame:
    """One row per skill element: id, 0-based position and the skill as stored."""
    return nested.explode_positions(employees, "skills", ["id"], "skill")


def time_parts(employees: DataFrame) -> DataFrame:
    """Join year, month and day; UTC hour and weekday of the last login."""
    return employees.select(
        "id",
        F.year("join_date").alias("join_year"),
        F.month("join_date").alias("join_month"),
        F.dayofmonth("join_date").alias("join_day"),
        C.utc_hour("last_login").alias("login_hour"),
        C.weekday_name(C.utc_date("last_login")).alias("login_day_of_week"),
    )


def flatten_address(employees: DataFrame) -> DataFrame:
    """id, name and the three address fields as plain columns."""
    return nested.flatten_struct(employees.select("id", "name", "address"), "address")


def flatten_metadata(df: DataFrame, strict_level: bool = False) -> DataFrame:
    """Lift department, level (a whole number) and location out of the map.

    A level that is not a whole number is NULL, or fails the query with
    ``strict_level``.
    """
    level = (lambda v: C.parse_int(v, strict=True)) if strict_level else C.parse_int
    return nested.flatten_map(
        df,
        "metadata",
        {"dept": ("department", None), "level": ("level", level), "location": ("location", None)},
    )


def flattened_employee_data(employees: DataFrame) -> DataFrame:
    """Complete enriched rows with department, level and location lifted out of the map."""
    return flatten_metadata(complete_enriched(employees))


def department_salary_filter(employees: DataFrame, name: str = "Engineering", min_salary: float = 50_000) -> DataFrame:
    """Rows whose ``metadata['department']`` equals ``name`` exactly and whose salary exceeds ``min_salary``.

    Spark orders NaN above all numbers, so it is excluded by name.
    """
    return employees.filter((department() == F.lit(name)) & (F.col("salary") > F.lit(min_salary)) & C.not_nan("salary"))


def employees_with_skill(employees: DataFrame, skill: str = "python") -> DataFrame:
    """Complete rows listing ``skill``, ignoring case and surrounding white space."""
    wanted = C.fold(F.lit(skill))
    rows = complete(employees).filter(F.exists("skills", lambda s: C.fold(s) == wanted))
    return rows.select("id", "name", department().alias("department"), "skills")


# ----------------------------------------------------------------- cohorts


def high_performers(employees: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Active complete rows above both cohort bounds; a NULL in any of the three drops the row."""
    return complete_enriched(employees, cohorts).filter(
        (F.col("projects_completed") > cohorts.high_min_projects)
        & (F.col("satisfaction_score") > cohorts.high_min_satisfaction)
        & F.col("is_active")
    )


def underperforming(df: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Rows below either bound; one true side is enough, active or not."""
    return df.filter(
        (F.col("projects_completed") < cohorts.under_max_projects)
        | (F.col("satisfaction_score") < cohorts.under_max_satisfaction)
    )


def underperformers(employees: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Complete enriched rows below either cohort bound."""
    return underperforming(complete_enriched(employees, cohorts), cohorts)


def senior_order() -> list[SortKey]:
    """Projects descending (NULL last), then id ascending."""
    return [SortKey(F.col("projects_completed"), descending=True), SortKey(F.col("id"))]


def employee_with_mentor_flags(employees: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Every complete enriched row; the first two by projects (id breaks ties) flagged above 25."""
    return ranking.flag_top_k(
        complete_enriched(employees, cohorts),
        senior_order(),
        cohorts.senior_top_k,
        "is_senior_employee",
        identity=fingerprint(),
        extra=F.col("projects_completed") > cohorts.senior_min_projects,
    ).select(*ENRICHED_COLUMNS, "is_senior_employee")


def senior_employees(employees: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """The flagged rows of ``employee_with_mentor_flags``, from a per-partition top-k."""
    top = ranking.first_k(complete(employees), senior_order(), cohorts.senior_top_k, fingerprint())
    return top.filter(F.col("projects_completed") > cohorts.senior_min_projects).select(
        "id", "name", "projects_completed"
    )


def mentor_pairs(employees: DataFrame, cohorts: Cohorts = COHORTS, broadcast_limit: int = 100_000) -> DataFrame:
    """Each department's top contributor (above 25 projects, lowest id on ties) with its underperformers.

    Up to ``broadcast_limit`` mentors are sent to all executors, so that the employees stay where they are read.
    """
    rows = complete(employees).withColumn("department", department()).filter(F.col("department").isNotNull())
    mentors = (
        rows.filter(F.col("projects_completed").isNotNull())
        .groupBy("department")
        .agg(F.max(F.struct(F.col("projects_completed").alias("p"), (-F.col("id")).alias("neg_id"))).alias("m"))
        .filter(F.col("m.p") > cohorts.senior_min_projects)
        .select(F.col("department").alias("mentor_department"), (-F.col("m.neg_id")).alias("mentor_id"))
    )
    mentees = underperforming(rows, cohorts).select("department", F.col("id").alias("mentee_id"))
    mentors = broadcast_if_small(mentors, broadcast_limit)
    pairs = mentees.join(mentors, mentees["department"] == mentors["mentor_department"])
    return (
        pairs.filter(F.col("mentee_id") != F.col("mentor_id"))
        .select("department", "mentor_id", "mentee_id")
        .distinct()
    )


# ----------------------------------------------------------------- group statistics


def department_aggregations(employees: DataFrame) -> DataFrame:
    """Head count and salary, project and satisfaction statistics per department, NULL first."""
    return (
        complete(employees)
        .groupBy(department().alias("department"))
        .agg(*_dept_measures())
        .orderBy(F.col("department").asc_nulls_first())
    )


def department_stats_flat(flattened: DataFrame) -> DataFrame:
    """The department statistics of a table whose department is the plain column ``dept``."""
    return (
        flattened.groupBy(F.col("dept").alias("department"))
        .agg(*_dept_measures())
        .orderBy(F.col("department").asc_nulls_first())
    )


def skill_statistics(employees: DataFrame) -> DataFrame:
    """Per skill occurrence: count, mean salary and the sorted departments using it."""
    occurrences = complete(employees).select(
        "salary", department().alias("department"), F.explode("skills").alias("skill")
    )
    return (
        occurrences.groupBy("skill")
        .agg(
            F.count(F.lit(1)).alias("skill_count"),
            F.avg("salary").alias("avg_salary_for_skill"),
            F.sort_array(F.collect_set("department")).alias("departments_using_skill"),
        )
        .orderBy(F.col("skill_count").desc(), F.col("skill").asc_nulls_first())
    )


def hiring_trends(employees: DataFrame) -> DataFrame:
    """Hires and their mean salary per year and month of joining."""
    return (
        complete(employees)
        .groupBy(F.year("join_date").alias("join_year"), F.month("join_date").alias("join_month"))
        .agg(F.count(F.lit(1)).alias("hires_that_month"), F.avg("salary").alias("avg_salary_for_hires"))
        .orderBy(F.col("join_year").asc_nulls_first(), F.col("join_month").asc_nulls_first())
    )


def login_patterns(employees: DataFrame) -> DataFrame:
    """Rows and mean satisfaction per UTC hour of the last login."""
    return (
        complete(employees)
        .groupBy(C.utc_hour("last_login").alias("login_hour"))
        .agg(
            F.count(F.lit(1)).alias("login_count"),
            F.avg("satisfaction_score").alias("avg_satisfaction_during_hour"),
        )
        .orderBy(F.col("login_hour").asc_nulls_first())
    )


def login_weekday_hour_matrix(employees: DataFrame) -> DataFrame:
    """Rows and mean satisfaction per UTC weekday and hour of the last login."""
    rows = complete(employees).filter(F.col("last_login").isNotNull())
    return rows.groupBy(
        C.weekday_name(C.utc_date("last_login")).alias("login_day_of_week"),
        C.utc_hour("last_login").alias("login_hour"),
    ).agg(F.count(F.lit(1)).alias("login_count"), F.avg("satisfaction_score").alias("avg_satisfaction"))


def salary_rankings(employees: DataFrame) -> DataFrame:
    """Each complete row with its salary rank, percentile, department mean and distance from it."""
    rows = complete(employees).select("id", "name", department().alias("department"), "salary")
    ranked = ranking.group_standing(
        rows,
        "department",
        "salary",
        rank="rank_in_dept",
        percentile="salary_percentile",
        mean="dept_avg_salary",
        vs_mean="salary_vs_dept_avg",
    )
    return ranked.select(
        "id", "name", "department", "salary", "rank_in_dept", "salary_percentile", "dept_avg_salary", "salary_vs_dept_avg"
    )


def workforce_rollup(employees: DataFrame) -> DataFrame:
    """Head count and mean salary by department, age group and salary category, with subtotals."""
    rows = complete_enriched(employees).withColumn("department", department())
    return rows.rollup("department", "age_group", "salary_category").agg(
        (F.grouping("department") + F.grouping("age_group") + F.grouping("salary_category"))
        .cast("int")
        .alias("grouping_level"),
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("salary").alias("avg_salary"),
    ).select("department", "age_group", "salary_category", "grouping_level", "employee_count", "avg_salary")


def _occurrences(employees: DataFrame) -> DataFrame:
    """(department, skill) per non-NULL skill element of complete rows, duplicates kept."""
    return (
        complete(employees)
        .select(department().alias("department"), F.explode("skills").alias("skill"))
        .filter(F.col("skill").isNotNull())
    )


def skill_cooccurrence(employees: DataFrame) -> DataFrame:
    """Rows listing each pair of distinct skills together (skill_a < skill_b)."""
    pairs = complete(employees).select(
        F.explode(nested.unordered_pairs(nested.distinct_non_null("skills"))).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("skill_a"), F.col("p.b").alias("skill_b")).agg(
        F.count(F.lit(1)).alias("pair_count")
    )


def _skill_counts(employees: DataFrame) -> DataFrame:
    return _occurrences(employees).groupBy("department", "skill").agg(F.count(F.lit(1)).alias("occurrences"))


def skill_share_by_department(employees: DataFrame) -> DataFrame:
    """Each skill's occurrences per department and its share of the department's occurrences."""
    counts = _skill_counts(employees)
    totals = counts.groupBy(F.col("department").alias("_d")).agg(F.sum("occurrences").alias("_total"))
    joined = counts.join(totals, counts["department"].eqNullSafe(totals["_d"]))
    return joined.select(
        "department", "skill", "occurrences", (F.col("occurrences") / F.col("_total")).alias("share")
    )


def top_skills_per_department(employees: DataFrame, n: int = 3) -> DataFrame:
    """The three most listed skills per department (ties by skill)."""
    ranked = ranking.top_n_per_group(
        _skill_counts(employees),
        ["department"],
        [F.col("occurrences").desc(), F.col("skill").asc()],
        n,
    )
    return ranked.select("department", F.col("rank").cast("int"), "skill", "occurrences")


def top_earners_per_department(employees: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` distinct complete rows per department by salary, then id, then latest login.

    ``dense_rank`` over the order plus the row fingerprint gives identical
    copies one shared rank, so copies count once; the ``<= n`` filter runs as
    a partial group limit before the shuffle.
    """
    rows = complete(employees).withColumns({"department": department(), "_fp": fingerprint()})
    order = [
        F.col("salary").desc(),
        F.col("id").asc(),
        F.col("last_login").desc_nulls_last(),
        F.col("_fp").asc(),
    ]
    ranked = ranking.top_n_per_group(rows, ["department"], order, n, rank_fn=F.dense_rank)
    return ranked.select("department", F.col("rank").cast("int"), "id", "name", "salary").dropDuplicates(
        ["department", "rank"]
    )


def level_salary_stats(flattened: DataFrame) -> DataFrame:
    """Salary count, mean, minimum, lower median and maximum per parsed level, all from one count of equal salaries."""
    counts = ranking.value_counts(flattened, ["level"], "salary")
    stats = counts.groupBy("_key").agg(
        F.sum("_n").alias("employee_count"),
        (F.sum(F.col("salary").cast("double") * F.col("_n")) / F.sum(F.when(F.col("salary").isNotNull(), F.col("_n")))).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ).select("_key.*", "employee_count", "avg_salary", "min_salary", "max_salary")
    medians = ranking.quantiles_of_counts(counts, "salary", {"median_salary": 0.5}).withColumnRenamed("level", "_l")
    joined = stats.join(medians, stats["level"].eqNullSafe(medians["_l"]))
    return joined.select("level", "employee_count", "avg_salary", "min_salary", "median_salary", "max_salary")


def peer_quantiles(rows: DataFrame, shares: dict[str, float], broadcast_limit: int = 100_000) -> DataFrame:
    """``rows`` with salary quantiles of their department and level, sent to the rows while there are few groups."""
    found = ranking.lower_quantiles(rows, ["dept", "level"], "salary", shares)
    return rows.join(broadcast_if_small(found, broadcast_limit), ["dept", "level"])


def salary_vs_level_median(flattened: DataFrame) -> DataFrame:
    """Salary against the lower median of its (department, level) peer group."""
    rows = flattened.filter(F.col("dept").isNotNull() & F.col("level").isNotNull()).select(
        "id", "dept", "level", "salary"
    )
    joined = peer_quantiles(rows, {"level_median": 0.5})
    return joined.select(
        "id",
        "dept",
        "level",
        "salary",
        "level_median",
        F.try_divide(F.col("salary").cast("double"), F.col("level_median").cast("double")).alias("compa_ratio"),
    )


def salary_band_outliers(flattened: DataFrame, fence: float = 1.5) -> DataFrame:
    """Rows whose salary lies outside the interquartile fence of their (dept, level) group.

    Quartiles are lower quantiles (the smallest salary with at least a
    quarter, or three quarters, of the group at or below it); the fence is
    [q1 - fence * iqr, q3 + fence * iqr]. Rows with NULL dept or level take
    no part.
    """
    rows = flattened.filter(F.col("dept").isNotNull() & F.col("level").isNotNull()).select("id", "dept", "level", "salary")
    bands = peer_quantiles(rows, {"first": 0.25, "third": 0.75})
    q1, q3 = F.col("first").cast("double"), F.col("third").cast("double")
    low, high = q1 - F.lit(fence) * (q3 - q1), q3 + F.lit(fence) * (q3 - q1)
    out = bands.filter((F.col("salary") < low) | (F.col("salary") > high))
    return out.select("id", "dept", "level", "salary", low.alias("lower_fence"), high.alias("upper_fence"))


def location_stats(employees: DataFrame, locations: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """Head count, mean salary and satisfaction per office, with its city and country."""
    stats = (
        complete(employees)
        .groupBy(location().alias("location"))
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.avg("salary").alias("avg_salary"),
            F.avg("satisfaction_score").alias("avg_satisfaction"),
        )
    )
    lookup = broadcast_if_small(locations.select(F.col("location").alias("_loc"), "city", "country"), broadcast_limit)
    joined = stats.join(lookup, stats["location"] == lookup["_loc"], "left")
    return joined.select("location", "city", "country", "employee_count", "avg_salary", "avg_satisfaction")


def rating_satisfaction_correlation(employees: DataFrame) -> DataFrame:
    """Pearson correlation of rating and satisfaction per department (NULL when undefined)."""
    rows = complete(employees).filter(F.col("rating").isNotNull() & F.col("satisfaction_score").isNotNull())
    x = F.col("rating").cast("double")
    y = F.col("satisfaction_score").cast("double")
    stats = rows.groupBy(department().alias("department")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))).alias("_r"),
        (F.min(x) == F.max(x)).alias("_x_const"),
        (F.min(y) == F.max(y)).alias("_y_const"),
    )
    corr = F.when((F.col("pairs") < 2) | F.col("_x_const") | F.col("_y_const"), F.lit(None).cast("double"))
    return stats.select("department", "pairs", corr.otherwise(F.col("_r")).alias("correlation"))


def skill_salary_premium(employees: DataFrame) -> DataFrame:
    """Mean salary of rows listing each skill against all other complete rows."""
    rows = complete(employees)
    totals = rows.select(
        F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.col("salary").cast("double")).alias("s"))
    ).scalar()
    total_n, total_s = totals.getField("n"), totals.getField("s")
    per_skill = (
        rows.select(F.col("salary").cast("double").alias("salary"), F.explode(nested.distinct_non_null("skills")).alias("skill"))
        .groupBy("skill")
        .agg(
            F.count(F.lit(1)).alias("employees_with"),
            F.avg("salary").alias("avg_salary_with"),
            F.sum("salary").alias("_sum_with"),
        )
    )
    without = F.try_divide(total_s - F.col("_sum_with"), (total_n - F.col("employees_with")).cast("double"))
    return per_skill.select(
        "skill",
        "employees_with",
        "avg_salary_with",
        without.alias("avg_salary_without"),
        (F.col("avg_salary_with") - without).alias("premium"),
    )


def headcount_trend(employees: DataFrame) -> DataFrame:
    """Hires per department and month with the running total."""
    from pyspark.sql import Window

    hires = (
        complete(employees)
        .filter(F.col("join_date").isNotNull())
        .groupBy(department().alias("department"), C.month_start("join_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    w = Window.partitionBy("department").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hires.withColumn("cumulative_hires", F.sum("hires").over(w))


def approx_salary_quantiles(employees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th salary percentiles per department."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    stats = complete(employees).groupBy(department().alias("department")).agg(
        F.count(F.lit(1)).alias("employee_count"), q.alias("_q")
    )
    return stats.select(
        "department",
        "employee_count",
        *[F.col("_q")[i].cast("float").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def compensation_by_department(employees: DataFrame) -> DataFrame:
    """Salary and bonus totals, mean total pay and bonus coverage per department."""
    bonus = F.when(F.col("bonus").isNull() | F.isnan("bonus"), F.lit(0.0)).otherwise(F.col("bonus").cast("double"))
    salary = F.col("salary").cast("double")
    return complete(employees).groupBy(department().alias("department")).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum(salary).alias("total_salary"),
        F.sum(bonus).alias("total_bonus"),
        F.avg(salary + bonus).alias("avg_total_compensation"),
        (F.count("bonus") / F.count(F.lit(1))).alias("bonus_coverage"),
    )


def active_ratio_by_department(employees: DataFrame) -> DataFrame:
    """Active, inactive and unknown counts per department and the active share."""
    active = F.count_if(F.col("is_active"))
    inactive = F.count_if(~F.col("is_active"))
    stats = complete(employees).groupBy(department().alias("department")).agg(
        F.count(F.lit(1)).alias("employee_count"),
        active.alias("active"),
        inactive.alias("inactive"),
        F.count_if(F.col("is_active").isNull()).alias("unknown"),
    )
    return stats.withColumn("active_ratio", F.try_divide(F.col("active"), F.col("active") + F.col("inactive")))


# Tenure bands: whole years from the join date, lower bounds inclusive.
TENURE_BANDS = (("<1", 0, 0), ("1-2", 1, 2), ("3-5", 3, 5), ("6-9", 6, 9), ("10+", 10, None))


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (a year completes on the same month and day)."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)


def tenure_distribution(employees: DataFrame, as_of: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Head count and mean salary per tenure band at ``as_of``."""
    end = F.lit(as_of)
    years = whole_years(F.col("join_date"), end)
    band = F.when(F.col("join_date").isNull() | (F.col("join_date") > end), F.lit("unknown"))
    for label, low, high in TENURE_BANDS:
        band = band.when(years <= F.lit(high), F.lit(label)) if high is not None else band.otherwise(F.lit(label))
    return complete(employees).groupBy(band.alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("employee_count"), F.avg("salary").alias("avg_salary")
    )


# ----------------------------------------------------------------- jobs over a table root


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return tables.employees(spark, root)


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(_emp(spark, root))


def drop_incomplete_job(spark: SparkSession, root: str) -> DataFrame:
    return complete(_emp(spark, root))


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(_emp(spark, root))


def validate_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_rules(_emp(spark, root))


def enrich_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_employees(_emp(spark, root))


def explode_skills_job(spark: SparkSession, root: str) -> DataFrame:
    return explode_skills(_emp(spark, root))


def time_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return time_parts(_emp(spark, root))


def senior_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return senior_employees(_emp(spark, root))


def department_salary_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return department_salary_filter(_emp(spark, root))


def mentor_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return mentor_pairs(_emp(spark, root))


def flatten_address_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_address(_emp(spark, root))


def duplicate_employee_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_employee_ids(_emp(spark, root))


def salary_vs_level_median_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_vs_level_median(flattened_employee_data(_emp(spark, root)))


def salary_band_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_band_outliers(flattened_employee_data(_emp(spark, root)))


def location_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return location_stats(_emp(spark, root), tables.locations(spark, root))


def rating_satisfaction_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_satisfaction_correlation(_emp(spark, root))


def skill_salary_premium_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_salary_premium(_emp(spark, root))


def headcount_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return headcount_trend(_emp(spark, root))


def approx_salary_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_salary_quantiles(_emp(spark, root))


def employees_with_skill_job(spark: SparkSession, root: str) -> DataFrame:
    return employees_with_skill(_emp(spark, root))


def department_aggregations_job(spark: SparkSession, root: str) -> DataFrame:
    return department_aggregations(_emp(spark, root))


def department_stats_flat_job(spark: SparkSession, root: str) -> DataFrame:
    return department_stats_flat(flattened_employee_data(_emp(spark, root)))


def skill_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_statistics(_emp(spark, root))


def flattened_employee_data_job(spark: SparkSession, root: str) -> DataFrame:
    return flattened_employee_data(_emp(spark, root))


def high_performers_job(spark: SparkSession, root: str) -> DataFrame:
    return high_performers(_emp(spark, root))


def underperformers_job(spark: SparkSession, root: str) -> DataFrame:
    return underperformers(_emp(spark, root))


def employee_with_mentor_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_with_mentor_flags(_emp(spark, root))


def hiring_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return hiring_trends(_emp(spark, root))


def login_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    return login_patterns(_emp(spark, root))


def salary_rankings_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_rankings(_emp(spark, root))


def login_weekday_hour_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return login_weekday_hour_matrix(_emp(spark, root))


def workforce_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return workforce_rollup(_emp(spark, root))


def skill_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_cooccurrence(_emp(spark, root))


def skill_share_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return skill_share_by_department(_emp(spark, root))


def top_earners_per_department_job(spark: SparkSession, root: str) -> DataFrame:
    return top_earners_per_department(_emp(spark, root))


def top_skills_per_department_job(spark: SparkSession, root: str) -> DataFrame:
    return top_skills_per_department(_emp(spark, root))


def level_salary_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return level_salary_stats(flattened_employee_data(_emp(spark, root)))


def compensation_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return compensation_by_department(_emp(spark, root))


def active_ratio_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return active_ratio_by_department(_emp(spark, root))


def tenure_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return tenure_distribution(_emp(spark, root))


def dedupe_employees(employees: DataFrame) -> DataFrame:
    """One current row per non-NULL id (see ``dedupe``)."""
    return dedupe(employees)


def write_deduplicated(employees: DataFrame, path: str) -> DataFrame:
    """Write the one-row-per-id snapshot to ``path`` and return the written table."""
    from workforce.sources.sinks import read_back, write_table

    write_table(dedupe(employees), path)
    return read_back(employees.sparkSession, path)


def dedupe_employees_job(spark: SparkSession, root: str) -> DataFrame:
    from workforce.session import fresh_folder

    return write_deduplicated(_emp(spark, root), fresh_folder(spark, "employees_current"))
