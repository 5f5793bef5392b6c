"""Approximate reports stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from workforce.plans import employees as E
from workforce.plans import logins as L
from workforce.sources import tables


def test_salary_quantiles_within_rank_error(spark, data_dir):
    emp = tables.employees(spark, str(data_dir / "sf0.01"))
    approx = {r.department: r for r in E.approx_salary_quantiles(emp).collect()}
    groups = (
        E.complete(emp).groupBy(E.department().alias("d")).agg(F.sort_array(F.collect_list("salary")).alias("s")).collect()
    )
    for g in groups:
        values, n = g.s, len(g.s)
        row = approx[g.d]
        assert row.employee_count == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert positions, (g.d, col)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_daily_active_within_five_percent(spark, data_dir):
    log = tables.logins(spark, str(data_dir / "sf0.01"))
    exact = {r.day: r.active_employees for r in L.daily_active_employees(log).collect() if r.active_employees > 0}
    approx = {r.day: r.approx_active_employees for r in L.approx_daily_active_employees(log).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
