"""Sessions and bursts against brute-force answers on logins built here."""

import datetime as dt
import random
import re

from workforce.plans import logins as L
from workforce.schema import LOGIN_SCHEMA
from plan_text import physical_plan

T0 = dt.datetime(2024, 3, 10, 9, 0, tzinfo=dt.timezone.utc)
MIN = dt.timedelta(minutes=1)
US = dt.timedelta(microseconds=1)


def make_events():
    """Made-up login events: edge gaps, same instants, bucket straddles, a busy account, failures."""
    rnd = random.Random(11)
    times = {
        1: [T0, T0 + 30 * MIN, T0 + 60 * MIN + US, T0 + 60 * MIN + US, T0 + 200 * MIN],  # exact gap continues
        2: [T0 + 29 * MIN, T0 + 31 * MIN, T0 + 59 * MIN + 59 * dt.timedelta(seconds=1)],  # straddles boundaries
        3: [T0 + dt.timedelta(seconds=rnd.randint(0, 86400 * 3)) for _ in range(400)],  # busy account
        4: [T0],
    }
    rows, next_id = [], 1
    for emp, ts in times.items():
        for t in ts:
            rows.append((next_id, emp, t, t + MIN, "web", True, None))
            next_id += 1
    rows.append((next_id, 4, T0 + 5 * MIN, T0 + 6 * MIN, "web", False, None))  # failure: not a session login
    rows.append(rows[0])  # repeated delivery
    return rows


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    seen, events = set(), {}
    for login_id, emp, t, _, _, ok, _ in rows:
        if ok and login_id not in seen:
            seen.add(login_id)
            events.setdefault(emp, []).append((t, login_id))
    out = []
    for emp, evs in events.items():
        evs.sort()
        start, last, n = evs[0][0], evs[0][0], 1
        for t, _ in evs[1:]:
            if t - last > gap:
                out.append((emp, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((emp, start, last, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rows = make_events()
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    got = sorted(
        (r.employee_id, r.session_start.replace(tzinfo=dt.timezone.utc), r.session_end.replace(tzinfo=dt.timezone.utc), r.logins)
        for r in L.login_sessions(df).collect()
    )
    assert got == brute_sessions(rows)
    assert [(s[1], s[2], s[3]) for s in got if s[0] == 1] == [
        (T0, T0 + 30 * MIN, 2), (T0 + 60 * MIN + US, T0 + 60 * MIN + US, 2), (T0 + 200 * MIN, T0 + 200 * MIN, 1)
    ]


def brute_bursts(rows, window=dt.timedelta(minutes=10), minimum=5):
    seen, fails = set(), {}
    for login_id, emp, t, _, _, ok, _ in rows:
        if ok is False and login_id not in seen:
            seen.add(login_id)
            fails.setdefault(emp, []).append((login_id, t))
    out = []
    for emp, evs in fails.items():
        for login_id, t in evs:
            n = sum(1 for _, u in evs if t - window <= u <= t)
            if n >= minimum:
                out.append((login_id, emp, t, n))
    return sorted(out)


def test_bursts_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        emp = 1 if i % 3 else rnd.randint(2, 6)
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 7200))
        rows.append((i, emp, t, t, "vpn", rnd.random() < 0.3, None))
    rows += [(1000, 9, T0, T0, "web", False, None), (1001, 9, T0 + 10 * MIN, T0, "web", False, None)] * 3
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    got = sorted(
        (r.login_id, r.employee_id, r.alert_at.replace(tzinfo=dt.timezone.utc), r.failures_in_window)
        for r in L.failed_login_bursts(df).collect()
    )
    assert got == brute_bursts(rows)


def events_in(spark, partitions):
    return spark.createDataFrame(spark.sparkContext.parallelize(make_events(), partitions), LOGIN_SCHEMA)


def test_sessions_of_a_larger_log_are_found_in_more_tasks(spark):
    tasks = [L.login_sessions(events_in(spark, n), deduplicated=True).rdd.getNumPartitions() for n in (2, 6)]
    assert tasks[1] == 3 * tasks[0]


def test_session_lengths_of_a_larger_log_use_more_tasks(spark):
    plans = [physical_plan(L.session_length_distribution(events_in(spark, n))) for n in (2, 6)]
    dealt = [{int(n) for n in re.findall(r"hashpartitioning\(employee_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan)} for plan in plans]
    assert dealt == [{8}, {24}]


def test_daily_counts_of_a_larger_log_use_more_tasks(spark):
    plans = [physical_plan(L.daily_active_employees(events_in(spark, n))) for n in (2, 6)]
    dealt = [{int(n) for n in re.findall(r"hashpartitioning\(login_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan)} for plan in plans]
    assert dealt == [{8}, {24}]


def test_time_slots_of_a_larger_log_are_added_up_in_more_tasks(spark):
    plans = [physical_plan(L.session_length_distribution(events_in(spark, n))) for n in (2, 6)]
    dealt = [re.findall(r"hashpartitioning\(employee_id#\w+, _b#\w+, (\d+)\), (\w+)", plan) for plan in plans]
    assert [set(d) for d in dealt] == [{("8", "REPARTITION_BY_NUM")}, {("24", "REPARTITION_BY_NUM")}]


def test_employees_per_day_of_a_larger_log_are_counted_in_more_tasks(spark):
    plans = [physical_plan(L.daily_active_employees(events_in(spark, n))) for n in (2, 6)]
    dealt = [re.findall(r"hashpartitioning\(day#\w+, employee_id#\w+, (\d+)\), (\w+)", plan) for plan in plans]
    assert [set(d) for d in dealt] == [{("8", "REPARTITION_BY_NUM")}, {("24", "REPARTITION_BY_NUM")}]


def test_daily_counts_of_employees_with_failures_and_repeats(spark):
    """Made-up events: employees 1 to 4 log in on the first day, 4 also fails once, and one event is delivered twice."""
    rows = [r for r in make_events() if r[2].date() == T0.date()]
    got = L.daily_active_employees(spark.createDataFrame(rows, LOGIN_SCHEMA)).collect()
    distinct = set(rows)
    assert [tuple(r) for r in got] == [(T0.date(), 4, sum(r[5] for r in distinct), 1)]
