"""Reports over two snapshots and replayed changes, against a plain replay in Python and hand-worked rows."""

import datetime as dt
import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from workforce.functions import columns as C
from workforce.plans import employees as E
from workforce.plans import history as H
from workforce.plans import pipeline
from workforce.plans.journal import Journal
from workforce.schema import EMPLOYEE_SCHEMA
from workforce.sources import tables

UTC = dt.timezone.utc


def person(**given):
    """A made-up employee row."""
    return tuple(given.get(f.name) for f in EMPLOYEE_SCHEMA.fields)


def replay(employees, feed):
    """Each change as (time, employee, record before, record after); a record is [department, is_active] or None."""
    now = {r.id: [r.d, r.is_active] for r in E.dedupe(employees).select("id", C.fold(E.department()).alias("d"), "is_active").collect()}
    start, steps = {k: list(v) for k, v in now.items()}, []
    rows = feed.select(F.unix_micros("changed_at").alias("at"), "update_id", "employee_id", C.fold("op").alias("op"), C.fold("department").alias("d"), "is_active")
    for r in sorted(rows.distinct().where("op in ('upsert', 'delete')").collect(), key=lambda r: (r.at, r.update_id)):
        old = now.get(r.employee_id)
        a, b = old or [None, None]
        new = None if r.op == "delete" else [a if r.d is None else r.d, b if r.is_active is None else r.is_active]
        now[r.employee_id] = new
        steps.append((r.at, r.employee_id, old, new))
    return start, steps


@pytest.fixture(params=["sf0.001", "sf0.01"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_turnover_equals_a_plain_replay(spark, root):
    people, feed = tables.employees(spark, root), tables.employee_updates(spark, root)
    start, steps = replay(people, feed)
    active = lambda r: bool(r and r[1])
    heads = Counter(r[0] for r in start.values() if active(r))
    months, k, want = [dt.date(2024, m, 1) for m in range(1, 13)], 0, {}
    for month in months:
        opening, flows = Counter(heads), defaultdict(lambda: [0, 0, 0, 0])
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=UTC).timestamp() * 1e6
        while k < len(steps) and steps[k][0] < end:
            _, _, old, new = steps[k]
            k += 1
            if active(old) and active(new) and old[0] == new[0]:
                continue
            if active(old):
                heads[old[0]] -= 1
                flows[old[0]][3 if active(new) else 1] += 1
            if active(new):
                heads[new[0]] += 1
                flows[new[0]][2 if active(old) else 0] += 1
        for d in {*opening, *flows}:
            row = (opening[d], *flows[d], heads[d])
            if any(row):
                want[d, month] = row
    got = {(r[0], r[1]): tuple(r[2:8]) for r in H.monthly_turnover(people, feed).collect()}
    assert got == want


def test_retention_equals_a_plain_replay(spark, root):
    people, feed = tables.employees(spark, root), H.both_feeds(spark, root)
    _, steps = replay(people, feed)
    history, want, year = defaultdict(list), defaultdict(lambda: [0, 0]), 365 * 86_400_000_000
    for at, who, _, new in steps:
        history[who].append((at, new))
    for at, who, old, new in steps:
        if old and new and new[1] and old[0] is not None and old[0] != new[0] and at + year < dt.datetime(2026, 1, 1, tzinfo=UTC).timestamp() * 1e6:
            later = [r for t, r in history[who] if t <= at + year][-1]
            want[new[0]][0] += 1
            want[new[0]][1] += bool(later and later[1])
    assert {r[0]: [r[1], r[2]] for r in H.transfer_retention(people, feed).collect()} == want


def test_snapshot_differences(spark):
    nan = float("nan")
    old = [person(id=1, salary=nan, metadata={"a": "1", "b": "2"}), person(id=2, skills=None), person(id=3), person(id=None)]
    new = [person(id=1, salary=nan, metadata={"b": "2", "a": "1"}), person(id=2, skills=[], age=3), person(id=4)]
    old, new = (spark.createDataFrame(rows, EMPLOYEE_SCHEMA) for rows in (old, new))
    got = {r.id: (r.change, r.changed_columns) for r in H.employee_snapshot_diff(new, old).collect()}
    assert got == {2: ("changed", ["age", "skills"]), 3: ("removed", []), 4: ("added", [])}


def test_tied_versions_resolve_to_the_greater_value(spark):
    rows = [person(id=1, bonus=float("nan")), person(id=1, bonus=2.0), person(id=1), person(id=2, skills=["a"]), person(id=2, skills=["a", None])]
    got = {r.id: (r.bonus, r.skills) for r in E.dedupe(spark.createDataFrame(rows, EMPLOYEE_SCHEMA)).collect()}
    assert got == {1: (2.0, None), 2: (None, ["a", None])}


def test_erasing_again_erases_nothing(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    given = lambda at: {n: (tables.read_table(spark, at, n, typed=False), key) for n, key in H.PEOPLE_TABLES.items()}
    gone = H.deleted_people(H.both_feeds(spark, root))
    first = H.erase_people(given(root), gone, scratch).collect()
    assert sum(r.rows_erased for r in first) > 0
    assert all(r.rows_before == r.rows_erased + r.rows_after for r in first)
    again = H.erase_people(given(scratch), H.deleted_people(H.both_feeds(spark, scratch)), f"{scratch}/again").collect()
    assert all(r.rows_erased == 0 and r.people_erased == 0 for r in again)


def test_release_hides_small_groups_and_ids(spark, data_dir):
    root, secret = str(data_dir / "sf0.001"), b"made up for the test"
    people, events = H.pseudonymised_release(tables.employees(spark, root), tables.logins(spark, root), secret)
    rows = people.collect()
    assert min(Counter((r.age_group, r.department, r.location) for r in rows).values()) >= 5
    ids = [str(r.id) for r in tables.employees(spark, root).select("id").where("id is not null").distinct().collect()]
    assert {r.person_key for r in rows} <= {hmac.new(secret, i.encode(), hashlib.sha256).hexdigest() for i in ids}
    assert {r.person_key for r in events.select("person_key").distinct().collect()} <= {r.person_key for r in rows}


def test_unfinished_journal_ends_in_failure(spark, scratch):
    journal = Journal()
    journal.log("read", "success")
    journal.write_unfinished(spark, f"{scratch}/{pipeline.JOURNAL_NAME}", "save_outputs")
    last = pipeline.journal_records(spark, scratch).orderBy("seq").collect()[-1]
    assert (last.operation, last.status, len(journal.records)) == ("save_outputs", "failed", 1)
