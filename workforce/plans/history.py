"""Reports and jobs that follow people through time: over two snapshots, or by replaying HR changes.

``states`` gives the record of an employee just before each change. The
snapshot takes part as a first change of every employee, so that presence and
fields come from changes alone.
"""

from __future__ import annotations

import datetime as _dt
import secrets
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions import columns as C
from workforce.operators import changes as CH
from workforce.operators.joins import broadcast_if_small
from workforce.operators.scan import running, time_bucket
from workforce.plans import employees as E
from workforce.plans.logins import instant
from workforce.schema import EMPLOYEE_COLUMNS
from workforce.session import fresh_folder
from workforce.sources import tables
from workforce.sources.sinks import output_path, read_back, write_table

UTC = _dt.timezone.utc
PEOPLE_TABLES = {
    "employees": "id",
    "employees_2023": "id",
    "logins": "employee_id",
    "employee_updates": "employee_id",
    "employee_updates_2025": "employee_id",
}


def employee_snapshot_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Ids that were added, removed or changed between two snapshots, with the names of the changed columns.

    Each snapshot counts with one row per id. NULL equals NULL, NaN equals NaN, and maps compare as sets of entries.
    """
    value = lambda side, c: C.sortable_map(f"{side}.{c}") if c == "metadata" else F.col(f"{side}.{c}")
    names = sorted(c for c in EMPLOYEE_COLUMNS if c != "id")
    differing = F.array_compact(F.array(*[F.when(~value("new", c).eqNullSafe(value("old", c)), F.lit(c)) for c in names]))
    joined = E.dedupe(new).alias("new").join(E.dedupe(old).alias("old"), F.col("new.id") == F.col("old.id"), "full_outer")
    added, removed = F.col("old.id").isNull(), F.col("new.id").isNull()
    return joined.select(
        F.coalesce("new.id", "old.id").alias("id"),
        F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
        F.when(added | removed, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def manager_rating_drift(new: DataFrame, old: DataFrame) -> DataFrame:
    """Old and new rating of everyone in both snapshots, and the difference (NULL if either is missing)."""
    before = E.dedupe(old).select("id", F.col("rating").alias("old_rating"))
    after = E.dedupe(new).select("id", F.col("rating").alias("new_rating"))
    return before.join(after, "id").withColumn("rating_change", (F.col("new_rating") - F.col("old_rating")).cast("decimal(11,2)"))


def replayed(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """The valid changes, preceded by one ``start`` change for each employee of the snapshot."""
    start = E.dedupe(employees).select(
        F.col("id").alias("employee_id"), F.lit(-1).cast("bigint").alias("update_id"),
        instant(_dt.datetime(1, 1, 2, tzinfo=UTC)).alias("changed_at"), F.lit("start").alias("op"),
        C.fold(E.department()).alias("department"), "is_active",
    )
    changes = CH.valid_changes(updates.select("employee_id", "update_id", "changed_at", "op", "department", "is_active"))
    return start.unionByName(changes.withColumn("department", C.fold("department")))


def states(changes: DataFrame) -> DataFrame:
    """Add ``present``, ``old_department`` and ``old_active``, the employee's record just before each row.

    Rows whose ``op`` is neither a start, an upsert nor a delete change nothing.
    """
    key, op = CH.change_key(), F.col("op")
    sets = op.isin("start", CH.UPSERT)
    given = lambda c: ("max", F.when(sets & F.col(c).isNotNull(), F.struct(key.alias("k"), F.col(c).alias("v"))))
    values = {
        "_last": ("max", F.when(sets | (op == CH.DELETE), F.struct(key.alias("k"), sets.alias("present")))),
        "_deleted": ("max", F.when(op == CH.DELETE, key)),
        "_department": given("department"),
        "_active": given("is_active"),
    }
    order = [F.col("changed_at").asc(), F.col("update_id").asc()]
    scanned = running(changes, ["employee_id"], order, time_bucket("changed_at", C.MICROS_PER_DAY), values, inclusive=False)
    live = lambda c: F.when(F.col("_deleted").isNull() | (F.col(f"{c}.k") > F.col("_deleted")), F.col(f"{c}.v"))
    return scanned.select(
        *changes.columns,
        F.coalesce("_last.present", F.lit(False)).alias("present"),
        live("_department").alias("old_department"),
        live("_active").alias("old_active"),
    )


def _moves(changes: DataFrame) -> DataFrame:
    """``states`` with the record after each change: ``new_department``, and whether the employee ``was`` and ``is`` counted as active."""
    upsert = F.col("op") != CH.DELETE
    return states(changes).select(
        "employee_id", "changed_at", "op", "present", "old_department",
        F.when(upsert, F.coalesce("department", "old_department")).alias("new_department"),
        (F.col("present") & F.coalesce("old_active", F.lit(False))).alias("was"),
        (upsert & F.coalesce("is_active", "old_active", F.lit(False))).alias("is"),
    )


def monthly_turnover(
    employees: DataFrame, updates: DataFrame, first_month: _dt.date = _dt.date(2024, 1, 1), last_month: _dt.date = _dt.date(2024, 12, 1)
) -> DataFrame:
    """Opening and closing active head count per department and month, with joiners, leavers and transfers.

    Every change counts in the UTC month of ``changed_at``. Departments without
    anyone in a month have no row for it.
    """
    moves = _moves(replayed(employees, updates))
    was, now, start = F.col("was"), F.col("is"), F.col("op") == "start"
    moved = was & now & ~F.col("old_department").eqNullSafe(F.col("new_department"))
    count = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    side = lambda department, **counts: F.struct(
        F.col(department).alias("department"), *[counts.get(c, F.lit(0).cast("bigint")).alias(c) for c in ("joiners", "leavers", "transfers_in", "transfers_out")]
    )
    sides = F.array(
        side("new_department", joiners=count(~was & now), transfers_in=count(moved)),
        side("old_department", leavers=count(was & ~now), transfers_out=count(moved)),
    )
    month = F.trunc(C.utc_date("changed_at"), "month")
    first, last = F.lit(first_month), F.lit(last_month)
    earlier = start | (month < first)
    flows = moves.where((was != now) | moved).select(F.when(earlier, first).otherwise(month).alias("since"), earlier.alias("earlier"), F.explode(sides).alias("s"))
    names = ["joiners", "leavers", "transfers_in", "transfers_out"]
    flows = flows.where(F.col("since") <= last).select("since", "earlier", "s.*").groupBy("department", "since", "earlier").agg(*[F.sum(c).alias(c) for c in names])
    # each month's flows count towards the head counts of all months from then on
    net = F.col("joiners") - F.col("leavers") + F.col("transfers_in") - F.col("transfers_out")
    spread = flows.withColumn("net", net).withColumn("month", F.explode(F.sequence("since", last, F.expr("interval 1 month"))))
    own = (F.col("month") == F.col("since")) & ~F.col("earlier")
    out = spread.groupBy("department", "month").agg(
        F.sum(F.when(own, 0).otherwise(F.col("net"))).alias("opening"),
        *[F.sum(F.when(own, F.col(c)).otherwise(0)).alias(c) for c in names],
        F.sum("net").alias("closing"),
    )
    return out.where(F.greatest("opening", *names, "closing") > 0).withColumn("turnover_rate", F.try_divide(2.0 * F.col("leavers"), F.col("opening") + F.col("closing")))


def transfer_retention(
    employees: DataFrame, updates: DataFrame, observed_until: _dt.datetime = _dt.datetime(2026, 1, 1, tzinfo=UTC), days: int = 365
) -> DataFrame:
    """Share of department transfers after which the employee is still active ``days`` later, per new department.

    Only transfers whose days end before ``observed_until`` count, each by itself.
    """
    changes = replayed(employees, updates)
    later = F.timestamp_micros(F.unix_micros("changed_at") + days * C.MICROS_PER_DAY)
    moved = F.col("present") & F.col("is") & (F.col("old_department") != F.col("new_department"))
    transfers = _moves(changes).where((F.col("op") == CH.UPSERT) & moved & (later < instant(observed_until)))
    # asks for the record at that later time, after all changes of the same instant
    asked = transfers.select(
        "employee_id", F.lit((1 << 63) - 1).alias("update_id"), later.alias("changed_at"), F.lit("asked").alias("op"),
        F.col("new_department").alias("department"), F.lit(None).cast("boolean").alias("is_active"),
    )
    found = states(changes.unionByName(asked)).where("op = 'asked'")
    retained = F.count_if(F.col("present") & F.coalesce("old_active", F.lit(False)))
    out = found.groupBy(F.col("department").alias("to_department")).agg(F.count("*").alias("transfers"), retained.alias("retained"))
    return out.withColumn("retention_rate", F.col("retained") / F.col("transfers"))


def deleted_people(updates: DataFrame) -> DataFrame:
    """``employee_id`` of everyone whose last valid change is a delete."""
    valid = updates.select("employee_id", "changed_at", "update_id", CH.normalized_op("op").alias("op")).where(F.col("op").isin(CH.UPSERT, CH.DELETE))
    last = valid.groupBy("employee_id").agg(F.max(F.struct("changed_at", "update_id", "op")).alias("last"))
    return last.where(F.col("last.op") == CH.DELETE).select("employee_id")


def erase_people(people_tables: dict[str, tuple[DataFrame, str]], erased: DataFrame, out: str, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Write each table below ``out`` without the rows of the ``erased`` people, and count what went.

    ``people_tables`` maps names to a table and its column of person ids. Rows without an id stay.
    """
    spark = erased.sparkSession
    ids = f"{fresh_folder(spark, 'erased')}/people"
    write_table(erased.select(F.col("employee_id").alias("_gone")).distinct(), ids)
    gone = broadcast_if_small(read_back(spark, ids), broadcast_limit)
    reports = []
    for name, (table, key) in people_tables.items():
        path = output_path(out, name)
        write_table(table.join(gone, table[key] == gone["_gone"], "left_anti"), path)
        counts = table.select(key).join(gone, F.col(key) == gone["_gone"], "left").agg(
            F.count("*").alias("rows_before"), F.count("_gone").alias("rows_erased"), F.count_distinct("_gone").alias("people_erased")
        )
        left = read_back(spark, path).select(F.count("*")).scalar()
        reports.append(counts.select(F.lit(name).alias("table_name"), "rows_before", "rows_erased", left.alias("rows_after"), "people_erased"))
    return reduce(DataFrame.unionByName, reports)


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits."""
    block = (sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in block)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymised_release(employees: DataFrame, logins: DataFrame, secret: bytes, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """People and their logins without personal data.

    A person's key can't be found without ``secret``. People who share age
    group, department and location with fewer than ``k``, themselves included, are left out.
    """
    people = E.dedupe(employees).select(
        "id", keyed_hash(F.col("id").cast("string"), secret).alias("person_key"),
        C.age_group("age").alias("age_group"), C.salary_category("salary").alias("salary_category"),
        C.fold(E.department()).alias("department"), C.fold(E.location()).alias("location"), "is_active", "satisfaction_score",
    )
    group = ["age_group", "department", "location"]
    common = people.groupBy(*group).count().where(F.col("count") >= k).select(*[F.col(c).alias(f"_{c}") for c in group])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    released = people.join(broadcast_if_small(common, 100_000), same, "left_semi")
    events = logins.select("login_id", "employee_id", "login_at", "channel", "success").distinct()
    events = events.join(released.select(F.col("id").alias("employee_id"), "person_key"), "employee_id")
    return released.drop("id"), events.select("person_key", "login_at", "channel", "success")


# ----------------------------------------------------------------- jobs over a table root


def employee_snapshot_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_snapshot_diff(tables.employees(spark, root), tables.read_table(spark, root, "employees_2023"))


def manager_rating_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return manager_rating_drift(tables.employees(spark, root), tables.read_table(spark, root, "employees_2023"))


def monthly_turnover_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_turnover(tables.employees(spark, root), tables.employee_updates(spark, root))


def both_feeds(spark: SparkSession, root: str) -> DataFrame:
    return tables.employee_updates(spark, root).unionByName(tables.read_table(spark, root, "employee_updates_2025"))


def transfer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_retention(tables.employees(spark, root), both_feeds(spark, root))


def erase_deleted_employees_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all tables that hold people's data without those whom the feeds deleted."""
    given = {name: (tables.read_table(spark, root, name, typed=False), key) for name, key in PEOPLE_TABLES.items()}
    return erase_people(given, deleted_people(both_feeds(spark, root)), fresh_folder(spark, "after_erasure"))


def pseudonymised_release_job(spark: SparkSession, root: str, secret: bytes | None = None, k: int = 5) -> DataFrame:
    """Write the released people and logins as tables; without a ``secret``, a new one is drawn, and keys differ from run to run."""
    people, events = pseudonymised_release(tables.employees(spark, root), tables.logins(spark, root), secret or secrets.token_bytes(32), k)
    out = fresh_folder(spark, "release")
    write_table(people, f"{out}/people")
    write_table(events, f"{out}/logins")
    return read_back(spark, f"{out}/people")
