"""Reports and jobs over the HR change feed (``employee_updates``).

The feed is stored in arrival order and arrives late and repeated; every
report orders changes by (``changed_at``, ``update_id``) per employee,
whatever their arrival, and keeps one copy per ``update_id``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions import columns as C
from workforce.operators import changes as CH
from workforce.operators.scan import running, time_bucket
from workforce.plans import employees as E
from workforce.sources import tables

UTC = _dt.timezone.utc
SCAN_BUCKET_MICROS = C.MICROS_PER_DAY


def _order() -> list[Column]:
    return [F.col("changed_at").asc(), F.col("update_id").asc()]


def _bucket() -> Column:
    return time_bucket("changed_at", SCAN_BUCKET_MICROS)


def snapshot_start(employees: DataFrame) -> DataFrame:
    """The snapshot as starting records: one row per id with the five tracked fields."""
    return E.dedupe(employees).select(
        "id",
        E.department().alias("department"),
        E.level_text().alias("level"),
        "salary",
        "is_active",
        E.location().alias("location"),
    )


def apply_employee_updates(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Current record of every employee present after replaying the feed over the snapshot."""
    folded = CH.fold_changes(CH.valid_changes(updates))
    return CH.apply_fold(snapshot_start(employees), folded)


def headcount_as_of(
    employees: DataFrame, updates: DataFrame, as_of: _dt.datetime = _dt.datetime(2024, 7, 1, tzinfo=UTC)
) -> DataFrame:
    """Active head count per department replaying only changes effective by ``as_of``."""
    from workforce.plans.logins import instant

    effective = CH.valid_changes(updates).filter(F.col("changed_at") <= instant(as_of))
    current = CH.apply_fold(snapshot_start(employees), CH.fold_changes(effective))
    return current.filter(F.col("is_active") == F.lit(True)).groupBy("department").agg(
        F.count(F.lit(1)).alias("active_employees")
    )


def salary_changes(updates: DataFrame) -> DataFrame:
    """Every upsert giving a salary, with the employee's previous given salary."""
    rows = CH.valid_changes(updates).filter((F.col("op") == CH.UPSERT) & F.col("salary").isNotNull())
    rows = rows.select("employee_id", "update_id", "changed_at", "salary")
    key_value = F.struct(F.col("changed_at"), F.col("update_id"), F.col("salary"))
    with_prev = running(
        rows, ["employee_id"], _order(), _bucket(), {"_prev": ("max", key_value)}, "preceding", inclusive=False
    )
    old = F.col("_prev.salary")
    new = F.col("salary")
    return with_prev.select(
        "employee_id",
        "update_id",
        "changed_at",
        old.alias("old_salary"),
        new.alias("new_salary"),
        (F.try_divide(new.cast("double") - old.cast("double"), old.cast("double")) * F.lit(100.0)).alias("pct_change"),
    )


def department_transfers(updates: DataFrame) -> DataFrame:
    """Counts of moves between consecutive department values per employee."""
    rows = CH.valid_changes(updates).filter((F.col("op") == CH.UPSERT) & F.col("department").isNotNull())
    rows = rows.select("employee_id", "update_id", "changed_at", "department")
    key_value = F.struct(F.col("changed_at"), F.col("update_id"), F.col("department"))
    with_prev = running(
        rows, ["employee_id"], _order(), _bucket(), {"_prev": ("max", key_value)}, "preceding", inclusive=False
    )
    moves = with_prev.filter(F.col("_prev").isNotNull() & (F.col("_prev.department") != F.col("department")))
    return moves.groupBy(F.col("_prev.department").alias("from_department"), F.col("department").alias("to_department")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("employee_id").alias("employees")
    )


def employee_history_scd2(updates: DataFrame) -> DataFrame:
    """Versions with validity intervals: one per upsert, closed by the next change.

    One ``running`` scan per employee (bucketed by day) gives, for every
    change, the last delete up to it, the last given value of each field up
    to it, and the time of the next change. A field carries over from the
    open version unless a delete came after its last given value.
    """
    changes = CH.valid_changes(updates).select("employee_id", "update_id", "changed_at", "op", *CH.FIELDS)
    key = CH.change_key()
    is_upsert = F.col("op") == F.lit(CH.UPSERT)
    values = {"_last_delete": ("max", F.when(F.col("op") == F.lit(CH.DELETE), key))}
    for f in CH.FIELDS:
        values[f"_last_{f}"] = ("max", F.when(is_upsert & F.col(f).isNotNull(), F.struct(key.alias("k"), F.col(f).alias("v"))))
    values["valid_to"] = ("min", F.col("changed_at"), "following", False)
    scanned = running(changes, ["employee_id"], _order(), _bucket(), values, "preceding", inclusive=True)
    versions = scanned.filter(is_upsert)
    out = [
        "employee_id",
        "update_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    ]
    for f in CH.FIELDS:
        last = F.col(f"_last_{f}")
        live = last.isNotNull() & (F.col("_last_delete").isNull() | (last.getField("k") > F.col("_last_delete")))
        out.append(F.when(live, last.getField("v")).alias(f))
    out.append(F.col("valid_to").isNull().alias("is_current"))
    return versions.select(*out)


# Rules of the feed check; a change breaking any of them is quarantined.
FEED_RULES = ("op_invalid", "salary_not_positive", "empty_upsert", "delete_with_fields", "repeated_delivery")


def feed_check(updates: DataFrame) -> DataFrame:
    """One row per update_id with its delivered values, ``deliveries`` and broken ``reasons``."""
    per_id = updates.groupBy("update_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.any_value(F.struct(*[c for c in updates.columns if c != "update_id"])).alias("_row"),
    ).select("update_id", "deliveries", "_row.*")
    op = CH.normalized_op("op")
    valid = op.isin(CH.UPSERT, CH.DELETE)
    any_field = F.lit(False)
    for f in CH.FIELDS:
        any_field = any_field | F.col(f).isNotNull()
    rules = {
        "op_invalid": F.col("op").isNull() | ~F.coalesce(valid, F.lit(False)),
        "salary_not_positive": F.col("salary").isNotNull() & (F.col("salary") <= 0),
        "empty_upsert": F.coalesce(op == CH.UPSERT, F.lit(False)) & ~any_field,
        "delete_with_fields": F.coalesce(op == CH.DELETE, F.lit(False)) & any_field,
        "repeated_delivery": F.col("deliveries") > 1,
    }
    names = F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
    return per_id.withColumn("reasons", F.array_sort(F.filter(names, lambda x: x.isNotNull())))


def update_feed_validation(updates: DataFrame) -> DataFrame:
    """Changes breaking a feed rule: update_id, employee_id, sorted reasons and deliveries."""
    checked = feed_check(updates)
    return checked.filter(F.size("reasons") > 0).select("update_id", "employee_id", "reasons", "deliveries")


def split_feed(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of changes breaking no rule, unchanged; quarantined changes with reasons)."""
    checked = feed_check(updates)
    bad = checked.filter(F.size("reasons") > 0).select("update_id", "employee_id", "reasons", "deliveries")
    good_ids = checked.filter(F.size("reasons") == 0).select("update_id")
    good = updates.join(good_ids, "update_id", "left_semi")
    return good, bad


# ----------------------------------------------------------------- jobs over a table root


def _upd(spark: SparkSession, root: str) -> DataFrame:
    return tables.employee_updates(spark, root)


def apply_employee_updates_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the snapshot and write the current employee table."""
    from workforce.session import fresh_folder
    from workforce.sources.sinks import read_back, write_table

    current = current_employee_table(tables.employees(spark, root), _upd(spark, root))
    path = fresh_folder(spark, "employees_current")
    write_table(current, path)
    return read_back(spark, path).select("id", *CH.FIELDS, "last_change_at")


def current_employee_table(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """All snapshot columns of each present employee, with the merged fields written back.

    Department, level and location go back into ``metadata``; employees that
    exist only in the feed get NULL snapshot columns, as do those created anew
    after they were deleted.
    """
    deleted = updates.filter(C.fold("op") == CH.DELETE).select(F.col("employee_id").alias("id")).distinct()
    return with_snapshot_columns(apply_employee_updates(employees, updates), employees.join(deleted, "id", "left_anti"))


def with_snapshot_columns(merged: DataFrame, employees: DataFrame) -> DataFrame:
    """Current records with the other snapshot columns of each id; map fields written back."""
    snap = E.dedupe(employees).drop("salary", "is_active")
    joined = merged.join(snap, "id", "left")
    meta = F.map_concat(
        F.coalesce(
            F.map_filter(F.col("metadata"), lambda k, v: ~k.isin("department", "level", "location")),
            F.create_map().cast("map<string,string>"),
        ),
        F.map_from_entries(
            F.filter(
                F.array(
                    F.struct(F.lit("department").alias("key"), F.col("department").alias("value")),
                    F.struct(F.lit("level").alias("key"), F.col("level").alias("value")),
                    F.struct(F.lit("location").alias("key"), F.col("location").alias("value")),
                ),
                lambda e: e.getField("value").isNotNull(),
            )
        ),
    )
    from workforce.schema import EMPLOYEE_COLUMNS

    cols = [meta.alias("metadata") if c == "metadata" else F.col(c) for c in EMPLOYEE_COLUMNS]
    return joined.select(*cols, *[F.col(f) for f in ("department", "level", "location")], "last_change_at")


def headcount_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return headcount_as_of(tables.employees(spark, root), _upd(spark, root))


def salary_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_changes(_upd(spark, root))


def department_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return department_transfers(_upd(spark, root))


def employee_history_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the version history and write it as a table."""
    from workforce.session import fresh_folder
    from workforce.sources.sinks import read_back, write_table

    path = fresh_folder(spark, "employee_history")
    write_table(employee_history_scd2(_upd(spark, root)), path)
    return read_back(spark, path)


def update_feed_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine bad changes (with reasons) and pass the rest on, both as tables."""
    from workforce.session import fresh_folder
    from workforce.sources.sinks import read_back, write_table

    good, bad = split_feed(_upd(spark, root))
    base = fresh_folder(spark, "update_feed")
    write_table(bad, f"{base}/quarantined")
    write_table(good, f"{base}/accepted")
    return read_back(spark, f"{base}/quarantined")
