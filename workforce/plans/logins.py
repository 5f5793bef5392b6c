"""Reports over the login event log, alone or joined to the employee snapshot.

The log is the largest table and is skewed: one kiosk account produces about
a tenth of the events and other activity is uneven too. Every report
therefore aggregates the log per employee (or per employee and time bucket)
with partial aggregation before joining anything to it, so a hot account
becomes a handful of pre-aggregated rows instead of a hot join key.

"Each login_id once": repeated deliveries are identical rows, so one copy
per ``login_id`` is kept (``once_per_key``). On a table that already holds one row per
event, such as the one ``workforce.streaming.logins.ingest_logins`` writes,
pass ``deduplicated=True`` to skip that shuffle: it is the largest one of
most reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions import columns as C
from workforce.operators.dedupe import once_per_key, tasks_for
from workforce.operators.joins import broadcast_if_small
from workforce.operators.scan import time_bucket
from workforce.plans import employees as E
from workforce.sources import tables

UTC = _dt.timezone.utc
SESSION_GAP_MICROS = 30 * C.MICROS_PER_MINUTE
BURST_WINDOW_MICROS = 10 * C.MICROS_PER_MINUTE
BURST_MIN_FAILURES = 5
LATE_AFTER_MICROS = C.MICROS_PER_HOUR
# Offsets of every time zone in use are whole multiples of 15 minutes, so all
# instants of a 15-minute bucket share their local hour.
LOCAL_HOUR_BUCKET_MICROS = 15 * C.MICROS_PER_MINUTE


def distinct_logins(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per login_id (skipped when the table is already distinct)."""
    return logins if deduplicated else once_per_key(logins, ["login_id"])


def successful(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct successful events.

    Repeated events are identical, so filtering first gives the same rows, and the filter reaches the scan.
    """
    return distinct_logins(logins.filter(F.col("success")), deduplicated)


def instant(ts: _dt.datetime) -> Column:
    """A timestamp literal for an exact instant (naive values are taken as UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    micros = int(round(ts.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def per_employee(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Successful events per employee: count, first and last ``login_at``."""
    return successful(logins, deduplicated).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.min("login_at").alias("first_login_at"),
        F.max("login_at").alias("last_login_at"),
    )


# ----------------------------------------------------------------- log only


def login_patterns_from_events(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Attempts, successes, failures and distinct successful employees per UTC hour."""
    events = distinct_logins(logins, deduplicated)
    return events.groupBy(C.utc_hour("login_at").alias("login_hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(~F.col("success")).alias("failures"),
        F.count_distinct(F.when(F.col("success"), F.col("employee_id"))).alias("distinct_employees"),
    )


def daily_active_employees(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct successful employees and success and failure counts per UTC day.

    Nearly every event is the only one of its employee and day, so there are almost
    as many of these pairs as events. They are dealt into partitions whose number grows with the log.
    """
    events = distinct_logins(logins, deduplicated).select(C.utc_date("login_at").alias("day"), "employee_id", "success")
    per_employee = events.repartition(tasks_for(logins), "day", "employee_id").groupBy("day", "employee_id").agg(
        F.count_if(F.col("success")).alias("_successes"), F.count_if(~F.col("success")).alias("_failures")
    )
    return per_employee.groupBy("day").agg(
        F.count_if(F.col("employee_id").isNotNull() & (F.col("_successes") > 0)).alias("active_employees"),
        F.sum("_successes").alias("successful_logins"),
        F.sum("_failures").alias("failed_logins"),
    )


def approx_daily_active_employees(logins: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per day.

    A sketch is idempotent under repeated inserts, so repeated deliveries need
    no de-duplication shuffle: the log is read once with partial sketches per
    task.
    """
    return (
        logins.filter(F.col("success"))
        .groupBy(C.utc_date("login_at").alias("day"))
        .agg(F.approx_count_distinct("employee_id", rsd).alias("approx_active_employees"))
    )


def login_channel_mix(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Attempts, successes, success rate and distinct employees per normalised channel."""
    channel = F.coalesce(C.fold("channel"), F.lit("unknown"))
    stats = distinct_logins(logins, deduplicated).groupBy(channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_distinct("employee_id").alias("distinct_employees"),
    )
    return stats.select(
        "channel", "attempts", "successes", (F.col("successes") / F.col("attempts")).alias("success_rate"), "distinct_employees"
    )


def login_delivery_quality(logins: DataFrame) -> DataFrame:
    """Per arrival day: rows, repeated deliveries, late events and the worst lateness.

    Repeated deliveries are identical rows, so they arrive on the same day;
    one aggregation per (day, login_id) collapses them before the daily totals.
    """
    lateness = F.unix_micros("received_at") - F.unix_micros("login_at")
    per_event = logins.groupBy(C.utc_date("received_at").alias("day"), "login_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(lateness).alias("_lateness")
    )
    return per_event.groupBy("day").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("_lateness") > LATE_AFTER_MICROS).alias("late_events"),
        C.floor_div(F.max("_lateness"), C.MICROS_PER_SECOND).alias("max_lateness_seconds"),
    )


def login_volume_outliers(logins: DataFrame, sigmas: float = 3.0, deduplicated: bool = False) -> DataFrame:
    """Employees whose successful login count exceeds mean + ``sigmas`` * population sd.

    The mean and standard deviation are scalar subqueries over the
    per-employee counts, not a join.
    """
    counts = successful(logins, deduplicated).groupBy("employee_id").agg(F.count(F.lit(1)).alias("logins"))
    stats = counts.select(F.struct(F.avg("logins").alias("m"), F.stddev_pop("logins").alias("sd"))).scalar()
    mean, sd = stats.getField("m"), stats.getField("sd")
    return counts.filter(F.col("logins") > mean + F.lit(sigmas) * sd).select(
        "employee_id", "logins", F.try_divide(F.col("logins") - mean, sd).alias("z_score")
    )


def login_sessions(logins: DataFrame, gap_micros: int = SESSION_GAP_MICROS, deduplicated: bool = False) -> DataFrame:
    """Sessions of successful logins separated by more than ``gap_micros`` of inactivity.

    Time is cut into buckets exactly ``gap_micros`` wide. Two consecutive
    logins in one bucket are less than the gap apart, so a session can only
    start at the first login of a bucket, and whether it does depends only
    on the previous non-empty bucket's last login. The events are therefore
    aggregated per (employee, bucket) into first login, last login and count
    (which spreads a hot account over its buckets), and the rest runs on
    that bucket table: a window over each employee's buckets marks
    the starting buckets and carries the latest start forward,
    and a final aggregate per (employee, session start) gives each session's
    end and size. The bucket table of an employee holds at most one row per
    gap-wide slot of time, however many events it has. Buckets, and then employees,
    are dealt into partitions whose number grows with the log.
    """
    tasks = tasks_for(logins)
    events = successful(logins, deduplicated).select("employee_id", "login_at", time_bucket("login_at", gap_micros).alias("_b"))
    buckets = events.repartition(tasks, "employee_id", "_b").groupBy("employee_id", "_b").agg(
        F.min("login_at").alias("_first"), F.max("login_at").alias("_last"), F.count(F.lit(1)).alias("_n")
    ).repartition(tasks, "employee_id")
    by_time = Window.partitionBy("employee_id").orderBy("_b")
    previous_last = F.lag("_last").over(by_time)
    gap = F.unix_micros("_first") - F.unix_micros(previous_last)
    marked = buckets.withColumn(
        "_start", F.when(previous_last.isNull() | (gap > F.lit(gap_micros)), F.col("_first"))
    )
    carried = marked.withColumn(
        "session_start", F.max("_start").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return carried.groupBy("employee_id", "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_n").alias("logins")
    )


# Session length bands: (label, upper bound in minutes, exclusive); a one-login session is its own band.
SESSION_BANDS = (("under 5 min", 5), ("5-30 min", 30), ("30 min-2 h", 120), ("2 h and more", None))


def session_length_distribution(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Sessions per length band: count, logins in them and mean logins per session.

    Length is session_end - session_start; a session of a single login is the
    band 'single login'. Built on ``login_sessions``, so it inherits its
    bucketed plan; the bands are a final small aggregate.
    """
    sessions = login_sessions(logins, deduplicated=deduplicated)
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(float(C.MICROS_PER_MINUTE))
    band = F.when(F.col("logins") == 1, F.lit("single login"))
    for label, upper in SESSION_BANDS:
        band = band.when(minutes < F.lit(upper), F.lit(label)) if upper is not None else band.otherwise(F.lit(label))
    return sessions.groupBy(band.alias("length_band")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("logins").alias("logins"),
        F.avg("logins").alias("avg_logins_per_session"),
    )


def failed_login_bursts(
    logins: DataFrame, window_micros: int = BURST_WINDOW_MICROS, min_failures: int = BURST_MIN_FAILURES, deduplicated: bool = False) -> DataFrame:
    """Failed events with at least ``min_failures`` failures of the employee in the window ending at them.

    Events are bucketed by window length; each event is also copied into the
    next bucket as context, so every window [t - w, t] lies inside one
    (employee, bucket) partition. A hot account is thereby split by time.
    """
    failures = distinct_logins(logins.filter(~F.col("success")), deduplicated).select("login_id", "employee_id", "login_at")
    micros = F.unix_micros("login_at")
    bucket = time_bucket("login_at", window_micros)
    placed = failures.select(
        "*", micros.alias("_t"), F.explode(F.array(F.struct(bucket.alias("b"), F.lit(True).alias("own")),
                                                 F.struct((bucket + 1).alias("b"), F.lit(False).alias("own")))).alias("_p")
    ).select("login_id", "employee_id", "login_at", "_t", F.col("_p.b").alias("_b"), F.col("_p.own").alias("_own"))
    w = Window.partitionBy("employee_id", "_b").orderBy("_t").rangeBetween(-window_micros, 0)
    counted = placed.withColumn("failures_in_window", F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_own") & (F.col("failures_in_window") >= min_failures)).select(
        "login_id", "employee_id", F.col("login_at").alias("alert_at"), "failures_in_window"
    )


def login_failure_rate_by_channel_hour(logins: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Attempts, failures and failure share per normalised channel and UTC hour (each event once)."""
    channel = F.coalesce(C.fold("channel"), F.lit("unknown"))
    stats = distinct_logins(logins, deduplicated).groupBy(channel.alias("channel"), C.utc_hour("login_at").alias("login_hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("success")).alias("failures")
    )
    return stats.withColumn("failure_rate", F.col("failures") / F.col("attempts"))


# ----------------------------------------------------------------- log joined to the snapshot


def department_login_activity(logins: DataFrame, employees: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Successful logins and distinct employees per department and month.

    The log is first reduced to one row per (employee, month); only that is
    joined to the one-row-per-id snapshot, so the kiosk account's volume
    never reaches the join.
    """
    monthly = successful(logins, deduplicated).groupBy("employee_id", C.month_start(C.utc_date("login_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("_logins")
    )
    people = E.dedupe(employees).select(F.col("id").alias("_id"), E.department().alias("department"))
    joined = monthly.join(people, monthly["employee_id"] == people["_id"], "left")
    return joined.groupBy("department", "month").agg(
        F.sum("_logins").alias("logins"), F.count(F.lit(1)).alias("active_employees")
    )


def logins_by_inactive_employees(logins: DataFrame, employees: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Successful logins of employees whose current row is inactive."""
    inactive = E.dedupe(employees).filter(F.col("is_active") == F.lit(False)).select(F.col("id").alias("employee_id"), "name")
    return per_employee(logins, deduplicated).join(inactive, "employee_id").select("employee_id", "name", "logins", "last_login_at")


def dormant_accounts(
    logins: DataFrame,
    employees: DataFrame,
    as_of: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=UTC),
    days: int = 90,
    deduplicated: bool = False,
) -> DataFrame:
    """Active employees without a successful login in the ``days`` before ``as_of``."""
    end = instant(as_of)
    start = instant(as_of - _dt.timedelta(days=days))
    before = successful(logins, deduplicated).filter(F.col("login_at") < end)
    recent = before.groupBy("employee_id").agg(
        F.max("login_at").alias("last_login_at"),
        F.count_if(F.col("login_at") >= start).alias("_recent"),
    )
    active = E.dedupe(employees).filter(F.col("is_active") == F.lit(True)).select("id", "name")
    joined = active.join(recent, active["id"] == recent["employee_id"], "left")
    return joined.filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select("id", "name", "last_login_at")


def last_login_from_events(logins: DataFrame, employees: DataFrame, deduplicated: bool = False) -> DataFrame:
    """First and last successful login and count per employee, with the snapshot's latest last_login."""
    snapshot = employees.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("_id")).agg(
        F.max("last_login").alias("snapshot_last_login")
    )
    events = per_employee(logins, deduplicated)
    joined = events.join(snapshot, events["employee_id"] == snapshot["_id"], "left")
    return joined.select(
        "employee_id", "first_login_at", "last_login_at", F.col("logins").alias("successful_logins"), "snapshot_last_login"
    )


def local_login_hours(logins: DataFrame, employees: DataFrame, locations: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Successful logins per office and local hour, daylight saving included.

    Events are counted per (employee, 15-minute UTC bucket) before the joins;
    the bucket's local hour is that of all its events.
    """
    buckets = successful(logins, deduplicated).groupBy(
        "employee_id", C.truncate_micros("login_at", LOCAL_HOUR_BUCKET_MICROS).alias("_slot")
    ).agg(F.count(F.lit(1)).alias("_n"))
    people = E.dedupe(employees).select(F.col("id").alias("_id"), E.location().alias("location"))
    offices = broadcast_if_small(locations.select(F.col("location").alias("_loc"), "time_zone"), 100_000)
    joined = buckets.join(people, buckets["employee_id"] == people["_id"]).join(
        offices, F.col("location") == F.col("_loc")
    )
    return joined.groupBy("location", C.local_hour("_slot", "time_zone").alias("local_hour")).agg(
        F.sum("_n").alias("logins")
    )


# ----------------------------------------------------------------- jobs over a table root


def _logins(spark: SparkSession, root: str) -> DataFrame:
    return tables.logins(spark, root)


def department_login_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return department_login_activity(_logins(spark, root), tables.employees(spark, root))


def logins_by_inactive_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return logins_by_inactive_employees(_logins(spark, root), tables.employees(spark, root))


def dormant_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return dormant_accounts(_logins(spark, root), tables.employees(spark, root))


def login_volume_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return login_volume_outliers(_logins(spark, root))


def local_login_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return local_login_hours(_logins(spark, root), tables.employees(spark, root), tables.locations(spark, root))


def login_delivery_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return login_delivery_quality(_logins(spark, root))


def login_channel_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return login_channel_mix(_logins(spark, root))


def login_patterns_from_events_job(spark: SparkSession, root: str) -> DataFrame:
    return login_patterns_from_events(_logins(spark, root))


def last_login_from_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh each employee's last login from the log and write it as a table."""
    from workforce.session import fresh_folder
    from workforce.sources.sinks import read_back, write_table

    path = fresh_folder(spark, "last_login")
    write_table(last_login_from_events(_logins(spark, root), tables.employees(spark, root)), path)
    return read_back(spark, path)


def daily_active_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_employees(_logins(spark, root))


def approx_daily_active_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_employees(_logins(spark, root))


def login_failure_rate_by_channel_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return login_failure_rate_by_channel_hour(_logins(spark, root))


def login_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return login_sessions(_logins(spark, root))


def session_length_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return session_length_distribution(_logins(spark, root))


def failed_login_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    return failed_login_bursts(_logins(spark, root))
