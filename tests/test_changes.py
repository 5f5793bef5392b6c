"""HR change feed jobs: the feed split and the current employee table."""

import math

from workforce.plans import changes as CH
from workforce.sources import tables


def test_feed_split_covers_every_row(spark, data_dir):
    feed = tables.employee_updates(spark, str(data_dir / "sf0.01"))
    good, bad = CH.split_feed(feed)
    bad_ids = bad.select("update_id")
    assert good.join(bad_ids, "update_id", "left_semi").count() == 0
    assert good.count() + feed.join(bad_ids, "update_id", "left_semi").count() == feed.count()
    assert good.exceptAll(feed).count() == 0
    reasons = {r for row in bad.select("reasons").collect() for r in row.reasons}
    assert reasons <= set(CH.FEED_RULES) and "repeated_delivery" in reasons


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_current_table_writes_fields_back(spark, data_dir):
    root = str(data_dir / "sf0.001")
    emp, feed = tables.employees(spark, root), tables.employee_updates(spark, root)
    merged = {r.id: r for r in CH.apply_employee_updates(emp, feed).collect()}
    full = CH.current_employee_table(emp, feed).collect()
    assert len(full) == len(merged)
    for r in full:
        m = merged[r.id]
        meta = r.metadata or {}
        assert (meta.get("department"), meta.get("level"), meta.get("location")) == (m.department, m.level, m.location)
        assert same(r.salary, m.salary) and r.is_active == m.is_active
