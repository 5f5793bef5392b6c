from pyspark.sql import functions as F

from workforce.operators.joins import mark_possible, possible_matches


def test_marks_every_match_and_few_other_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("a"), F.col("id").cast("string").alias("b"), "id")
    keys = rows.where("id % 10 = 0").select("a", "b")
    marked = mark_possible(rows, keys, ["a", "b"], "held")
    assert marked.columns == ["a", "b", "id", "held"]
    assert marked.count() == 20_000
    assert marked.where("id % 10 = 0 and not held").isEmpty()
    assert marked.where("id % 10 <> 0 and held").count() < 20
    assert possible_matches(rows, keys.limit(0), ["a"]).isEmpty()


def test_what_is_sent_does_not_grow_with_the_keys(spark):
    """All keys of any number of rows fit into 4,096 bitmaps of 4 kB."""
    plan = mark_possible(spark.range(10), spark.range(3_000_000), ["id"], "held")._jdf.queryExecution()
    sent = plan.optimizedPlan().toString()
    assert "bitmap_construct_agg" in sent and "strategy=broadcast" in sent
