import pytest
from pyspark.sql import functions as F

from workforce.schema import EMPLOYEE_SCHEMA, SchemaMismatch, conform


def test_conform_orders_and_drops_extras(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "employees.parquet"))
    shuffled = raw.select("salary", F.lit(1).alias("extra"), *[c for c in raw.columns if c != "salary"])
    typed = conform(shuffled, EMPLOYEE_SCHEMA)
    assert typed.schema == EMPLOYEE_SCHEMA or [f.name for f in typed.schema] == EMPLOYEE_SCHEMA.names
    assert typed.count() == raw.count()


def test_conform_widens_but_refuses_lossy(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "employees.parquet"))
    widened = conform(raw.withColumn("id", F.col("id").cast("int")), EMPLOYEE_SCHEMA)
    assert widened.schema["id"].dataType.simpleString() == "bigint"
    # text ages that are all whole numbers convert; one that is not fails, naming the column
    as_text = raw.withColumn("age", F.col("age").cast("string"))
    assert conform(as_text, EMPLOYEE_SCHEMA).schema["age"].dataType.simpleString() == "int"
    with pytest.raises(SchemaMismatch, match="age"):
        conform(as_text.withColumn("age", F.when(F.col("id") % 7 == 0, F.lit("3.5")).otherwise(F.col("age"))), EMPLOYEE_SCHEMA)
    too_big = raw.withColumn("projects_completed", F.col("projects_completed").cast("long") + F.lit(2**40))
    with pytest.raises(SchemaMismatch, match="projects_completed"):
        conform(too_big, EMPLOYEE_SCHEMA)
    with pytest.raises(SchemaMismatch, match="skills"):
        conform(raw.drop("skills"), EMPLOYEE_SCHEMA)
