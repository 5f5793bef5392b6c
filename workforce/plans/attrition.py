"""Attrition model: which employees are likely to have left.

One row per id (``employees.dedupe``); the label is ``is_active = false``,
rows with NULL ``is_active`` are scored but not used for training. Features
are plain column expressions (JVM-side), with NULLs imputed and flagged;
recency is measured against the newest ``last_login`` of the snapshot
itself, not the wall clock, so a re-run on the same data gives the same
model. The train/hold-out split hashes the id with a seed, so it does not
depend on partitioning. The model is a Spark ML pipeline (vector assembly
and logistic regression), trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions import columns as C
from workforce.plans import employees as E
from workforce.sources import tables

TRAIN_PERCENT = 80


def _num(c: Column, default: float = 0.0) -> tuple[Column, Column]:
    """(value with NULL/NaN replaced by ``default``, 1.0 when it was missing)."""
    v = C.nan_to_null(c.cast("double"))
    missing = v.isNull()
    return F.coalesce(v, F.lit(default)), missing.cast("double")


def features(employees: DataFrame) -> DataFrame:
    """One row per id with ``label`` (NULL when unknown) and numeric feature columns."""
    current = E.dedupe(employees)
    newest = current.select(F.max("last_login")).scalar()
    days_idle = (F.unix_micros(newest) - F.unix_micros("last_login")) / F.lit(float(C.MICROS_PER_DAY))
    tenure_days = F.datediff(F.to_date(newest), F.col("join_date"))
    cols: dict[str, Column] = {}
    for name, expr in {
        "satisfaction": F.col("satisfaction_score"),
        "days_idle": days_idle,
        "age": F.col("age"),
        "log_salary": F.log1p(F.greatest(C.nan_to_null("salary").cast("double"), F.lit(0.0))),
        "projects": F.col("projects_completed"),
        "rating": F.col("rating"),
        "log_bonus": F.log1p(F.greatest(C.nan_to_null("bonus").cast("double"), F.lit(0.0))),
        "tenure_days": tenure_days,
        "level": C.parse_int(E.level_text()),
        "skills": F.size(F.coalesce(F.col("skills"), F.array().cast("array<string>"))),
    }.items():
        value, missing = _num(expr)
        cols[f"f_{name}"] = value
        cols[f"m_{name}"] = missing
    label = F.when(F.col("is_active").isNull(), F.lit(None).cast("double")).otherwise(
        F.when(F.col("is_active"), F.lit(0.0)).otherwise(F.lit(1.0))
    )
    return current.select("id", label.alias("label"), *[v.alias(k) for k, v in cols.items()])


def split(df: DataFrame, seed: int = 42, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``in_training``: a seeded hash of the id picks ``train_percent`` % of the labelled ids."""
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(100))
    return df.withColumn("in_training", F.col("label").isNotNull() & (bucket < train_percent))


def pipeline(feature_cols: list[str]) -> Pipeline:
    """Vector assembly of the feature columns, then logistic regression on ``label``."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[assembler, lr])


def fit(employees: DataFrame, seed: int = 42, data: DataFrame | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training ids; returns the model and the split feature table."""
    data = data if data is not None else split(features(employees), seed)
    cols = [c for c in data.columns if c.startswith(("f_", "m_"))]
    model = pipeline(cols).fit(data.filter("in_training"))
    return model, data


def margin(model: PipelineModel) -> Column:
    """The fitted linear form ``b + sum(w_i * x_i)`` as a column expression.

    Scoring with built-in expressions keeps it inside whole-stage code
    generation; the coefficients are a handful of numbers held by the model.
    """
    assembler, lr = model.stages[0], model.stages[-1]
    expr = F.lit(float(lr.intercept))
    for name, weight in zip(assembler.getInputCols(), lr.coefficients.toArray()):
        expr = expr + F.lit(float(weight)) * F.col(name)
    return expr


def score(model: PipelineModel, data: DataFrame) -> DataFrame:
    """id, in_training and the attrition probability of every row, from the fitted coefficients."""
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(model)))
    return data.select("id", "in_training", probability.alias("attrition_probability"))


def holdout_auc(model: PipelineModel, data: DataFrame) -> float:
    """ROC AUC of the model on the labelled rows not used for training."""
    held = data.filter(F.col("label").isNotNull() & ~F.col("in_training")).select("label", margin(model).alias("raw"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw").evaluate(held)


def train_and_score(spark: SparkSession, employees: DataFrame, model_path: str, scores_path: str, seed: int = 42) -> DataFrame:
    """Fit, save the model, write the scores table and return it.

    The feature table is persisted while it is read twice (training, then
    scoring every id) and released afterwards.
    """
    from pyspark import StorageLevel

    data = split(features(employees), seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, _ = fit(employees, seed, data)
        model.write().overwrite().save(model_path)
        score(model, data).write.mode("overwrite").parquet(scores_path)
    finally:
        data.unpersist()
    return spark.read.parquet(scores_path)


def attrition_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    from workforce.session import fresh_folder

    base = fresh_folder(spark, "attrition")
    return train_and_score(spark, tables.employees(spark, root), f"{base}/model", f"{base}/scores")


def risk_by_department(scores: DataFrame, employees: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per department of each id's current row: employees scored, mean probability and those above ``threshold``."""
    people = E.dedupe(employees).select("id", E.department().alias("department"))
    joined = scores.join(people, "id")
    return joined.groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("attrition_probability").alias("mean_attrition_probability"),
        F.count_if(F.col("attrition_probability") > threshold).alias("at_risk"),
    )


def attrition_risk_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    scores = attrition_classifier_job(spark, root)
    return risk_by_department(scores, tables.employees(spark, root))
