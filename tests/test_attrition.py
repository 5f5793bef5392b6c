from pyspark.sql import functions as F

from workforce.plans import attrition as A
from workforce.sources import tables


def test_holdout_auc_and_scores(spark, data_dir, scratch):
    emp = tables.employees(spark, str(data_dir / "sf0.01"))
    model, data = A.fit(emp, seed=42)
    assert A.holdout_auc(model, data) >= 0.70
    scores = A.train_and_score(spark, emp, f"{scratch}/model", f"{scratch}/scores")
    ids = emp.filter("id is not null").select("id").distinct().count()
    assert scores.count() == ids == scores.select("id").distinct().count()
    lo, hi = scores.agg(F.min("attrition_probability"), F.max("attrition_probability")).first()
    assert 0.0 <= lo <= hi <= 1.0
    labelled = emp.filter("id is not null and is_active is not null").select("id").distinct().count()
    share = scores.filter("in_training").count() / labelled
    assert 0.7 < share < 0.9
