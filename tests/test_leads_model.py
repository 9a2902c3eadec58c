"""The lead conversion model, measured on held-out leads."""

import math

from pyspark.sql import functions as F

from starmart.plans import leads_model


def test_model_scores_every_lead_and_beats_nothing_worse_than_base_rate(spark, odd):
    scored = leads_model.run_lead_conversion_model(spark, odd).cache()
    n = scored.count()
    assert n == scored.select("source_lead_id").distinct().count() > 0
    assert scored.where(F.col("conversion_probability").isNull()).count() == 0
    train = scored.where(F.col("split") == "train")
    held = scored.where(F.col("split") == "holdout")
    assert held.count() > 0 and train.count() > held.count()
    base = train.agg(F.avg("converted")).first()[0]
    actual = held.agg(F.avg("converted")).first()[0]
    baseline_loss = -(actual * math.log(base) + (1 - actual) * math.log(1 - base))
    metrics = leads_model.holdout_metrics(scored)
    # The model must be calibrated to the held-out rate and no worse than
    # always predicting the training base rate (allowing a small margin).
    predicted = held.agg(F.avg("conversion_probability")).first()[0]
    assert abs(predicted - actual) < 0.1
    assert metrics["log_loss"] <= baseline_loss * 1.05
    assert 0.0 <= metrics["auc"] <= 1.0
