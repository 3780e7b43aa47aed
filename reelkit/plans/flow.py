"""The unattended training flow: classifier, regressor, genre rules and the quality gate."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from reelkit.plans import analytics, models, ratings
from reelkit.session import fresh_work_dir

STAGES = ("hit_classifier", "rating_regressor", "genre_rules", "quality_gate")


def training_flow(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the training stages in order; stop with an error at the first failing stage.

    Returns one row per completed stage with its output row count and time.
    """
    out = out_dir or fresh_work_dir(spark, "training_flow")
    steps = {
        "hit_classifier": lambda: models.hit_classifier_training_job(spark, root, f"{out}/hit_classifier"),
        "rating_regressor": lambda: models.rating_regressor_training_job(spark, root, f"{out}/rating_regressor"),
        "genre_rules": lambda: analytics.genre_rules_job(spark, root, f"{out}/genre_rules"),
        "quality_gate": lambda: ratings.model_quality_gate(spark, root),
    }
    done = []
    for name in STAGES:
        start = time.time()
        try:
            rows = steps[name]().count()
        except Exception as exc:
            raise RuntimeError(f"training flow failed at stage {name}") from exc
        done.append((name, "ok", rows, round(time.time() - start, 3)))
    return spark.createDataFrame(done, "stage string, status string, rows bigint, seconds double")
