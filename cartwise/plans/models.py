"""Model refresh: rerun the churn job, then the basket job, rewriting both result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans import basket, churn
from cartwise.sources.results import new_result_path


def refresh_models(spark: SparkSession, root: str, churn_path: str, basket_path: str
                   ) -> DataFrame:
    """Run both jobs in order; one row per result file with its row count."""
    churn_rows = churn.run_churn_job(spark, root, churn_path).count()
    basket_rows = basket.run_basket_job(spark, root, basket_path).count()
    return spark.createDataFrame(
        [(churn.RESULT, churn_rows), (basket.RESULT, basket_rows)],
        "result string, rows bigint",
    )


def model_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run both model jobs and store their results where the reports look for them."""
    return refresh_models(spark, root, new_result_path(spark, root, churn.RESULT),
                          new_result_path(spark, root, basket.RESULT))
