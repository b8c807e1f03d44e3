"""Churn scoring: per-household features, a churn label, a hashed hold-out
split, a 100-tree random forest, and scores for every household.

The label is a threshold on one of the features (recency above 90 days), so
any model that sees recency learns the label almost exactly; the hold-out
accuracy measures that, not foresight. The feature list is a parameter for
callers who want to leave recency out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.labels import household_label
from cartwise.operators.ordering import number_rows, top_k
from cartwise.session import checkpoint_root

CHURN_DAYS = 90
RISK_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.75
TEST_PERCENT = 20
SEED = 42
TREES = 100
FORECAST_DAYS = 91
FEATURES = ["total_spend", "total_visits", "days_since_last_purchase", "loyalty_flag"]
CAP_ROWS = 20_000


def household_features(lines: DataFrame) -> DataFrame:
    """Per non-null household: spend (0 when none), dated lines, last purchase.

    A hot household (the shared store card) is pre-aggregated in every map
    task, so it reaches the shuffle as one row per task.
    """
    return (
        lines.where(F.col("hshd_num").isNotNull())
        .groupBy("hshd_num")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"),
            F.count("purchase").alias("total_visits"),
            F.max("purchase").alias("last_purchase"),
        )
    )


def latest_purchase_date(lines: DataFrame) -> dt.date | None:
    """The data set's latest purchase date (all rows, null households included)."""
    return lines.agg(F.max("purchase").alias("latest")).first()["latest"]


def _days_since(last_purchase: Column, latest: dt.date | None) -> Column:
    if latest is None:
        return F.lit(None).cast("int")
    return F.datediff(F.lit(latest), last_purchase).cast("int")


def household_recency(lines: DataFrame) -> DataFrame:
    """Whole days from each household's last purchase to the latest date in the data."""
    latest = latest_purchase_date(lines)
    return household_features(lines).select(
        "hshd_num", _days_since(F.col("last_purchase"), latest).alias("days_since_last_purchase")
    )


def loyalty_flag(households: DataFrame) -> DataFrame:
    """Model feature: the stored 1/0 loyalty answer, unknown counted as 0."""
    return households.select(
        "hshd_num", F.when(F.col("l") == 1, 1).otherwise(0).cast("int").alias("loyalty_flag")
    )


def loyalty_left_join(features: DataFrame, households: DataFrame) -> DataFrame:
    """Loyalty flag for every purchasing household; null when not in the dimension."""
    return features.select("hshd_num").join(loyalty_flag(households), "hshd_num", "left")


def churn_label(days: Column, threshold: int = CHURN_DAYS) -> Column:
    """1 when the last purchase is more than ``threshold`` days old; null days give 0."""
    return F.when(days > threshold, 1).otherwise(0).cast("int")


def churn_labels(lines: DataFrame, threshold: int = CHURN_DAYS) -> DataFrame:
    recency = household_recency(lines)
    return recency.select(
        "hshd_num", "days_since_last_purchase",
        churn_label(F.col("days_since_last_purchase"), threshold).alias("churned"),
    )


def churn_features(lines: DataFrame, households: DataFrame,
                   threshold: int = CHURN_DAYS) -> DataFrame:
    """The model input: spend, visits, recency, loyalty and label per purchasing household."""
    latest = latest_purchase_date(lines)
    features = household_features(lines)
    days = _days_since(F.col("last_purchase"), latest)
    with_loyalty = features.join(loyalty_flag(households), "hshd_num", "left")
    return with_loyalty.select(
        "hshd_num", "total_spend", "total_visits",
        days.alias("days_since_last_purchase"),
        "loyalty_flag",
        churn_label(days, threshold).alias("churned"),
    )


def transaction_cap(lines: DataFrame, n: int = CAP_ROWS) -> DataFrame:
    """Optional small input: the first n lines in a fixed total order (a top-k)."""
    order = [F.col(c).asc_nulls_first() for c in schemas.TRANSACTION_COLUMNS]
    return top_k(lines, order, n)


def holdout_bucket(hshd: Column, seed: int = SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<hshd_num>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), hshd.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100


def churn_split(features: DataFrame, seed: int = SEED, test_percent: int = TEST_PERCENT
                ) -> DataFrame:
    """hshd_num, is_test: a repeatable split that depends only on the household id."""
    return features.select(
        "hshd_num", (holdout_bucket(F.col("hshd_num"), seed) < test_percent).alias("is_test")
    )


@dataclass
class ChurnModel:
    """A fitted forest, or the single class seen in training when there was only one."""

    pipeline: PipelineModel | None
    constant: float | None
    features: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the fitted forest (or the constant) under ``path`` for later scoring."""
        meta = spark.createDataFrame(
            [(self.constant, ",".join(self.features))], "constant double, features string")
        meta.coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta")
        if self.pipeline is not None:
            self.pipeline.write().save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        meta = spark.read.parquet(f"{path}/meta").first()
        features = meta.features.split(",")
        if meta.constant is not None:
            return cls(None, meta.constant, features)
        return cls(PipelineModel.load(f"{path}/pipeline"), None, features)

    def probability(self, rows: DataFrame) -> DataFrame:
        """Adds churn_prob, the probability of churned = 1, to model-ready rows."""
        if self.pipeline is None:
            return rows.withColumn("churn_prob", F.lit(self.constant).cast("double"))
        scored = self.pipeline.transform(rows)
        return scored.withColumn(
            "churn_prob", vector_to_array(F.col("probability"))[1]
        ).drop("features", "rawPrediction", "probability", "prediction")


def model_ready(features: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """Rows the model can use: known recency, features as doubles in ``_x_*``
    columns, a missing value (loyalty of a household absent from the
    dimension) counted as 0. The original columns stay unchanged."""
    ready = features.where(F.col("days_since_last_purchase").isNotNull())
    for c in feature_cols:
        ready = ready.withColumn(f"_x_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return ready


def train_churn_model(
    train: DataFrame,
    feature_cols: list[str] = FEATURES,
    trees: int = TREES,
    seed: int = SEED,
    max_depth: int = 10,
    max_bins: int = 2048,
) -> ChurnModel:
    """Fit the forest on model-ready training rows (label ``churned``).

    ``max_bins`` is large enough that every distinct recency value is a split
    candidate on small data, so the 90-day boundary can be found exactly.
    """
    classes = [r.churned for r in train.select("churned").distinct().collect()]
    if len(classes) <= 1:
        constant = float(classes[0]) if classes else 0.0
        return ChurnModel(None, constant, feature_cols)
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in feature_cols],
                                outputCol="features")
    forest = RandomForestClassifier(
        labelCol="churned", featuresCol="features", numTrees=trees, seed=seed,
        maxDepth=max_depth, maxBins=max_bins, featureSubsetStrategy="sqrt",
    )
    pipeline = Pipeline(stages=[assembler, forest]).fit(train)
    return ChurnModel(pipeline, None, feature_cols)


def fit_on_training_split(features: DataFrame, seed: int = SEED,
                          feature_cols: list[str] = FEATURES) -> tuple[ChurnModel, DataFrame]:
    """Model trained on the non-test households; returns it with the model-ready rows.

    The per-household rows are checkpointed once, so the forest's passes and
    the later scoring read them instead of re-aggregating the fact table.
    """
    checkpoint_root(features.sparkSession)
    ready = model_ready(features, feature_cols).withColumn(
        "is_test", holdout_bucket(F.col("hshd_num"), seed) < TEST_PERCENT
    ).checkpoint(eager=True)
    model = train_churn_model(ready.where(~F.col("is_test")), feature_cols, seed=seed)
    return model, ready


def feature_importances(model: ChurnModel) -> list[tuple[str, float]]:
    if model.pipeline is None:
        return [(c, 0.0) for c in model.features]
    forest = model.pipeline.stages[-1]
    return [(c, float(v)) for c, v in zip(model.features, forest.featureImportances.toArray())]


def risk_flag(prob: Column, threshold: float = RISK_THRESHOLD) -> Column:
    return (prob >= threshold).cast("int")


def churn_holdout(features: DataFrame, seed: int = SEED) -> DataFrame:
    """hshd_num, churned, predicted for the held-out test households."""
    model, ready = fit_on_training_split(features, seed)
    test = model.probability(ready.where(F.col("is_test")))
    return test.select("hshd_num", "churned",
                       risk_flag(F.col("churn_prob")).alias("predicted"))


def churn_scores(features: DataFrame, seed: int = SEED, model: ChurnModel | None = None
                 ) -> DataFrame:
    """Probability and risk flag for every household with a known recency.

    Without ``model`` a forest is fitted on the training split first; pass a
    stored model (``ChurnModel.load``) to score without refitting.
    """
    if model is None:
        model, ready = fit_on_training_split(features, seed)
    else:
        ready = model_ready(features, model.features)
    scored = model.probability(ready)
    return scored.select(
        "hshd_num", "total_spend", "total_visits", "days_since_last_purchase",
        "loyalty_flag", "churned",
        F.col("churn_prob").cast("double").alias("churn_prob"),
        risk_flag(F.col("churn_prob")).alias("churn_risk"),
    )


def household_snapshots(lines: DataFrame, households: DataFrame, days: int = FORECAST_DAYS
                        ) -> DataFrame:
    """What was known of each household ``days`` before the latest purchase, and what is now.

    One row per ``as_of`` date and household that had bought by then. ``churned`` says for the
    past date whether the household has bought nothing since; for the latest it is null. Both
    dates come from one pass over the lines.
    """
    latest = latest_purchase_date(lines)
    past = latest and latest - dt.timedelta(days)

    def known_at(date: dt.date | None) -> Column:
        before = F.col("purchase") <= F.lit(date).cast("date")
        return F.struct(
            F.lit(date).cast("date").alias("as_of"),
            F.coalesce(F.sum(F.when(before, F.col("spend"))), F.lit(0)).cast("decimal(22,2)")
            .alias("total_spend"),
            F.count_if(before).alias("total_visits"),
            F.max(F.when(before, F.col("purchase"))).alias("last_purchase"))

    bought = lines.where("hshd_num is not null and purchase is not null")
    per_household = bought.groupBy("hshd_num").agg(
        F.array(known_at(past), known_at(latest)).alias("known"), F.max("purchase").alias("last"))
    stopped = (F.col("last") <= F.col("as_of")).cast("int")
    return (
        per_household.select("hshd_num", "last", F.inline("known")).where("total_visits > 0")
        .join(loyalty_flag(households), "hshd_num", "left")
        .select("as_of", "hshd_num", "total_spend", "total_visits",
                F.datediff("as_of", "last_purchase").alias("days_since_last_purchase"),
                "loyalty_flag", F.when(F.col("as_of") < F.lit(latest).cast("date"), stopped)
                .alias("churned"),
                (holdout_bucket(F.col("hshd_num")) < TEST_PERCENT).alias("is_test"))
    )


def forecast_churn(lines: DataFrame, households: DataFrame, days: int = FORECAST_DAYS
                   ) -> DataFrame:
    """Probability that a household buys nothing in the next ``days`` days.

    The forest learns from the past snapshot alone, where the outcome is known and no feature
    gives it away. It then scores the households of both snapshots.
    """
    checkpoint_root(lines.sparkSession)
    known = household_snapshots(lines, households, days)
    ready = model_ready(known).checkpoint()
    model = train_churn_model(ready.where("churned is not null and not is_test"))
    return model.probability(ready).select(*known.columns, "churn_prob")


def forecast_report(forecast: DataFrame) -> DataFrame:
    """Precision and recall of each class over the past test households."""
    tested = forecast.where("churned is not null and is_test").select(
        "churned", risk_flag(F.col("churn_prob")).alias("predicted"))
    classes = tested.sparkSession.range(2).select(F.col("id").cast("int").alias("churned"))
    predicted = tested.groupBy("predicted").agg(
        F.count(F.lit(1)).alias("predicted_households"),
        F.count_if(F.col("predicted") == F.col("churned")).alias("right"))
    actual = tested.groupBy("churned").agg(F.count(F.lit(1)).alias("households"))
    return (
        classes.join(actual, "churned", "left")
        .join(predicted.withColumnRenamed("predicted", "churned"), "churned", "left")
        .select("churned", F.coalesce("households", F.lit(0)).alias("households"),
                (F.col("right") / F.col("predicted_households")).alias("precision"),
                (F.coalesce("right", F.lit(0)) / F.col("households")).alias("recall"))
    )


# Reports over scored households: any DataFrame with hshd_num and churn_prob
# (plus total_spend and days_since_last_purchase where shown).

def churn_risk_flag(scores: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """hshd_num, churn_prob, churn_risk = 1 at or above the threshold."""
    return scores.select("hshd_num", "churn_prob",
                         risk_flag(F.col("churn_prob"), threshold).alias("churn_risk"))


def high_risk_households(scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """The at-risk table: probability strictly above the threshold, unrounded."""
    return scores.where(F.col("churn_prob") > threshold).select(
        "hshd_num", "total_spend", "days_since_last_purchase", "churn_prob"
    )


def risk_bands(scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Chart bands: probability rounded to 2 places, in the high or the low column."""
    p = F.round(F.col("churn_prob"), 2)
    return scores.select(
        "hshd_num",
        household_label("hshd_num").alias("label"),
        F.when(p > threshold, p).alias("high"),
        F.when(~(p > threshold), p).alias("low"),
    )


def churn_ranking(scores: DataFrame) -> DataFrame:
    """All scored households numbered by probability descending, then household."""
    order = [F.col("churn_prob").desc_nulls_last(), F.col("hshd_num").asc()]
    numbered = number_rows(
        scores.select("hshd_num", "total_spend", "days_since_last_purchase", "churn_prob"),
        order, "rank_pos",
    )
    return numbered.select("rank_pos", "hshd_num", "total_spend", "days_since_last_purchase",
                           "churn_prob")
