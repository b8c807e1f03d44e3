"""Churn features, label, split and model invariants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import churn as ops
from cartwise.plans import churn as plans
from cartwise.sources import tables
from tests.conftest import assert_same_rows, duckdb_query

ORACLE_CASES = [
    (plans.household_features, plans.HOUSEHOLD_FEATURES_SQL),
    (plans.household_recency, plans.HOUSEHOLD_RECENCY_SQL),
    (plans.loyalty_flag, plans.LOYALTY_FLAG_SQL),
    (plans.loyalty_left_join, plans.LOYALTY_LEFT_JOIN_SQL),
    (plans.churn_label, plans.CHURN_LABEL_SQL),
    (plans.churn_features, plans.CHURN_FEATURES_SQL),
    (plans.transaction_cap, plans.TRANSACTION_CAP_SQL),
    (plans.churn_split, plans.CHURN_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root).toPandas(), duckdb_query(root, sql))


def _edge(spark):
    d = dt.date
    lines = spark.createDataFrame([
        (100, 1, d(2020, 4, 1), 10, Decimal("3.00"), 1, None, 14, 2020),
        (100, 1, d(2020, 4, 1), 11, Decimal("2.00"), 1, None, 14, 2020),
        (100, 1, d(2020, 4, 1), 20, Decimal("5.00"), 2, None, 14, 2020),
        (101, 2, d(2020, 1, 2), 10, Decimal("4.00"), 1, None, 1, 2020),
        (101, 2, d(2020, 1, 2), 20, Decimal("1.00"), 1, None, 1, 2020),
        (102, 3, d(2020, 1, 1), 30, Decimal("10.00"), 1, None, 1, 2020),
        (103, 9, d(2020, 4, 1), 10, Decimal("6.00"), 1, None, 14, 2020),
        (104, 1, d(2020, 3, 31), 99, Decimal("-1.00"), -1, None, 13, 2020),
        (105, 1, d(2020, 3, 31), 40, Decimal("7.00"), 1, None, 13, 2020),
        (106, 3, d(2020, 1, 1), 20, Decimal("2.00"), 1, None, 1, 2020),
        (107, 7, None, 20, None, 1, None, 1, 2020),
        (108, None, d(2020, 4, 5), 20, Decimal("1.00"), 1, None, 14, 2020),
    ], schemas.TRANSACTIONS)
    households = spark.createDataFrame(
        [(1, 1, None, None, None, None, None, None, None),
         (2, 0, None, None, None, None, None, None, None),
         (3, None, None, None, None, None, None, None, None),
         (4, 1, None, None, None, None, None, None, None),
         (7, 1, None, None, None, None, None, None, None)],
        schemas.HOUSEHOLDS)
    return lines, households


def test_edge_features(spark):
    lines, households = _edge(spark)
    rows = {r.hshd_num: r for r in ops.churn_features(lines, households).collect()}
    # The latest date (2020-04-05) comes from a row without a household.
    got = {k: (float(r.total_spend), r.total_visits, r.days_since_last_purchase, r.loyalty_flag,
               r.churned) for k, r in rows.items()}
    assert got == {
        1: (16.0, 5, 4, 1, 0),
        2: (5.0, 2, 94, 0, 1),
        3: (12.0, 2, 95, 0, 1),
        9: (6.0, 1, 4, None, 0),
        7: (0.0, 0, None, 1, 0),
    }


def test_label_boundary(spark):
    df = spark.createDataFrame([(1, 90), (2, 91), (3, None)], "h long, d int")
    out = {r.h: r.c for r in df.select("h", ops.churn_label(df.d).alias("c")).collect()}
    assert out == {1: 0, 2: 1, 3: 0}


def test_split_depends_only_on_household(spark, sf001):
    features = plans.churn_features(spark, sf001)
    a = ops.churn_split(features).toPandas().sort_values("hshd_num").reset_index(drop=True)
    b = ops.churn_split(features.repartition(5)).toPandas().sort_values("hshd_num").reset_index(drop=True)
    assert a.equals(b)
    share = a["is_test"].mean()
    assert 0.1 < share < 0.3


def test_holdout_and_scores_invariants(spark, sf001):
    features = plans.churn_features(spark, sf001).cache()
    holdout = ops.churn_holdout(features).toPandas()
    assert (holdout["predicted"] == holdout["churned"]).mean() >= 0.95
    scores = ops.churn_scores(features).toPandas()
    known = features.where("days_since_last_purchase IS NOT NULL").count()
    assert len(scores) == known == scores["hshd_num"].nunique()
    assert scores["churn_prob"].between(0, 1).all()
    assert ((scores["churn_prob"] >= 0.5).astype(int) == scores["churn_risk"]).all()
    assert (scores["churn_risk"] == scores["churned"]).mean() >= 0.95


def test_single_class_training_gives_constant(spark):
    rows = [(i, Decimal("1.00"), 1, 5, 1, 0) for i in range(1, 30)]
    features = spark.createDataFrame(
        rows, "hshd_num long, total_spend decimal(22,2), total_visits long, "
              "days_since_last_purchase int, loyalty_flag int, churned int")
    scores = ops.churn_scores(features).toPandas()
    assert set(scores["churn_prob"]) == {0.0}


def _scores(spark, probs):
    rows = [(i + 1, Decimal("1.00"), 100, p) for i, p in enumerate(probs)]
    return spark.createDataFrame(
        rows, "hshd_num long, total_spend decimal(22,2), days_since_last_purchase int, churn_prob double")


def test_thresholds(spark):
    scores = _scores(spark, [0.5, 0.75, 0.753, 0.76, 0.49])
    flags = {r.hshd_num: r.churn_risk for r in ops.churn_risk_flag(scores).collect()}
    assert flags == {1: 1, 2: 1, 3: 1, 4: 1, 5: 0}
    high = {r.hshd_num for r in ops.high_risk_households(scores).collect()}
    assert high == {3, 4}
    bands = {r.hshd_num: (r.label, r.high, r.low) for r in ops.risk_bands(scores).collect()}
    assert bands[3] == ("HH 3", None, 0.75)
    assert bands[4] == ("HH 4", 0.76, None)


def test_ranking_is_gapless(spark):
    scores = _scores(spark, [0.2, 0.9, 0.9, 0.1, 0.5])
    ranked = ops.churn_ranking(scores).orderBy("rank_pos").toPandas()
    assert list(ranked["rank_pos"]) == [1, 2, 3, 4, 5]
    assert list(ranked["hshd_num"]) == [2, 3, 5, 1, 4]


def test_saved_model_scores_like_the_fitted_one(spark, sf0001, scratch):
    from tests.conftest import assert_same_rows
    model = plans.train_and_save(spark, sf0001, f"{scratch}/model")
    loaded = ops.ChurnModel.load(spark, f"{scratch}/model")
    features = plans.churn_features(spark, sf0001)
    a = ops.churn_scores(features, model=model).toPandas()
    b = ops.churn_scores(features, model=loaded).toPandas()
    assert_same_rows(a, b)


def test_forecast_uses_only_what_was_known(spark, sf001, scratch):
    lines, households = tables.purchase_lines(spark, sf001), tables.households(spark, sf001)
    found = plans.run_forecast_job(spark, sf001, f"{scratch}/forecast").toPandas()
    latest = ops.latest_purchase_date(lines)
    past = latest - dt.timedelta(91)
    assert set(found.as_of) == {past, latest} and not found.duplicated(["as_of", "hshd_num"]).any()
    assert found.churn_prob.between(0, 1).all()
    early = lines.where(F.col("purchase") <= F.lit(past))
    want = ops.churn_features(early, households).where("days_since_last_purchase is not null")
    bought = {r.hshd_num for r in lines.where(F.col("purchase") > F.lit(past)).collect()}
    columns = ["hshd_num", "total_visits", "days_since_last_purchase", "loyalty_flag"]
    before = found[found.as_of == past]
    assert_same_rows(before[columns], want.select(columns).toPandas())
    assert (before.churned == [int(h not in bought) for h in before.hshd_num]).all()
    assert found[found.as_of == latest].churned.isna().all()
    tested = before[before.is_test]
    means = tested.groupby("churned").churn_prob.mean()
    assert means[1] > means[0]
    report = spark.read.csv(f"{scratch}/forecast-report", header=True, inferSchema=True).toPandas()
    predicted = tested.churn_prob >= 0.5
    for row in report.itertuples():
        own, said = tested.churned == row.churned, predicted == bool(row.churned)
        assert row.households == own.sum() and row.recall == (own & said).sum() / own.sum()
        assert not said.any() or row.precision == (own & said).sum() / said.sum()
    stored = spark.read.csv(f"{scratch}/forecast", header=True)
    assert stored.columns == list(found.columns) and stored.count() == len(found)


def test_forecast_of_nothing_is_empty(spark, sf0001):
    lines = tables.purchase_lines(spark, sf0001).limit(0)
    assert ops.forecast_churn(lines, tables.households(spark, sf0001)).collect() == []
