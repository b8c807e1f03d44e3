"""Reports on stored model results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import basket as basket_ops
from cartwise.operators import churn as churn_ops
from cartwise.plans import basket, churn, models, reports
from tests.conftest import assert_same_rows


def _no_fit(*args, **kwargs):
    pytest.fail("a stored result must not be fitted again")


def test_at_risk_report_reads_the_stored_list(spark, sf0001, monkeypatch):
    churn.churn_job(spark, sf0001)
    monkeypatch.setattr(churn_ops, "fit_on_training_split", _no_fit)
    report = reports.at_risk_report(spark, sf0001).toPandas().sort_values("rank_pos")
    assert list(report.rank_pos) == list(range(1, len(report) + 1))
    assert (report.high_risk == (report.churn_prob > 0.75)).all()
    assert report.churn_prob.is_monotonic_decreasing
    scored = churn.churn_features(spark, sf0001).where("days_since_last_purchase is not null")
    assert set(report.hshd_num) == {row.hshd_num for row in scored.collect()}
    assert_same_rows(reports.at_risk_report(spark, sf0001).toPandas(), report)


def test_association_report_reads_the_stored_pairs(spark, sf0001, monkeypatch):
    top = basket.top_associations(spark, sf0001).toPandas()
    first = reports.association_report(spark, sf0001).toPandas()
    monkeypatch.setattr(basket_ops, "regression_coefficients", _no_fit)
    report = reports.association_report(spark, sf0001).toPandas()
    assert_same_rows(report, first)
    assert_same_rows(report[report["rank"] <= 10], top)
    pairs = {frozenset(pair) for pair in zip(report.target_commodity, report.predictor)}
    assert len(pairs) == len(report) > 10


def test_reports_show_what_a_refresh_stored(spark, sf0001, monkeypatch):
    before = {r.result: r.rows for r in models.model_refresh(spark, sf0001).collect()}
    monkeypatch.setattr(churn_ops, "fit_on_training_split", _no_fit)
    assert reports.at_risk_report(spark, sf0001).count() == before["at_risk_customers"]
    monkeypatch.undo()
    # A refresh with another result, made up for the test: the high-risk list turns round.
    changed = churn_ops.churn_scores(churn.churn_features(spark, sf0001)).withColumn(
        "churn_prob", 1 - F.col("churn_prob"))
    monkeypatch.setattr(churn_ops, "churn_scores", lambda *args, **kwargs: changed)
    models.model_refresh(spark, sf0001)
    found = reports.at_risk_report(spark, sf0001).toPandas()
    assert_same_rows(found[["hshd_num", "churn_prob"]],
                     changed.select("hshd_num", "churn_prob").toPandas())
