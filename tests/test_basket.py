"""Basket associations: presence table, support, targets and least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cartwise import schemas
from cartwise.operators import basket as ops
from cartwise.plans import basket as plans
from cartwise.sources import tables
from tests.conftest import assert_same_rows, duckdb_query

ORACLE_CASES = [
    (plans.basket_commodity_counts, plans.BASKET_COMMODITY_COUNTS_SQL),
    (plans.basket_matrix, plans.BASKET_MATRIX_SQL),
    (plans.commodity_support, plans.COMMODITY_SUPPORT_SQL),
    (plans.top_commodities, plans.TOP_COMMODITIES_SQL),
    (plans.basket_size_distribution, plans.BASKET_SIZE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root).toPandas(), duckdb_query(root, sql))


def _dense_coefficients(matrix_pdf, targets):
    """Brute force: build the 0/1 matrix and solve centred least squares."""
    baskets = sorted(matrix_pdf["basket_num"].unique())
    labels = sorted(matrix_pdf["commodity"].unique())
    row = {b: i for i, b in enumerate(baskets)}
    col = {c: j for j, c in enumerate(labels)}
    x = np.zeros((len(baskets), len(labels)))
    for b, c in matrix_pdf.itertuples(index=False):
        x[row[b], col[c]] = 1.0
    out = {}
    for t in targets:
        others = [c for c in labels if c != t]
        xo = x[:, [col[c] for c in others]]
        y = x[:, col[t]]
        beta = np.linalg.lstsq(xo - xo.mean(axis=0), y - y.mean(), rcond=None)[0]
        out.update({(t, c): b for c, b in zip(others, beta)})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regression_equals_dense_least_squares(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    matrix = plans.basket_matrix(spark, root).toPandas()
    targets = [r.commodity for r in plans.top_commodities(spark, root).orderBy("target_rank").collect()]
    expected = _dense_coefficients(matrix, targets)
    got = {(r.target_commodity, r.predictor): r.coefficient
           for r in plans.basket_regression(spark, root).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert abs(got[key] - value) <= max(1e-9, 1e-6 * abs(value)), key


def _edge(spark):
    import datetime as dt
    from decimal import Decimal
    d = dt.date(2020, 4, 1)
    lines = spark.createDataFrame([
        (100, 1, d, 10, Decimal("3.00"), 1, "EAST", 14, 2020),
        (100, 1, d, 11, Decimal("2.00"), 1, "EAST", 14, 2020),
        (100, 1, d, 20, Decimal("5.00"), 2, "EAST", 14, 2020),
        (101, 2, d, 10, Decimal("4.00"), 1, "EAST", 1, 2020),
        (101, 2, d, 20, Decimal("1.00"), 1, "EAST", 1, 2020),
        (102, 3, d, 30, Decimal("10.00"), 1, "EAST", 1, 2020),
        (103, 9, d, 10, Decimal("6.00"), 1, "EAST", 14, 2020),
        (104, 1, d, 99, Decimal("-1.00"), -1, "EAST", 13, 2020),
        (105, 1, d, 40, Decimal("7.00"), 1, "EAST", 13, 2020),
        (106, 3, d, 20, Decimal("2.00"), 1, "EAST", 1, 2020),
        (None, 3, d, 20, Decimal("2.00"), 1, "EAST", 1, 2020),
    ], schemas.TRANSACTIONS)
    products = spark.createDataFrame([
        (10, "FOOD", "DAIRY", None, None),
        (11, "FOOD", "DAIRY  ", None, None),
        (20, "FOOD", "PRODUCE", None, None),
        (30, "NON-FOOD", "TOYS", None, None),
        (40, "PHARMA", None, None, None),
        (50, "FOOD", "\tDairy", None, None),
    ], schemas.PRODUCTS)
    return lines, products


def test_edge_presence_and_coefficients(spark):
    lines, products = _edge(spark)
    support = {r.commodity: r.baskets for r in ops.commodity_support(lines, products).collect()}
    assert support == {"DAIRY": 3, "PRODUCE": 3, "TOYS": 1}
    assert ops.basket_matrix(lines, products).count() == 7
    coef = {(r.target_commodity, r.predictor): r.coefficient
            for r in ops.regression_coefficients(lines, products).collect()}
    assert coef[("DAIRY", "PRODUCE")] == pytest.approx(-1 / 3)
    assert coef[("DAIRY", "TOYS")] == pytest.approx(-1)


def test_trimming_merges_padding_not_case(spark):
    _, products = _edge(spark)
    labels = ops.commodity_vocabulary(products)
    assert labels == ["DAIRY", "Dairy", "PRODUCE", "TOYS"]


def test_pair_dedupe_keeps_larger_absolute(spark):
    rows = [(1, "A", 1, "B", 0.2), (2, "B", 1, "A", -0.3), (1, "A", 2, "C", 0.1)]
    predictors = spark.createDataFrame(
        rows, "target_rank int, target_commodity string, pred_rank int, predictor string, coefficient double")
    out = {(r.target_commodity, r.predictor) for r in ops.dedupe_association_pairs(predictors).collect()}
    assert out == {("B", "A"), ("A", "C")}


def test_pair_dedupe_tie_goes_to_lower_target_rank(spark):
    rows = [(2, "B", 1, "A", 0.25), (1, "A", 1, "B", -0.25)]
    predictors = spark.createDataFrame(
        rows, "target_rank int, target_commodity string, pred_rank int, predictor string, coefficient double")
    out = [(r.target_commodity, r.predictor) for r in ops.dedupe_association_pairs(predictors).collect()]
    assert out == [("A", "B")]


def test_result_file_round_trip(spark, sf001, scratch):
    path = f"{scratch}/assoc"
    first = plans.run_basket_job(spark, sf001, path).toPandas()
    again = plans.run_basket_job(spark, sf001, path).toPandas()
    assert len(first) == 30
    assert_same_rows(first, again)
    expected = plans.commodity_associations(spark, sf001).toPandas()
    assert_same_rows(first, expected, rel=0)
    header = open(next(p for p in __import__("glob").glob(f"{path}/part-*.csv"))).readline()
    assert header.strip() == "target_commodity,predictor,coefficient"


def test_result_independent_of_basket_order(spark, sf001):
    lines = tables.purchase_lines(spark, sf001)
    products = tables.products(spark, sf001)
    a = ops.regression_coefficients(lines, products).toPandas()
    b = ops.regression_coefficients(lines.repartition(7, "product_num"), products).toPandas()
    assert_same_rows(a, b, rel=1e-9)


def test_association_chart_labels(spark):
    top = spark.createDataFrame([(1, "DAIRY", "MILK", 0.14505074)],
                                "rank int, target_commodity string, predictor string, coefficient double")
    row = ops.association_chart(top).first()
    assert (row.label, row.coefficient_text) == ("MILK → DAIRY", "0.145")


def test_more_labels_than_a_block_holds(spark):
    rng = np.random.default_rng(2)
    baskets = [np.unique(rng.integers(0, 40, 6)) for _ in range(50)]
    frame = pd.DataFrame({"items": [b.tolist() for b in baskets]})
    parts = pd.concat(ops._partial_counts(size=7, held=3, chunk_rows=9)(iter([frame])))
    totals = parts.groupby(["i", "j"]).n.sum()
    presence = np.zeros((50, 40), int)
    for row, labels in zip(presence, baskets):
        row[labels] = 1
    together = np.triu(presence.T @ presence)
    want = {(i, j): together[i, j] for i, j in zip(*np.nonzero(together))} | {(-1, -1): 50}
    assert totals.to_dict() == want


def test_thousands_of_labels(spark):
    products = spark.range(3500).selectExpr("id AS product_num", "concat('C', id) AS commodity")
    lines = spark.range(600).selectExpr("id % 90 AS basket_num", "id % 41 * 80 AS product_num")
    found = ops.regression_coefficients(lines, products)
    assert found.select("predictor").distinct().count() == 41
