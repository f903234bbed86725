"""A made-up shop of six paid orders, with results worked out by hand."""

import datetime as dt

import pytest

from tillroll.operators import customers, rollups
from tillroll.sources import catalog, lines
from tillroll.sources.tables import ORDER_LINES_SCHEMA

ORDERS = [
    ("#1", "Acme", "Law", "S1", 2, 10.0, "2021-01-04 09:15:00", "AL", 0.0),
    ("#1", "Acme", "Law", "S2", 1, 5.0, "2021-01-04 09:15:00", "AL", 0.0),
    ("#2", "Beta", "Edu", "S1", 1, 10.0, "2021-01-04 23:30:00", "TN", 1.5),
    ("#3", "Acme", "Law", "S3", 4, 2.5, "2021-01-10 14:00:00", "AL", None),
    ("#4", "Core", "Law", "S2", 3, 5.0, "2021-03-02 09:05:00", None, 0.0),
    ("#4", "Core", "Law", "S3", 2, 2.5, "2021-03-02 09:05:00", None, 0.0),
    ("#5", None, "Edu", "S1", 1, 10.0, "2021-03-03 08:00:00", "GA", 2.0),
    ("#6", "Dune", "Edu", "S4", 1, 7.0, "2021-03-05 10:00:00", "GA", 0.0),
    ("#7", "Beta", "Edu", "S2", None, 5.0, "2021-03-06 10:00:00", "TN", 0.0),
]


@pytest.fixture(scope="module")
def sales(spark):
    names = ["order_name", "company", "customer_type", "lineitem_sku", "lineitem_quantity", "lineitem_price", "paid_at",
             "shipping_province", "discount_amount"]
    rows = [{"line_id": i, **dict(zip(names, order))} for i, order in enumerate(ORDERS)]
    raw = spark.createDataFrame([tuple(r.get(c) for c in ORDER_LINES_SCHEMA.names) for r in rows], ORDER_LINES_SCHEMA)
    return lines.line_items(raw).persist()


@pytest.fixture(scope="module")
def enriched(spark, sales):
    rows = [("S1", "Tape"), ("S2", "Tape"), ("S2", "Pens"), ("S3", "Pens"), ("S4", "Misc")]
    goods = spark.createDataFrame([(s, f"item {i}", c, 1.0) for i, (s, c) in enumerate(rows)],
                                  "sku string, product_name string, category_name string, list_price double")
    margins = spark.createDataFrame([("Tape", 0.4), ("Pens", 0.2)], "category string, profit_margin double")
    return catalog.enriched_orders(sales, catalog.products_with_margins(goods, margins)).persist()


def table(df, key, *columns):
    return {r[key]: tuple(pytest.approx(r[c], abs=1e-3) if isinstance(r[c], float) else r[c] for c in columns) for r in df.collect()}


def test_sales(sales):
    assert sales.count() == 8
    assert rollups.data_span_months(sales).first()["months"] == 2
    assert table(rollups.daily_sales(sales), "date", "sales", "orders", "units") == {
        dt.date(2021, 1, 4): (35, 2, 4), dt.date(2021, 1, 10): (10, 1, 4), dt.date(2021, 3, 2): (20, 1, 5),
        dt.date(2021, 3, 3): (10, 1, 1), dt.date(2021, 3, 5): (7, 1, 1)}
    assert table(rollups.geographic_sales(sales), "shipping_province", "sales") == {"AL": (35,), "GA": (17,), "TN": (10,)}
    assert sorted(r["sales"] for r in rollups.monthly_sales(rollups.daily_sales(sales)).collect()) == [0, 37, 45]


def test_customers(sales):
    assert table(customers.top_customers_by_revenue(sales), "company", "sales") == {
        "Acme": (35,), "Core": (20,), "Beta": (10,), "Dune": (7,)}
    assert table(customers.top_customers_by_revenue(sales, top_n=None), "company", "sales") == {
        "Acme": (35,), "Core": (20,), "Beta": (10,), "Dune": (7,)}
    rfm = customers.customer_rfm(sales)
    scores = ("recency_score", "frequency_score", "monetary_score", "segment")
    assert table(customers.customer_rfm_segments(rfm), "company", *scores) == {
        "Acme": (3, 1, 1, "Recent"), "Beta": (4, 2, 3, "Recent"), "Core": (2, 3, 2, "Frequent (At Risk)"),
        "Dune": (1, 4, 4, "Frequent (At Risk)")}
    assert table(customers.customer_rfm_segments(rfm, order="best_high"), "company", *scores) == {
        "Acme": (2, 4, 4, "Frequent (At Risk)"), "Beta": (1, 3, 2, "Frequent (At Risk)"), "Core": (3, 2, 3, "Recent"),
        "Dune": (4, 1, 1, "Recent")}
    assert {r["company"] for r in customers.at_risk_customers(rfm).collect()} == {"Acme", "Beta", "Core"}
