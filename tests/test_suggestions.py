"""Cross-selling, searches against sales, and forecast parts, checked by plain Python."""

import math

import pytest
from tillroll.plans import jobs


def test_lines_of_purchases_are_enriched_once(spark, sf0001, monkeypatch):
    built, build = [], jobs.catalog.enriched_orders
    monkeypatch.setattr(jobs.catalog, "enriched_orders", lambda *tables: built.append(tables) or build(*tables))
    got = jobs.cross_sell_recommendations(spark, sf0001)
    assert len(built) == 1 and got.columns == ["company", "category_name", "rank", "antecedents", "confidence", "lift"]
