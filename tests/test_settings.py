"""Settings files, and runs whose results build on tables written before."""

import pytest

from tillroll.plans import full_run, jobs
from tillroll.plans.settings import Settings, SettingsError, Shop, settings_from


def test_what_a_file_leaves_out_keeps_its_default():
    assert settings_from(None) == settings_from({"analysis": None, "plot": {"dpi": 1}}) == Settings()
    got = settings_from({"analysis": {"rfm_segments": 5, "fuzzy_match_threshold": 85}, "ml": {"basket": {"use_categories": False}, "churn": {"recency_multiplier": 3}}})
    assert got == Settings(rfm_segments=5, fuzzy_match_threshold=85, use_categories=False, recency_multiplier=3) and got.basket_item == "sku"


@pytest.mark.parametrize("content", [{"analysis": {"top_customers": 3}}, {"ml": {"min_support": 0.1}}, {"ml": {"trees": {}}}, {"more": {}}, {"analysis": 3},
                                     {"analysis": {"rfm_segments": "four"}}, {"analysis": {"rfm_segments": True}}, {"ml": {"basket": {"use_categories": 1}}}])
def test_unknown_names_and_wrong_values_are_refused(content):
    with pytest.raises(SettingsError):
        settings_from(content)


def test_wrong_file_writes_nothing(spark, sf0001, tmp_path):
    (tmp_path / "s.json").write_text('{"analysis": {"top_n": 3}}')
    with pytest.raises(SettingsError):
        full_run.configured_analysis_run(spark, sf0001, str(tmp_path / "s.json"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_settings_reach_results_through_their_inputs(spark, sf0001, tmp_path):
    (tmp_path / "s.json").write_text('{"analysis": {"top_n_customers": 4, "rfm_segments": 3, "fuzzy_match_threshold": 95}, "ml": {"churn": {"recency_multiplier": 0.5}}}')
    names = ["line_items", "customer_rfm", "top_customers_by_revenue", "segment_counts", "search_gap", "unmet_demand", "at_risk_customers", "churn_summary"]
    out = str(tmp_path / "out")
    report = {r["output"]: r["row_count"] for r in full_run.configured_analysis_run(spark, sf0001, str(tmp_path / "s.json"), out, names).collect()}
    shop = Shop(sf0001, Settings(top_n_customers=4, rfm_segments=3, fuzzy_match_threshold=95, recency_multiplier=0.5))
    for name in names[2:]:
        want = _rows(getattr(jobs, name)(spark, shop))
        assert _rows(spark.read.parquet(f"{out}/{name}")) == want and report[name] == len(want)
    assert report["top_customers_by_revenue"] == 4
    assert report["unmet_demand"] > jobs.unmet_demand(spark, sf0001).count()
    assert report["at_risk_customers"] > jobs.at_risk_customers(spark, sf0001).count()


def test_written_results_are_read_not_computed(spark, sf0001, tmp_path):
    shop = Shop(str(tmp_path / "no such folder"))
    for name in ("customer_rfm", "forecast_accuracy"):
        getattr(jobs, name)(spark, sf0001).write.parquet(str(tmp_path / name))
        shop.written[name] = str(tmp_path / name)
    assert _rows(jobs.churn_summary(spark, shop)) == _rows(jobs.churn_summary(spark, sf0001))
    assert {r["model"] for r in jobs.forecast_model_comparison(spark, shop).collect()} == {"trend_seasonal", "seasonal_ar"}
