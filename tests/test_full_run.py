"""The whole-analysis run: one table per result, atomic outputs, restartable."""

from pathlib import Path

import pytest

from tillroll.plans import full_run, jobs

SOME = ["line_items", "daily_sales", "kpi_summary", "search_gap", "forecast_input"]


def _tables(out_dir):
    return sorted(p.name for p in Path(out_dir).iterdir() if not p.name.startswith("_"))


def _rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def test_report_counts_equal_each_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    report = {r["output"]: r["row_count"] for r in
              full_run.full_analysis_run(spark, sf0001, out, outputs=SOME).collect()}
    assert sorted(report) == sorted(SOME) == _tables(out)
    for name in SOME:
        assert report[name] == getattr(jobs, name)(spark, sf0001).count()
    assert not list(Path(out, "_staging").glob("*"))


def test_no_forecasting_when_disabled(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    names = [r["output"] for r in full_run.full_analysis_run(
        spark, sf0001, out, with_forecast=False, outputs=SOME).collect()]
    assert "forecast_input" not in names and "forecast_input" not in _tables(out)
    assert set(full_run.output_names(False)).isdisjoint(full_run.FORECAST_OUTPUTS)
    must = ["line_items", "daily_sales", "monthly_sales", "customer_rfm_segments",
            "at_risk_customers", "category_dashboard", "search_gap", "association_rules",
            "customer_clusters", "kpi_summary"]
    assert set(must) <= set(full_run.output_names(False))
    assert "forecast_model_comparison" in full_run.output_names(True)


def test_stopped_run_leaves_whole_tables_and_restart_matches(spark, sf0001, tmp_path):
    clean = str(tmp_path / "clean")
    full_run.full_analysis_run(spark, sf0001, clean, outputs=SOME)

    def stops_at_kpi(name):
        if name == "kpi_summary":
            def stop(spark, data_dir):
                raise KeyboardInterrupt("stopped")
            return stop
        return getattr(jobs, name)

    out = str(tmp_path / "out")
    with pytest.raises(KeyboardInterrupt):
        full_run.full_analysis_run(spark, sf0001, out, outputs=SOME, job=stops_at_kpi)
    assert _tables(out) == ["daily_sales", "line_items"]
    for name in _tables(out):
        assert _rows(spark, f"{out}/{name}") == _rows(spark, f"{clean}/{name}")

    full_run.full_analysis_run(spark, sf0001, out, outputs=SOME)
    assert _tables(out) == _tables(clean)
    for name in SOME:
        assert _rows(spark, f"{out}/{name}") == _rows(spark, f"{clean}/{name}")


def test_shared_results_are_computed_once_and_leave_nothing_behind(spark, sf0001, tmp_path, monkeypatch):
    cleaned, clean = [], jobs.lines.line_items
    monkeypatch.setattr(jobs.lines, "line_items", lambda raw: cleaned.append(raw) or clean(raw))
    names = ["monthly_sales", "geographic_sales", "churn_summary"]
    report = full_run.full_analysis_run(spark, sf0001, str(tmp_path / "tables"), outputs=names)
    assert len(cleaned) == 1
    assert {r["output"]: r["row_count"] for r in report.collect()} == {name: getattr(jobs, name)(spark, sf0001).count() for name in names}
    assert not list((tmp_path / "tables" / "_staging").glob("*"))
