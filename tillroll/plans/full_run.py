"""Run the whole order analysis in one job and write every result table.

:func:`full_analysis_run` computes each result of :mod:`tillroll.plans.jobs`
with its default parameters and writes it as its own Parquet table,
``<out_dir>/<name>``; an earlier version moves to ``<out_dir>/_earlier``.  It returns one row per
table written: the table name and its row count, read back from the table.

Outputs are published atomically: all results are written in full to a staging
folder that this run creates under ``<out_dir>/_staging``, and only then
moved into place with one directory rename each.  A run stopped at any point
leaves each output either absent or complete; starting it again recomputes
every output and ends with the same tables as an uninterrupted run.

Results build on each other: what several results need is written once and read
by all, so the lines are cleaned, the search phrases matched and the item sets
mined once a run.  The five clustering results share one set of k-means fits.
Most results are small and leave cores idle, so :data:`AT_ONCE` are computed at
the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.settings import Settings, Shop, read_settings
from tillroll.session import work_dir
from tillroll.sources.tables import CSV_OPTIONS

# Results that are computed at the same time.
AT_ONCE = 8

# Results written by every run, in the order they are begun.
ANALYSIS_OUTPUTS = [
    "paid_at_parse", "order_ingest_validation", "line_items", "order_filled_lines", "rejected_lines",
    "company_name_merge", "line_items_by_canonical_company", "products_with_margins",
    "enriched_orders", "duplicate_keys", "table_profile", "data_span_months",
    "daily_sales", "monthly_sales", "weekly_sales", "hourly_distribution",
    "day_of_week_sales", "calendar_month_sales", "daily_total_avg", "monthly_mean_sale",
    "monthly_units", "units_by_timestamp", "discount_impact", "geographic_sales",
    "top_customers_by_revenue", "customer_type_breakdown", "transaction_rates", "unit_rates",
    "monthly_sku_company_counts", "top_skus_per_customer", "top_sku_per_customer",
    "customer_rfm", "customer_rfm_segments", "rfm_distribution", "segment_counts",
    "segment_summary", "at_risk_customers", "churn_summary", "churn_status_counts",
    "top_products_by_revenue", "category_profitability", "rollup_medians",
    "profitability_matrix", "category_dashboard", "sku_price_performance",
    "category_profit_by_sku_totals", "units_by_type_sku_category",
    "lines_by_month_type_category", "sale_averages", "monthly_diff", "seasonal_decomposition",
    "sales_trend", "kpi_summary", "top_searches", "ranked_searches", "search_gap", "unmet_demand", "search_to_sales_by_category",
    "basket_stats", "rule_mining_status", "frequent_itemsets", "association_rules", "item_cooccurrence",
    "product_bundles", "cross_sell_recommendations", "executive_findings", "cluster_selection", "customer_clusters",
    "cluster_profiles", "segment_sizes", "segment_recommendations",
]

# Forecasting results, written only when forecasting is enabled.
FORECAST_OUTPUTS = [
    "lag_features", "scaled_lag_features", "lag_regression", "one_step_forecast",
    "last_n_actuals", "forecast_input", "forecast_split", "forecast_split_sizes", "trend_seasonal_forecast", "forecast_components",
    "seasonal_ar_forecast", "yearly_grid_forecast", "forecast_accuracy",
    "forecast_model_comparison",
]


# Results that people open in spreadsheets.
SPREADSHEET_OUTPUTS = [
    "top_customers_by_revenue", "customer_type_breakdown", "top_skus_per_customer", "transaction_rates", "unit_rates",
    "customer_rfm_segments", "top_products_by_revenue", "category_profitability", "profitability_matrix",
    "category_dashboard", "monthly_sales", "weekly_sales", "hourly_distribution", "day_of_week_sales",
    "geographic_sales", "discount_impact", "top_searches", "search_gap", "unmet_demand", "association_rules",
    "at_risk_customers", "cluster_profiles", "customer_clusters", "segment_recommendations",
    "trend_seasonal_forecast", "seasonal_ar_forecast", "forecast_model_comparison",
]

# The job that gives all rows of a result that is otherwise cut to its top.
WHOLE_RANKINGS = {"top_customers_by_revenue": "ranked_customers", "top_products_by_revenue": "ranked_products",
                  "top_searches": "ranked_searches"}


def output_names(with_forecast: bool = True) -> list[str]:
    """Names of the tables a run writes."""
    return ANALYSIS_OUTPUTS + (FORECAST_OUTPUTS if with_forecast else [])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish(spark: SparkSession, staging: str, target: str, earlier: str) -> None:
    """Move the table written in full to ``staging`` onto ``target``.

    An earlier version of ``target`` is moved to ``earlier`` just before, so a
    reader sees the old table, no table, or the new table, never a part.
    """
    fs, src = _hadoop_path(spark, staging)
    _, dst = _hadoop_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst):
        _, old = _hadoop_path(spark, earlier)
        fs.mkdirs(old.getParent())
        if not fs.rename(dst, old):
            raise OSError(f"could not move {target} to {earlier}")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {target}")


def _at_once(spark: SparkSession, names: Sequence[str], write: Callable[[str], Any]) -> dict[str, Future]:
    """Call ``write`` for the names, several at the same time; after a failure no other begins."""
    pool = ThreadPoolExecutor(AT_ONCE)
    try:
        begun = {name: pool.submit(inheritable_thread_target(spark)(write), name) for name in names}
        wait(begun.values(), return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return begun


def _remove_staging(spark: SparkSession, staging: str) -> None:
    fs, path = _hadoop_path(spark, staging)
    if fs.exists(path):
        fs.delete(path, True)


def full_analysis_run(spark: SparkSession, data_dir: str, out_dir: str,
                      with_forecast: bool = True,
                      outputs: Sequence[str] | None = None,
                      job: Callable[[str], Callable[[SparkSession, str], DataFrame]] | None = None,
                      settings: Settings = Settings()) -> DataFrame:
    """Write every result table under ``out_dir``; return (output, row_count).

    ``outputs`` narrows the run to some of :func:`output_names` (forecasting
    names are still dropped when ``with_forecast`` is false); ``job`` maps a
    name to its job function and defaults to the functions of
    :mod:`tillroll.plans.jobs`.  ``settings`` reach every result that uses them.
    """
    wanted = output_names(with_forecast)
    names = [n for n in (outputs or wanted) if n in wanted]
    find = job or (lambda name: getattr(jobs, name))
    out = out_dir.rstrip("/")
    run = uuid.uuid4().hex
    staging = f"{out}/_staging/{run}"

    shop = Shop(data_dir, settings, f"{staging}/_shared")

    def write(name: str) -> str:
        result = find(name)(spark, shop)
        if job is None and name in shop.written:
            return shop.written[name]
        result.write.parquet(f"{staging}/{name}")
        return f"{staging}/{name}"

    try:
        # In this order, so a failed run leaves the results before the failed one.
        for name, folder in _at_once(spark, names, write).items():
            publish(spark, folder.result(), f"{out}/{name}", f"{out}/_earlier/{run}/{name}")
    finally:
        _remove_staging(spark, staging)

    report = spark.createDataFrame([], "output string, row_count bigint")
    for name in names:
        counted = (spark.read.parquet(f"{out}/{name}")
                   .agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("output"), "row_count"))
        report = report.unionByName(counted)
    return report


# Results of a run with a settings file.
CONFIGURED_OUTPUTS = [
    "top_customers_by_revenue", "top_products_by_revenue", "top_searches", "segment_counts", "unmet_demand",
    "cluster_selection", "association_rules", "at_risk_customers", "churn_summary", "trend_seasonal_forecast",
]


def configured_analysis_run(spark: SparkSession, data_dir: str, settings_path: str, out_dir: str,
                            outputs: Sequence[str] = tuple(CONFIGURED_OUTPUTS)) -> DataFrame:
    """Run the analysis with the user's settings file; return (output, row_count).

    The file is read and checked first, so one that is wrong writes nothing.
    """
    return full_analysis_run(spark, data_dir, out_dir, outputs=outputs, settings=read_settings(spark, settings_path))


def export_results_csv(spark: SparkSession, data_dir: str, out_dir: str,
                       outputs: Sequence[str] = tuple(SPREADSHEET_OUTPUTS)) -> DataFrame:
    """Write results as CSV folders under ``out_dir``; return (output, header, row_count).

    Rankings are written whole, not only their top rows.  Earlier versions move
    to ``<out_dir>/_earlier``.
    """
    out, run = out_dir.rstrip("/"), uuid.uuid4().hex
    staging = f"{out}/_staging/{run}"
    shop = Shop(data_dir, shared=f"{staging}/_shared")

    def write(name: str) -> list[str]:
        result = getattr(jobs, WHOLE_RANKINGS.get(name, name))(spark, shop)
        result.write.options(**CSV_OPTIONS).csv(f"{staging}/{name}")
        return result.columns

    report = spark.createDataFrame([], "output string, header string, row_count bigint")
    try:
        for name, written in _at_once(spark, outputs, write).items():
            columns = written.result()
            publish(spark, f"{staging}/{name}", f"{out}/{name}", f"{out}/_earlier/{run}/{name}")
            text = ", ".join(f"`{c}` string" for c in columns)
            rows = spark.read.options(**CSV_OPTIONS, multiLine="true").schema(text).csv(f"{out}/{name}")
            report = report.unionByName(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("output"), F.lit(",".join(columns)).alias("header"), "row_count"))
    finally:
        _remove_staging(spark, staging)
    return report


def results_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results for spreadsheets into a fresh folder under the checkpoint folder."""
    return export_results_csv(spark, data_dir, work_dir(spark, "results-csv"))


def full_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis into a fresh folder under the checkpoint folder."""
    return full_analysis_run(spark, data_dir, work_dir(spark, "full-analysis"))
