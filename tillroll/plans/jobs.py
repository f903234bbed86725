"""One job per result table: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``
(``order_lines``, ``products``, ``categories``, ``search_terms``).  Each job
reads what it needs and composes the operators.  A
:class:`~tillroll.plans.settings.Shop` in place of the plain folder brings other
parameters than the defaults; nothing is collected to the driver except small scalars that a
model fit needs.  Callers write the returned DataFrame or inspect it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import basket
from tillroll.operators import clusters
from tillroll.operators import companies
from tillroll.operators import customers as cust
from tillroll.operators import demand
from tillroll.operators import drivers
from tillroll.operators import forecast as fc
from tillroll.operators import kpi
from tillroll.operators import legacy
from tillroll.operators import repurchase
from tillroll.operators import search
from tillroll.operators import products as prod
from tillroll.operators import rollups as roll
from tillroll.operators import timeseries as ts
from tillroll.plans.settings import Shop, kept_as, settings_of
from tillroll.session import ensure_utc, stored, work_dir
from tillroll.sources import catalog, lines, paid_at
from tillroll.sources.tables import read_table


@kept_as("line_items")
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lines.line_items(read_table(spark, data_dir, "order_lines"))


@kept_as("payment_span")
def _times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last payment time of the sale lines; copies of a line stay in, so no line is shuffled."""
    ensure_utc(spark)
    ends = lines.kept_lines(read_table(spark, data_dir, "order_lines")).agg(F.array(F.min("paid_at"), F.max("paid_at")).alias("ends"))
    return ends.select(F.explode(F.array_compact("ends")).alias("paid_at"))


def _latest(spark: SparkSession, data_dir: str) -> Column:
    return _times(spark, data_dir).agg(F.max("paid_at")).scalar()


@kept_as("products_with_margins")
def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.products_with_margins(read_table(spark, data_dir, "products"),
                                         read_table(spark, data_dir, "categories"))


@kept_as("enriched_orders")
def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.enriched_orders(_lines(spark, data_dir), _catalog(spark, data_dir))


@kept_as("customer_rfm")
def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_rfm(_lines(spark, data_dir), _times(spark, data_dir))


@kept_as("customer_rfm_segments")
def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_rfm_segments(_rfm(spark, data_dir), settings_of(data_dir).rfm_segments)


@kept_as("daily_sales")
def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.daily_sales(_lines(spark, data_dir))


@kept_as("monthly_sales")
def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.monthly_sales(_daily(spark, data_dir))


@kept_as("lag_features")
def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.lag_features(ts.monthly_diff(roll.monthly_units(_lines(spark, data_dir))))


@kept_as("category_profitability")
def _profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.category_profitability(_enriched(spark, data_dir))


def _with_purchases(spark: SparkSession, data_dir: str) -> Shop:
    """The shop with its enriched lines written once, in the columns that baskets and purchases need."""
    if isinstance(data_dir, Shop) and (data_dir.shared or "enriched_orders" in data_dir.written):
        return data_dir
    shop = Shop(data_dir, settings_of(data_dir))
    shop.written |= data_dir.written if isinstance(data_dir, Shop) else {}
    shop.written["enriched_orders"] = work_dir(spark, "purchases")
    _enriched(spark, data_dir).select("order_name", "company", "category_name", "sku").write.parquet(shop.written["enriched_orders"])
    return shop


# Ingest and preparation

def paid_at_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return paid_at.paid_at_parse(read_table(spark, data_dir, "order_lines"))


def order_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lines.order_ingest_validation(read_table(spark, data_dir, "order_lines"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lines.rejected_lines(read_table(spark, data_dir, "order_lines"))


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)


def order_filled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines, with order-level fields filled from other lines of the order."""
    ensure_utc(spark)
    return lines.order_filled_lines(read_table(spark, data_dir, "order_lines"))


@kept_as("company_name_merge")
def company_name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.company_name_merge(read_table(spark, data_dir, "order_lines"))


def line_items_by_canonical_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale lines with every spelling of a company under one name."""
    return companies.with_canonical_company(_lines(spark, data_dir), company_name_merge(spark, data_dir))


def products_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.duplicate_keys(_catalog(spark, data_dir), _lines(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.table_profile(_lines(spark, data_dir))


def data_span_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.data_span_months(_times(spark, data_dir))


# Rollups

def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _monthly(spark, data_dir)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.weekly_sales(_lines(spark, data_dir))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.hourly_distribution(_lines(spark, data_dir))


def day_of_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.day_of_week_sales(_lines(spark, data_dir))


def calendar_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.calendar_month_sales(_lines(spark, data_dir))


def daily_total_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.daily_total_avg(_lines(spark, data_dir))


def monthly_mean_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.monthly_mean_sale(_lines(spark, data_dir), _times(spark, data_dir))


def monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.monthly_units(_lines(spark, data_dir))


def units_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.units_by_timestamp(_lines(spark, data_dir))


def sku_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.sku_change_effects(_lines(spark, data_dir))


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.sales_change_drivers(_lines(spark, data_dir), sku_change_effects(spark, data_dir), _times(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.discount_impact(_lines(spark, data_dir))


def geographic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return roll.geographic_sales(_lines(spark, data_dir))


# Customers

def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.top_customers_by_revenue(_lines(spark, data_dir), settings_of(data_dir).top_n_customers)


def customer_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.customer_type_breakdown(_lines(spark, data_dir))


def transaction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.transaction_rates(_lines(spark, data_dir), _times(spark, data_dir))


def unit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.unit_rates(_lines(spark, data_dir), _times(spark, data_dir))


def monthly_sku_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.monthly_sku_company_counts(_lines(spark, data_dir))


def top_skus_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.top_skus_per_customer(_lines(spark, data_dir))


def top_sku_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.top_sku_per_customer(_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir)


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir)


def rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.rfm_snapshots(_lines(spark, data_dir))


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.rfm_segment_transitions(cust.rfm_snapshots(_lines(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.cohort_retention(_lines(spark, data_dir))


def rfm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.rfm_distribution(_rfm(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.segment_counts(_segments(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.segment_summary(_segments(spark, data_dir))


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.at_risk_customers(_rfm(spark, data_dir), settings_of(data_dir).recency_multiplier)


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.churn_summary(_rfm(spark, data_dir), settings_of(data_dir).recency_multiplier)


def churn_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.churn_status_counts(_rfm(spark, data_dir), settings_of(data_dir).recency_multiplier)


def repurchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase.repurchase_prediction(_lines(spark, data_dir), _latest(spark, data_dir))


def next_order_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's chance of ordering in the 90 days after the latest payment."""
    return repurchase.order_chances(_lines(spark, data_dir), _latest(spark, data_dir))


# Products and categories

def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.top_products_by_revenue(_enriched(spark, data_dir), settings_of(data_dir).top_n_products)


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profitability(spark, data_dir)


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.category_monthly_sales(_enriched(spark, data_dir))


def rollup_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.rollup_medians(_profitability(spark, data_dir))


def profitability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.profitability_matrix(_profitability(spark, data_dir))


def category_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return prod.category_dashboard(prod.profitability_matrix(_profitability(spark, data_dir)))


# Older breakdowns

def sku_price_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.sku_price_performance(_lines(spark, data_dir))


def category_profit_by_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.category_profit_by_sku_totals(
        legacy.sku_price_performance(_lines(spark, data_dir)),
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "categories"))


def units_by_type_sku_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.units_by_type_sku_category(read_table(spark, data_dir, "products"),
                                             _lines(spark, data_dir))


def lines_by_month_type_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.lines_by_month_type_category(read_table(spark, data_dir, "products"),
                                               _lines(spark, data_dir))


def sale_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.sale_averages(_lines(spark, data_dir))


# Series features

def monthly_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.monthly_diff(roll.monthly_units(_lines(spark, data_dir)))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lags(spark, data_dir)


def scaled_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.scaled_lag_features(_lags(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.seasonal_decomposition(_daily(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.sales_trend(_monthly(spark, data_dir))


def last_n_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.last_n_actuals(_daily(spark, data_dir))


# Report figures

def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_summary(_monthly(spark, data_dir), _rfm(spark, data_dir))


def executive_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.executive_findings(
        churn_summary(spark, data_dir),
        search.unmet_demand(_search_gap(spark, data_dir)),
        ts.sales_trend(_monthly(spark, data_dir)),
        _rules(spark, data_dir))


# Site search

@kept_as("search_gap")
def _search_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_gap(read_table(spark, data_dir, "search_terms"), _catalog(spark, data_dir),
                             settings_of(data_dir).fuzzy_match_threshold)


def top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.top_searches(read_table(spark, data_dir, "search_terms"), settings_of(data_dir).top_n_searches)


def ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company with its revenue and shares."""
    return cust.top_customers_by_revenue(_lines(spark, data_dir), top_n=None)


def ranked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its revenue and units."""
    return prod.top_products_by_revenue(_enriched(spark, data_dir), top_n=None)


def ranked_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search phrase with its count and rank."""
    return search.top_searches(read_table(spark, data_dir, "search_terms"), top_n=None)


def search_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _search_gap(spark, data_dir)


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.unmet_demand(_search_gap(spark, data_dir))


def search_to_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_to_sales_by_category(
        _search_gap(spark, data_dir), _catalog(spark, data_dir), _enriched(spark, data_dir))


# Market basket

@kept_as("frequent_itemsets")
def _itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.frequent_itemsets(_enriched(spark, data_dir), settings_of(data_dir).basket_item, settings_of(data_dir).min_support)


def _rules(spark: SparkSession, data_dir: str, keep_items: bool = False) -> DataFrame:
    # Rules read the item sets three times; stored, they are mined once.
    return basket.association_rules(stored(_itemsets(spark, data_dir), "item-sets"), settings_of(data_dir).min_lift, keep_items=keep_items)


@kept_as("basket_stats")
def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.basket_stats(_enriched(spark, data_dir), settings_of(data_dir).basket_item)


def rule_mining_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether there are enough baskets for association rules, and the reason if not."""
    return basket.rule_mining_status(basket_stats(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _itemsets(spark, data_dir)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules(spark, data_dir)


def cross_sell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    data_dir = _with_purchases(spark, data_dir)
    return basket.cross_sell_recommendations(_enriched(spark, data_dir), _rules(spark, data_dir, keep_items=True))


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.item_cooccurrence(_enriched(spark, data_dir),
                                    _rules(spark, data_dir, keep_items=True), settings_of(data_dir).basket_item)


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.product_bundles(_lines(spark, data_dir))


# Customer clusters

def _clustering(spark: SparkSession, data_dir: str) -> clusters.Clustering:
    """The selection run; the results of one run share its k-means fits and silhouettes."""
    def fit() -> clusters.Clustering:
        return clusters.Clustering(_rfm(spark, data_dir), settings_of(data_dir).max_clusters, seed=settings_of(data_dir).random_state)
    return data_dir.once("clustering", fit) if isinstance(data_dir, Shop) else fit()


def clustering_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five clustering results from one selection run (one set of k-means fits)."""
    clustering = _clustering(spark, data_dir)
    assignments = clustering.assignments()
    profiles = clusters.cluster_profiles_of(assignments)
    companies = clusters.customer_clusters_of(assignments, profiles)
    return {
        "cluster_selection": clustering.selection(),
        "customer_clusters": companies,
        "cluster_profiles": profiles,
        "segment_sizes": clusters.segment_sizes(companies),
        "segment_recommendations": clusters.segment_recommendations(profiles),
    }


def cluster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clustering(spark, data_dir).selection()


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering_results(spark, data_dir)["customer_clusters"]


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering_results(spark, data_dir)["cluster_profiles"]


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering_results(spark, data_dir)["segment_sizes"]


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering_results(spark, data_dir)["segment_recommendations"]


# Forecasting

@kept_as("forecast_split")
def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_split(fc.forecast_input(_daily(spark, data_dir)), settings_of(data_dir).test_days)


def forecast_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_input(_daily(spark, data_dir))


def forecast_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir)


def forecast_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that the forecast models are fitted on and scored on."""
    return fc.split_sizes(_split(spark, data_dir))


def lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.lag_regression(_lags(spark, data_dir))


def one_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.one_step_forecast(_lags(spark, data_dir))


def trend_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.trend_seasonal_forecast(_split(spark, data_dir), settings_of(data_dir).test_days, settings_of(data_dir).forecast_days,
                                      settings_of(data_dir).prophet_changepoint_prior)


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.category_sales_forecast(_enriched(spark, data_dir), settings_of(data_dir).test_days, settings_of(data_dir).forecast_days)


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_components(_split(spark, data_dir), settings_of(data_dir).test_days, settings_of(data_dir).forecast_days,
                                  settings_of(data_dir).prophet_changepoint_prior)


def seasonal_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.seasonal_ar_forecast(_split(spark, data_dir), settings_of(data_dir).forecast_days, weekly=settings_of(data_dir).arima_seasonal)


def sku_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.sku_demand_forecast(_lines(spark, data_dir), times=_times(spark, data_dir))


def yearly_grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.yearly_grid_forecast(roll.units_by_timestamp(_lines(spark, data_dir)))


@kept_as("forecast_accuracy")
def _accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    split, chosen = stored(_split(spark, data_dir), "forecast-split"), settings_of(data_dir)
    return fc.forecast_accuracy(split, fc.both_forecasts(
        split, chosen.test_days, chosen.forecast_days, chosen.prophet_changepoint_prior, chosen.arima_seasonal))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accuracy(spark, data_dir)


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accuracy(spark, data_dir).select("model", "mae", "rmse")
