"""Time and place rollups of the sale lines L.

Every rollup is one grouped aggregation: partial aggregation runs before
the shuffle, so a busy key (a big customer's day, a popular state) is merged
map-side and the shuffle carries one row per key and task.  Distinct order
counts are planned by Spark as a two-level aggregation on (key, order).
Calendars (months without sales) come from ``sequence`` over the data's own
first and last month: the spine grows with the span in months, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import top_rows
from tillroll.sources.lines import with_lines

MICROS_PER_DAY = 86_400_000_000
DAYS_PER_MONTH = 30.44

# English weekday names, Monday first (weekday 0).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def whole_days(start, end):
    """Whole days from ``start`` to ``end``: elapsed time over 24 hours, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("long")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per paid date: sales, distinct orders and units."""
    return (lines.groupBy(F.to_date("paid_at").alias("date"))
            .agg(F.sum("sales").alias("sales"),
                 F.countDistinct("order_name").alias("orders"),
                 F.sum("quantity").alias("units")))


def month_spine(df: DataFrame, date_col: str, out_col: str = "month") -> DataFrame:
    """Every month start from the month of the first to the month of the last value."""
    bounds = df.agg(F.trunc(F.min(date_col), "month").alias("lo"),
                    F.trunc(F.max(date_col), "month").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(out_col))


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Month rollup of the daily table; empty months appear with zeros.

    ``orders`` adds up the daily distinct counts, so an order whose lines
    fall on two dates counts twice.
    """
    monthly = (daily.groupBy(F.trunc("date", "month").alias("month"))
               .agg(F.sum("sales").alias("sales"), F.sum("orders").alias("orders"),
                    F.sum("units").alias("units")))
    return (month_spine(daily, "date").join(monthly, "month", "left")
            .select("month",
                    F.coalesce("sales", F.lit(0.0)).alias("sales"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units")))


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Sales by ISO week number 1 to 53, years pooled."""
    return lines.groupBy("week").agg(F.sum("sales").alias("sales"))


def hourly_distribution(lines: DataFrame) -> DataFrame:
    """Distinct orders and units per hour of day (UTC)."""
    return lines.groupBy("hour").agg(F.countDistinct("order_name").alias("orders"),
                                     F.sum("quantity").alias("units"))


def day_of_week_sales(lines: DataFrame) -> DataFrame:
    """Sales and distinct orders per weekday, Monday = 0, with its name."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    agg = lines.groupBy("weekday").agg(F.sum("sales").alias("sales"),
                                       F.countDistinct("order_name").alias("orders"))
    return agg.select("weekday", F.element_at(names, F.col("weekday") + 1).alias("day_name"),
                      "sales", "orders")


def calendar_month_sales(lines: DataFrame) -> DataFrame:
    """Sales by month number 1 to 12, years pooled."""
    return lines.groupBy("month").agg(F.sum("sales").alias("sales"))


def daily_total_avg(lines: DataFrame) -> DataFrame:
    """Per paid date: total and mean line sale."""
    return (lines.groupBy(F.to_date("paid_at").alias("date"))
            .agg(F.sum("sales").alias("sales_total"), F.avg("sales").alias("sales_mean")))


def monthly_mean_sale(lines: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Mean line sale per month, labelled by month end; empty months NULL.

    ``times`` may give the payment times from lines that still hold copies, which
    saves a second shuffle of the lines.
    """
    monthly = (lines.groupBy(F.trunc("paid_at", "month").alias("month"))
               .agg(F.avg("sales").alias("mean_sale")))
    spine = month_spine(lines if times is None else times, "paid_at")
    return (spine.join(monthly, "month", "left")
            .select(F.last_day("month").alias("month_end"), "mean_sale"))


def monthly_units(lines: DataFrame) -> DataFrame:
    """Units per calendar month that has lines (month start)."""
    return lines.groupBy(F.trunc("paid_at", "month").alias("month")).agg(
        F.sum("quantity").alias("units"))


def units_by_timestamp(lines: DataFrame) -> DataFrame:
    """Units and sales per exact payment time."""
    return lines.groupBy("paid_at").agg(F.sum("quantity").alias("units"),
                                        F.sum("sales").alias("sales"))


def data_span_months(lines: DataFrame) -> DataFrame:
    """First and last payment, whole days between, and months = max(1, round-half-even(days / 30.44))."""
    span = lines.agg(F.min("paid_at").alias("first_paid"), F.max("paid_at").alias("last_paid"))
    days = whole_days(F.col("first_paid"), F.col("last_paid"))
    return span.select(
        "first_paid", "last_paid", days.alias("span_days"),
        F.greatest(F.lit(1), F.bround(days / F.lit(DAYS_PER_MONTH), 0)).cast("long").alias("months"))


def span_months(lines: DataFrame):
    """The ``months`` of :func:`data_span_months` as a scalar-subquery column."""
    return data_span_months(lines).select("months").scalar()


def discount_impact(lines: DataFrame) -> DataFrame:
    """Lines of discounted against undiscounted orders (a missing discount counts as none)."""
    flag = F.when(F.coalesce(F.col("discount_amount"), F.lit(0.0)) > 0, F.lit("With Discount")) \
        .otherwise(F.lit("No Discount"))
    return lines.groupBy(flag.alias("has_discount")).agg(
        F.sum("sales").alias("total_sales"), F.avg("sales").alias("avg_order"),
        F.countDistinct("order_name").alias("orders"))


def geographic_sales(lines: DataFrame) -> DataFrame:
    """Sales per shipping state (exact text), ranked largest first, ties by state."""
    agg = (lines.where(F.col("shipping_province").isNotNull())
           .groupBy("shipping_province").agg(F.sum("sales").alias("sales")))
    return top_rows(agg, [F.col("sales").desc(), F.col("shipping_province").asc()], None)


DAILY_SALES_SQL = with_lines("""
SELECT CAST(paid_at AS DATE) AS date, sum(sales) AS sales, count(DISTINCT order_name) AS orders,
       sum(quantity) AS units
FROM L GROUP BY 1""")

MONTHLY_SALES_SQL = with_lines("""
WITH d AS (SELECT CAST(paid_at AS DATE) AS date, sum(sales) AS sales,
                  count(DISTINCT order_name) AS orders, sum(quantity) AS units FROM L GROUP BY 1),
m AS (SELECT date_trunc('month', date) AS month, sum(sales) AS sales, sum(orders) AS orders,
             sum(units) AS units FROM d GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                        INTERVAL 1 MONTH)) AS DATE) AS month FROM d)
SELECT spine.month, coalesce(m.sales, 0.0) AS sales, CAST(coalesce(m.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(m.units, 0) AS BIGINT) AS units
FROM spine LEFT JOIN m ON spine.month = m.month""")

WEEKLY_SALES_SQL = with_lines("SELECT week, sum(sales) AS sales FROM L GROUP BY week")

HOURLY_DISTRIBUTION_SQL = with_lines(
    "SELECT hour, count(DISTINCT order_name) AS orders, sum(quantity) AS units FROM L GROUP BY hour")

DAY_OF_WEEK_SALES_SQL = with_lines("""
SELECT weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday + 1] AS day_name,
       sum(sales) AS sales, count(DISTINCT order_name) AS orders
FROM L GROUP BY weekday""")

CALENDAR_MONTH_SALES_SQL = with_lines("SELECT month, sum(sales) AS sales FROM L GROUP BY month")

DAILY_TOTAL_AVG_SQL = with_lines("""
SELECT CAST(paid_at AS DATE) AS date, sum(sales) AS sales_total, avg(sales) AS sales_mean
FROM L GROUP BY 1""")

MONTHLY_MEAN_SALE_SQL = with_lines("""
WITH m AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, avg(sales) AS mean_sale FROM L GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(paid_at)), date_trunc('month', max(paid_at)),
                                        INTERVAL 1 MONTH)) AS DATE) AS month FROM L)
SELECT last_day(spine.month) AS month_end, m.mean_sale FROM spine LEFT JOIN m ON spine.month = m.month""")

MONTHLY_UNITS_SQL = with_lines("""
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, sum(quantity) AS units FROM L GROUP BY 1""")

UNITS_BY_TIMESTAMP_SQL = with_lines(
    "SELECT paid_at, sum(quantity) AS units, sum(sales) AS sales FROM L GROUP BY paid_at")

DATA_SPAN_MONTHS_SQL = with_lines("""
WITH s AS (SELECT min(paid_at) AS first_paid, max(paid_at) AS last_paid FROM L),
d AS (SELECT *, CAST(floor(epoch_us(last_paid) - epoch_us(first_paid)) // 86400000000 AS BIGINT) AS span_days FROM s)
SELECT first_paid, last_paid, span_days,
       CAST(greatest(1, round_even(span_days / 30.44, 0)) AS BIGINT) AS months
FROM d""")

DISCOUNT_IMPACT_SQL = with_lines("""
SELECT CASE WHEN coalesce(discount_amount, 0) > 0 THEN 'With Discount' ELSE 'No Discount' END AS has_discount,
       sum(sales) AS total_sales, avg(sales) AS avg_order, count(DISTINCT order_name) AS orders
FROM L GROUP BY 1""")

GEOGRAPHIC_SALES_SQL = with_lines("""
SELECT shipping_province, sum(sales) AS sales,
       CAST(row_number() OVER (ORDER BY sum(sales) DESC, shipping_province) AS INTEGER) AS rank
FROM L WHERE shipping_province IS NOT NULL GROUP BY shipping_province""")
