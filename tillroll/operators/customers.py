"""Customer value: revenue concentration, buying rates, RFM, segments, churn.

A customer is a non-null ``company`` text, compared exactly.  The largest
customer may hold a large share of all lines; every per-company result is a
grouped aggregation (merged map-side before the shuffle) or a window on the
already aggregated rows, so no task holds a customer's raw lines.  Ranks over
all companies use :func:`tillroll.functions.ranking.with_global_rank`, and
table-wide scalars (totals, latest date, company count) are scalar subqueries
rather than joins or single-task windows.  Where ``times`` is given, first and
latest payment come from there: lines that still hold copies have the same
ones, and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import score_bucket, top_rows, with_global_rank
from tillroll.operators.rollups import span_months, whole_days
from tillroll.session import stored
from tillroll.sources.lines import with_lines

RFM_COLUMNS = ["company", "recency", "frequency", "monetary", "first_order", "last_order",
               "avg_order_value", "avg_days_between_orders"]

CLV_FACTOR = 1.5
HISTOGRAM_BINS = 20


def _companies(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("company").isNotNull())


def top_customers_by_revenue(lines: DataFrame, top_n: int | None = 10) -> DataFrame:
    """Companies by revenue with share and cumulative share of company revenue."""
    per = _companies(lines).groupBy("company").agg(F.sum("sales").alias("sales"))
    total = per.agg(F.sum("sales")).scalar()
    shared = per.withColumn("share_pct", F.lit(100.0) * F.col("sales") / total)
    ranked = top_rows(shared, [F.col("sales").desc(), F.col("company").asc()], top_n,
                      running_sums={"cumulative_pct": "share_pct"})
    return ranked.select("company", "sales", "share_pct", "rank", "cumulative_pct")


def customer_type_breakdown(lines: DataFrame) -> DataFrame:
    """Revenue per customer type, as a percentage of revenue of lines with a company.

    The type sums include guest lines while the base leaves them out, so the
    shares need not add up to 100.
    """
    base = _companies(lines).agg(F.sum("sales")).scalar()
    per = (lines.where(F.col("customer_type").isNotNull()).groupBy("customer_type")
           .agg(F.sum("sales").alias("sales")))
    return per.withColumn("share_pct", F.lit(100.0) * F.col("sales") / base)


def _company_sku(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("company").isNotNull() & F.col("sku").isNotNull())


def transaction_rates(lines: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Lines per (company, sku), and lines per month of data."""
    agg = _company_sku(lines).groupBy("company", "sku").agg(F.count(F.lit(1)).alias("lines"))
    return agg.withColumn("rate", F.col("lines") / span_months(lines if times is None else times))


def unit_rates(lines: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Units per (company, sku), and units per month of data."""
    agg = _company_sku(lines).groupBy("company", "sku").agg(F.sum("quantity").alias("units"))
    return agg.withColumn("rate", F.col("units") / span_months(lines if times is None else times))


def monthly_sku_company_counts(lines: DataFrame) -> DataFrame:
    """Lines and units per (year, month, sku, company)."""
    return (_company_sku(lines).groupBy("year", "month", "sku", "company")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))


def top_skus_per_customer(lines: DataFrame, k: int = 5) -> DataFrame:
    """Each company's first ``k`` SKUs by sales, ties by SKU.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so the largest company ships at most ``k`` rows per task.
    """
    agg = _company_sku(lines).groupBy("company", "sku").agg(F.sum("sales").alias("sales"))
    w = Window.partitionBy("company").orderBy(F.col("sales").desc(), F.col("sku").asc())
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("company", "sku", "sales", "rank"))


def top_sku_per_customer(lines: DataFrame) -> DataFrame:
    """The SKU with the largest sales of each company (ties to the smaller SKU).

    A plain aggregation: the minimum of (-sales, sku) per company merges
    map-side like a sum.
    """
    agg = _company_sku(lines).groupBy("company", "sku").agg(F.sum("sales").alias("sales"))
    best = agg.groupBy("company").agg(
        F.min(F.struct((-F.col("sales")).alias("neg_sales"), F.col("sku").alias("sku"))).alias("b"))
    return best.select("company", F.col("b.sku").alias("sku"), (-F.col("b.neg_sales")).alias("sales"))


def customer_rfm(lines: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary value per company.

    Orders are (order_name, company) pairs dated by their latest payment.
    Recency counts whole days to the latest payment in the data;
    ``avg_days_between_orders`` = max(1, days first to last order) / orders.
    """
    latest = (lines if times is None else times).agg(F.max("paid_at")).scalar()
    orders = (_companies(lines).groupBy("order_name", "company")
              .agg(F.max("paid_at").alias("order_date"), F.sum("sales").alias("order_total")))
    per = orders.groupBy("company").agg(
        F.max("order_date").alias("last_order"), F.min("order_date").alias("first_order"),
        F.count(F.lit(1)).alias("frequency"), F.sum("order_total").alias("monetary"))
    return per.select(
        "company",
        whole_days(F.col("last_order"), latest).alias("recency"),
        "frequency", "monetary", "first_order", "last_order",
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
        (F.greatest(F.lit(1), whole_days(F.col("first_order"), F.col("last_order")))
         / F.col("frequency")).alias("avg_days_between_orders"))


def rfm_segment_label(r, f, q: int):
    """Segment ladder on recency and frequency scores (first match wins)."""
    return (F.when((r >= q) & (f >= q), F.lit("Champions"))
            .when((r >= q - 1) & (f >= q - 1), F.lit("Loyal"))
            .when(r >= q - 1, F.lit("Recent"))
            .when(f >= q - 1, F.lit("Frequent (At Risk)"))
            .when((r <= 2) & (f <= 2), F.lit("Lost"))
            .otherwise(F.lit("Needs Attention")))


def customer_rfm_segments(rfm: DataFrame, q: int = 4, order: str = "reference") -> DataFrame:
    """Quantile scores for recency, frequency and monetary, segment and lifetime value.

    Companies are ranked 1..n: recency ascending, frequency and monetary
    descending, ties by company.  With ``order="reference"`` the bucket is the
    score, so the most recent, most frequent and biggest spenders get score 1
    while the segment ladder treats high scores as best: "Champions" are then
    the least recent, least frequent companies.  ``order="best_high"`` flips
    the scores (q + 1 - bucket) so that "Champions" are the best customers;
    use it for decisions, the default only to reproduce the classic report.
    """
    if order not in ("reference", "best_high"):
        raise ValueError("order must be 'reference' or 'best_high'")
    # The count and the three ranks all read the companies: store them once
    # so they do not each aggregate the sale lines again.
    rfm = stored(rfm, "rfm")
    n = rfm.agg(F.count(F.lit(1))).scalar()
    ranked = with_global_rank(rfm, [F.col("recency").asc(), F.col("company").asc()], "_r")
    ranked = with_global_rank(ranked, [F.col("frequency").desc(), F.col("company").asc()], "_f")
    ranked = with_global_rank(ranked, [F.col("monetary").desc(), F.col("company").asc()], "_m")
    scores = {}
    for name, col in (("recency_score", "_r"), ("frequency_score", "_f"), ("monetary_score", "_m")):
        bucket = score_bucket(F.col(col), n, q)
        scores[name] = bucket if order == "reference" else (F.lit(q + 1) - bucket).cast("int")
    scored = ranked.select(*RFM_COLUMNS, *[c.alias(k) for k, c in scores.items()])
    return scored.select(
        *RFM_COLUMNS, "recency_score", "frequency_score", "monetary_score",
        (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))
        .cast("int").alias("rfm_score"),
        rfm_segment_label(F.col("recency_score"), F.col("frequency_score"), q).alias("segment"),
        (F.col("avg_order_value") * F.col("frequency") * F.lit(CLV_FACTOR)).alias("estimated_clv"))


def rfm_distribution(rfm: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of recency, frequency and monetary (last bin closed).

    Bin membership follows the edges min + i*w exactly (a value on an edge
    belongs to the bin above it).  All bins are present, empty ones with 0.
    The per-measure extremes are a three-row table joined on the measure.
    """
    measures = ["recency", "frequency", "monetary"]
    long = rfm.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures]))
        .alias("x")).select("x.*").where(F.col("v").isNotNull())
    stats = long.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    lo, w = F.col("lo"), F.col("w")
    raw = F.when(w > 0, F.least(F.lit(bins - 1), F.floor((F.col("v") - lo) / w))).otherwise(F.lit(0))
    binned = long.join(F.broadcast(stats), "measure").withColumn("raw", raw.cast("int"))
    fixed = (F.when((F.col("raw") > 0) & (F.col("v") < lo + F.col("raw") * w), F.col("raw") - 1)
             .when((F.col("raw") < bins - 1) & (w > 0) & (F.col("v") >= lo + (F.col("raw") + 1) * w),
                   F.col("raw") + 1)
             .otherwise(F.col("raw")))
    counts = binned.groupBy("measure", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("companies"))
    spine = stats.select("measure", "lo", "hi", "w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    edges = spine.select(
        "measure", "bin",
        (lo + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(lo + (F.col("bin") + 1) * w).alias("upper"))
    return (edges.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce("companies", F.lit(0)).cast("long").alias("companies")))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Companies per RFM segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Companies and mean monetary, frequency and recency per RFM segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("monetary").alias("avg_monetary"),
        F.avg("frequency").alias("avg_frequency"), F.avg("recency").alias("avg_recency"))


def _with_risk(rfm: DataFrame, multiplier: float) -> DataFrame:
    gap = F.col("avg_days_between_orders") * F.lit(float(multiplier))
    return rfm.withColumn("expected_gap", gap).withColumn("at_risk", F.col("recency") > gap)


def at_risk_customers(rfm: DataFrame, multiplier: float = 2.0) -> DataFrame:
    """Companies whose recency exceeds multiplier x their usual gap between orders."""
    risky = _with_risk(rfm, multiplier).where("at_risk")
    return risky.select(
        "company", "recency", "frequency", "monetary", "avg_days_between_orders", "expected_gap",
        (F.col("recency") - F.col("expected_gap")).alias("days_overdue"),
        F.col("monetary").alias("revenue_at_risk"))


def churn_summary(rfm: DataFrame, multiplier: float = 2.0) -> DataFrame:
    """One row: companies, companies at risk, their share and revenue at risk."""
    flagged = _with_risk(rfm, multiplier)
    agg = flagged.agg(F.count(F.lit(1)).alias("total_customers"),
                      F.count_if("at_risk").alias("at_risk_count"),
                      F.sum(F.when(F.col("at_risk"), F.col("monetary"))).alias("revenue_at_risk"))
    return agg.select(
        "total_customers", "at_risk_count",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("at_risk_count"), F.col("total_customers")),
                   F.lit(0.0)).alias("at_risk_pct"),
        F.coalesce("revenue_at_risk", F.lit(0.0)).alias("revenue_at_risk"))


def churn_status_counts(rfm: DataFrame, multiplier: float = 2.0) -> DataFrame:
    """Companies per at-risk flag."""
    return _with_risk(rfm, multiplier).groupBy("at_risk").agg(F.count(F.lit(1)).alias("customers"))


def _quarter_end(quarter_start):
    return F.date_sub(F.add_months(quarter_start, 3), 1)


def rfm_snapshots(lines: DataFrame, q: int = 4, order: str = "reference") -> DataFrame:
    """Recency and frequency scores and segment per company at every quarter end.

    A snapshot holds the sale lines paid before the end of its quarter and
    scores them as :func:`customer_rfm_segments` scores the whole table:
    recency counts whole days to the latest payment before the cut, an order
    counts once it has a line before the cut, ranks break ties by company.
    A company appears from the quarter of its first order.

    Lines are first reduced to one row per (company, quarter) and one per
    order, so the largest customer holds at most one row per quarter; the
    running totals are windows over those rows.  Ranks within a snapshot come
    from one range-partitioned rank over (quarter, key) minus the rows of
    earlier quarters, so no snapshot is sorted in a single task.  Tables
    keyed by quarter alone are bounded by the number of quarters.
    """
    if order not in ("reference", "best_high"):
        raise ValueError("order must be 'reference' or 'best_high'")
    quarter = F.date_trunc("quarter", F.col("paid_at")).cast("date")
    co = _companies(lines)
    per_quarter = co.groupBy("company", quarter.alias("quarter")).agg(
        F.max("paid_at").alias("_quarter_last"))
    new_orders = (co.groupBy("order_name", "company").agg(F.min(quarter).alias("quarter"))
                  .groupBy("company", "quarter").agg(F.count(F.lit(1)).alias("_new_orders")))
    latest = lines.groupBy(quarter.alias("quarter")).agg(F.max("paid_at").alias("_q_latest"))
    last_quarter = lines.agg(F.max(quarter)).scalar()
    if last_quarter is None:
        return co.sparkSession.createDataFrame(
            [], "company string, snapshot date, recency long, frequency long, "
                "recency_score int, frequency_score int, segment string")

    # Every company at every quarter end from its first order on.
    first = per_quarter.groupBy("company").agg(F.min("quarter").alias("_first"))
    grid = first.select("company", F.explode(F.sequence(
        F.col("_first"), F.lit(last_quarter), F.expr("INTERVAL 3 MONTHS"))).alias("quarter"))
    filled = (grid.join(per_quarter, ["company", "quarter"], "left")
              .join(new_orders, ["company", "quarter"], "left"))
    upto = (Window.partitionBy("company").orderBy("quarter")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = filled.select(
        "company", "quarter",
        F.max("_quarter_last").over(upto).alias("last_order"),
        F.coalesce(F.sum("_new_orders").over(upto), F.lit(0)).cast("long").alias("frequency"))

    # Latest payment before each cut: a running max over the quarter table.
    all_quarters = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut_latest = latest.select("quarter", F.max("_q_latest").over(all_quarters).alias("_latest"))
    scored = running.join(F.broadcast(cut_latest), "quarter", "left").select(
        "company", "quarter", "frequency",
        whole_days(F.col("last_order"), F.col("_latest")).alias("recency"))

    scored = stored(scored, "rfm-snapshots")
    sizes = scored.groupBy("quarter").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("quarter", "_n",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = with_global_rank(
        scored, [F.col("quarter").asc(), F.col("recency").asc(), F.col("company").asc()], "_r")
    ranked = with_global_rank(
        ranked, [F.col("quarter").asc(), F.col("frequency").desc(), F.col("company").asc()], "_f")
    ranked = ranked.join(F.broadcast(offsets), "quarter")
    buckets = {}
    for name, col in (("recency_score", "_r"), ("frequency_score", "_f")):
        bucket = score_bucket(F.col(col) - F.col("_offset"), F.col("_n"), q)
        buckets[name] = bucket if order == "reference" else (F.lit(q + 1) - bucket).cast("int")
    return ranked.select(
        "company", _quarter_end(F.col("quarter")).alias("snapshot"), "recency", "frequency",
        buckets["recency_score"].alias("recency_score"),
        buckets["frequency_score"].alias("frequency_score"),
        rfm_segment_label(buckets["recency_score"], buckets["frequency_score"], q).alias("segment"))


def rfm_segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Companies moving from one segment to another between consecutive quarter ends.

    ``from_segment`` is null for companies whose first order falls in the
    quarter.  The window per company spans one row per quarter.
    """
    prev = Window.partitionBy("company").orderBy("snapshot")
    moves = snapshots.select(
        F.date_sub(F.trunc("snapshot", "quarter"), 1).alias("from_snapshot"),
        F.col("snapshot").alias("to_snapshot"),
        F.lag("segment").over(prev).alias("from_segment"),
        F.col("segment").alias("to_segment"))
    return (moves.groupBy("from_snapshot", "to_snapshot", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("companies")))


_RFM_SQL = """
WITH D AS (SELECT max(paid_at) AS d FROM L),
o AS (SELECT order_name, company, max(paid_at) AS order_date, sum(sales) AS order_total
      FROM L WHERE company IS NOT NULL GROUP BY order_name, company),
c AS (SELECT company, max(order_date) AS last_order, min(order_date) AS first_order,
             count(*) AS frequency, sum(order_total) AS monetary FROM o GROUP BY company),
RFM AS (
  SELECT company,
         CAST((epoch_us((SELECT d FROM D)) - epoch_us(last_order)) // 86400000000 AS BIGINT) AS recency,
         frequency, monetary, first_order, last_order, monetary / frequency AS avg_order_value,
         greatest(1, (epoch_us(last_order) - epoch_us(first_order)) // 86400000000) / frequency
           AS avg_days_between_orders
  FROM c)"""


def _rfm_sql(tail: str) -> str:
    return with_lines(_RFM_SQL + "\n" + tail)


def _segments_cte(q: int = 4) -> str:
    return f""",
RK AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency ASC, company) AS rr,
         row_number() OVER (ORDER BY frequency DESC, company) AS fr,
         row_number() OVER (ORDER BY monetary DESC, company) AS mr
  FROM RFM),
SC AS (
  SELECT *,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rr - 1) * {q} + n - 2) // (n - 1)) END AS INTEGER) AS recency_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((fr - 1) * {q} + n - 2) // (n - 1)) END AS INTEGER) AS frequency_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((mr - 1) * {q} + n - 2) // (n - 1)) END AS INTEGER) AS monetary_score
  FROM RK),
SEG AS (
  SELECT company, recency, frequency, monetary, first_order, last_order, avg_order_value,
         avg_days_between_orders, recency_score, frequency_score, monetary_score,
         CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score,
         CASE WHEN recency_score >= {q} AND frequency_score >= {q} THEN 'Champions'
              WHEN recency_score >= {q - 1} AND frequency_score >= {q - 1} THEN 'Loyal'
              WHEN recency_score >= {q - 1} THEN 'Recent'
              WHEN frequency_score >= {q - 1} THEN 'Frequent (At Risk)'
              WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Lost'
              ELSE 'Needs Attention' END AS segment,
         avg_order_value * frequency * 1.5 AS estimated_clv
  FROM SC)"""


TOP_CUSTOMERS_BY_REVENUE_SQL = with_lines("""
WITH c AS (SELECT company, sum(sales) AS sales FROM L WHERE company IS NOT NULL GROUP BY company),
s AS (SELECT company, sales, 100.0 * sales / (SELECT sum(sales) FROM c) AS share_pct,
             CAST(row_number() OVER (ORDER BY sales DESC, company) AS INTEGER) AS rank FROM c)
SELECT company, sales, share_pct, rank,
       sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM s QUALIFY rank <= 10""")

CUSTOMER_TYPE_BREAKDOWN_SQL = with_lines("""
SELECT customer_type, sum(sales) AS sales,
       100.0 * sum(sales) / (SELECT sum(sales) FROM L WHERE company IS NOT NULL) AS share_pct
FROM L WHERE customer_type IS NOT NULL GROUP BY customer_type""")

_SPAN_SQL = """(SELECT CAST(greatest(1, round_even(((epoch_us(max(paid_at)) - epoch_us(min(paid_at))) // 86400000000) / 30.44, 0)) AS BIGINT) FROM L)"""

TRANSACTION_RATES_SQL = with_lines(f"""
SELECT company, sku, count(*) AS lines, count(*) / {_SPAN_SQL} AS rate
FROM L WHERE company IS NOT NULL AND sku IS NOT NULL GROUP BY company, sku""")

UNIT_RATES_SQL = with_lines(f"""
SELECT company, sku, sum(quantity) AS units, sum(quantity) / {_SPAN_SQL} AS rate
FROM L WHERE company IS NOT NULL AND sku IS NOT NULL GROUP BY company, sku""")

MONTHLY_SKU_COMPANY_COUNTS_SQL = with_lines("""
SELECT year, month, sku, company, count(*) AS lines, sum(quantity) AS units
FROM L WHERE company IS NOT NULL AND sku IS NOT NULL GROUP BY year, month, sku, company""")

TOP_SKUS_PER_CUSTOMER_SQL = with_lines("""
WITH a AS (SELECT company, sku, sum(sales) AS sales FROM L
           WHERE company IS NOT NULL AND sku IS NOT NULL GROUP BY company, sku)
SELECT company, sku, sales,
       CAST(row_number() OVER (PARTITION BY company ORDER BY sales DESC, sku) AS INTEGER) AS rank
FROM a QUALIFY rank <= 5""")

TOP_SKU_PER_CUSTOMER_SQL = with_lines("""
WITH a AS (SELECT company, sku, sum(sales) AS sales FROM L
           WHERE company IS NOT NULL AND sku IS NOT NULL GROUP BY company, sku)
SELECT company, sku, sales FROM a
QUALIFY row_number() OVER (PARTITION BY company ORDER BY sales DESC, sku) = 1""")

CUSTOMER_RFM_SQL = _rfm_sql("SELECT * FROM RFM")

CUSTOMER_RFM_SEGMENTS_SQL = with_lines(_RFM_SQL + _segments_cte() + "\nSELECT * FROM SEG")

SEGMENT_COUNTS_SQL = with_lines(
    _RFM_SQL + _segments_cte() + "\nSELECT segment, count(*) AS customers FROM SEG GROUP BY segment")

SEGMENT_SUMMARY_SQL = with_lines(_RFM_SQL + _segments_cte() + """
SELECT segment, count(*) AS customers, avg(monetary) AS avg_monetary, avg(frequency) AS avg_frequency,
       avg(recency) AS avg_recency FROM SEG GROUP BY segment""")

AT_RISK_CUSTOMERS_SQL = _rfm_sql("""
SELECT company, recency, frequency, monetary, avg_days_between_orders,
       avg_days_between_orders * 2.0 AS expected_gap,
       recency - avg_days_between_orders * 2.0 AS days_overdue, monetary AS revenue_at_risk
FROM RFM WHERE recency > avg_days_between_orders * 2.0""")

CHURN_SUMMARY_SQL = _rfm_sql("""
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE recency > avg_days_between_orders * 2.0) AS at_risk_count,
       coalesce(100.0 * count(*) FILTER (WHERE recency > avg_days_between_orders * 2.0) / nullif(count(*), 0), 0.0) AS at_risk_pct,
       coalesce(sum(monetary) FILTER (WHERE recency > avg_days_between_orders * 2.0), 0.0) AS revenue_at_risk
FROM RFM""")

CHURN_STATUS_COUNTS_SQL = _rfm_sql("""
SELECT recency > avg_days_between_orders * 2.0 AS at_risk, count(*) AS customers FROM RFM GROUP BY 1""")

RFM_DISTRIBUTION_SQL = _rfm_sql("""
, long AS (
  SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS v FROM RFM
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM RFM
  UNION ALL SELECT 'monetary', monetary FROM RFM),
st AS (SELECT measure, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM long GROUP BY measure),
b AS (SELECT long.measure, st.lo, st.w,
             CASE WHEN st.w > 0 THEN least(19, CAST(floor((v - st.lo) / st.w) AS INTEGER)) ELSE 0 END AS raw, v
      FROM long JOIN st USING (measure)),
fixed AS (SELECT measure,
            CASE WHEN raw > 0 AND v < lo + raw * w THEN raw - 1
                 WHEN raw < 19 AND w > 0 AND v >= lo + (raw + 1) * w THEN raw + 1 ELSE raw END AS bin
          FROM b),
cnt AS (SELECT measure, bin, count(*) AS companies FROM fixed GROUP BY measure, bin),
spine AS (SELECT st.measure, CAST(i AS INTEGER) AS bin, st.lo + i * st.w AS lower,
                 CASE WHEN i = 19 THEN st.hi ELSE st.lo + (i + 1) * st.w END AS upper
          FROM st, range(20) r(i))
SELECT spine.measure, spine.bin, spine.lower, spine.upper, CAST(coalesce(cnt.companies, 0) AS BIGINT) AS companies
FROM spine LEFT JOIN cnt ON spine.measure = cnt.measure AND spine.bin = cnt.bin""")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Companies and sales per month since the first order, by month of first order.

    A cohort has a row for every month up to the last month with sales,
    months without lines included.  Lines are first summed per company and
    month, so only those sums are joined.
    """
    monthly = (lines.where(F.col("company").isNotNull())
               .groupBy("company", F.to_date(F.trunc("paid_at", "month")).alias("month")).agg(F.sum("sales").alias("sales")))
    first = monthly.groupBy("company").agg(F.min("month").alias("cohort_month"))
    active = (monthly.join(first, "company").groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_companies"), F.sum("sales").alias("sales")))
    # One row per calendar month of the data.
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active_companies").alias("cohort_size"))
    last = active.agg(F.max("month").alias("last"))
    spine = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    companies = F.coalesce("active_companies", F.lit(0))
    return spine.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        companies.alias("active_companies"), (F.lit(100.0) * companies / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"))


COHORT_RETENTION_SQL = with_lines("""
WITH M AS (SELECT company, date_trunc('month', paid_at)::DATE AS month, sum(sales) AS sales
        FROM L WHERE company IS NOT NULL GROUP BY 1, 2),
C AS (SELECT company, min(month) AS cohort FROM M GROUP BY 1),
S AS (SELECT cohort, count(*) AS size FROM C GROUP BY 1),
T AS (SELECT cohort, size, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(month) FROM M)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM S)
SELECT T.cohort AS cohort_month, datediff('month', T.cohort, T.month) AS months_since, any_value(size) AS cohort_size,
       count(M.company) AS active_companies, 100.0 * count(M.company) / any_value(size) AS retention_pct, coalesce(sum(M.sales), 0) AS sales
FROM T LEFT JOIN (M JOIN C USING (company)) ON C.cohort = T.cohort AND M.month = T.month GROUP BY 1, 2, T.month""")
