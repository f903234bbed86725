"""Clean sale lines (L) from raw order-line exports, with validation.

An export may repeat a line as an exact copy (same ``line_id``, same values);
each ``line_id`` counts once.  A line is kept when its payment time parses and
its quantity and price are present; nothing else is dropped, so guest orders
(null company) and lines with unknown type, SKU or province stay.  Text is
kept exactly as exported: no trimming, no case change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.paid_at import PAID_AT_SQL, parse_paid_at

LINE_ITEM_COLUMNS = [
    "line_id", "order_name", "company", "customer_type", "sku", "product_name",
    "shipping_province", "total", "discount_amount", "paid_at", "quantity", "price",
    "sales", "year", "month", "day", "hour", "day_of_year", "weekday", "week",
]

# Fields of the whole order, which an export may print on one of its lines only.
ORDER_FIELDS = ["company", "customer_type", "paid_at", "total", "discount_amount", "shipping_province"]

# Validation reasons, in the order they are tested.
REASONS = ["duplicate", "missing_paid_at", "bad_paid_at", "missing_quantity",
           "missing_price", "accepted"]


def typed_lines(order_lines: DataFrame, *extra: str) -> DataFrame:
    """The raw lines with their payment time parsed, before any is dropped."""
    return order_lines.select(
        *extra, "line_id", "order_name", "company", "customer_type",
        F.col("lineitem_sku").alias("sku"),
        F.col("lineitem_name").alias("product_name"),
        "shipping_province", "total", "discount_amount",
        F.col("paid_at").alias("paid_at_text"),
        parse_paid_at(F.col("paid_at")).alias("paid_at"),
        F.col("lineitem_quantity").alias("quantity"),
        F.col("lineitem_price").alias("price"),
    )


def _reason(df: DataFrame):
    return (F.when(F.col("paid_at_text").isNull(), F.lit("missing_paid_at"))
            .when(F.col("paid_at").isNull(), F.lit("bad_paid_at"))
            .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
            .when(F.col("price").isNull(), F.lit("missing_price"))
            .otherwise(F.lit("accepted")))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add sales and the calendar features of ``paid_at`` (Monday = 0, ISO week)."""
    ts = F.col("paid_at")
    return df.select(
        *[c for c in df.columns if c not in ("sales",)],
        (F.col("quantity") * F.col("price")).alias("sales"),
        F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
        F.dayofyear(ts).alias("day_of_year"), F.weekday(ts).alias("weekday"),
        F.weekofyear(ts).alias("week"),
    )


def kept_lines(order_lines: DataFrame, *extra: str) -> DataFrame:
    """Typed lines that pass the keep-filter, copies not yet merged.

    ``extra`` names raw columns to carry along unchanged (a stream keeps its
    event-time column this way).
    """
    return _kept(typed_lines(order_lines, *extra))


def _kept(typed: DataFrame) -> DataFrame:
    return (typed.where(F.col("paid_at").isNotNull() & F.col("quantity").isNotNull()
                   & F.col("price").isNotNull())
            .drop("paid_at_text"))


def line_items(order_lines: DataFrame) -> DataFrame:
    """Clean, typed sale lines with sales amount and calendar features.

    The keep-filter runs before the de-duplication: copies are identical, so
    filtering first gives the same rows and shuffles less.  The de-duplication
    is one hash aggregation on ``line_id`` (partial aggregation merges copies
    that sit in the same input split before the shuffle).
    """
    return line_items_of(typed_lines(order_lines))


def line_items_of(typed: DataFrame) -> DataFrame:
    """:func:`line_items` of lines that :func:`typed_lines` has parsed."""
    return with_calendar(_kept(typed).dropDuplicates(["line_id"])).select(*LINE_ITEM_COLUMNS)


def order_filled_lines(order_lines: DataFrame) -> DataFrame:
    """Sale lines after order-level fields were filled from other lines of their order.

    Some orders carry company, type, payment time, total, discount and province
    on one line only.  A null field takes the value of the order's line with the
    smallest ``line_id`` that has it; a payment time must parse to be lent.
    Lines without an order name are left as they are.  ``recovered`` marks lines
    that :func:`line_items` lacks because their own payment time is null.
    """
    def lent(field: str):
        known = parse_paid_at(F.col(field)) if field == "paid_at" else F.col(field)
        return F.min(F.when(known.isNotNull(), F.struct("line_id", field)))[field].alias(f"_{field}")

    donors = order_lines.where(F.col("order_name").isNotNull()).groupBy("order_name").agg(*map(lent, ORDER_FIELDS))
    filled = order_lines.join(donors, "order_name", "left").select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in ORDER_FIELDS else c for c in order_lines.columns],
        F.col("paid_at").isNull().alias("recovered"))
    kept = kept_lines(filled, "recovered").dropDuplicates(["line_id"])
    return with_calendar(kept).select(*LINE_ITEM_COLUMNS, "recovered")


def rejected_lines(order_lines: DataFrame) -> DataFrame:
    """One row per rejected line_id: line_id, paid_at_text and reason.

    The reason is the first failing check (see :data:`REASONS`).  Copies of a
    line are alike, so the reason is computed per row and the few rejected
    rows are then merged on ``line_id``; the accepted bulk never shuffles.
    """
    return rejected_lines_of(typed_lines(order_lines))


def rejected_lines_of(typed: DataFrame) -> DataFrame:
    """:func:`rejected_lines` of lines that :func:`typed_lines` has parsed."""
    typed = typed.select("line_id", "paid_at_text", "paid_at", "quantity", "price")
    return (typed.withColumn("reason", _reason(typed))
            .where(F.col("reason") != "accepted")
            .select("line_id", "paid_at_text", "reason")
            .dropDuplicates(["line_id"]))


def order_ingest_validation(order_lines: DataFrame) -> DataFrame:
    """Rows of the export per validation reason, all six reasons present.

    One aggregation on ``line_id`` counts the copies of each line and keeps
    one copy's fields; a second, global aggregation counts reasons.  Copies
    beyond the first are ``duplicate``; the kept copy gets the first failing
    check, or ``accepted``.
    """
    per_line = (typed_lines(order_lines)
                .select("line_id", "paid_at_text", "paid_at", "quantity", "price")
                .groupBy("line_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first("paid_at_text").alias("paid_at_text"),
                     F.first("paid_at").alias("paid_at"),
                     F.first("quantity").alias("quantity"),
                     F.first("price").alias("price")))
    reason = _reason(per_line)
    counts = per_line.agg(
        F.sum(F.col("copies") - 1).alias("duplicate"),
        *[F.count_if(reason == r).alias(r) for r in REASONS[1:]])
    stacked = ", ".join(f"'{r}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r in REASONS)
    return counts.selectExpr(f"stack({len(REASONS)}, {stacked}) AS (reason, row_count)")


# The clean sale lines, for DuckDB, as a common table expression named L.
LINE_ITEMS_CTE = f"""
L_src AS (
  SELECT DISTINCT line_id, order_name, company, customer_type, paid_at, lineitem_quantity,
         lineitem_price, lineitem_sku, lineitem_name, total, discount_amount, shipping_province
  FROM order_lines),
L_parsed AS (SELECT *, {PAID_AT_SQL} AS ts FROM L_src),
L AS (
  SELECT line_id, order_name, company, customer_type, lineitem_sku AS sku,
         lineitem_name AS product_name, shipping_province, total, discount_amount,
         ts AS paid_at, lineitem_quantity AS quantity, lineitem_price AS price,
         lineitem_quantity * lineitem_price AS sales,
         CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
         CAST(dayofyear(ts) AS INTEGER) AS day_of_year,
         CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(week(ts) AS INTEGER) AS week
  FROM L_parsed
  WHERE ts IS NOT NULL AND ts >= TIMESTAMP '0001-01-01'
    AND lineitem_quantity IS NOT NULL AND lineitem_price IS NOT NULL)"""


def with_lines(sql: str) -> str:
    """Prefix a DuckDB statement over ``L`` with the sale-line definition."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {LINE_ITEMS_CTE},\n{body[5:]}"
    return f"WITH {LINE_ITEMS_CTE}\n{body}"


LINE_ITEMS_SQL = with_lines("SELECT * FROM L")

_VALID_TIME = f"{PAID_AT_SQL} >= TIMESTAMP '0001-01-01'"

ORDER_FILLED_LINES_SQL = f"""
WITH donors AS (
  SELECT order_name, {", ".join(
    f"arg_min({c}, line_id) FILTER (WHERE {_VALID_TIME if c == 'paid_at' else c + ' IS NOT NULL'}) AS _{c}" for c in ORDER_FIELDS)}
  FROM order_lines GROUP BY order_name),
filled AS (
  SELECT o.* REPLACE ({", ".join(f"coalesce(o.{c}, d._{c}) AS {c}" for c in ORDER_FIELDS)})
  FROM order_lines o LEFT JOIN donors d ON o.order_name = d.order_name),
{LINE_ITEMS_CTE.replace("FROM order_lines", "FROM filled")}
SELECT *, line_id IN (SELECT line_id FROM order_lines WHERE paid_at IS NULL) AS recovered FROM L"""

ORDER_INGEST_VALIDATION_SQL = f"""
WITH per_line AS (
  SELECT line_id, count(*) AS copies, any_value(paid_at) AS paid_at_text,
         any_value(lineitem_quantity) AS quantity, any_value(lineitem_price) AS price
  FROM order_lines GROUP BY line_id),
parsed AS (SELECT *, {PAID_AT_SQL.replace('paid_at', 'paid_at_text')} AS ts FROM per_line),
reasons AS (
  SELECT CASE WHEN paid_at_text IS NULL THEN 'missing_paid_at'
              WHEN ts IS NULL OR ts < TIMESTAMP '0001-01-01' THEN 'bad_paid_at'
              WHEN quantity IS NULL THEN 'missing_quantity'
              WHEN price IS NULL THEN 'missing_price' ELSE 'accepted' END AS reason
  FROM parsed),
names(reason) AS (VALUES ('duplicate'), ('missing_paid_at'), ('bad_paid_at'),
                         ('missing_quantity'), ('missing_price'), ('accepted')),
counted AS (
  SELECT reason, count(*) AS n FROM reasons GROUP BY reason
  UNION ALL SELECT 'duplicate', (SELECT sum(copies - 1) FROM per_line))
SELECT names.reason, CAST(coalesce(sum(counted.n), 0) AS BIGINT) AS row_count
FROM names LEFT JOIN counted ON names.reason = counted.reason
GROUP BY names.reason
"""

REJECTED_LINES_SQL = f"""
WITH per_line AS (
  SELECT DISTINCT line_id, paid_at AS paid_at_text, lineitem_quantity AS quantity,
         lineitem_price AS price
  FROM order_lines),
parsed AS (SELECT *, {PAID_AT_SQL.replace('paid_at', 'paid_at_text')} AS ts FROM per_line),
reasons AS (
  SELECT line_id, paid_at_text,
         CASE WHEN paid_at_text IS NULL THEN 'missing_paid_at'
              WHEN ts IS NULL OR ts < TIMESTAMP '0001-01-01' THEN 'bad_paid_at'
              WHEN quantity IS NULL THEN 'missing_quantity'
              WHEN price IS NULL THEN 'missing_price' ELSE 'accepted' END AS reason
  FROM parsed)
SELECT line_id, paid_at_text, reason FROM reasons WHERE reason <> 'accepted'
"""
