"""Parsing of the raw payment-time text.

Exports write the payment time in several layouts.  A value is accepted when
the whole text matches one layout with zero-padded fields and names a real
calendar time; everything else is invalid (junk, impossible dates, blanks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted payment-time layouts, as one whole-text pattern with zero-padded fields:
# date and time with a blank or T between, date only, and the slash form, where the
# month comes first.
PAID_AT_LAYOUT = r"^(?:\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?|\d{2}/\d{2}/\d{4} \d{2}:\d{2})\z"

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_INVALID = "invalid"


def parse_paid_at(text: Column) -> Column:
    """Timestamp (session zone, UTC) of a raw payment-time text, else NULL.

    The layout test guards zero padding; the cast rejects impossible dates and
    times (month 13, February 30, hour 24); year 0 does not exist in the
    calendar and is rejected as well.  A cast takes a fraction of the time of a
    parser with a datetime pattern, and every result reads the parsed lines.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length)

    dashed = (F.when(part(3, 1) == "/", F.concat(part(7, 4), F.lit("-"), part(1, 2), F.lit("-"), part(4, 2), part(11, 6), F.lit(":00")))
              .otherwise(text))
    return F.when(text.rlike(PAID_AT_LAYOUT) & ~dashed.startswith("0000"), dashed.try_cast("timestamp"))


def paid_at_status(text: Column, parsed: Column) -> Column:
    return (F.when(text.isNull(), F.lit(STATUS_MISSING))
            .when(parsed.isNull(), F.lit(STATUS_INVALID))
            .otherwise(F.lit(STATUS_OK)))


def paid_at_parse(order_lines: DataFrame) -> DataFrame:
    """One row per line_id: raw text, parsed time and status ok/missing/invalid."""
    lines = order_lines.select("line_id", F.col("paid_at").alias("paid_at_text")).dropDuplicates(["line_id"])
    parsed = parse_paid_at(F.col("paid_at_text"))
    return lines.select(
        "line_id", "paid_at_text",
        parsed.alias("paid_at"),
        paid_at_status(F.col("paid_at_text"), parsed).alias("status"))


# Whole-text layout tests and parses of the same payment-time layouts, for
# DuckDB (used by the SQL statements that describe the results).
PAID_AT_SQL = r"""(CASE
    WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(paid_at, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(paid_at, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(paid_at, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}') THEN try_strptime(paid_at, '%Y-%m-%d')
  END)"""

PAID_AT_PARSE_SQL = f"""
WITH src AS (SELECT DISTINCT line_id, paid_at FROM order_lines),
parsed AS (SELECT line_id, paid_at AS paid_at_text, {PAID_AT_SQL} AS ts FROM src),
checked AS (SELECT line_id, paid_at_text,
                   CASE WHEN ts IS NOT NULL AND year(ts) >= 1 AND ts >= TIMESTAMP '0001-01-01' THEN ts END AS paid_at
            FROM parsed)
SELECT line_id, paid_at_text, paid_at,
       CASE WHEN paid_at_text IS NULL THEN 'missing' WHEN paid_at IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM checked
"""
