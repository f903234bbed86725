"""Catalog enrichment: product margins (P) and enriched sale lines (E).

Joins compare text exactly: a category name with other case or a trailing
space finds no margin, and a SKU listed twice in the catalog joins twice.
That fan-out is part of the analysis (revenue per SKU counts each copy);
:func:`duplicate_keys` measures it.

Join strategy is left to the planner: the margin sheet is tiny and is
broadcast by its measured size; the catalog grows with the business, so its
join with the sale lines is broadcast only while the runtime size allows and
is a sort-merge join (with AQE skew splitting) beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.lines import LINE_ITEM_COLUMNS, with_lines


def products_with_margins(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Catalog rows with all three texts present, left-joined to their margin."""
    kept = (products.select("sku", "product_name", "category_name")
            .where(F.col("sku").isNotNull() & F.col("product_name").isNotNull()
                   & F.col("category_name").isNotNull()))
    margins = categories.select(F.col("category").alias("category_name"), "profit_margin")
    return kept.join(margins, "category_name", "left").select(
        "sku", "product_name", "category_name", "profit_margin")


def enriched_orders(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sale lines with category, margin and profit (unknown margin counts as 0)."""
    cat = catalog.select("sku", "category_name", "profit_margin")
    joined = lines.join(cat, "sku", "left")
    return joined.select(
        *LINE_ITEM_COLUMNS, "category_name", "profit_margin",
        (F.col("sales") * F.coalesce(F.col("profit_margin"), F.lit(0.0))).alias("profit"))


def duplicate_keys(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """SKUs with two or more catalog rows, and the sale-line rows they add."""
    copies = (catalog.where(F.col("sku").isNotNull()).groupBy("sku")
              .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    line_counts = (lines.where(F.col("sku").isNotNull()).groupBy("sku")
                   .agg(F.count(F.lit(1)).alias("lines")))
    return (copies.join(line_counts, "sku", "left")
            .select("sku", "copies", F.coalesce(F.col("lines"), F.lit(0)).alias("lines"))
            .withColumn("added_rows", F.col("lines") * (F.col("copies") - 1)))


PRODUCTS_WITH_MARGINS_CTE = """
P AS (
  SELECT p.sku, p.product_name, p.category_name, c.profit_margin
  FROM products p LEFT JOIN categories c ON p.category_name = c.category
  WHERE p.sku IS NOT NULL AND p.product_name IS NOT NULL AND p.category_name IS NOT NULL)"""

ENRICHED_ORDERS_CTE = PRODUCTS_WITH_MARGINS_CTE + """,
E AS (
  SELECT L.*, P.category_name, P.profit_margin,
         L.sales * coalesce(P.profit_margin, 0.0) AS profit
  FROM L LEFT JOIN P ON L.sku = P.sku)"""


def with_enriched(sql: str) -> str:
    """Prefix a DuckDB statement over ``L``, ``P`` and ``E`` with their definitions."""
    body = sql.strip()
    rest = body[5:] if body.upper().startswith("WITH ") else None
    if rest is not None:
        return with_lines(f"WITH {ENRICHED_ORDERS_CTE},\n{rest}")
    return with_lines(f"WITH {ENRICHED_ORDERS_CTE}\n{body}")


PRODUCTS_WITH_MARGINS_SQL = f"WITH {PRODUCTS_WITH_MARGINS_CTE}\nSELECT * FROM P"

ENRICHED_ORDERS_SQL = with_enriched("SELECT * FROM E")

DUPLICATE_KEYS_SQL = with_enriched("""
WITH dk_copies AS (SELECT sku, count(*) AS copies FROM P WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1),
dk_lines AS (SELECT sku, count(*) AS lines FROM L WHERE sku IS NOT NULL GROUP BY sku)
SELECT dk_copies.sku, dk_copies.copies, coalesce(dk_lines.lines, 0) AS lines,
       coalesce(dk_lines.lines, 0) * (dk_copies.copies - 1) AS added_rows
FROM dk_copies LEFT JOIN dk_lines ON dk_copies.sku = dk_lines.sku
""")
