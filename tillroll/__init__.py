"""tillroll: retail order analytics as Spark DataFrame operators.

Raw order-line exports, a product catalog, a category margin sheet and a
site-search report go in; cleaned sale lines, rollups, customer value and
churn tables, category profitability, search-to-catalog gaps, basket rules,
customer clusters and sales forecasts come out.  Every operator takes and
returns DataFrames and leaves physical planning to Catalyst and AQE.
"""

from tillroll.session import build_session, ensure_utc

__all__ = ["build_session", "ensure_utc"]
