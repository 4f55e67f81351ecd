"""Equivalent SQL (DuckDB dialect) for revenue reports, over a view ``revenue_entries``."""

LEDGER_YEAR_TOTALS_SQL = """
SELECT source, year, CAST(COALESCE(SUM(euros), 0) AS BIGINT) AS total_euros, COUNT(*) AS n_entries
FROM revenue_entries WHERE year IS NOT NULL GROUP BY source, year
"""

PERIOD_LOOKUP_SQL = """
SELECT year, CAST(COALESCE(SUM(euros), 0) AS BIGINT) AS total_euros, COUNT(*) AS n_entries
FROM revenue_entries WHERE year = 2019 GROUP BY year
"""

BEST_PERIOD_SQL = """
SELECT year, CAST(COALESCE(SUM(euros), 0) AS BIGINT) AS total_euros
FROM revenue_entries WHERE year IS NOT NULL GROUP BY year
ORDER BY total_euros DESC, year LIMIT 1
"""

BEST_RAW_ENTRY_SQL = """
SELECT source, year, euros FROM revenue_entries WHERE euros IS NOT NULL
ORDER BY euros DESC, year ASC NULLS LAST, source LIMIT 1
"""

YEARLY_SALES_REPORT_SQL = """
SELECT year, CAST(COALESCE(SUM(euros), 0) AS BIGINT) AS total_euros, COUNT(*) AS n_entries,
       COUNT(DISTINCT source) AS n_sources
FROM revenue_entries WHERE year IS NOT NULL GROUP BY year
"""
