"""Equivalent SQL (DuckDB dialect) for the jobs over order histories, over a view ``order_lines``."""

ORDER_LINE_HISTORY_SQL = """
WITH d AS (
  SELECT ORDERNUMBER, ORDERLINENUMBER, SOURCE_FILE, max(STATUS) AS STATUS
  FROM order_lines GROUP BY ALL
), r AS (
  SELECT *, lag(STATUS) OVER w IS NOT DISTINCT FROM STATUS AND lag(SOURCE_FILE) OVER w IS NOT NULL AS same
  FROM d WINDOW w AS (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY SOURCE_FILE)
)
SELECT ORDERNUMBER, ORDERLINENUMBER, STATUS, SOURCE_FILE AS from_file,
       lead(SOURCE_FILE) OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY SOURCE_FILE) AS to_file
FROM r WHERE NOT same
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT ORDERNUMBER, PRODUCTCODE FROM order_lines),
s AS (SELECT PRODUCTCODE, COUNT(*) AS n FROM b GROUP BY PRODUCTCODE),
p AS (
  SELECT x.PRODUCTCODE AS product_a, y.PRODUCTCODE AS product_b, COUNT(*) AS n_orders
  FROM b x JOIN b y ON x.ORDERNUMBER = y.ORDERNUMBER AND x.PRODUCTCODE < y.PRODUCTCODE GROUP BY ALL
)
SELECT product_a, product_b, n_orders,
       n_orders::DOUBLE * (SELECT COUNT(DISTINCT ORDERNUMBER) FROM order_lines) / (sa.n::DOUBLE * sb.n) AS lift
FROM p JOIN s sa ON sa.PRODUCTCODE = product_a JOIN s sb ON sb.PRODUCTCODE = product_b
"""

CUSTOMER_RETENTION_SQL = """
WITH q AS (
  SELECT DISTINCT CUSTOMERNAME, PHONE, date_trunc('quarter', try_strptime(ORDERDATE, '%m/%d/%Y %H:%M')) AS q
  FROM order_lines
  WHERE regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
), c AS (
  SELECT *, min(q) OVER (PARTITION BY CUSTOMERNAME, PHONE) AS cohort FROM q WHERE q IS NOT NULL
), n AS (SELECT cohort, COUNT(*) AS n FROM c WHERE q = cohort GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort, CAST(date_diff('quarter', c.cohort, q) AS INTEGER) AS quarters_since,
       COUNT(*) AS n_customers, COUNT(*) / any_value(n.n)::DOUBLE AS share
FROM c JOIN n USING (cohort) GROUP BY c.cohort, q
"""
