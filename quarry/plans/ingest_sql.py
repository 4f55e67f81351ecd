"""Equivalent SQL (DuckDB dialect) for the order-line ingest, over ``order_lines``."""

# Valid rows: strict M/d/yyyy H:mm date, quantity and price present and above 0.
# Per (ORDERNUMBER, ORDERLINENUMBER) the row from the greatest SOURCE_FILE wins.
_CURRENT = """
WITH v AS (
  SELECT *,
         CAST(CASE WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                   THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') END AS TIMESTAMP) AS order_ts,
         CAST(CAST(PRICEEACH AS DECIMAL(18,2)) * QUANTITYORDERED AS DECIMAL(18,2)) AS amount
  FROM order_lines
), cur AS (
  SELECT * FROM v
  WHERE order_ts IS NOT NULL AND QUANTITYORDERED > 0 AND PRICEEACH > 0
    AND ORDERNUMBER IS NOT NULL AND ORDERLINENUMBER IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER
                             ORDER BY SOURCE_FILE DESC, order_ts DESC, QUANTITYORDERED DESC, PRICEEACH DESC,
                                      amount DESC, STATUS DESC, CUSTOMERNAME DESC, PRODUCTCODE DESC) = 1
)
"""

ORDER_LINES_INGEST_SQL = _CURRENT + """
SELECT ORDERNUMBER, ORDERLINENUMBER, order_ts, QUANTITYORDERED, PRICEEACH, amount, STATUS, CUSTOMERNAME,
       PRODUCTCODE, SOURCE_FILE
FROM cur
"""

LIVE_ORDER_LINES_INGEST_SQL = _CURRENT + """
SELECT ORDERNUMBER, ORDERLINENUMBER, order_ts, amount, STATUS, SOURCE_FILE FROM cur
"""

QUARANTINE_SUMMARY_SQL = """
WITH v AS (
  SELECT *,
         CASE WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') END AS order_ts
  FROM order_lines
), r AS (
  SELECT SOURCE_FILE,
         CASE WHEN ORDERNUMBER IS NULL OR ORDERLINENUMBER IS NULL THEN 'missing order or line number'
              WHEN order_ts IS NULL THEN 'ORDERDATE is not M/d/yyyy H:mm'
              WHEN QUANTITYORDERED IS NULL THEN 'missing QUANTITYORDERED'
              WHEN QUANTITYORDERED <= 0 THEN 'QUANTITYORDERED not above 0'
              WHEN PRICEEACH IS NULL THEN 'missing PRICEEACH'
              WHEN isnan(PRICEEACH) OR PRICEEACH <= 0 THEN 'PRICEEACH not above 0' END AS reason
  FROM v
)
SELECT SOURCE_FILE, reason, COUNT(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY SOURCE_FILE, reason
"""

# The clean table after each of ten loads, from all valid rows of the files so far.
ORDER_TABLE_VERSIONS_SQL = """
WITH f AS (
  SELECT SOURCE_FILE, CAST(floor(10 * (row_number() OVER (ORDER BY SOURCE_FILE) - 1) / COUNT(*) OVER ()) AS INTEGER) + 1 AS load
  FROM (SELECT DISTINCT SOURCE_FILE FROM order_lines)
), v AS (
  SELECT ORDERNUMBER AS o, ORDERLINENUMBER AS l, SOURCE_FILE, load, STATUS, CAST(PRICEEACH AS DECIMAL(18,2)) * QUANTITYORDERED AS amount
  FROM order_lines JOIN f USING (SOURCE_FILE)
  WHERE regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
    AND try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') IS NOT NULL AND QUANTITYORDERED > 0 AND PRICEEACH > 0
), t AS (
  SELECT n.load AS version, o, l, STATUS, amount
  FROM (SELECT DISTINCT load FROM f) n JOIN v ON v.load <= n.load
  QUALIFY row_number() OVER (PARTITION BY n.load, o, l ORDER BY SOURCE_FILE DESC, STATUS DESC, amount DESC) = 1
), c AS (
  SELECT *, lag(version) OVER w IS NULL AS added, (lag(STATUS) OVER w, lag(amount) OVER w) <> (STATUS, amount) AS changed
  FROM t WINDOW w AS (PARTITION BY o, l ORDER BY version)
)
SELECT n.load AS version, COUNT(o) AS n_lines, COUNT(*) FILTER (WHERE added) AS n_added,
       COUNT(*) FILTER (WHERE NOT added AND changed) AS n_changed, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM (SELECT DISTINCT load FROM f) n LEFT JOIN c ON c.version = n.load GROUP BY n.load
"""

LIVE_ORDER_STATUS_SQL = """
WITH a AS (
  SELECT *, CAST(CAST(PRICEEACH AS DECIMAL(18,2)) * QUANTITYORDERED AS DECIMAL(18,2)) AS amount FROM order_lines
), t AS (
  SELECT STATUS, amount FROM a
  QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY SOURCE_FILE DESC, STATUS DESC, amount DESC NULLS LAST) = 1
)
SELECT STATUS, COUNT(*) AS n_lines, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_amount FROM t GROUP BY STATUS
"""
