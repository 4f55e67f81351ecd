"""Equivalent SQL (DuckDB dialect) for the order-line reports.

Each constant states, over a view named ``order_lines``, what the matching
function in ``quarry.plans.sales`` returns; the tests compare the two.
"""

# Order lines with their strictly parsed day and exact amount.
_LINES = """
WITH lines AS (
  SELECT *,
         CAST(CASE WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                   THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') END AS DATE) AS day,
         CAST(CAST(PRICEEACH AS DECIMAL(18,2)) * QUANTITYORDERED AS DECIMAL(18,2)) AS amount
  FROM order_lines
)
"""

BEST_SELLING_DAYS_SQL = _LINES + """
, days AS (
  SELECT day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_sales
  FROM lines WHERE day IS NOT NULL GROUP BY day
)
SELECT day, total_sales, CAST(row_number() OVER (ORDER BY total_sales DESC, day) AS INTEGER) AS rank
FROM days ORDER BY total_sales DESC, day LIMIT 10
"""

TOP_ORDER_LINES_SQL = _LINES + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, ORDERNUMBER, ORDERLINENUMBER, SOURCE_FILE,
                                        QUANTITYORDERED, PRICEEACH) AS INTEGER) AS rank,
       ORDERNUMBER, ORDERLINENUMBER, QUANTITYORDERED, PRICEEACH, amount
FROM lines WHERE amount IS NOT NULL
ORDER BY amount DESC, ORDERNUMBER, ORDERLINENUMBER, SOURCE_FILE, QUANTITYORDERED, PRICEEACH LIMIT 3
"""

TOP_ORDER_AMOUNTS_SQL = _LINES + """
, pairs AS (SELECT DISTINCT ORDERNUMBER, CAST(amount AS DECIMAL(38,2)) AS amount FROM lines WHERE amount IS NOT NULL)
SELECT ORDERNUMBER, amount, CAST(row_number() OVER (ORDER BY amount DESC, ORDERNUMBER) AS INTEGER) AS rank
FROM pairs ORDER BY amount DESC, ORDERNUMBER LIMIT 10
"""

MONTHLY_SALES_TOTALS_SQL = _LINES + """
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_sales,
       COUNT(*) AS n_lines, COUNT(DISTINCT ORDERNUMBER) AS n_orders
FROM lines WHERE day IS NOT NULL GROUP BY 1, 2
"""

BEST_DAY_PER_YEAR_SQL = _LINES + """
, days AS (
  SELECT day, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_sales
  FROM lines WHERE day IS NOT NULL GROUP BY day
)
SELECT CAST(year(day) AS INTEGER) AS year, day, total_sales
FROM days
QUALIFY row_number() OVER (PARTITION BY year(day) ORDER BY total_sales DESC, day) = 1
"""

TOP_CUSTOMERS_SQL = _LINES + """
, c AS (
  SELECT CUSTOMERNAME, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_sales, COUNT(*) AS n_lines
  FROM lines GROUP BY CUSTOMERNAME
)
SELECT CUSTOMERNAME, total_sales, n_lines,
       CAST(row_number() OVER (ORDER BY total_sales DESC, CUSTOMERNAME) AS INTEGER) AS rank
FROM c ORDER BY total_sales DESC, CUSTOMERNAME LIMIT 20
"""

PRODUCTLINE_YEARLY_TOTALS_SQL = _LINES + """
SELECT PRODUCTLINE, YEAR_ID, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_sales, COUNT(*) AS n_lines
FROM lines GROUP BY PRODUCTLINE, YEAR_ID
"""

READ_ORDER_LINE_FILES_SQL = """
SELECT ORDERNUMBER, ORDERLINENUMBER, QUANTITYORDERED, PRICEEACH, SALES, ORDERDATE, STATUS, CUSTOMERNAME,
       ADDRESSLINE1, SOURCE_FILE,
       CAST(CASE WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                 THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') END AS TIMESTAMP) AS order_ts
FROM order_lines
"""

LATE_ORDER_LINES_SQL = _LINES + """
, marks AS (
  SELECT SOURCE_FILE,
         DATE '1970-01-01' + CAST(max(quantile_disc(day - DATE '1970-01-01', 0.5))
             OVER (ORDER BY SOURCE_FILE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS INTEGER) AS watermark_day
  FROM lines WHERE day IS NOT NULL GROUP BY SOURCE_FILE
)
SELECT ORDERNUMBER, ORDERLINENUMBER, SOURCE_FILE, day, watermark_day, CAST(watermark_day - day AS INTEGER) AS lag_days
FROM lines JOIN marks USING (SOURCE_FILE)
WHERE day IS NOT NULL AND day < watermark_day
"""
