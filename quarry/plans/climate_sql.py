"""Equivalent SQL (DuckDB dialect) for the jobs over temperatures, over a view ``weather_obs``."""

_DAYS = r"""
WITH t AS (
  SELECT station, regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(temperaturemin, '^\s+|\s+$', '', 'g') AS lo, regexp_replace(temperaturemax, '^\s+|\s+$', '', 'g') AS hi
  FROM weather_obs
), r AS (
  SELECT station, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS date, (CAST(lo AS DECIMAL(20,6)) + CAST(hi AS DECIMAL(20,6))) / 2 AS temp
  FROM t
  WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(lo, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(hi, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
"""

WEATHER_MONTHLY_ANOMALIES_SQL = _DAYS + """
, n AS (SELECT station, month(date) AS month, avg(temp) AS normal FROM r GROUP BY ALL),
m AS (
  SELECT station, year(date) AS year, month(date) AS month, COUNT(DISTINCT date) AS n_days, avg(temp) AS mean FROM r GROUP BY ALL
)
SELECT station, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, n_days, round(mean, 6) AS mean_temperature,
       round(normal, 6) AS normal, round(mean - normal, 6) AS anomaly
FROM m JOIN n USING (station, month)
"""

# Days and temperatures as differences from the means of their station and month.
WARMING_TRENDS_SQL = _DAYS + """
, d AS (SELECT station, date, date_diff('day', DATE '2000-01-01', date) AS x, avg(temp) AS y FROM r GROUP BY ALL),
c AS (
  SELECT station, month(date) AS month, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y
  FROM d WINDOW w AS (PARTITION BY station, month(date))
), s AS (
  SELECT station, COUNT(*) AS n_days, COUNT(*) - COUNT(DISTINCT month) - 1 AS free, SUM(x * x) AS xx, SUM(x * y) AS xy, SUM(y * y) AS yy
  FROM c GROUP BY station
)
SELECT station, n_days, CASE WHEN xx > 0 THEN 3652.5 * xy / xx END AS trend,
       CASE WHEN xx > 0 AND free > 0 THEN 3652.5 * sqrt(greatest(yy - xy * xy / xx, 0) / free / xx) END AS std_error
FROM s
"""
