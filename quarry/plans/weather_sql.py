"""Equivalent SQL (DuckDB dialect) for the weather reports, over a view ``weather_obs``."""

# Weather rows typed: trimmed plain decimals, strict yyyy-MM-dd dates.
_TYPED = r"""
WITH t AS (
  SELECT station, fog, rain, thunder,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(temperaturemin, '^\s+|\s+$', '', 'g') AS tmin,
         regexp_replace(temperaturemax, '^\s+|\s+$', '', 'g') AS tmax,
         regexp_replace(precipitation, '^\s+|\s+$', '', 'g') AS prcp,
         regexp_replace(snowfall, '^\s+|\s+$', '', 'g') AS snow,
         regexp_replace(snowdepth, '^\s+|\s+$', '', 'g') AS snwd,
         regexp_replace(avgwindspeed, '^\s+|\s+$', '', 'g') AS wind,
         regexp_replace(fastest2minwinddir, '^\s+|\s+$', '', 'g') AS wdir,
         regexp_replace(fastest2minwindspeed, '^\s+|\s+$', '', 'g') AS wspd
  FROM weather_obs
), typed AS (
  SELECT station,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(tmin, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(tmin AS DOUBLE) END AS temperaturemin,
         CASE WHEN regexp_full_match(tmax, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(tmax AS DOUBLE) END AS temperaturemax,
         CASE WHEN regexp_full_match(prcp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(prcp AS DOUBLE) END AS precipitation,
         CASE WHEN regexp_full_match(snow, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(snow AS DOUBLE) END AS snowfall,
         CASE WHEN regexp_full_match(snwd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(snwd AS DOUBLE) END AS snowdepth,
         CASE WHEN regexp_full_match(wind, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(wind AS DOUBLE) END AS avgwindspeed,
         CASE WHEN regexp_full_match(wdir, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
               AND CAST(wdir AS DECIMAL(38,6)) = floor(CAST(wdir AS DECIMAL(38,6))) THEN TRY_CAST(CAST(wdir AS DECIMAL(38,6)) AS INTEGER) END AS fastest2minwinddir,
         CASE WHEN regexp_full_match(wspd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(wspd AS DOUBLE) END AS fastest2minwindspeed,
         fog, rain, thunder,
         CASE WHEN regexp_full_match(wind, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(wind AS DECIMAL(38,6)) END AS wind_dec
  FROM t
)
"""

READ_WEATHER_TYPED_SQL = _TYPED + """
SELECT station, date, temperaturemin, temperaturemax, precipitation, snowfall, snowdepth, avgwindspeed,
       fastest2minwinddir, fastest2minwindspeed, fog, rain, thunder
FROM typed
"""

WEATHER_FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS pos, station, date, temperaturemin, temperaturemax, avgwindspeed
FROM weather_obs
WINDOW w AS (ORDER BY station NULLS FIRST, date NULLS FIRST, temperaturemin NULLS FIRST, temperaturemax NULLS FIRST,
             precipitation NULLS FIRST, snowfall NULLS FIRST, snowdepth NULLS FIRST, avgwindspeed NULLS FIRST,
             fastest2minwinddir NULLS FIRST, fastest2minwindspeed NULLS FIRST, fog NULLS FIRST, rain NULLS FIRST,
             thunder NULLS FIRST)
QUALIFY pos <= 3
"""

COLUMN_RANGES_SQL = _TYPED + """
SELECT 'temperaturemin' AS "column", min(temperaturemin) AS lo, max(temperaturemin) AS hi, count(temperaturemin) AS n_values FROM typed
UNION ALL
SELECT 'temperaturemax', min(temperaturemax), max(temperaturemax), count(temperaturemax) FROM typed
"""

WITH_YEAR_SQL = _TYPED + """
SELECT station, date, CAST(year(date) AS INTEGER) AS year FROM typed
"""

YEARLY_EXTREMES_SQL = _TYPED + """
SELECT CAST(year(date) AS INTEGER) AS year, min(temperaturemin) AS lo, max(temperaturemax) AS hi
FROM typed WHERE date IS NOT NULL GROUP BY 1
"""

# The mean is rounded half away from zero exactly, in integer millionths.
WEATHER_REPORT_SQL = _TYPED + """
, complete AS (
  SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_distinct_complete
  FROM (SELECT DISTINCT * EXCLUDE (wind_dec) FROM typed
        WHERE station IS NOT NULL AND date IS NOT NULL AND temperaturemin IS NOT NULL
          AND temperaturemax IS NOT NULL AND precipitation IS NOT NULL AND snowfall IS NOT NULL
          AND snowdepth IS NOT NULL AND avgwindspeed IS NOT NULL AND fastest2minwinddir IS NOT NULL
          AND fastest2minwindspeed IS NOT NULL AND fog IS NOT NULL AND rain IS NOT NULL AND thunder IS NOT NULL)
  GROUP BY 1
), g AS (
  SELECT CAST(year(date) AS INTEGER) AS year,
         min(temperaturemin) AS min_temperature, max(temperaturemax) AS max_temperature,
         count(*) AS n_records,
         sum(CAST(wind_dec * 1000000 AS HUGEINT)) AS s, count(wind_dec) AS n
  FROM typed WHERE date IS NOT NULL GROUP BY 1
)
SELECT g.year, min_temperature, max_temperature, n_records, COALESCE(n_distinct_complete, 0) AS n_distinct_complete,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n * 10000) // (2 * n * 10000)) AS DOUBLE) / 100 END AS mean_windspeed
FROM g LEFT JOIN complete USING (year)
"""
