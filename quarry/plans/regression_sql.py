"""Equivalent SQL (DuckDB dialect) for the linear model, over ``labelled_points`` and ``score_inputs``.

With one feature the elastic-net fit on standardised data has a closed form:
slope = sign(r) * max(|r| - reg*l1/sy, 0) / (1 + reg*(1-l1)/sy) * sy/sx and
intercept = mean(label) - slope * mean(X), with reg = 0.4 and l1 = 0.3.
"""

_MODEL = """
WITH clean AS (SELECT X, label FROM labelled_points WHERE X IS NOT NULL AND label IS NOT NULL),
s AS (SELECT corr(X, label) AS r, stddev_pop(X) AS sx, stddev_pop(label) AS sy, avg(X) AS mx, avg(label) AS my,
             count(*) AS n FROM clean),
m AS (SELECT sign(r) * greatest(abs(r) - 0.4 * 0.3 / sy, 0) / (1 + 0.4 * 0.7 / sy) * sy / sx AS slope, mx, my, n FROM s),
model AS (SELECT slope, my - slope * mx AS intercept, n FROM m)
"""

FIT_LINEAR_SQL = _MODEL + "SELECT slope, intercept, n AS n_rows FROM model"

LINEAR_TRAINING_PREDICTIONS_SQL = _MODEL + """
SELECT X, label, intercept + slope * X AS prediction FROM clean, model
"""

SCORE_CSV_SQL = _MODEL + r"""
, inputs AS (SELECT regexp_replace(X, '^\s+|\s+$', '', 'g') AS t FROM score_inputs)
SELECT CAST(t AS DOUBLE) AS X, intercept + slope * CAST(t AS DOUBLE) AS prediction
FROM inputs, model
WHERE regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(CAST(t AS DOUBLE))
"""
