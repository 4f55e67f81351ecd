"""Equivalent SQL (DuckDB dialect) for the point jobs that have an exact answer."""

ENCODE_LABEL_SQL = """
SELECT a, b, LABEL, CAST(CASE WHEN LABEL = 'Fatal' THEN 0 ELSE 1 END AS INTEGER) AS label_code FROM points2d
"""

SCALE_FEATURES_SQL = """
WITH r AS (SELECT min(a) AS la, max(a) AS ha, min(b) AS lb, max(b) AS hb, min(c) AS lc, max(c) AS hc FROM points3d)
SELECT a, b, c,
       CASE WHEN ha = la THEN 0.5 ELSE (a - la) / (ha - la) END AS a_scaled,
       CASE WHEN hb = lb THEN 0.5 ELSE (b - lb) / (hb - lb) END AS b_scaled,
       CASE WHEN hc = lc THEN 0.5 ELSE (c - lc) / (hc - lc) END AS c_scaled
FROM points3d, r
"""

POINT_COLUMN_RANGES_SQL = """
SELECT 'a' AS "column", min(a) AS lo, max(a) AS hi FROM points3d
UNION ALL SELECT 'b', min(b), max(b) FROM points3d
UNION ALL SELECT 'c', min(c), max(c) FROM points3d
"""

# Accepted ranges: a in [-0.98484, 1.06882], b in [0.06052, 9.81266].
CLEAN_POINTS_SQL = r"""
WITH t AS (
  SELECT regexp_replace(a, '^\s+|\s+$', '', 'g') AS ta, regexp_replace(b, '^\s+|\s+$', '', 'g') AS tb, LABEL
  FROM points2d_raw
), p AS (
  SELECT CASE WHEN regexp_full_match(ta, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(ta AS DOUBLE) END AS a,
         CASE WHEN regexp_full_match(tb, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(tb AS DOUBLE) END AS b,
         LABEL
  FROM t
)
SELECT a, b, LABEL FROM p
WHERE a BETWEEN -0.98484 AND 1.06882 AND b BETWEEN 0.06052 AND 9.81266
  AND regexp_replace(LABEL, '^\s+|\s+$', '', 'g') <> '' AND NOT regexp_matches(lower(LABEL), 'null|error|unknown')
"""
