"""Equivalent SQL (DuckDB dialect) for integer jobs over ``factor_inputs`` and ``int_vectors``."""

# Trial division as a recursive walk: divide out d while it divides, else try d + 1
# until d * d exceeds what is left; a remainder above 1 is the last prime.
_FACTORS = """
WITH RECURSIVE walk(n, rem, d, factors) AS (
  SELECT n, CAST(n AS BIGINT), CAST(2 AS BIGINT), []::BIGINT[]
  FROM (SELECT DISTINCT n FROM factor_inputs WHERE n IS NOT NULL AND n >= 2)
  UNION ALL
  SELECT n,
         CASE WHEN rem % d = 0 THEN rem // d ELSE rem END,
         CASE WHEN rem % d = 0 THEN d ELSE d + 1 END,
         CASE WHEN rem % d = 0 THEN list_append(factors, d) ELSE factors END
  FROM walk WHERE rem > 1 AND d * d <= rem
), done AS (
  SELECT n, CASE WHEN rem > 1 THEN list_append(factors, rem) ELSE factors END AS factors
  FROM walk WHERE rem = 1 OR d * d > rem
)
"""

PRIME_FACTOR_REPORT_SQL = _FACTORS + """
SELECT n, array_to_string(factors, ',') AS factors FROM done
UNION ALL
SELECT DISTINCT n, '1' FROM factor_inputs WHERE n IS NOT NULL AND n < 2
"""

DISTINCT_PRIMES_SQL = _FACTORS + """
SELECT DISTINCT CAST(unnest(factors) AS INTEGER) AS prime FROM done
"""

SQUARED_NORMS_SQL = """
SELECT vec_id,
       CASE WHEN vals IS NULL THEN NULL
            ELSE CAST(COALESCE(list_sum(list_transform(vals, lambda x: CAST(x AS BIGINT) * x)), 0) AS BIGINT) END AS sq_norm,
       CASE WHEN vals IS NULL THEN NULL ELSE CAST(len(list_filter(vals, lambda x: x IS NOT NULL)) AS INTEGER) END AS n_values
FROM int_vectors
"""
