"""Equivalent SQL (DuckDB dialect) for the jobs over articles and documents."""

ARTICLE_KEYWORDS_SQL = """
WITH c AS (
  SELECT doc, word, COUNT(*) AS n
  FROM (SELECT doc, unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY ALL
), s AS (
  SELECT doc, word, n,
         round(n * ln(((SELECT COUNT(DISTINCT doc) FROM text_lines) + 1) / (COUNT(*) OVER (PARTITION BY word) + 1)), 6) AS score
  FROM c
)
SELECT doc, CAST(row_number() OVER w AS INTEGER) AS rank, word, n, score
FROM s WINDOW w AS (PARTITION BY doc ORDER BY score DESC, word) QUALIFY row_number() OVER w <= 10
"""

RELATED_ARTICLES_SQL = """
WITH c AS (
  SELECT doc, word, COUNT(*) AS n
  FROM (SELECT doc, unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY ALL
), w AS (
  SELECT doc, word, n * ln(((SELECT COUNT(DISTINCT doc) FROM text_lines) + 1) / (COUNT(*) OVER (PARTITION BY word) + 1)) AS weight
  FROM c
), l AS (
  SELECT doc, sqrt(SUM(weight * weight)) AS norm FROM w GROUP BY doc
), p AS (
  SELECT a.doc, b.doc AS related_doc, SUM(a.weight * b.weight) AS product
  FROM w a JOIN w b ON a.word = b.word AND a.doc <> b.doc WHERE a.weight > 0 AND b.weight > 0 GROUP BY ALL
), s AS (
  SELECT p.doc, related_doc, round(product / x.norm / y.norm, 6) AS similarity
  FROM p JOIN l x ON x.doc = p.doc JOIN l y ON y.doc = related_doc
)
SELECT doc, CAST(row_number() OVER r AS INTEGER) AS rank, related_doc, similarity
FROM s WHERE similarity > 0
WINDOW r AS (PARTITION BY doc ORDER BY similarity DESC, related_doc) QUALIFY row_number() OVER r <= 5
"""

LANGUAGE_CORPUS_REPORT_SQL = r"""
WITH l AS (
  SELECT lang, unnest(string_split(regexp_replace(text, '\n\z', ''), chr(10))) AS line FROM documents WHERE text <> ''
), w AS (
  SELECT lang, line, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS words FROM l
), c AS (
  SELECT lang, word, COUNT(*) AS n FROM (SELECT lang, unnest(words) AS word FROM w)
  WHERE length(word) = 5 AND lower(word) <> 'disco' GROUP BY ALL
), t AS (
  SELECT lang, COUNT(*) AS n_lines, SUM(len(words)) AS n_words, SUM(length(line)) AS n_chars,
         SUM(length(replace(line, ' ', ''))) AS n_non_space, SUM(length(regexp_replace(line, '[^0-9]', '', 'g'))) AS n_digits
  FROM w GROUP BY lang
), b AS (SELECT lang, word, n FROM c QUALIFY row_number() OVER (PARTITION BY lang ORDER BY n DESC, word DESC) = 1),
d AS (SELECT lang, COUNT(*) AS n_docs FROM documents GROUP BY lang)
SELECT d.lang, n_docs, COALESCE(n_lines, 0) AS n_lines, CAST(COALESCE(n_words, 0) AS BIGINT) AS n_words,
       CAST(COALESCE(n_chars, 0) AS BIGINT) AS n_chars, CAST(COALESCE(n_non_space, 0) AS BIGINT) AS n_non_space,
       CAST(COALESCE(n_digits, 0) AS BIGINT) AS n_digits, b.word AS top_word, b.n AS top_n
FROM d LEFT JOIN t ON t.lang IS NOT DISTINCT FROM d.lang LEFT JOIN b ON b.lang IS NOT DISTINCT FROM d.lang
"""
