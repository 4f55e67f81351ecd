"""Equivalent SQL (DuckDB dialect) for corpus jobs, over a view ``text_lines``."""

# Words of each line: none for a line of only spaces, else the line without
# trailing spaces split at every single space.
_WORDS = """
WITH w AS (
  SELECT doc, line_no, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines
)
"""

WORD_COUNTS_SQL = _WORDS + """
SELECT word, COUNT(*) AS n FROM (SELECT unnest(words) AS word FROM w) GROUP BY word
"""

TOP_WORDS_SQL = _WORDS + """
, c AS (SELECT word, COUNT(*) AS n FROM (SELECT unnest(words) AS word FROM w) WHERE word <> '' GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank
FROM c ORDER BY n DESC, word LIMIT 20
"""

_STATS = """
  COUNT(*) AS n_lines,
  CAST(COALESCE(SUM(CASE WHEN line <> '' THEN len(words) ELSE 0 END), 0) AS BIGINT) AS n_words,
  CAST(COALESCE(SUM(length(line)), 0) AS BIGINT) AS n_chars,
  CAST(COALESCE(SUM(length(replace(line, ' ', ''))), 0) AS BIGINT) AS n_non_space,
  CAST(COALESCE(SUM(length(regexp_replace(line, '[^0-9]', '', 'g'))), 0) AS BIGINT) AS n_digits,
  CAST(COALESCE(SUM(length(regexp_replace(line, '[^0-9.]', '', 'g'))), 0) AS BIGINT) AS n_digits_or_dots
"""

CORPUS_STATS_PER_DOC_SQL = _WORDS + "SELECT doc," + _STATS + "FROM w GROUP BY doc"

FIXED_LENGTH_WORDS_SQL = _WORDS + """
, c AS (
  SELECT word, COUNT(*) AS n FROM (SELECT unnest(words) AS word FROM w WHERE line <> '')
  WHERE length(word) = 4 AND lower(word) <> 'kavo' GROUP BY word
)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS n_words,
       (SELECT word FROM c ORDER BY n DESC, word DESC LIMIT 1) AS top_word,
       (SELECT n FROM c ORDER BY n DESC, word DESC LIMIT 1) AS top_n
FROM c
"""

CORPUS_REPORT_SQL = _WORDS + """
, c AS (
  SELECT word, COUNT(*) AS n FROM (SELECT unnest(words) AS word FROM w WHERE line <> '')
  WHERE length(word) = 5 AND lower(word) <> 'disco' GROUP BY word
), s AS (SELECT""" + _STATS + """FROM w)
SELECT s.*, (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM c) AS n_five_letter,
       (SELECT word FROM c ORDER BY n DESC, word DESC LIMIT 1) AS top_word,
       (SELECT n FROM c ORDER BY n DESC, word DESC LIMIT 1) AS top_n
FROM s
"""

FIRST_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY doc, line_no) AS INTEGER) AS pos, doc, line_no, line
FROM text_lines ORDER BY doc, line_no LIMIT 10
"""

# Running bracket depth over every bracket of a doc in line and position order.
BRACKET_AUDIT_SQL = """
WITH b AS (
  SELECT doc, line_no, generate_subscripts(br, 1) AS pos, unnest(br) AS c
  FROM (SELECT doc, line_no, regexp_extract_all(line, '[()]') AS br FROM text_lines)
), d AS (
  SELECT doc, c,
         SUM(CASE WHEN c = '(' THEN 1 ELSE -1 END) OVER (PARTITION BY doc ORDER BY line_no, pos
                                                         ROWS UNBOUNDED PRECEDING) AS depth
  FROM b
), per AS (
  SELECT doc, COUNT(*) FILTER (WHERE c = '(') AS n_open, COUNT(*) FILTER (WHERE c = ')') AS n_close,
         MIN(depth) AS lowest
  FROM d GROUP BY doc
)
SELECT docs.doc, CAST(COALESCE(n_open, 0) AS BIGINT) AS n_open, CAST(COALESCE(n_close, 0) AS BIGINT) AS n_close,
       COALESCE(n_open, 0) = COALESCE(n_close, 0) AND COALESCE(lowest, 0) >= 0 AS balanced
FROM (SELECT DISTINCT doc FROM text_lines) docs LEFT JOIN per USING (doc)
"""
