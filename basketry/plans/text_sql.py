"""Independent DuckDB statements for the exact text jobs, used to cross-check them.

Only exact tokens and lines are stated here: DuckDB's ``lower`` differs from
full Unicode lower-casing on letters such as the dotted capital I, so the
normalized jobs are checked against plain Python instead.
"""

WORD_COUNT = r"""
SELECT word, COUNT(*) AS "count"
FROM (SELECT UNNEST(regexp_split_to_array(text, '[\t-\r ]+')) AS word FROM texts)
WHERE word <> '' GROUP BY word"""

TEXT_TOKENS = r"""
WITH split AS (
  SELECT id, list_filter(regexp_split_to_array(text, '[\t-\r ]+'), lambda x: x <> '') AS tokens
  FROM texts
)
SELECT id, CAST(position AS INTEGER) AS position, token
FROM (SELECT id, UNNEST(tokens) AS token, UNNEST(generate_series(1, len(tokens))) AS position
      FROM split)"""

TEXT_LINES = r"""
WITH split AS (
  SELECT id, regexp_split_to_array(text, '\r\n|[\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}]') AS pieces
  FROM texts WHERE text <> ''
), numbered AS (
  SELECT id, UNNEST(pieces) AS line, UNNEST(generate_series(1, len(pieces))) AS line_no FROM split
)
SELECT id, CAST(line_no AS INTEGER) AS line_no, line FROM numbered
WHERE regexp_matches(line,
  '[^\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')"""
