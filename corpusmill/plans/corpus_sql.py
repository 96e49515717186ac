"""DuckDB SQL stating what the corpus jobs return, used to check them.

Each constant is a complete query over views named after the input tables
(``text_lines``, ``corpus_files``, ``search_terms``). DuckDB's regex engine
has no look-behind and its ``\\s`` differs from Java's, so the tokenizers are
written with ``rtrim`` and an explicit character class. Integer sums are cast
to BIGINT because DuckDB widens them to HUGEINT.
"""

# Latest ingested_at wins; ties go to the greatest text, null lowest.
CURRENT_LINES_CTE = """
cur AS (
  SELECT file_id, line_no, line, written_at, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_id, line_no
      ORDER BY ingested_at DESC, line DESC NULLS LAST, written_at DESC NULLS LAST) AS rn
    FROM text_lines)
  WHERE rn = 1)
"""

# Space, tab, LF, vertical tab, form feed, CR.
_WS_CHARS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"


def space_tokens(col: str = "line") -> str:
    """DuckDB list of single-space tokens with Java split semantics."""
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, ' '), ' ') END"
    )


def whitespace_tokens(col: str = "line") -> str:
    """DuckDB list of whitespace-run tokens with Java split semantics."""
    stripped = f"rtrim({col}, {_WS_CHARS})"
    return (
        f"CASE WHEN {col} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '[ \\t\\n\\x0b\\f\\r]+') END"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes)


SPACE_TOKENS_CTE = f"""
tok AS (SELECT file_id, line_no, unnest({space_tokens()}) AS word FROM cur)
"""

WS_TOKENS_CTE = f"""
tok AS (SELECT file_id, line_no, unnest({whitespace_tokens()}) AS word FROM cur)
"""

CURRENT_LINES = _with(CURRENT_LINES_CTE) + "SELECT * FROM cur"

TOKENIZE_SPACE = _with(CURRENT_LINES_CTE) + f"""
SELECT file_id, line_no, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT file_id, line_no, {space_tokens()} AS t FROM cur) WHERE len(t) > 0
"""

TOKENIZE_WHITESPACE = _with(CURRENT_LINES_CTE) + f"""
SELECT file_id, line_no, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT file_id, line_no, {whitespace_tokens()} AS t FROM cur) WHERE len(t) > 0
"""

WORD_COUNT_SPACE = _with(CURRENT_LINES_CTE, SPACE_TOKENS_CTE) + """
SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word
"""

WORD_COUNT_WHITESPACE = _with(CURRENT_LINES_CTE, WS_TOKENS_CTE) + """
SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word
"""

MERGE_LINE_TERM_COUNTS = WORD_COUNT_WHITESPACE

WORD_COUNT_PER_FILE = _with(CURRENT_LINES_CTE, SPACE_TOKENS_CTE) + """
SELECT file_id, word, count(*)::BIGINT AS count FROM tok GROUP BY file_id, word
"""

WORD_COUNT_BY_KIND = _with(CURRENT_LINES_CTE, SPACE_TOKENS_CTE) + """
SELECT c.kind, t.word, count(*)::BIGINT AS count
FROM tok t LEFT JOIN corpus_files c USING (file_id) GROUP BY c.kind, t.word
"""

TOP_WORDS = _with(CURRENT_LINES_CTE, WS_TOKENS_CTE) + """
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT word, count(*)::BIGINT AS count FROM tok WHERE word <> '' GROUP BY word))
WHERE rank <= 100
"""

TOP_WORDS_PER_FILE = _with(CURRENT_LINES_CTE, SPACE_TOKENS_CTE) + """
SELECT file_id, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT file_id, word, count,
         row_number() OVER (PARTITION BY file_id ORDER BY count DESC, word ASC) AS rank
  FROM (SELECT file_id, word, count(*)::BIGINT AS count FROM tok WHERE word <> '' GROUP BY file_id, word))
WHERE rank <= 10
"""

WORD_LINE_FREQUENCY = _with(CURRENT_LINES_CTE, WS_TOKENS_CTE) + """
SELECT word, count(DISTINCT (file_id, line_no))::BIGINT AS n_lines, count(DISTINCT file_id)::BIGINT AS n_files
FROM tok GROUP BY word
"""

TOKENIZER_COMPARISON = _with(CURRENT_LINES_CTE) + f"""
, s AS (SELECT word, count(*) AS n FROM (SELECT unnest({space_tokens()}) AS word FROM cur) GROUP BY word)
, w AS (SELECT word, count(*) AS n FROM (SELECT unnest({whitespace_tokens()}) AS word FROM cur) GROUP BY word)
SELECT coalesce(s.word, w.word) AS word, coalesce(s.n, 0)::BIGINT AS count_space,
       coalesce(w.n, 0)::BIGINT AS count_whitespace
FROM s FULL OUTER JOIN w ON s.word = w.word
"""

# Flattened to one row per (line, word) so maps compare unambiguously; lines
# with an empty map appear once with a null word.
LINE_TERM_COUNTS_FLAT = _with(CURRENT_LINES_CTE, WS_TOKENS_CTE) + """
SELECT c.file_id, c.line_no, t.word, t.n FROM cur c LEFT JOIN (
  SELECT file_id, line_no, word, count(*)::BIGINT AS n FROM tok GROUP BY ALL) t
USING (file_id, line_no)
"""

LOOKUP_WORD_COUNTS = _with(CURRENT_LINES_CTE, WS_TOKENS_CTE) + """
SELECT s.term_id, s.term, coalesce(n, 0)::BIGINT AS count
FROM (SELECT term_id, term FROM search_terms WHERE term_use = 'lookup') s
LEFT JOIN (SELECT word, count(*) AS n FROM tok GROUP BY word) t ON s.term = t.word
"""

THE_AND_A_REPORT = _with(CURRENT_LINES_CTE, WS_TOKENS_CTE) + """
SELECT w.word, (SELECT count(*) FROM tok WHERE tok.word = w.word)::BIGINT AS count
FROM (VALUES ('the'), ('a')) AS w(word)
"""

DISTINCT_WORDS_PER_FILE = _with(CURRENT_LINES_CTE) + f"""
, l AS (SELECT file_id, {whitespace_tokens()} AS t FROM cur)
, per_line AS (
  SELECT file_id, count(*) AS n_lines, sum(coalesce(len(t), 0)) AS n_tokens,
         count(*) FILTER (WHERE coalesce(len(t), 0) = 0 OR t = ['']) AS n_empty_lines
  FROM l GROUP BY file_id)
, d AS (SELECT file_id, count(DISTINCT word) AS n_distinct FROM (SELECT file_id, unnest(t) AS word FROM l) GROUP BY file_id)
SELECT f.file_id, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(n_distinct, 0)::BIGINT AS n_distinct, coalesce(n_empty_lines, 0)::BIGINT AS n_empty_lines
FROM corpus_files f LEFT JOIN per_line USING (file_id) LEFT JOIN d USING (file_id)
"""

TOKENS_PER_LINE_STATS = _with(CURRENT_LINES_CTE) + f"""
SELECT file_id, count(*)::BIGINT AS n_lines, max(length(line))::BIGINT AS max_chars,
       max(len({whitespace_tokens()}))::BIGINT AS max_tokens, avg(len({whitespace_tokens()})) AS mean_tokens
FROM cur WHERE line IS NOT NULL GROUP BY file_id
"""

COUNT_MATCHING_LINES = _with(CURRENT_LINES_CTE) + """
SELECT s.term_id, s.term,
       (SELECT count(*) FROM cur WHERE s.term IS NOT NULL AND contains(cur.line, s.term))::BIGINT AS n_lines
FROM search_terms s WHERE s.term_use = 'match'
"""

LINES_MATCHING_TERMS = _with(CURRENT_LINES_CTE) + """
SELECT s.term_id, c.file_id, c.line_no, c.line
FROM search_terms s JOIN cur c ON contains(c.line, s.term)
WHERE s.term_use = 'match' AND s.term IS NOT NULL
"""

MATCH_COUNTS_PER_FILE = _with(CURRENT_LINES_CTE) + """
SELECT c.file_id, s.term_id, count(*)::BIGINT AS n_lines
FROM search_terms s JOIN cur c ON contains(c.line, s.term)
WHERE s.term_use = 'match' AND s.term IS NOT NULL
GROUP BY c.file_id, s.term_id
"""

LINES_WITH_A_AND_B = _with(CURRENT_LINES_CTE) + """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a'))::BIGINT AS n_lines FROM cur
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(line, 'b'))::BIGINT FROM cur
"""

MATCH_COUNTS_BY_DAY = _with(CURRENT_LINES_CTE) + """
, d AS (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, line FROM cur)
SELECT day, n.needle, count(*) FILTER (WHERE contains(line, n.needle))::BIGINT AS n_lines,
       count(*)::BIGINT AS n_total
FROM d CROSS JOIN (VALUES ('a'), ('b')) AS n(needle)
GROUP BY day, n.needle
"""

WORD_COUNT_BY_DAY = _with(CURRENT_LINES_CTE) + f"""
SELECT day, word, count(*)::BIGINT AS count
FROM (SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, unnest({space_tokens()}) AS word FROM cur)
GROUP BY day, word
"""

LINE_MATCH_REPORT_PER_KIND = _with(CURRENT_LINES_CTE) + """
, k AS (SELECT kind, line FROM cur LEFT JOIN corpus_files USING (file_id) UNION ALL SELECT kind, NULL FROM corpus_files)
SELECT kind, needle, count(*) FILTER (WHERE contains(line, needle))::BIGINT AS n_lines
FROM k CROSS JOIN (VALUES ('a'), ('b')) AS n(needle) GROUP BY kind, needle
"""

WORD_INDEX = _with(CURRENT_LINES_CTE, WS_TOKENS_CTE) + """
SELECT word, file_id, list(DISTINCT line_no ORDER BY line_no) AS line_nos FROM tok GROUP BY word, file_id
"""

LOG_ENTRIES = _with(CURRENT_LINES_CTE) + r"""
, parsed AS (
  SELECT file_id, line_no, line,
    regexp_extract(line, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) ([A-Z]+) \[([^\]]+)\]',
                   ['stamp', 'level', 'worker']) AS p
  FROM cur JOIN corpus_files USING (file_id) WHERE kind = 'log')
, dated AS (SELECT *, try_strptime(p.stamp, '%Y-%m-%d %H:%M:%S,%g') AS stamped FROM parsed)
, numbered AS (
  SELECT *, count(stamped) OVER (PARTITION BY file_id ORDER BY line_no) AS entry FROM dated)
SELECT file_id, min(line_no) AS line_no, timezone('UTC', min_by(stamped, line_no)) AS logged_at,
       min_by(p.level, line_no) FILTER (WHERE stamped IS NOT NULL) AS level,
       min_by(p.worker, line_no) FILTER (WHERE stamped IS NOT NULL) AS worker,
       count(*)::BIGINT AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS text
FROM numbered GROUP BY file_id, entry
"""
