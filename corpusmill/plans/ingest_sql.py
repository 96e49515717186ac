"""DuckDB SQL stating what the ingestion checks return, used to check them."""

TEXT_LINE_INGEST_CHECK = """
WITH rows AS (
  SELECT file_id, line_no, line, written_at, ingested_at, count(*) AS n
  FROM text_lines GROUP BY ALL),
texts AS (
  SELECT file_id, line_no, count(*) AS n_texts
  FROM (SELECT DISTINCT file_id, line_no, line FROM text_lines) GROUP BY ALL),
g AS (
  SELECT r.*, t.n_texts, (c.file_id IS NULL) AS unknown
  FROM rows r JOIN texts t USING (file_id, line_no)
  LEFT JOIN corpus_files c USING (file_id)),
e AS (
  SELECT file_id, 'unknown_file' AS reason, n AS k FROM g WHERE unknown
  UNION ALL SELECT file_id, 'null_line', n FROM g WHERE line IS NULL
  UNION ALL SELECT file_id, 'null_written_at', n FROM g WHERE written_at IS NULL
  UNION ALL SELECT file_id, 'ingested_before_written', n FROM g WHERE ingested_at < written_at
  UNION ALL SELECT file_id, 'redelivered', n - 1 FROM g WHERE n > 1
  UNION ALL SELECT file_id, 'rewritten', n FROM g WHERE n_texts >= 2)
SELECT file_id, reason, sum(k)::BIGINT AS n_rows FROM e GROUP BY ALL HAVING sum(k) > 0
"""

DUPLICATE_LINE_REPORT = """
WITH per_key AS (
  SELECT file_id, line_no, count(*) AS n_rows,
         count(DISTINCT (line, written_at, ingested_at)) AS n_distinct,
         count(DISTINCT line) + max(CASE WHEN line IS NULL THEN 1 ELSE 0 END) AS n_texts,
         arg_max(line, (ingested_at, coalesce(line, ''), line IS NOT NULL)) AS cur_line,
         bool_or(TRUE) AS present
  FROM text_lines GROUP BY ALL),
cur AS (
  SELECT file_id, line_no, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no
                                 ORDER BY ingested_at DESC, line DESC NULLS LAST) AS rn
    FROM text_lines) WHERE rn = 1),
per_file AS (
  SELECT k.file_id, sum(n_rows) AS n_rows, count(*) AS n_lines, sum(n_rows - n_distinct) AS n_redelivered,
         count(*) FILTER (WHERE n_texts >= 2) AS n_rewritten,
         count(*) FILTER (WHERE c.line IS NULL) AS n_null_lines
  FROM per_key k JOIN cur c USING (file_id, line_no) GROUP BY k.file_id)
SELECT f.file_id, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_lines, 0)::BIGINT AS n_lines,
       coalesce(n_redelivered, 0)::BIGINT AS n_redelivered, coalesce(n_rewritten, 0)::BIGINT AS n_rewritten,
       coalesce(n_null_lines, 0)::BIGINT AS n_null_lines
FROM corpus_files f LEFT JOIN per_file USING (file_id)
"""

LATE_LINE_REPORT = """
SELECT file_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(written_at)) / 1e6 > 3600)::BIGINT AS n_late,
       max((epoch_us(ingested_at) - epoch_us(written_at)) / 1e6) AS max_delay_s
FROM text_lines WHERE written_at IS NOT NULL GROUP BY file_id
"""

EMPTY_FILES_REPORT = """
SELECT 'corpus' AS source, file_id, 'no_lines' AS problem, 0::BIGINT AS n_rows
FROM corpus_files WHERE file_id NOT IN (SELECT file_id FROM text_lines)
UNION ALL
SELECT 'corpus', file_id, 'not_catalogued', count(*)::BIGINT
FROM text_lines WHERE file_id NOT IN (SELECT file_id FROM corpus_files) GROUP BY file_id
UNION ALL
SELECT 'points', file_id, 'no_lines', 0::BIGINT
FROM point_files WHERE file_id NOT IN (SELECT file_id FROM point_lines)
UNION ALL
SELECT 'points', file_id, 'not_catalogued', count(*)::BIGINT
FROM point_lines WHERE file_id NOT IN (SELECT file_id FROM point_files) GROUP BY file_id
"""

POINT_LINES_INGEST_CHECK = """
WITH r AS (
  SELECT p.*, (epoch_us(p.ingested_at) - epoch_us(f.added_at)) > 21600000000::BIGINT AS late
  FROM point_lines p LEFT JOIN point_files f USING (file_id)),
per_line AS (
  SELECT file_id, line_no, count(*) AS n, count(DISTINCT line) AS n_texts,
         count(*) FILTER (WHERE late) AS n_late
  FROM r GROUP BY ALL)
SELECT file_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_lines, sum(n - n_texts)::BIGINT AS n_redelivered,
       count(*) FILTER (WHERE n_texts >= 2)::BIGINT AS n_rewritten, sum(n_late)::BIGINT AS n_late
FROM per_line GROUP BY file_id
"""
