"""DuckDB SQL stating the final tables of the incremental jobs, used to check them.

Once every row has arrived, the word-count and match-count stores equal the
batch jobs over the current lines; these statements cover the two jobs whose
results follow their own arrival rules.
"""

from corpusmill.plans.corpus_sql import whitespace_tokens
from corpusmill.plans.points_sql import PARSED_CTE

# Distinct (file_id, line_no, text) with the written_at of its earliest
# delivery; counted in its UTC hour when that delivery came at most two hours
# after the hour ended.
HOURLY_WORD_COUNT_STREAM = f"""
WITH d AS (
  SELECT file_id, line_no, line,
         arg_min(written_at, (ingested_at, written_at IS NULL, coalesce(written_at, ingested_at))) AS written_at,
         min(ingested_at) AS first_ingested
  FROM text_lines GROUP BY file_id, line_no, line),
w AS (
  SELECT *, make_timestamp((epoch_us(written_at) // 3600000000) * 3600000000) AS window_start FROM d
  WHERE written_at IS NOT NULL
    AND epoch_us(first_ingested) <= (epoch_us(written_at) // 3600000000) * 3600000000 + 3 * 3600000000::BIGINT),
t AS (SELECT window_start, unnest({whitespace_tokens()}) AS word FROM w)
SELECT timezone('UTC', window_start) AS window_start, word, count(*)::BIGINT AS count FROM t GROUP BY ALL
"""

# Each (file_id, line_no) at its first arrival (earliest ingested_at, then the
# smallest text), parsed like the batch loader.
POINT_LINES_STREAM_VALIDATE = "WITH " + PARSED_CTE.replace(
    "ORDER BY ingested_at DESC, line DESC", "ORDER BY ingested_at ASC, line ASC"
) + "SELECT file_id, line_no, y, x FROM pts"
