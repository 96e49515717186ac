"""DuckDB SQL stating what the point-file jobs return, used to check them.

The parse follows the same rules as the Spark loader: latest delivery per
line, trailing delimiters dropped, fields trimmed of characters up to
U+0020, strict finite decimals, binary labels mapped to 2y - 1.
"""

PARSED_CTE = r"""
cur AS (
  SELECT file_id, line_no, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY ingested_at DESC, line DESC) AS rn
    FROM point_lines) WHERE rn = 1),
p AS (
  SELECT c.*, f.delimiter, f.dim, f.label_style, rtrim(c.line, f.delimiter) AS stripped
  FROM cur c LEFT JOIN point_files f USING (file_id)),
q AS (
  SELECT *, list_transform(
      CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, delimiter) END,
      lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fl
  FROM p),
parsed AS (
  SELECT file_id, line_no, line, dim, label_style, fl,
    CASE
      WHEN delimiter IS NULL THEN 'unknown_file'
      WHEN len(fl) = 0 OR regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
      WHEN len(fl) <> dim + 1 THEN 'field_count'
      WHEN list_bool_or(list_transform(fl, lambda v: v = '')) THEN 'empty_field'
      WHEN NOT list_bool_and(list_transform(fl, lambda v:
          regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), FALSE))) THEN 'not_a_number'
    END AS reason
  FROM q),
pts AS (
  SELECT file_id, line_no, dim,
    CASE WHEN label_style = 'binary' THEN 2 * CAST(fl[1] AS DOUBLE) - 1 ELSE CAST(fl[1] AS DOUBLE) END AS y,
    list_transform(fl[2:], lambda v: CAST(v AS DOUBLE)) AS x
  FROM parsed WHERE reason IS NULL)
"""

PARSE_POINT_LINES = "WITH " + PARSED_CTE + "SELECT file_id, line_no, y, x FROM pts"

POINT_LINE_REJECTS = "WITH " + PARSED_CTE + "SELECT file_id, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"

STRICT_POINT_FILE_CHECK = "WITH " + PARSED_CTE + """
, bad AS (SELECT file_id, min(line_no) AS first_bad_line, count(*) AS n_bad FROM parsed
          WHERE reason IS NOT NULL GROUP BY file_id)
SELECT f.file_id, coalesce(n_bad, 0) = 0 AS ok, first_bad_line, coalesce(n_bad, 0)::BIGINT AS n_bad
FROM point_files f LEFT JOIN bad USING (file_id)
"""

POINT_FILE_QUALITY = "WITH " + PARSED_CTE + """
, m AS (
  SELECT parsed.file_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid
  FROM parsed GROUP BY parsed.file_id),
lab AS (
  SELECT file_id, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = -1) AS n_neg,
         count(*) FILTER (WHERE y = 0) AS n_zero, count(*) FILTER (WHERE y NOT IN (1, -1, 0)) AS n_other
  FROM pts GROUP BY file_id),
red AS (
  SELECT file_id, count(*) - count(DISTINCT (line_no, line)) AS n_redelivered FROM point_lines GROUP BY file_id)
SELECT f.file_id, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_valid, 0)::BIGINT AS n_valid,
       coalesce(n_invalid, 0)::BIGINT AS n_invalid, coalesce(n_pos, 0)::BIGINT AS n_pos,
       coalesce(n_neg, 0)::BIGINT AS n_neg, coalesce(n_zero, 0)::BIGINT AS n_zero,
       coalesce(n_other, 0)::BIGINT AS n_other, coalesce(n_redelivered, 0)::BIGINT AS n_redelivered
FROM point_files f LEFT JOIN m USING (file_id) LEFT JOIN lab USING (file_id) LEFT JOIN red USING (file_id)
"""

POINT_CLASS_FEATURE_MEANS = "WITH " + PARSED_CTE + """
, f AS (SELECT file_id, y, CAST(unnest(generate_series(0, len(x) - 1)) AS INTEGER) AS feature_index,
               unnest(x) AS v FROM pts)
SELECT file_id, y, feature_index, count(*)::BIGINT AS n, avg(v) AS mean, stddev_pop(v) AS sd
FROM f GROUP BY ALL
"""

# Probe weights w_j = 0.1 * (j + 1).
_GRADIENTS_CTE = """
, w AS (SELECT file_id, line_no, y, x,
               list_transform(generate_series(1, dim), lambda j: j * 0.1) AS w FROM pts)
, c AS (SELECT file_id, line_no, x, (1 / (1 + exp(-y * list_dot_product(x, w))) - 1) * y AS c FROM w)
"""

POINT_GRADIENTS = "WITH " + PARSED_CTE + _GRADIENTS_CTE + """
SELECT file_id, line_no, c, list_transform(x, lambda v: v * c) AS gradient FROM c
"""

GRADIENT_SUM = "WITH " + PARSED_CTE + _GRADIENTS_CTE + """
, g AS (SELECT file_id, CAST(unnest(generate_series(0, len(x) - 1)) AS INTEGER) AS feature_index,
               unnest(list_transform(x, lambda v: v * c)) AS g FROM c)
SELECT file_id, feature_index, sum(g) AS gradient FROM g GROUP BY ALL
"""
