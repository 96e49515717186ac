"""Reading the input tables with their declared schemas.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading
with a declared schema skips inference, fixes the column types, and lets the
scan prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "corpus_files": "file_id BIGINT, path STRING, kind STRING, encoding STRING, added_at TIMESTAMP",
    "text_lines": "file_id BIGINT, line_no BIGINT, line STRING, written_at TIMESTAMP, ingested_at TIMESTAMP",
    "point_files": "file_id BIGINT, path STRING, delimiter STRING, dim INT, label_style STRING, added_at TIMESTAMP",
    "point_lines": "file_id BIGINT, line_no BIGINT, line STRING, ingested_at TIMESTAMP",
    "fit_requests": (
        "request_id BIGINT, file_id BIGINT, n_points BIGINT, dim INT, iterations INT, "
        "step_divisor DOUBLE, start_mode STRING, rand_init BIGINT, shift DOUBLE, "
        "partitions INT, cached BOOLEAN, requested_at TIMESTAMP"
    ),
    "search_terms": "term_id BIGINT, term STRING, term_use STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
