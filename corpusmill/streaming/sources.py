"""Reading a table as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill import workspace
from corpusmill.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a streaming DataFrame with its declared schema.

    A table stored as a folder streams every Parquet file that lands in it; a
    table stored as a single file is picked out of ``tables_dir`` by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(tables_dir, name)
    names = workspace.list_names(spark, path)
    if names and names != [path.rsplit("/", 1)[-1]]:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_to_end(stream: DataFrame, handle_batch, checkpoint_dir: str) -> None:
    """Run ``handle_batch(batch_df, batch_id)`` over everything available now, then stop.

    Progress is kept in ``checkpoint_dir``; a rerun with the same folder
    continues after the last completed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
