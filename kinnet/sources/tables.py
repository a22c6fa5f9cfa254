"""Reading the input tables.

Each table is one Parquet file (or folder) named ``<name>.parquet`` under a
base folder. Readers select only the columns a job needs, so Spark prunes the
scan to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG = "product_meta"
REVIEWS = "product_reviews"
QA = "product_qa"
RAW_DUMP = "raw_dump"
PAIR_EXAMPLES = "pair_examples"
SCORED_LINES = "scored_lines"
SEARCH_IDS = "search_ids"
STOP_WORDS = "stop_words"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one input table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    When the table is a folder, files added to it later are picked up as further
    micro-batches.
    """
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the source on this table's files only, and works whether the
    # table is a single file or a folder of part files.
    return reader.parquet(table_path(base_dir, name)[:-1] + "[t]")
