"""Tables that a stream adds to batch by batch and that are merged when read.

Each micro-batch is a partition of its own and holds only what the batch brought, so no row of an
untouched product is ever written again. A batch replayed after a failure replaces its partition:
no record is lost or applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store the rows of a batch, in place of an earlier try of the same batch."""
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches; none, with the columns of ``schema``, before the first batch."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], f"{schema}, batch long")
