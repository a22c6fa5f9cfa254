"""Writing and reading the pipeline's own tables: prepared files, edges, models.

All tables are Parquet. A rerun replaces earlier output (``overwrite``). The
edge table is partitioned by a hash bucket of the source product, so a lookup
of one product reads one partition folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.session import run_dir

EDGE_BUCKETS = 64
EDGE_SCHEMA = "src string, dst string, weight double, type int, buckets int, src_bucket int"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def src_bucket(src: F.Column, buckets: int = EDGE_BUCKETS) -> F.Column:
    """The storage bucket of an edge: a stable hash of its source id."""
    return F.pmod(F.xxhash64(src), F.lit(buckets)).cast("int")


def _write_edges(edges: DataFrame, path: str, buckets: int, **options: str) -> None:
    """Edges in folders by bucket, sorted by source and with Bloom filters on it.

    The folders name the number of buckets as well, so readers find it with the graph.
    """
    # Rows of a bucket go to few tasks, so to few files; large buckets are split over more of them.
    (edges.withColumn("buckets", F.lit(buckets)).hint("rebalance", F.col("src_bucket"))
     .sortWithinPartitions("buckets", "src_bucket", "src").write.mode("overwrite").options(**options)
     .option("parquet.bloom.filter.enabled#src", "true").partitionBy("buckets", "src_bucket").parquet(f"{path}/edges"))


def write_graph(edges: DataFrame, vertices: DataFrame, path: str,
                buckets: int = EDGE_BUCKETS) -> None:
    """Store edges partitioned by source bucket, and the vertex table."""
    _write_edges(edges.withColumn("src_bucket", src_bucket(F.col("src"), buckets)), path, buckets)
    write_table(vertices, f"{path}/vertices")


def _edges(spark: SparkSession, path: str) -> DataFrame:
    # Read with a schema, as an empty graph has no files to take it from.
    return spark.read.schema(EDGE_SCHEMA).parquet(f"{path}/edges")


def read_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    vertices = spark.read.parquet(f"{path}/vertices")
    return _edges(spark, path).where("src is not null").select("src", "dst", "weight", "type"), vertices


def lookup_edges(spark: SparkSession, path: str, product_id: str) -> DataFrame:
    """Edges leaving one product, reading only that product's bucket folder."""
    bucket = F.pmod(F.xxhash64(F.lit(product_id)), F.col("buckets"))
    return _edges(spark, path).where((F.col("src_bucket") == bucket) & (F.col("src") == product_id)).select(
        "src", "dst", "weight", "type")


def update_edges(changes: DataFrame, path: str) -> None:
    """Apply ``changes`` (src, dst, new_weight, new_type) to the stored edges, rewriting only their sources' buckets.

    A pair whose ``new_weight`` is null loses its edge, any other gets the new weight and type. Applying the
    same changes again alters nothing.
    """
    spark = changes.sparkSession
    stored = _edges(spark, path)
    buckets = (stored.select("buckets").first() or [EDGE_BUCKETS])[0]
    touched = [r[0] for r in changes.select(src_bucket(F.col("src"), buckets)).distinct().collect()]
    if not touched:
        return
    old = stored.where(F.col("src_bucket").isin(touched) & F.col("src").isNotNull()).select("src", "dst", "weight", "type")
    new = changes.where("new_weight is not null").select(
        "src", "dst", F.col("new_weight").alias("weight"), F.col("new_type").alias("type"))
    result = old.join(changes, ["src", "dst"], "left_anti").unionByName(new).withColumn("src_bucket", src_bucket(F.col("src"), buckets))
    # An empty row for each bucket makes sure that one without edges is replaced, too.
    none = spark.createDataFrame([(b,) for b in touched], "src_bucket int")
    staged = f"{run_dir(spark, 'edge-update')}/edges"
    write_table(result.unionByName(none, allowMissingColumns=True), staged)
    _write_edges(spark.read.parquet(staged), path, buckets, partitionOverwriteMode="dynamic")


def add_vertices(stored: DataFrame, edges: DataFrame) -> DataFrame:
    """Products at the ends of ``edges`` that the ``stored`` vertex table lacks, with ids above all stored ones."""
    last = stored.agg(F.max("vertex_id")).first()[0]
    ends = edges.select(F.explode(F.array("src", "dst")).alias("product_id")).distinct()
    return ends.join(stored, "product_id", "left_anti").select(
        "product_id", (F.monotonically_increasing_id() + F.lit(-1 if last is None else last) + 1).alias("vertex_id"))
