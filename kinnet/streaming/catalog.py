"""Keeping the current catalog and its link table up to date.

Merging keeps, per product, the crawl with the latest ``crawled_at``. It is
order-independent and idempotent (merging the same rows again changes
nothing; an older crawl never replaces a newer one), so batches may arrive in
any order and be replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.operators.catalog import current_catalog, links_from_related
from kinnet.sources.tables import CATALOG, stream_table
from kinnet.streaming.batches import read_batches, write_batch

CATALOG_COLUMNS = ("asin", "title", "description", "brand", "price", "categories",
                   "related", "crawled_at")
CATALOG_SCHEMA = ("asin string, title string, description string, brand string, price double, categories array<string>, "
                  "related struct<also_viewed:array<string>,also_bought:array<string>,bought_together:array<string>>, "
                  "crawled_at timestamp")


def merge_catalog(updates: DataFrame, table: str, batch_id: int | None = None) -> None:
    """Add crawled records to the catalog table at ``table``, as its next batch unless one is named."""
    if batch_id is None:
        last = read_batches(updates.sparkSession, table, CATALOG_SCHEMA).agg(F.max("batch")).first()[0]
        batch_id = 0 if last is None else last + 1
    write_batch(current_catalog(updates, *CATALOG_COLUMNS[1:]), table, batch_id)


def read_catalog(spark: SparkSession, table: str) -> DataFrame:
    """The latest crawl of each product."""
    return current_catalog(read_batches(spark, table, CATALOG_SCHEMA), *CATALOG_COLUMNS[1:])


def start_catalog_upserts(spark: SparkSession, base_dir: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream crawled records into the catalog table; returns the running query."""
    stream = stream_table(spark, base_dir, CATALOG, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_catalog(batch, table, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def update_links(batch: DataFrame, table: str, batch_id: int) -> None:
    """Add the links of one batch of crawls to the link table.

    Every crawl has one row at least, so that a product's links also go when its next crawl has none.
    """
    crawls = current_catalog(batch.select("asin", "related", "crawled_at"), "related", "crawled_at")
    times = crawls.select(F.col("asin").alias("src"), "crawled_at")
    write_batch(times.join(links_from_related(crawls), "src", "left"), table, batch_id)


def start_link_updates(spark: SparkSession, base_dir: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream the links of crawled records into the link table; returns the running query."""
    stream = stream_table(spark, base_dir, CATALOG, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: update_links(batch, table, batch_id)).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_links(spark: SparkSession, table: str) -> DataFrame:
    """The links of each product's latest crawl.

    The links of a crawl are gathered into one row for the comparison, as they come from one row of the catalog.
    """
    rows = read_batches(spark, table, "src string, crawled_at timestamp, dst string, type int")
    crawls = rows.groupBy("src", "crawled_at").agg(F.collect_set(F.struct("dst", "type")).alias("links"))
    latest = crawls.groupBy("src").agg(F.max_by("links", "crawled_at").alias("links"))
    return latest.select("src", F.explode("links").alias("link")).select("src", "link.dst", "link.type").where("dst is not null")
