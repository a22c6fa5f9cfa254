"""Catalog jobs: current records, link tables, link statistics, text fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.operators import catalog as cat
from kinnet.operators import text as txt
from kinnet.operators.components import connected_components
from kinnet.operators.reviews import dedupe_reviews
from kinnet.session import run_dir
from kinnet.sources import storage
from kinnet.sources.tables import CATALOG, QA, REVIEWS, read_table
from kinnet.streaming.catalog import merge_catalog, read_catalog


def _meta(spark, base_dir, *cols):
    return read_table(spark, base_dir, CATALOG, *cols)


def normalize_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, brand ('' when missing) and price (0.0 when missing) per product."""
    return cat.normalize_catalog(_meta(spark, base_dir, "asin", "brand", "price", "crawled_at"))


def related_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The also-viewed and also-bought lists of each product's latest crawl."""
    return cat.related_lists(_meta(spark, base_dir, "asin", "related", "crawled_at"))


def isolated_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products without outgoing also-viewed or also-bought links."""
    return cat.isolated_products(_meta(spark, base_dir, "asin", "related", "crawled_at"))


def catalog_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title-and-description text fragment of each product."""
    return cat.catalog_text(_meta(spark, base_dir, "asin", "title", "description", "crawled_at"))


def product_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed substitute (1) and complement (0) links of the current catalog."""
    return cat.product_links(_meta(spark, base_dir, "asin", "related", "crawled_at"))


def dangling_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links that point at products without a catalog row."""
    return cat.dangling_links(_meta(spark, base_dir, "asin", "related", "crawled_at"))


def reciprocal_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs linked in both directions."""
    return cat.reciprocal_links(_meta(spark, base_dir, "asin", "related", "crawled_at"))


def link_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the link graph."""
    return cat.link_summary(_meta(spark, base_dir, "asin", "related", "crawled_at"))


def link_price_direction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often links of each type point at a cheaper product."""
    return cat.link_price_direction(_meta(spark, base_dir, "asin", "related", "price", "crawled_at"))


def link_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the undirected link graph, named by their smallest id."""
    links = cat.product_links(_meta(spark, base_dir, "asin", "related", "crawled_at"))
    comps = connected_components(links.select("src", "dst"))
    return comps.select(F.col("vertex").alias("asin"), "component")


def review_text_fragments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review's text as a fragment of its product."""
    return txt.review_text_fragments(read_table(spark, base_dir, REVIEWS, "asin", "review_text"))


def qa_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each question and answer as a fragment of its product."""
    return txt.qa_text(read_table(spark, base_dir, QA, "asin", "question", "answer"))


def text_fragments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog, review and Q&A fragments in one table."""
    return txt.text_fragments(
        _meta(spark, base_dir, "asin", "title", "description", "crawled_at"),
        read_table(spark, base_dir, REVIEWS, "asin", "review_text"),
        read_table(spark, base_dir, QA, "asin", "question", "answer"))


def text_without_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with reviews or questions but no catalog row."""
    return txt.text_without_catalog(
        _meta(spark, base_dir, "asin"),
        read_table(spark, base_dir, REVIEWS, "asin"),
        read_table(spark, base_dir, QA, "asin"))


def dedupe_reviews_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct review rows with their number of copies; writes the full table."""
    out_dir = out_dir or run_dir(spark, "dedupe_reviews")
    deduped = dedupe_reviews(read_table(spark, base_dir, REVIEWS))
    storage.write_table(deduped, f"{out_dir}/reviews_deduplicated")
    stored = storage.read_table(spark, f"{out_dir}/reviews_deduplicated")
    return stored.select("reviewer_id", "asin", "review_time", "review_text", "overall", "copies")


def upsert_product_catalog_job(spark: SparkSession, base_dir: str,
                               table: str | None = None) -> DataFrame:
    """Merge every crawl into a (new, empty) catalog table and return the table."""
    table = table or f"{run_dir(spark, 'catalog')}/catalog"
    merge_catalog(_meta(spark, base_dir), table)
    return read_catalog(spark, table)
