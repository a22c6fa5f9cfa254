"""Text jobs: documents, tokens, terms, vocabulary and count vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinnet.operators import text as txt
from kinnet.session import run_dir
from kinnet.sources import storage
from kinnet.sources.tables import CATALOG, QA, REVIEWS, STOP_WORDS, read_table

VOCAB_SIZE = 10_000


def fragments(spark: SparkSession, base_dir: str) -> DataFrame:
    return txt.text_fragments(
        read_table(spark, base_dir, CATALOG, "asin", "title", "description", "crawled_at"),
        read_table(spark, base_dir, REVIEWS, "asin", "review_text"),
        read_table(spark, base_dir, QA, "asin", "question", "answer"))


def stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STOP_WORDS, "word")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return txt.product_documents(fragments(spark, base_dir))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(asin, term, count) of every product, built from fragments."""
    return txt.fragment_term_counts(fragments(spark, base_dir), stop_words(spark, base_dir))


def build_product_documents_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One document per product; writes the document table."""
    out_dir = out_dir or run_dir(spark, "documents")
    storage.write_table(documents(spark, base_dir), f"{out_dir}/documents")
    return storage.read_table(spark, f"{out_dir}/documents")


def tokenize_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case tokens of each product document."""
    return txt.tokenize_documents(documents(spark, base_dir))


def remove_stop_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document without stop words."""
    return txt.remove_stop_words(tokenize_documents_job(spark, base_dir), stop_words(spark, base_dir))


def stem_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop-word-free tokens of each document, stemmed."""
    return txt.stem_terms(remove_stop_words_job(spark, base_dir))


def drop_short_numeric_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stemmed terms without one-character and all-digit terms."""
    return txt.drop_short_numeric_terms(stem_terms_job(spark, base_dir))


def mine_document_terms_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term counts per product; writes the term-count table."""
    out_dir = out_dir or run_dir(spark, "terms")
    storage.write_table(term_counts(spark, base_dir), f"{out_dir}/term_counts")
    return storage.read_table(spark, f"{out_dir}/term_counts")


def term_vocabulary_job(spark: SparkSession, base_dir: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The most frequent terms of the corpus, numbered."""
    return txt.term_vocabulary(term_counts(spark, base_dir), vocab_size)


def document_term_counts_job(spark: SparkSession, base_dir: str, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Sparse count vectors as (asin, index, count) rows over the vocabulary."""
    # The counts are used twice; stored, the text is read once.
    counts = mine_document_terms_job(spark, base_dir)
    vocab = txt.term_vocabulary(counts, vocab_size)
    return txt.document_term_counts(counts, vocab)


def empty_document_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog products without a usable document, and why."""
    frags = fragments(spark, base_dir)
    return txt.empty_document_products(
        read_table(spark, base_dir, CATALOG, "asin"), frags,
        txt.fragment_term_counts(frags, stop_words(spark, base_dir)))
