"""Text operators: fragments, documents, tokens, stop words, stems, terms, vocabulary.

Two paths share the same rules:

* The *array* path keeps one row per product document with its token list, for
  inspection and for jobs that need order (``tokenize`` .. ``drop_short_numeric``).
* The *count* path never builds a document. It tokenises and stems each
  fragment, and sums (product, term) counts with a map-side combined
  aggregate. Since a document is its fragments joined by spaces, the counts
  are the same, and a product with a huge amount of text is spread over many
  tasks instead of one giant row.

Both stem in an Arrow UDF with a per-worker cache. The array path gives it token
lists in parts of bounded length and puts the parts together in order; the count
path gives it the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinnet.functions.text import BLANK_DOCUMENT_PATTERN, keep_term, porter_stem_array, text_terms, tokens
from kinnet.operators.catalog import catalog_text
from kinnet.session import run_dir
from kinnet.sources.storage import read_table, write_table

#: Tokens of a document that are stemmed at once.
PART_TOKENS = 1_000
SOURCE_RANK = {"catalog": 0, "review": 1, "qa": 2}


def review_text_fragments(reviews: DataFrame) -> DataFrame:
    """Each review's text, unchanged (empty kept); null texts give no fragment."""
    return reviews.where(F.col("review_text").isNotNull()).select(
        "asin", F.col("review_text").alias("text"))


def qa_text(qa: DataFrame) -> DataFrame:
    """Question, one space, answer (null read as ''); the space is always there."""
    return qa.select(
        "asin",
        F.concat(F.coalesce("question", F.lit("")), F.lit(" "),
                 F.coalesce("answer", F.lit(""))).alias("text"),
    )


def text_fragments(meta: DataFrame, reviews: DataFrame, qa: DataFrame) -> DataFrame:
    """All text fragments with their source: catalog, review, qa (UNION ALL)."""
    return (
        catalog_text(meta).select("asin", F.lit("catalog").alias("source"), "text")
        .unionByName(review_text_fragments(reviews).select(
            "asin", F.lit("review").alias("source"), "text"))
        .unionByName(qa_text(qa).select("asin", F.lit("qa").alias("source"), "text"))
    )


def _source_rank() -> F.Column:
    return (F.when(F.col("source") == "catalog", 0)
            .when(F.col("source") == "review", 1).otherwise(2))


def product_documents(fragments: DataFrame) -> DataFrame:
    """One document per product: fragments ordered by source then text, joined by spaces.

    Documents made only of spaces, tabs, CR and LF are dropped. Text is kept
    exactly as stored.
    """
    ordered = fragments.select("asin", F.struct(_source_rank().alias("r"), "text").alias("f"))
    docs = ordered.groupBy("asin").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("f")), lambda s: s["text"]),
                     " ").alias("document"),
        F.count("*").alias("n_fragments"),
    )
    return docs.where(~F.col("document").rlike(BLANK_DOCUMENT_PATTERN))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Lower-case letter/digit tokens of each document, in order."""
    return docs.select("asin", tokens(F.col("document")).alias("tokens"))


def stop_list(stop_words: DataFrame) -> list[str]:
    """The stop words, lower-cased. A stop list is written by hand, so it fits in a plan."""
    return [r.word for r in stop_words.select(F.lower("word").alias("word")).distinct().orderBy("word").collect()]


def remove_stop_words(tok: DataFrame, stop_words: DataFrame, col: str = "tokens") -> DataFrame:
    """Drop tokens equal to a stop word; order and repeats of the rest are kept."""
    stop = stop_list(stop_words)
    return tok.withColumn(col, F.filter(col, lambda t: ~t.isin(stop))) if stop else tok


def stem_terms(tok: DataFrame, col: str = "tokens") -> DataFrame:
    """Replace each a-z token by its Porter stem; same length and order as the tokens.

    Python gets long lists in parts of ``PART_TOKENS``, so that its memory doesn't grow with the largest document.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(PART_TOKENS))
    rows = tok.select("asin", F.monotonically_increasing_id().alias("row"), F.col(col).alias("words"))
    parts = rows.select("asin", "row", F.posexplode(
        F.transform(starts, lambda start: F.slice("words", start, PART_TOKENS))).alias("part", "words"))
    stemmed = parts.select("asin", "row", F.struct("part", porter_stem_array("words").alias("terms")).alias("part"))
    # Dealt out by the product alone, since a task that runs again may number its rows in another order.
    return stemmed.repartition("asin").groupBy("asin", "row").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "asin", F.flatten("parts.terms").alias("terms"))


def drop_short_numeric_terms(stemmed: DataFrame) -> DataFrame:
    """Drop one-character and all-digit terms; rows left empty are dropped."""
    out = stemmed.select("asin", F.filter("terms", keep_term).alias("terms"))
    return out.where(F.size("terms") > 0)


def fragment_term_counts(fragments: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(asin, term, count) over all fragments of each product, without building documents.

    Each fragment is tokenised, freed of stop words and stemmed in one step; its terms, without short and all-digit
    ones, are then counted in one aggregation, which adds up what it can before anything is shuffled.
    """
    terms = text_terms(stop_list(stop_words))
    found = fragments.select("asin", F.explode(terms("text")).alias("term"))
    return found.groupBy("asin", "term").agg(F.count("*").alias("count"))


def term_vocabulary(term_counts: DataFrame, vocab_size: int = 10_000) -> DataFrame:
    """The ``vocab_size`` terms with the largest total count, ties by term.

    The top-k is a distributed ``TakeOrderedAndProject``; only the chosen
    ``vocab_size`` rows are numbered in one partition.
    """
    totals = term_counts.groupBy("term").agg(F.sum("count").alias("count"))
    top = totals.orderBy(F.desc("count"), F.asc("term")).limit(vocab_size)
    w = Window.orderBy(F.desc("count"), F.asc("term"))
    return top.select("term", F.col("count").cast("long").alias("count"),
                      (F.row_number().over(w) - 1).cast("int").alias("index"))


def document_term_counts(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(asin, index, count) for vocabulary terms only.

    The vocabulary is bounded by ``vocab_size``, so it is broadcast.
    """
    vocab = F.broadcast(vocabulary.select("term", "index"))
    return term_counts.join(vocab, "term").select(
        "asin", "index", F.col("count").cast("long").alias("count"))


def documents_with_text(fragments: DataFrame) -> DataFrame:
    """Products whose document would not be blank, found without building it."""
    return (fragments.where(~F.col("text").rlike(BLANK_DOCUMENT_PATTERN))
            .select("asin").distinct())


def empty_document_products(meta: DataFrame, fragments: DataFrame,
                            term_counts: DataFrame) -> DataFrame:
    """Catalog products left out of topic modelling, with the reason.

    'no_text': no fragment, or only blank ones. 'no_terms': a document whose
    every token was dropped.
    """
    ids = meta.select("asin").distinct()
    with_text = documents_with_text(fragments).select("asin", F.lit(True).alias("has_text"))
    with_terms = term_counts.select("asin").distinct().select("asin", F.lit(True).alias("has_terms"))
    flagged = ids.join(with_text, "asin", "left").join(with_terms, "asin", "left")
    return flagged.where(F.col("has_terms").isNull()).select(
        "asin",
        F.when(F.col("has_text").isNull(), "no_text").otherwise("no_terms").alias("reason"),
    )


def text_without_catalog(meta: DataFrame, reviews: DataFrame, qa: DataFrame) -> DataFrame:
    """Products with reviews or questions but no catalog row, with both counts."""
    tagged = reviews.select("asin", F.lit(1).alias("r"), F.lit(0).alias("q")).unionByName(
        qa.select("asin", F.lit(0).alias("r"), F.lit(1).alias("q")))
    counts = tagged.groupBy("asin").agg(F.sum("r").cast("long").alias("n_reviews"),
                                        F.sum("q").cast("long").alias("n_questions"))
    return counts.join(meta.select("asin").distinct(), "asin", "left_anti")
