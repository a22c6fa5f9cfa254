"""From raw documents to token ids for training, in five stages.

Documents of low quality go, passages that earlier documents have are cut out, one document
of each group of similar ones stays, documents with benchmark questions go, and the rest is
encoded. Each stage is written as a Parquet table and the next one starts from that table.

A stage is a function (spark, docs, base_dir) with ``docs`` as the stage before it returned
them. All stages but the last return the columns of ``docs``, whatever their names.
A document without text has nothing to repeat or to leak, so only its quality decides on it.
Rows that repeat an id are kept or dropped together, and without documents the result is empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.columns import free_name
from kinnet.llm.decontaminate import find_leaks
from kinnet.llm.jaccard_join import similar_texts
from kinnet.llm.line_dedup import dedup_lines
from kinnet.llm.piece_bpe import encode_documents
from kinnet.llm.quality import fit_quality, score_quality
from kinnet.llm.storage import written
from kinnet.sources.tables import read_table

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    forest = fit_quality(docs, read_table(spark, base_dir, "labels", "doc_id", "quality"))
    score = free_name(docs, "score")
    return score_quality(docs, forest, score).where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those of which nothing is left go."""
    removed = free_name(docs, "removed_words")
    kept = dedup_lines(docs, removed_col=removed).where((F.col(removed) == 0) | (F.trim("text") != ""))
    return kept.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones."""
    copies = similar_texts(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = find_leaks(docs, read_table(spark, base_dir, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """(doc_id, ids, decoded): token ids, and the text that they stand for."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of all documents that pass every stage."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
