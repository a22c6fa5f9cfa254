"""Text jobs against a plain-Python computation of the same rules."""

import os

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from kinnet.operators import text as txt

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def python_documents(base):
    meta = pd.read_parquet(os.path.join(base, "product_meta.parquet"))
    meta = meta.sort_values("crawled_at").groupby("asin").tail(1)
    frags = []
    for a, t, d in zip(meta.asin, meta.title, meta.description):
        s = ""
        if isinstance(t, str) and len(t) > 0:
            s += " " + t
        if isinstance(d, str) and len(d) > 0:
            s += " " + d
        if s:
            frags.append((a, 0, s))
    rev = pd.read_parquet(os.path.join(base, "product_reviews.parquet"))
    frags += [(a, 1, t) for a, t in zip(rev.asin, rev.review_text) if isinstance(t, str)]
    qa = pd.read_parquet(os.path.join(base, "product_qa.parquet"))
    for a, q, an in zip(qa.asin, qa.question, qa.answer):
        frags.append((a, 2, (q if isinstance(q, str) else "") + " " + (an if isinstance(an, str) else "")))
    by = {}
    for a, r, t in frags:
        by.setdefault(a, []).append((r, t.encode("utf-8"), t))
    docs = {}
    for a, parts in by.items():
        parts.sort(key=lambda p: (p[0], p[1]))
        doc = " ".join(p[2] for p in parts)
        if doc.strip(" \t\r\n"):
            docs[a] = (doc, len(parts))
    return docs


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("a", ["the", "cat", "the", "cat", "and", "dog"]), ("b", [])],
                               "asin string, tokens array<string>")
    stops = spark.createDataFrame([("the",), ("and",)], "word string")
    got = {r.asin: list(r.tokens) for r in txt.remove_stop_words(df, stops).collect()}
    assert got == {"a": ["cat", "cat", "dog"], "b": []}


def test_stem_keeps_non_ascii_and_digits(spark):
    df = spark.createDataFrame([("a", ["caresses", "café", "2nd", "ponies", "12"])],
                               "asin string, tokens array<string>")
    got = txt.stem_terms(df).first().terms
    assert list(got) == ["caress", "café", "2nd", "poni", "12"]
    assert list(txt.drop_short_numeric_terms(txt.stem_terms(df)).first().terms) == \
        ["caress", "café", "2nd", "poni"]


def test_tokenizer_rules(spark):
    # made-up text for the test: punctuation, case, a full-width word, digits
    df = spark.createDataFrame([("a", "Can't STOP—the ＡＢＣ 2nd, x42!")], "asin string, document string")
    got = txt.tokenize_documents(df).first().tokens
    assert list(got) == ["can", "t", "stop", "the", "ａｂｃ", "2nd", "x42"]


def test_documents_of_other_white_space_stay(spark):
    from kinnet.operators.text import product_documents

    rows = [("a", "review", " \t\r\n"), ("b", "review", "\u0085"), ("c", "review", "x\n"), ("d", "review", "")]
    docs = product_documents(spark.createDataFrame(rows, "asin string, source string, text string"))
    assert {r.asin for r in docs.collect()} == {"b", "c"}


def test_products_without_a_usable_document(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    meta = spark.createDataFrame([(a,) for a in ("good", "good", "none", "blank", "stop", "short")], "asin string")
    frags = spark.createDataFrame([("good", "glass bottle"), ("good", None), ("blank", " \n"), ("stop", "the The"), ("short", "a 12 5"),
                                   ("other", "bottle")], "asin string, text string")
    got = txt.empty_document_products(meta, frags, txt.fragment_term_counts(frags, stops)).collect()
    assert sorted(tuple(r) for r in got) == [("blank", "no_text"), ("none", "no_text"), ("short", "no_terms"), ("stop", "no_terms")]


def test_long_documents_are_stemmed_in_parts(spark):
    words = ["bottles", "2nd", "running", "7", "\u00e9t\u00e9s", "ponies"]
    long = [words[k * k % 6] for k in range(2 * txt.PART_TOKENS + 7)]
    rows = [("long", long), ("long", long[:3]), ("short", ["running"]), ("none", []), (None, ["ponies"])]
    df = spark.createDataFrame(rows, "asin string, tokens array<string>")
    stems = {"bottles": "bottl", "running": "run", "ponies": "poni"}
    got = sorted(((r.asin, r.terms) for r in txt.stem_terms(df).collect()), key=str)
    assert got == sorted(((a, [stems.get(t, t) for t in ts]) for a, ts in rows), key=str)
    sizes = F.udf(lambda part: len(part), "int")
    sent = []
    own, txt.porter_stem_array = txt.porter_stem_array, lambda c: sent.append(c) or F.array(sizes(c).cast("string"))
    try:
        seen = [int(n) for r in txt.stem_terms(df).collect() for n in r.terms]
    finally:
        txt.porter_stem_array = own
    assert sent and max(seen) == txt.PART_TOKENS and sum(seen) == sum(len(ts) for _, ts in rows)


def test_terms_are_counted_in_one_shuffle(spark):
    rows = [("a", "The bottles, the Bottle 12 x"), ("a", "running bottles"), ("b", "\u00e9t\u00e9s 2nd"), ("b", None), ("c", "the")]
    stops = spark.createDataFrame([("The",)], "word string")
    got = txt.fragment_term_counts(spark.createDataFrame(rows, "asin string, text string"), stops)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(map(tuple, got.collect())) == [
        ("a", "bottl", 3), ("a", "run", 1), ("b", "2nd", 1), ("b", "\u00e9t\u00e9s", 1)]


def test_terms_are_counted_without_token_lists(spark):
    # Made-up text with punctuation, tabs, underscores, other scripts and letters whose lower case is special.
    rows = [("a", "The_Bottle's,caps\tRUNNING  12 x2\n\u65e5\u672c\u88fd \u0130stanbul"), ("a", "\u039f\u0394\u039f\u03a3 \u039f\u03a3, \u216b \u00bd\u00bd e\u0301t\u00e9"),
            ("b", " "), ("b", ""), ("b", None), (None, "bottles-bottle \u0663\u0664")]
    fragments = spark.createDataFrame(rows, "asin string, text string")
    stops = spark.createDataFrame([("The",)], "word string")
    got = txt.fragment_term_counts(fragments, stops)
    assert "regexp_extract_all" not in got._jdf.queryExecution().executedPlan().toString()
    listed = txt.drop_short_numeric_terms(txt.stem_terms(txt.remove_stop_words(txt.tokenize_documents(
        fragments.withColumnRenamed("text", "document")), stops)))
    want = listed.select("asin", F.explode("terms").alias("term")).groupBy("asin", "term").count()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
