"""Token encodings against their libraries; URL rules and secrets against plain Python."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinnet.llm.bloom_cascade import build_cascade
from kinnet.llm.piece_bpe import PieceModel, encode_digests
from kinnet.llm.secret_scan import randomness, scan_secrets
from kinnet.llm.token_files import token_index, write_token_files
from kinnet.llm.url_filter import judge_urls

TEXTS = ["", " ", "  a", "a  b ", "\n\n a\n", "a" * 50, "=" * 999, " " * 77 + "x", " " * 40, "日本語 ab 😀é▁x", "a\x00b \x1c!",
         "The theory of 12345 things, isn't it?  \t\n", "<s> </s> <|endoftext|>", "x\xa0\xa0 y z", "abc" * 700]
TEXTS += ["".join(random.Random(k).choice("abeht nio  \n=é😀1") for _ in range(150)) for k in range(300)]


def tokenizer_file(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library():
    import sentencepiece

    file = tokenizer_file("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=file), PieceModel(file)
    ids, at = model.encode(TEXTS)
    for k, text in enumerate(TEXTS):
        own = ids[at[k]:at[k + 1]].tolist()
        assert own == library.encode(text), text
        assert model.decode(own) == library.decode(own), text


def test_piece_digests_of_null_and_no_rows(spark):
    file, schema = tokenizer_file("piece_bpe_32k.model"), "doc_id long, text string"
    rows = encode_digests(spark.createDataFrame([(1, None), (2, "")], schema), file).collect()
    assert [r.n_tokens for r in rows] == [0, 0] and rows[0].ids_sha256 == rows[1].ids_sha256
    assert encode_digests(spark.createDataFrame([], schema), file).count() == 0


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    library.encode_special_tokens = True
    rows = [(k * 7 % 1009, t) for k, t in enumerate([*TEXTS, None])]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), f"{scratch}/ids", file)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_index(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_cascade_is_exact(spark):
    corpus = spark.range(20_000).selectExpr("concat('k', id) as key")
    listed = spark.range(0, 30_000, 37).selectExpr("concat('k', id) as key")
    cascade = build_cascade(listed, corpus, 20_000)
    wrong = corpus.where(cascade.contains(corpus["key"]) != (corpus["key"].substr(2, 9).cast("int") % 37 == 0))
    assert len(cascade.levels) > 1 and wrong.count() == 0
    assert corpus.where(build_cascade(listed.limit(0), corpus, 20_000).contains(corpus["key"])).count() == 0


def test_url_rules(spark):
    keys = lambda *k: spark.createDataFrame([(x,) for x in k], "key string")
    urls = ["http://a.Example.org/es/x", "http://example.org/en/12?q", "x://notexample.org/es/", "http://org", "https://b.com/de/#x",
            "http://bad.net/", "http://x.bad.net", "http://good.net?http://bad.net/", None, "no scheme/org/", "http:///org/", "a://" + "x." * 300 + "org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(
        pages, keys("org/"), keys("example.org/es/", "example.org/en/1", "com/de/"), keys("bad.net")).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, "allow"),
                   4: ("com/de/", "block"), 5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"),
                   9: (None, "allow"), 10: (None, "allow"), 11: ("org/", "allow")}
    assert judge_urls(pages.limit(0), keys("org/"), keys(), keys()).count() == 0


def test_secrets(spark):
    # The credentials are made up for this test.
    random_key = "q7Zt9LxV2mKc8RbW4nYp1HsD6gJf3TuA"
    texts = ["password = hunter22 é😀 api_key:'abcdef'", "secret=token: abcdefgh", f"é AKIA{'Q7' * 8}, " + "0a" * 12,
             f"see {random_key} and averyveryverylongplainword1aaaaaaaaaaaaaaaa", None, "", "TOKEN=abc " * 50, "x" * 50_000 + " pw"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in scan_secrets(docs).collect()}
    plain = {k: [s for s in v if s[0] != "random"] for k, v in got.items()}
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for k, text in enumerate(texts):
        spans = [("assign", m.start(), m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
        spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text or "")]
        spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]{24,}", text or "")]
        assert plain[k] == sorted(spans, key=lambda s: s[1]), text
    assert ("random", 4, 4 + len(random_key)) in got[3] and len(got[3]) == 1
    assert scan_secrets(docs.limit(0)).count() == 0


def test_secrets_of_letters_or_digits_only_and_short_ones(spark):
    # The credentials are made up for this test.
    pick = random.Random(3)
    kinds = [("abcdefghijklmnopqrstuvwxyz", 32), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16), ("0123456789", 32),
             ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 32)]
    keys = ["".join(pick.choices(symbols, k=n)) for symbols, n in kinds for _ in range(30)]
    words = ["responsibilities", "characterization", "internationalization", "interdisciplinary", "straightforwardness",
             "Verantwortlichkeiten", "telecommunications", "misinterpretation", "state-of-the-art-solutions", "0" * 24, "-" * 40]
    texts = [f"see {key} there" for key in keys] + [f"see {word} there" for word in words]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets if s.kind == "random"] for r in scan_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert all(not found[k] for k in range(len(keys), len(texts)))
    for first in range(0, len(keys), 30):
        assert sum(found[k] == [("random", 4, 4 + len(keys[k]))] for k in range(first, first + 30)) >= 26


def test_places_of_many_finds_in_one_text(spark):
    # The credentials are made up for this test.
    text = "é token=abcdefgh " * 2500
    found = scan_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().secrets
    assert [(s.start, s.end) for s in found] == [(m.start(), m.end()) for m in re.finditer("token=abcdefgh", text)]


def test_keys_inside_longer_strings(spark):
    # The credentials are made up for this test.
    key, digest = "AKIA" + "Q7" * 8, "0a" * 13
    texts = [f"é😀 {'x' * 20}/{key}-{digest}_{digest}g {digest}{key}", f"{'_' * 15} {digest[:23]} {key}", f"{digest}é{digest}", "-" * 16, None]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id int, text string, encoded string")
    found = scan_secrets(docs)
    assert found.columns == ["doc_id", "text", "encoded", "secrets"]
    for row in found.collect():
        expected = [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", row.text or "")]
        expected += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]{24,}", row.text or "")]
        assert sorted((s.kind, s.start, s.end) for s in row.secrets if s.kind in ("access", "hex")) == sorted(expected)
        assert row.encoded == "kept"


def test_secrets_search_each_text_by_two_patterns(spark):
    docs = spark.createDataFrame([(1, "see x")], "doc_id int, text string").repartition(1)
    plan = scan_secrets(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_extract_all\(coalesce\(text#", plan)) == 2


def test_randomness_places_each_symbol_once(spark):
    # The credential is made up for this test.
    tokens = spark.createDataFrame([("0" * 24,), ("q7Zt9LxV2mKc8RbW4nYp1HsD6gJf3TuA",)], "token string")
    judged = tokens.select("token", randomness(F.col("token")).alias("p"))
    assert judged._jdf.queryExecution().analyzed().toString().count("instr(") == 1
    ordinary, secret = [r.p for r in judged.collect()]
    assert ordinary < 0.001 and secret > 0.05
