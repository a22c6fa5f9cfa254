"""Whole queries over small tables made up for the tests, against plain Python."""

import hashlib
import random
import re
import zlib

from kinnet.llm.exact_dedup import exact_duplicates_job
from kinnet.llm.language_id import language_job
from kinnet.llm.line_dedup import line_dedup_job
from kinnet.llm.quality import quality_job
from kinnet.llm.secret_scan import scan_secrets_job
from kinnet.llm.url_filter import ALLOW_RULES, BLOCK_RULES, SPAM_WORDS, filter_urls_job
from tests.llm.test_documents import prose

ODD = [None, "", " \n\t", "½ ² ①", "É" * 3, "word " * 20_000, "Same", "sAME", "same"]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def documents(spark, folder, rows, schema="doc_id long, text string, lang string"):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")


def test_urls(spark, scratch):
    pick = random.Random(2)
    hosts = ["org", "a.org", "Example.ORG", "x.example.org", "notexample.org", "com", "b.com", "casino.net", "my-pills.b.net",
             "pillsbury.net", "spam.org", "", "org.", "a..org"]
    paths = ["", "/", "/es/", "/es", "/en/12", "/en/2", "/fr/x", "/de/", "/de", "//org/", "?/de/", "#/fr/", "/es/?q=://com/de/"]
    urls = [pick.choice(["http://", "https://", "://", "", "x\n://"]) + h + p for h in hosts for p in paths] + [None, "", "://"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    rules = {r: "allow" for r in ALLOW_RULES} | {r: "block" for r in BLOCK_RULES}
    got = {r.page_id: r for r in filter_urls_job(spark, scratch).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0].lower()
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        spam = any(word in re.split("[.-]", host) for word in SPAM_WORDS)
        want = rules[rule] if rule else "block" if spam else "allow"
        assert (got[k].host, got[k].path, got[k].rule, got[k].verdict) == (host, path, rule, want), url


def test_secret_spans(spark, scratch):
    # The credentials are made up for this test.
    texts = [*ODD, "é token=abcdef; password: 12345 API-KEY=abcdef apikey='qwertz'", "AKIA" + "Z9" * 9 + " " + "0f" * 13,
             "secret=" + "ab" * 20]
    documents(spark, scratch, [(k, t, None) for k, t in enumerate(texts)])
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    got = {r.doc_id: r for r in scan_secrets_job(spark, scratch).collect()}
    for k, text in enumerate(texts):
        found = [[m.span() for m in re.finditer(p, text or "") if test(m)] for p, test in (
            (assign, lambda m: len(m[2]) >= 6), ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("[0-9a-f]+", lambda m: len(m[0]) >= 24))]
        assert (got[k].n_assign, got[k].n_access, got[k].n_hex) == tuple(map(len, found))
        spans = sorted((a, order, b) for order, own in enumerate(found) for a, b in own)
        said = [f"{('assign', 'access', 'hex')[order]}:{a}:{b}" for a, order, b in spans]
        assert got[k].base_sha256 == hashlib.sha256(",".join(said).encode()).hexdigest()
        assert [s for s in got[k].spans.split(",") if s and not s.startswith("random")] == said


def test_copies(spark, scratch):
    pick = random.Random(4)
    texts = ODD + [pick.choice("aAbB") * pick.randint(60, 70) + pick.choice(["", "x", "X", "é", "É"]) for _ in range(300)]
    documents(spark, scratch, [(k, t, None) for k, t in enumerate(texts)])
    plain = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates_job(spark, scratch).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}
    groups = {t: [k for k, x in enumerate(plain) if x == t] for t in set(plain)}
    assert got == {k: (max(groups[t]), len(groups[t]), k == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                   for k, t in enumerate(plain)}


def test_repeated_lines_against_a_search_of_all_pairs_of_lines(spark, scratch):
    pick, pool = random.Random(6), [" ".join(prose(k, 4 + k % 5)) for k in range(40)]
    texts = []
    for k in range(120):
        lines = [" ".join(prose(1000 * k + n, 9)) for n in range(pick.randint(0, 4))]
        at, first = pick.randint(0, len(lines)), pick.randrange(30)
        texts.append("\n".join(lines[:at] + pool[first:first + pick.randint(0, 8)] + lines[at:]))
    documents(spark, scratch, [(k, t, None) for k, t in enumerate(texts)])
    seen_lines, seen_pairs, want = set(), set(), {}
    for k, text in enumerate(texts):  # the smallest id with a line keeps it, so one pass in order is enough
        lines = text.split("\n") if text else []
        pairs = list(zip(lines, lines[1:]))
        again = [line in seen_lines for line in lines]
        runs = []
        for n, line in enumerate(lines):
            if n and again[n - 1] and again[n] and pairs[n - 1] in seen_pairs:
                runs[-1].append(n)
            else:
                runs.append([n])
        gone = {n for run in runs if again[run[0]] and sum(len(lines[n].split()) for n in run) >= 20 for n in run}
        want[k] = [line for n, line in enumerate(lines) if n not in gone]
        seen_lines |= set(lines)
        seen_pairs |= set(pairs)
    got = {r.doc_id: r.text.rstrip("\n").split("\n") if r.text.strip() else [] for r in line_dedup_job(spark, scratch).collect()}
    assert got == want and sum(map(len, want.values())) < sum(len(t.split("\n")) for t in texts if t) - 100


def test_quality_columns(spark, scratch):
    texts = ODD + [" ".join(prose(k, 80)) if k % 2 else "$$ !! " * (20 + k) for k in range(300)]
    documents(spark, scratch, [(k, t, None) for k, t in enumerate(texts)])
    labels = [(k, (k - len(ODD)) % 2) for k in range(len(ODD), len(texts))]
    # A held-out document's label must not matter, so they are all wrong here.
    spark.createDataFrame([(k, 1 - y if held_out(k) else y) for k, y in labels], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    got = {r.doc_id: r for r in quality_job(spark, scratch).collect()}
    assert len(got) == len(texts)
    assert all(r.held_out == held_out(k) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for k, r in got.items())
    assert all(got[k].predicted == y for k, y in labels)


def test_language_columns(spark, scratch):
    words = {"en": "the house is on a green hill and we like it".split(), "de": "das haus steht auf dem berg und wir sind froh".split()}
    pick = random.Random(8)
    rows = [(k, " ".join(pick.choices(words[lang], k=30)), lang) for k in range(200) for lang in [("en", "de")[k % 2]]]
    rows += [(1000 + k, t, None) for k, t in enumerate(ODD)]
    documents(spark, scratch, rows)
    got = {r.doc_id: r for r in language_job(spark, scratch).collect()}
    assert len(got) == len(rows) and all(r.held_out == held_out(k) and 0 <= r.score <= 1 for k, r in got.items())
    assert all(got[k].lang_pred == lang for k, _, lang in rows[:200])
    assert all((got[k].lang_pred == "und") == (not any(c.isalpha() for c in text or "")) for k, text, _ in rows[200:])
