"""Operators that judge, clean or group documents, on small tables made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinnet.llm.decontaminate import find_leaks
from kinnet.llm.exact_dedup import mark_duplicates
from kinnet.llm.jaccard_join import parities, similar_texts
from kinnet.llm.language_id import fit_field, fit_languages, label_languages, words_of
from kinnet.llm.line_dedup import dedup_lines
from kinnet.llm.quality import fit_quality, score_quality, text_statistics

SCHEMA = "doc_id long, text string"


def prose(seed, n):
    """``n`` invented words."""
    pick = random.Random(seed)
    return [pick.choice("ba de ki lo mu na po ri su te".split()) + pick.choice("ban del kin lor mus".split())
            + str(pick.choice("abcdefgh")) for _ in range(n)]


def test_exact_duplicates(spark):
    rows = [(1, "Same Text"), (2, "same text"), (3, "sAME tEXT"), (4, "other"), (5, None), (6, ""), (7, "É"), (8, "é"),
            (9, "x" * 100_000 + "a"), (10, "x" * 100_000 + "b")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_duplicates(
        spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit(1))).collect()}
    assert got == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True),
                   7: (7, 1, True), 8: (8, 1, True), 9: (9, 1, True), 10: (10, 1, True)}
    assert mark_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_texts_equal_brute_force(spark):
    pick, texts = random.Random(5), [None, "", " \n", "one two", "ONE two", "one two three four five"]
    for k in range(12):
        base = prose(k, pick.randint(5, 150))
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randint(0, 1 + len(base) // 25)):
                copy[pick.randrange(len(copy))] = prose(pick.random(), 1)[0]
            texts.append(" ".join(copy[pick.randint(0, 4):]))
    rows = list(enumerate(texts))
    sets = {}
    for k, t in rows:
        w = re.findall("[^\x20\x09-\x0D]+", (t or "").lower())
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_similar_texts_of_an_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(" ".join(prose(k, 25)) for k in range(3))
    single = " ".join(prose(50, 60))
    own = [" ".join(prose(100 + k, 30)) for k in range(4)]
    rows = [(3, f"{own[0]}\n{passage}\nend"), (1, f"{passage}\n{own[1]}"), (2, f"short\n{own[2]}\n{single}"),
            (4, f"short\n{single}\n{own[3]}\n"), (5, None), (6, ""), (7, "short\nshort")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_chars", F.length("text")).withColumn("place", F.lit("x"))
    got = {r.doc_id: r for r in dedup_lines(docs).collect()}
    assert got[1].text == rows[1][1] and got[2].text == rows[2][1] and got[7].text == "short\nshort"
    assert got[3].text == f"{own[0]}\nend" and got[3].n_chars == len(got[3].text) and got[3].removed_words == 75
    assert got[4].text == f"short\n{own[3]}\n"
    assert got[5].text is None and got[6].text == "" and got[5].place == "x"


def test_benchmark_questions_with_other_values(spark):
    ask = "a train leaves {} with {} people on board and needs {} hours to reach the coast where {} waits for it"
    items = [(1, ask.format("Oslo", 120, 3, "Mary")), (2, "too short"), (3, None)]
    docs = [(1, "They say: " + ask.format("Oslo", 120, 3, "Mary")), (2, "and so " + ask.format("Bergen", 77, 9, "Peter")),
            (3, "a train leaves and nobody waits for it on the coast"), (4, None), (5, ""), (6, " ".join(prose(1, 5000)))]
    got = {(r.doc_id, r.item_id): r.changed for r in find_leaks(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert got == {(1, 1): 0, (2, 1): 4}


def test_repeated_passages_of_short_lines_go(spark):
    # Made-up words: passages of 9 lines of 6 words, each in two documents between short lines of their own.
    lines = lambda seed, n: [" ".join(prose(seed * 1000 + k, 6)) for k in range(n)]
    rows = []
    for k in range(1, 41):
        passage = lines(k, 9)
        rows += [(k, "\n".join([*lines(100 + k, 5), *passage, "read more", *lines(200 + k, 5)])),
                 (100 + k, "\n".join([*lines(300 + k, 5), "read more", *lines(400 + k, 5), *passage, *lines(500 + k, 5)]))]
    got = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[k].text == text for k, text in rows[::2])
    assert all("read more" in got[k].text and set(lines(300 + k, 5)) <= set(got[k].text.split("\n"))
               for k in range(101, 141))
    removed = [got[k].removed_words for k in range(101, 141)]
    assert removed == [54] * 40


def leaks(spark, items, docs):
    return {(r.doc_id, r.item_id): (r.words, r.changed) for r in find_leaks(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string")).collect()}


def test_benchmark_questions_word_for_word(spark):
    # Made-up questions: mostly numbers, mostly names, and shorter than a window.
    items = [(1, "Sort 14 3 27 9 41 5 18 22 from least to greatest"), (2, "Did Ann Bob Cleo Dan Eve Finn Gus Hal Ida Jon meet Kim?"),
             (3, "What is 12 times 7?"), (4, "Name the largest moon")]
    docs = [(k, f"Some words before. {text} And some after.") for k, text in items]
    docs += [(5, "what is 13 times 7"), (6, "name the moon"), (7, "12 times"), (8, "Name the largest"), (9, "moon")]
    assert leaks(spark, items, docs) == {(1, 1): (13, 0), (2, 2): (13, 0), (3, 3): (5, 0), (4, 4): (4, 0)}


def test_benchmark_questions_with_names_that_open_sentences_and_long_numbers(spark):
    # Made-up questions.
    ask = "{0} has 12 apples and buys 7 more. {0} gives 5 apples to Tom. How many apples does {0} have now?"
    pay = "the farm sold {} crates of pears in spring and {} baskets of plums in autumn of that year"
    items = [(1, ask.format("Maria")), (2, pay.format("1,200", "3.5"))]
    docs = [(1, ask.format("Anna")), (2, pay.format("900", "4")), (3, "Maria has 12 apples. How many apples does Tom have?")]
    assert leaks(spark, items, docs) == {(1, 1): (21, 1), (2, 2): (19, 2)}


def test_quality_on_held_out_rows(spark):
    rows = [(k, " ".join(prose(k, 80)) if k % 3 else "BUY!! " * 40 + str(k)) for k in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scored[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300))
    assert 0 <= scored[1000] == scored[1001] <= 1
    assert fit_quality(docs, labels.limit(0)) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}


def test_language_of_mixed_texts(spark):
    english, german = "the cat sits on the mat and looks at that bird", "die katze sitzt auf der matte und sieht den vogel an"
    rows = [(k, " ".join(random.Random(k).sample((english, german)[k % 2].split(), 9)), ("en", "de")[k % 2]) for k in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None), (902, f"{german} {english} {german}", None)],
                                 f"{SCHEMA}, lang string")
    got = {r.doc_id: r for r in label_languages(docs, fit_languages(docs)).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows)
    assert (got[900].lang_pred, got[900].score, got[901].lang_pred) == ("und", 0.0, "und")
    assert got[902].lang_pred == "de" and 0.55 < got[902].score < 0.8
    assert fit_languages(docs.limit(0)) is None


def test_marginals_equal_enumeration():
    import itertools

    import numpy as np

    field = fit_field([("a", "ba ba ba be"), ("b", "to to tu to"), ("c", "xi xo xi")])
    field.switches = np.random.default_rng(1).normal(size=(3, 3))
    emissions = np.random.default_rng(2).normal(size=(5, 3))
    found, _ = field.marginals(emissions, np.array([0, 4, 5]))
    total = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(emissions[t, s] for t, s in enumerate(path)) + sum(field.switches[a, b] for a, b in zip(path, path[1:])))
        for t, s in enumerate(path):
            total[t, s] += weight
    assert found[:4] == pytest.approx(total / total.sum(1, keepdims=True))


def test_parities_differ_in_no_more_bits_than_sets_in_shingles():
    pick = np.random.default_rng(5)
    for size, other in ((0, 3), (1, 1), (40, 60), (900, 1000), (5000, 10)):
        a = pick.integers(0, 1 << 63, size, np.uint64)
        b = np.concatenate([a[: size // 2], pick.integers(0, 1 << 63, other, np.uint64)])
        bits = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(parities(a), parities(b)))
        assert bits <= len(np.setxor1d(a, b))


def test_texts_that_share_a_passage_do_not_hide_similar_ones(spark):
    # Made-up words: all texts hold one passage, every third is a near copy of the one before it.
    passage = [f"common{k}" for k in range(60)]
    rows, words = [], []
    for k in range(90):
        words = [*words[:-1], f"last{k}"] if k % 3 == 2 else passage + [f"w{k}x{j}" for j in range(80)]
        rows.append((k, " ".join(words)))
    rows += [(90, None), (91, ""), (92, " ".join(passage))]
    found = {r.doc_id: r.component_id for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: k - 1 if k < 90 and k % 3 == 2 else k for k in range(93)}


def test_short_texts_and_their_versions_are_all_linked(spark):
    # Made-up words, other ones for each family, so only texts of one family can be similar.
    pick, texts, group = random.Random(11), [], []
    for family in range(600):
        words = [f"w{family}x{j}" for j in range(pick.randint(9, 16) if family % 2 else 10)]
        versions = [words, words[1:], [*words, "and", f"more{family}"]]
        if family % 3 == 0:
            for k in range(4):
                versions.append([*versions[-1][pick.randint(0, 1):], *(f"v{family}x{k}x{j}" for j in range(pick.randint(0, 2)))])
        pick.shuffle(versions)
        sets = [{tuple(v[i:i + 5]) for i in range(len(v) - 4)} for v in versions]
        own = list(range(len(texts), len(texts) + len(sets)))
        for _ in sets:
            for a, x in enumerate(sets):
                for b, y in enumerate(sets):
                    if 100 * len(x & y) >= 75 * len(x | y):
                        own[a] = own[b] = min(own[a], own[b])
        texts += [" ".join(v) for v in versions]
        group += own
    found = similar_texts(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_signs_are_no_letters():
    assert words_of("½ ² ① Ⅷ 12 _") == [] and words_of("ein ½ Haus") == ["ein", "Haus"]


def test_statistics_of_a_text_depend_on_it_alone():
    texts = ["one two", "two three three", "three", "", "three"]
    together = text_statistics(pa.array(texts))
    assert (together == np.concatenate([text_statistics(pa.array([t])) for t in texts])).all()
