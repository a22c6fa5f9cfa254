"""The stages from raw documents to token ids, on a small corpus made up for the test."""

import random

from corpus_pipeline import STAGES, run
from tests.llm.test_documents import prose

SCHEMA = "doc_id long, text string, lang string, n_chars int, score string, Removed_Words string, _again int"
QUESTION = "a farmer walks around the old mill and counts every goose that sleeps beside the frozen river at night"


def good(seed):
    return "\n".join(" ".join(prose(hash((seed, k)), 12)).capitalize() + "." for k in range(12))


def bad(seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(["$$$", "!!!!", "CLICK", "1234", "###"]) * pick.randint(1, 4) for _ in range(80))


def corpus(spark, folder):
    """(base folder, texts by id) with 100 good and 99 bad documents and one of each odd kind."""
    texts = {k: good(k) for k in range(100)} | {k: bad(k) for k in range(100, 199)}
    texts[199] = " ".join(prose(199, 150)).capitalize() + "."
    texts[200] = texts[199].replace(texts[199].split()[70], "otherwise", 1)  # nearly a copy, in one line
    passage = "\n".join(" ".join(prose(-k, 12)) for k in range(1, 6))
    texts[201], texts[202] = good(201) + "\n" + passage, good(202) + "\n" + passage + "\n"
    texts[203] = good(203) + "\n" + QUESTION + "\n" + good(204)
    rows = [(k, t, "en", len(t), f"s{k}", f"r{k}", k) for k, t in texts.items()]
    rows += [(300, None, None, None, None, None, None), (301, "", "en", 0, "", "", 0), (302, " \n ", "en", 3, "", "", 0),
             rows[5], (None, good(303), None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100)) for k in range(199)] + [(None, 1), (7, None)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, passage


def test_every_stage_takes_effect_and_keeps_the_columns(spark, scratch):
    texts, passage = corpus(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = docs.columns, []
    for k, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{scratch}/stage-{k}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        left.append({r.doc_id: r for r in docs.collect()})
    quality, lines, similar, clean = left
    assert not set(quality) & set(range(100, 199)) and set(quality) >= {*range(100), 199, 200, 201, 202, 203, None}
    assert set(lines) == set(quality)
    assert lines[201].text == texts[201] and passage not in lines[202].text and lines[202].text.startswith(good(202))
    assert lines[202].n_chars == len(lines[202].text)
    assert set(lines) - set(similar) == {200}
    assert set(similar) - set(clean) == {203}
    assert all(clean[k].score == f"s{k}" and clean[k].Removed_Words == f"r{k}" and clean[k]["_again"] == k for k in range(100))
    encoded = run(spark, scratch).collect()
    assert {r.doc_id: r.decoded for r in encoded} == {k: r.text or "" for k, r in clean.items()}
    assert sum(r.doc_id == 5 for r in encoded) == 2


def test_no_documents(spark, scratch):
    corpus(spark, scratch)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{scratch}/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert run(spark, f"{scratch}/none").count() == 0
