"""Token counts against the library itself."""

import os
import random

import numpy as np
import pytest

from kinnet.llm.token_counts import count_tokens
from kinnet.llm.token_files import SegmentEncoder

PIECES = ["", " ", "  a", "\n\n a\n", "=" * 999, " " * 77 + "x", "日本語 ab 😀é▁x", "a\x00b \x1c!", "<s> </s> <unk> <0x41>", "x\xa0\xa0 y",
          "abc" * 700, "a" * 100_000, "é" * 5000, "The theory of 12345 things, isn't it?  \t\n"]


def test_counts_equal_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = [*PIECES, *PIECES, None]
    for letters in ("abeht nio  \n=é😀1", "aeinrst eanhmlo ▁=-_*.", "0123456789 ,.", "日本語のテキスト한국어привет "):
        texts += ["".join(random.Random(k).choices(letters, k=200)) for k in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("doc_id", "text", "1 as n_tokens")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, file).collect()}
    assert found == {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), file).count() == 0


def test_segments_are_encoded_alike_with_a_small_memory():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = SegmentEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most=60)
    random_text = lambda k: "".join(random.Random(k).choices("ab é.,'s  \n日\xa0 -1", k=60))
    for k in range(0, 300, 5):
        texts = [random_text(j // 2) for j in range(k, k + 5)] + [""]
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        ids, at = encoder.encode(data, np.cumsum([0, *(len(t.encode()) for t in texts)]), 2)
        for j, text in enumerate(texts):
            assert ids[at[j]:at[j + 1]].tolist() == [*encoder.library.encode(text, add_special_tokens=False).ids, 2], text
        if k == 150:  # two segments with one hash: here all remembered ones are given the hash of others
            encoder.hashes = np.roll(encoder.hashes, 1)
            encoder.hashes.sort()
            encoder.place = np.roll(encoder.place, 1)
