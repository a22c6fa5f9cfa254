"""Language of texts, word by word, with a linear-chain conditional random field.

Every word has features for its first and last letters, its letter n-grams and the word as
a whole (the lexicon). The field adds learned weights for following one language by another,
and the forward-backward algorithm gives each word's probabilities in its context, so texts
that switch languages are labelled in parts. A text's language is the one with the largest
mean probability over its words.

The model learns from passages of a bounded number of labelled documents, strung together so
that it sees switches. A text that is null or has no letter gets ``und`` and a score of 0.
Repeated rows are labelled each for itself, other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.hashing import mixed
from kinnet.llm.quality import held_out
from kinnet.llm.segments import distinct_segments, text_lists
from kinnet.sources.tables import read_table

_runs_of = re.compile(r"[^\W\d_]+").findall
SLOTS = 1 << 18


def words_of(text: str) -> list[str]:
    """Runs of word characters that hold a letter; signs like ½ or ② are no letters."""
    return [w for w in _runs_of(text) if w.isalpha() or any(map(str.isalpha, w))]


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words, and the word that each belongs to."""
    chars = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(size)
    starts, owner = ends - size, np.repeat(np.arange(len(words)), size)
    slots, owners = [], []

    def add(kind: int, at: np.ndarray, n: int) -> None:
        code = np.full(len(at), kind, np.uint64)
        for k in range(n):
            code = code * np.uint64(0x9E3779B97F4A7C15) + chars[at + k]
        slots.append((mixed(code) % np.uint64(SLOTS)).astype(np.int32))
        owners.append(owner[at])

    for n in (2, 3):
        at = np.arange(len(chars) - n + 1)
        add(n, at[owner[at] == owner[at + n - 1]], n)
    long = size >= 5
    add(4, starts[long], 4)
    add(5, ends[long] - 4, 4)
    power = np.cumprod(np.full(int(size.max()), 0xD6E8FEB86659FD93, np.uint64))
    total = np.add.reduceat(chars * power[np.arange(len(chars)) - starts[owner]], starts)
    slots.append((mixed(total) % np.uint64(SLOTS)).astype(np.int32))
    owners.append(np.arange(len(words)))
    return np.concatenate(slots), np.concatenate(owners)


@dataclass
class Field:
    """Weights of a fitted field: feature slot by language, and language by next language."""
    languages: list[str]
    weights: np.ndarray
    switches: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        slots, owner = word_features(words)
        return np.column_stack([np.bincount(owner, w[slots], len(words)) for w in self.weights.T])

    def marginals(self, emissions: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities, and the expected counts of switches, over texts
        given by their bounds. All texts advance together, the longest ones first."""
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        start, size = bounds[:-1][order], size[order]
        running = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        look, step = np.exp(emissions - emissions.max(1, keepdims=True)), np.exp(self.switches)
        ahead, behind = np.ones_like(look), np.ones_like(look)
        state = np.ones((len(size), len(step))) / len(step)
        for t, n in enumerate(running.tolist()):
            at = start[:n] + t
            state = (state[:n] @ step if t else state[:n]) * look[at]
            state /= state.sum(1, keepdims=True)
            ahead[at] = state
        pairs = np.zeros_like(step)
        for t in range(len(running) - 2, -1, -1):
            at = start[:running[t + 1]] + t
            after = look[at + 1] * behind[at + 1]
            back = after @ step.T
            pairs += step * ((ahead[at] / (ahead[at] * back).sum(1, keepdims=True)).T @ after)
            behind[at] = back / back.sum(1, keepdims=True)
        both = ahead * behind
        return both / both.sum(1, keepdims=True), pairs


def fit_field(passages: list[tuple[str, str]], run_words: int = 12, chain_words: int = 60, rounds: int = 40,
              rate: float = 0.3, shrink: float = 1e-3, seed: int = 7) -> Field | None:
    """A field learned from (language, text) passages by gradient steps on its likelihood.

    Passages are cut into runs of about ``run_words`` words and shuffled into chains.
    """
    languages = sorted({lang for lang, _ in passages})
    codes, bounds, words = distinct_segments([t.lower() for _, t in passages], words_of)
    if not words:
        return None
    random = np.random.default_rng(seed)
    runs = [(languages.index(lang), codes[k:min(k + run_words, b)]) for (lang, _), a, b in
            zip(passages, bounds[:-1], bounds[1:]) for k in range(a, b, run_words)]
    runs = [runs[k] for k in random.permutation(len(runs))]
    # Half of the runs go on in the same language, so that staying is likelier than switching.
    runs = sorted(runs[:len(runs) // 2], key=lambda r: r[0]) + runs[len(runs) // 2:]
    truth = np.concatenate([np.full(len(c), lang) for lang, c in runs])
    codes = np.concatenate([c for _, c in runs])
    chains = np.append(np.arange(0, len(codes), chain_words), len(codes))
    slots, owner = word_features(words)
    n = len(languages)
    field = Field(languages, np.zeros((SLOTS, n)), np.zeros((n, n)))
    target = np.eye(n)[truth]
    inside = np.ones(len(truth), bool)
    inside[chains[:-1]] = False
    at = np.flatnonzero(inside)
    seen = np.bincount(truth[at - 1] * n + truth[at], minlength=n * n).reshape(n, n)
    squares = [np.full(field.weights.shape, 1e-8), np.full((n, n), 1e-8)]
    for _ in range(rounds):
        found, pairs = field.marginals(field.emissions(words)[codes], chains)
        by_word = np.column_stack([np.bincount(codes, e, len(words)) for e in (target - found).T])
        steps = [np.column_stack([np.bincount(slots, e[owner], SLOTS) for e in by_word.T]) - shrink * field.weights,
                 seen - pairs - shrink * field.switches]
        for weights, step, square in zip((field.weights, field.switches), steps, squares):
            square += step * step
            weights += rate * step / np.sqrt(square)
    field.weights = field.weights.astype(np.float32)
    return field


def fit_languages(docs: DataFrame, per_language: int = 300, passage_chars: int = 2000) -> Field | None:
    """A field for ``docs`` (doc_id, text, lang), without held-out documents.

    Learns from one passage of at most ``passage_chars`` characters, taken from anywhere in
    the text, of about ``per_language`` documents of each language, chosen by a hash of the id.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    share = F.lit(0.0)
    for row in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row["lang"], min(1.0, per_language / row["count"])).otherwise(share)
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - passage_chars)) + 1
    rows = known.where(pick < share * 1_000_000).select(
        "lang", F.substring("text", start.cast("int"), F.lit(passage_chars)).alias("text")).collect()
    return fit_field(sorted((r["lang"], r["text"]) for r in rows)) if rows else None


def label_languages(docs: DataFrame, field: Field | None) -> DataFrame:
    """(doc_id, lang_pred, score, shares) of ``docs`` (doc_id, text); ``shares`` has the mean
    probability of each learned language in turn, the make-up of a mixed text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_lists(batch.column(1)):
                names, shares = ["und"] * len(texts), np.zeros((len(texts), len(field.languages) if field else 0))
                codes, bounds, words = distinct_segments([t.lower() for t in texts], words_of)
                if field and words:
                    found, _ = field.marginals(field.emissions(words)[codes], bounds)
                    total = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, 0)])
                    size = np.diff(bounds)
                    shares = np.diff(total[bounds], axis=0) / np.maximum(size, 1)[:, None]
                    names = [field.languages[k] if n else "und" for k, n in zip(shares.argmax(1), size)]
                score = shares.max(1, initial=0.0).clip(0, 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array(names, pa.string()), pa.array(score),
                    pa.array(shares.tolist(), pa.list_(pa.float64()))], ["doc_id", "lang_pred", "score", "shares"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, shares array<double>")


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text", "lang")
    return label_languages(docs, fit_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
