"""Toxicity scores from subword embeddings.

A word is the average of the vectors of its character n-grams, so a misspelled
word stays close to the word it hides.  A passage is the average of its words,
and a linear softmax turns it into a probability.  Vectors and softmax are
trained together, in numpy, on a bounded sample of labelled documents.

A document scores as its most toxic passage does: one insult in a long text
would vanish in the average over all words.  A word that a passage repeats counts
once, so a stuttering text gains nothing from it.  Labels mark whole documents, so
training alternates between finding each document's worst passage under the
current model and fitting the model to these passages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.llm.common import is_training_row, on_texts, parts, texts

ROWS = 1 << 16  # n-gram vectors; n-grams share them by hash
WIDTH = 4
DECAY = 1e-4  # pull of the vectors towards zero
PASSAGE = 12  # words
NGRAMS = (3, 5, 7)  # bytes
LONGEST = 40  # bytes of a word that are read at a time
OVERLAP = max(NGRAMS) - 1
REMEMBERED = 200_000
EDGES = b".,;:!?\"'()[]{}%$&*#|"


def _plain(word: bytes) -> bytes:
    """The part of a word that counts."""
    return word.lower().strip(EDGES)


def _words(text: bytes) -> list[bytes]:
    """The units of a text that are scored: its words, read in steps.

    Each step reads at most ``LONGEST`` bytes, so a passage covers a bounded
    stretch of text in any script, also in those without spaces.  Steps overlap,
    so that every n-gram is whole in one of them.
    """
    return [word[i : i + LONGEST] for word in text.split() for i in range(0, max(1, len(word) - OVERLAP), LONGEST - OVERLAP)]


def _ngrams(word: bytes) -> list[int]:
    """Rows of the vectors of a word's n-grams; the word's ends count as characters."""
    text = b"<" + _plain(word) + b">"
    return [zlib.crc32(text[i : i + n]) % ROWS for n in NGRAMS for i in range(len(text) - n + 1)] or [zlib.crc32(text) % ROWS]


@dataclass
class ToxicityModel:
    """Log-odds of each n-gram vector and the offset: all that scoring needs of the model."""

    weights: np.ndarray
    offset: float

    def word(self, word: bytes) -> float:
        rows = _ngrams(word)
        return float(self.weights[rows].sum()) / len(rows)


def _since_last(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words ago each word, given by any number that stands for it, last stood in its text.

    0 if that is further back than a passage reaches.
    """
    text = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    since = np.zeros(len(words), np.int8)
    for back in range(min(PASSAGE, len(words)) - 1, 0, -1):
        since[back:][(words[back:] == words[:-back]) & (text[back:] == text[:-back])] = back
    return since


def _passage_means(values: np.ndarray, since: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of all passages in texts that start at ``first``; shorter texts are one passage.

    A word adds nothing to passages that also hold its last occurrence, ``since``
    words before.  Returns the best mean of each text (0 without words) and where
    it starts.
    """
    sums = np.append(0.0, np.cumsum(values))
    # Passages that hold a word twice start between the first that reaches it and its last occurrence.
    again = np.flatnonzero(since)
    begin = first[np.searchsorted(first, again, "right") - 1]
    twice = np.bincount(np.maximum(again - PASSAGE + 1, begin), values[again], len(sums))
    twice -= np.bincount(again - since[again] + 1, values[again], len(sums))
    np.cumsum(twice, out=twice)
    best, at = np.zeros(len(first) - 1), first[:-1].copy()
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b > a:
            width = min(PASSAGE, b - a)
            means = (sums[a + width : b + 1] - sums[a : b + 1 - width] - twice[a : b + 1 - width]) / width
            top = int(means.argmax())
            best[i], at[i] = means[top], a + top
    return best, at


def train_toxicity(sample: list[tuple[bytes, int]], rounds: int = 5, steps: int = 25, decay: float = DECAY, seed: int = 0) -> ToxicityModel:
    """Fit the model to ``(text, label)`` rows; without both labels every text scores 0.

    Clean documents add their worst passage in every round and keep the earlier
    ones, so the model learns from what it once mistook.
    """
    labels = np.array([y for _, y in sample], float)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(ROWS), -30.0)
    numbers: dict[bytes, int] = {}
    lists = [[numbers.setdefault(w, len(numbers)) for w in _words(t)] for t, _ in sample]
    first = np.cumsum([0, *map(len, lists)])
    words = np.fromiter((w for ws in lists for w in ws), np.int32, first[-1])
    del lists
    plain: dict[bytes, int] = {}
    since = _since_last(np.array([plain.setdefault(_plain(w), len(plain)) for w in numbers], np.int32)[words], first)
    del plain
    size = np.fromiter((len(_ngrams(w)) for w in numbers), np.int64, len(numbers))
    start = np.cumsum(np.append(0, size))[:-1]
    grams = np.fromiter((g for w in numbers for g in _ngrams(w)), np.int32, size.sum())
    word_odds = _first_guess(words, first, labels, grams, size)
    rng = np.random.default_rng(seed)
    vectors, out, bias = rng.normal(0, 0.01, (ROWS, WIDTH)), rng.normal(0, 0.5, (WIDTH, 2)), np.zeros(2)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, out, bias)]
    passages: list[tuple[np.ndarray, ...]] = []
    step = 0
    for _ in range(rounds):
        _, begin = _passage_means(word_odds[words], since, first)
        end = np.minimum(begin + PASSAGE, first[1:])
        passages = [tuple(x[p[2] == 0] for x in p) for p in passages] + [(begin, end - begin, labels)]
        begin, span, wanted = (np.concatenate(x) for x in zip(*passages))
        at = np.arange(span.sum()) - np.repeat(np.cumsum(span) - span, span) + np.repeat(begin, span)
        new = (since[at] == 0) | (at - since[at] < np.repeat(begin, span))
        passage, used = np.repeat(np.arange(len(span)), span)[new], words[at[new]]
        distinct, used = np.unique(used, return_inverse=True)
        n = size[distinct]
        rows = grams[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[distinct], n)]
        begins, of_word = np.cumsum(n) - n, np.repeat(np.arange(len(distinct), dtype=np.int32), n)
        weight = np.where(wanted > 0, 0.5 / wanted.sum(), 0.5 / (1 - wanted).sum())
        span = np.maximum(span, 1)
        for _ in range(steps):
            step += 1
            word_vectors = np.stack([np.add.reduceat(vectors[rows, k], begins) for k in range(WIDTH)], 1) / n[:, None]
            mean = np.stack([np.bincount(passage, word_vectors[used, k], len(span)) for k in range(WIDTH)], 1) / span[:, None]
            logits = mean @ out + bias
            chance = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -50, 50)))
            error = (chance - wanted) * weight
            both = np.stack([-error, error], 1)
            back = (both @ out.T) / span[:, None]
            to_words = np.stack([np.bincount(used, back[passage, k], len(distinct)) for k in range(WIDTH)], 1) / n[:, None]
            gradient = np.stack([np.bincount(rows, to_words[of_word, k], ROWS) for k in range(WIDTH)], 1) + decay * vectors
            for p, g, (m, v) in zip((vectors, out, bias), (gradient, mean.T @ both, both.sum(0)), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        del rows, of_word, used, passage, at, new
        word_odds = np.add.reduceat((vectors @ (out[:, 1] - out[:, 0]))[grams], start) / size
    return ToxicityModel(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def _first_guess(words: np.ndarray, first: np.ndarray, labels: np.ndarray, grams: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log-odds of each word from how many toxic and clean documents hold its n-grams."""
    document = np.repeat(np.arange(len(labels)), np.diff(first))
    pairs = np.unique(document * len(size) + words)
    toxic = labels[pairs // len(size)] > 0
    of_word = np.repeat(np.arange(len(size)), size)
    counts = [np.bincount(grams, np.bincount(pairs[side] % len(size), minlength=len(size))[of_word], ROWS) + 5 for side in (toxic, ~toxic)]
    odds = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    return np.add.reduceat(odds[grams], np.cumsum(size) - size) / size


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled training documents, chosen by a hash of their ids.

    The sample is bounded by ``rows``, so it is broadcast to find its texts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = known.where(is_training_row(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000, characters: int = 200_000) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents; the held-out fifth of the ids is never used.

    Documents longer than ``characters`` are left out of the sample, so that it fits
    in memory; scoring reads every text as a whole.
    """
    sample = labelled_sample(docs, labels, "toxic", rows).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").where(F.length("text") <= characters)
    found = sorted((r["doc_id"], r["text"].encode(), r["label"]) for r in sample.toLocalIterator())
    return train_toxicity([(t, y) for _, t, y in found])


def worst_passages(found: list[bytes], odds: Mapping[bytes, float]) -> np.ndarray:
    """The log-odds of each text's most toxic passage, from those of its words; 0 without words."""
    lists = [_words(t) for t in found]
    first = np.cumsum([0, *map(len, lists)])
    values = np.fromiter((odds[w] for ws in lists for w in ws), float, first[-1])
    return _passage_means(values, _since_last(values, first), first)[0]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``score``, the probability that the text is toxic.

    A column of ``docs`` named ``score`` is replaced.  Only the text counts.  A
    text without words, null included, scores as the model's offset says.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = docs.select(row.alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        odds = _WordOdds(model)
        for part in parts(batches, "text"):
            best = worst_passages(texts(part.column("text")), odds)
            score = 1 / (1 + np.exp(-np.clip(best + model.offset, -50, 50)))
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), pa.array(score)], ["row", "text", "score"])

    done = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, score double")
    return done.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), "score")


class _WordOdds(dict):
    """Log-odds by word, computed on demand."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model

    def __missing__(self, word: bytes) -> float:
        value = self.model.word(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value
        return value


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return on_texts(docs, lambda rows: score_toxicity(rows, model).where(F.col("score") < threshold))
