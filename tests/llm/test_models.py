"""Trained scores on texts that the test makes up: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from profspark.llm import quality_rules, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts: good prose, shouted or repeated junk, and texts with the mock insult stem "zorgl"."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abdefilmnorstu", k=rng.randrange(2, 9)))
    docs, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randrange(20, 200))]
        bad, toxic = i % 5 == 0, i % 7 == 0
        if toxic:
            for _ in range(3):
                words.insert(len(words) // 2, "zorgl" + rng.choice(["", "a", "ix", "eth", "or"]))
        text = " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words)
        docs.append((i, text, 0.0))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(1000, None, 1.0), (1001, "", 1.0), (1002, "long " * 50_000, 1.0), (None, "no id", 1.0)]
    labels += [(1000, None, 0), (5000, 1, None)]
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def _right(scored, labels, label: str) -> float:
    held_out = scored.join(labels, "doc_id").where("crc32(cast(doc_id as string)) % 5 = 0").where(f"{label} is not null").collect()
    return sum((r["score"] >= 0.5) == (r[label] == 1) for r in held_out) / len(held_out)


def test_quality(tables):
    docs, labels = tables
    scored = quality_rules.score_quality(docs, quality_rules.fit_quality(docs, labels))
    assert _right(scored, labels, "quality") > 0.97
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity(tables):
    docs, labels = tables
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    assert _right(scored, labels, "toxic") > 0.95
    assert model.word(b"zorglum") > model.word(b"table")  # never seen in this form
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("score = 1.0").count() >= 3


def test_a_repeated_word_counts_once(spark, tables):
    """A doubtful word gains nothing from being repeated at once, and rows in the same task do not matter."""
    docs, labels = tables
    model = toxicity.fit_toxicity(docs, labels)
    rest = " ".join(["table", "lamp", "stone", "river", "market", "silent", "morning", "orbit", "fabric", "seldom", "under"])
    texts = [(1, f"{rest} zorglix"), (2, f"{rest} zorglix, Zorglix zorglix! zorglix"), (3, "zorglix")]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    alone, together = ({r.doc_id: r.score for r in toxicity.score_toxicity(made.repartition(n), model).collect()} for n in (3, 1))
    assert alone == pytest.approx(together)
    assert alone[1] <= alone[2] < 0.5 < alone[3]


def test_words_repeat_only_within_a_passage():
    """Each passage is worth the sum of its distinct words, whatever stands before it."""
    rng = np.random.default_rng(6)
    worth = rng.normal(size=9)
    lists = [rng.integers(0, 9, n) for n in (0, 1, 5, 12, 13, 200, 0, 40)]
    expected = []
    for words in lists:
        width = min(12, len(words))
        sums = [worth[np.unique(words[i : i + width])].sum() / width for i in range(len(words) - width + 1)] if width else [0.0]
        expected.append(max(sums))
    odds = {b"w%d" % i: x for i, x in enumerate(worth)}
    assert toxicity.worst_passages([b" ".join(b"w%d" % w for w in words) for words in lists], odds) == pytest.approx(expected)


def test_long_words_count_to_their_end(spark, tables):
    """Made-up text without spaces: the mock insults score wherever they stand, also across a cut."""
    docs, labels = tables
    model = toxicity.fit_toxicity(docs, labels)
    harmless = "table_lamp_stone_river_market_silent_morning_orbit_fabric_seldom_under_"
    texts = [(-1, harmless * 2)] + [(i, harmless[:i] + "zorglix_zorgleth_zorgla_zorglor_" * 12) for i in range(40, 71)]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert scores.pop(-1) < 0.5 < min(scores.values())


def test_no_labels_and_no_documents(spark, tables):
    docs, labels = tables
    none, no_labels = docs.limit(0), labels.limit(0)
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, no_labels)).count() == docs.count()
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert quality_rules.score_quality(docs, quality_rules.fit_quality(docs, no_labels)).count() == docs.count()
