"""Operators on documents against plain Python, with odd rows: null, empty, long and repeated texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from profspark.llm.components import connected_components
from profspark.llm.fingerprint_groups import drop_near_duplicates, near_duplicate_groups
from profspark.llm.piece_codec import encode_decode
from profspark.llm.repeated_passages import remove_repeated_passages
from profspark.llm.source_mix import fit_budget, mix_sources, mixture, source_targets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, size int"


@pytest.fixture(scope="module")
def rows():
    """Invented word salad: copies, near copies, a shared passage, repeated words and odd texts."""
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)] + ["été", "漢字", "a b"]
    salad = lambda n: " ".join(rng.choices(words, k=n))
    passage = salad(60)
    texts = [None, "", " \t\n", "one", "x" * 30_000, "same " * 200, salad(20_000), "  lead\nand  trail  "]
    texts += [salad(rng.randrange(1, 300)) for _ in range(60)]
    texts += [f"{salad(rng.randrange(40))}\n{passage}  {salad(rng.randrange(40))}" for _ in range(12)]
    texts += [texts[20]] * 30 + [texts[21] + " tail", texts[21].upper()]
    found = [(i * 3, t, "en", rng.choice(["a", "b", None]), 0, 0.5, "row", 1) for i, t in enumerate(texts)]
    return found + [found[20], found[8]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_equal_the_library(docs, rows, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    got = sorted((r.doc_id, list(r.ids), r.decoded) for r in encode_decode(docs, model).collect())
    ids = {r[0]: library.encode(r[1] or "", add_eos=True) for r in rows}
    assert got == sorted((r[0], ids[r[0]], library.decode(ids[r[0]])) for r in rows)
    assert encode_decode(none, model).count() == 0


def test_passages_equal_brute_force(docs, rows, none):
    width, windows, expected = 35, Counter(), []
    lists = [(r[1] or "").encode().split() for r in rows]
    for words in lists:
        windows.update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    for row, words in zip(rows, lists):
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - width + 1):
            if windows[tuple(words[i : i + width])] > 1:
                gone[i : i + width] = True
        expected.append((row[0], len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g)))
    cut = remove_repeated_passages(docs, width)
    got = [(r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in cut.collect()]
    assert sorted(got) == sorted(expected) and any(r[2] for r in expected)
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    untouched = {r.doc_id: r.text for r in cut.where("n_removed = 0").collect()}
    assert all(untouched[r[0]] == r[1] for r in rows if r[0] in untouched)
    assert remove_repeated_passages(none).count() == 0


def _fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(docs, rows, none):
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along all links until nothing changes
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    got = {tuple(r) for r in near_duplicate_groups(docs).collect()}
    assert got == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert near_duplicate_groups(none).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up texts in rows that were loaded twice, have no id, or share an id with another text."""
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(rng.choices(["w%d" % i for i in range(400)], k=80)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (3, c), (4, d), (4, e), (5, e), (5, e), (None, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter([(1, a), (None, b), (3, c), (4, d), (4, e), (None, "")])
    left = remove_repeated_passages(kept)
    assert sorted(r.text or "" for r in left.collect()) == sorted([a, b, c, d, e, ""])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(500, 100 + i) for i in range(50)] + [(7, 7), (None, 3), (900, 901), (901, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys([500, *range(100, 150)], 100), 900: 900, 901: 900}


def test_targets_share_out_the_excess():
    assert source_targets({"a": 100, "b": 100, None: 100}) == {"a": 50, "b": 100, None: 150}
    got = source_targets({"a": 1000, "b": 10, "c": 100})
    assert got["b"] == 30 and got["c"] == 300 and got["a"] == pytest.approx(780)
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}


def test_budget_is_met_to_the_word():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randrange(1, 900): rng.randrange(1, 9) for _ in range(60)}
        budget = rng.randrange(sum(s * n for s, n in counts.items()))
        taken = fit_budget(counts, budget)
        assert all(0 <= taken[s] <= counts[s] for s in counts)
        sums = 1  # bit i is set if some choice of documents adds up to i
        for size, n in counts.items():
            for _ in range(n):
                sums |= sums << size
        best = (sums & ((1 << (budget + 1)) - 1)).bit_length() - 1
        assert sum(s * n for s, n in taken.items()) == best
    assert fit_budget({10: 3}, 25) == {10: 2}


def test_mixture_meets_targets_and_repeats(docs, rows, none):
    first, again = (sorted(map(tuple, mix_sources(d).select("doc_id", "source_size", "target", "size", "taken").collect())) for d in (docs, docs.repartition(2)))
    assert first == again and len(first) == len(rows)
    assert all(r[4] == 0 if r[3] == 0 else r[4] % r[3] == 0 and r[4] <= 3 * r[3] for r in first)
    for target in {r[2] for r in first}:
        longest = max(r[3] for r in first if r[2] == target)
        assert abs(sum(r[4] for r in first if r[2] == target) - target) <= longest
    mixed = mixture(docs.drop("size"))
    assert mixed.count() == sum(r[4] // r[3] for r in first if r[3]) and mixed.columns == docs.drop("size").columns
    assert mix_sources(none).count() == 0
