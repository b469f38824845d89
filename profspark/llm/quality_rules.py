"""Text quality by a sparse ensemble of readable rules.

Shallow boosted trees over text statistics propose rules: each path from a root
is a conjunction such as "many symbols and few distinct words".  A logistic
regression with a lasso penalty keeps the few rules that matter and gives them
weights.  Statistics and rules are Spark column expressions, so scoring a corpus
runs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profspark.llm.common import word_count
from profspark.llm.toxicity import labelled_sample

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, is greater, threshold), all of which hold


def statistics(text: str = "text") -> dict[str, Column]:
    """Statistics of a text; null counts as empty, and every statistic of an empty text is 0."""
    t = F.coalesce(F.col(text), F.lit(""))
    chars, words = F.greatest(F.length(t), F.lit(1)), F.greatest(word_count(text), F.lit(1))
    count = lambda pattern: F.regexp_count(t, F.lit(pattern))
    pieces = F.split(t, r"\s+")
    return {
        "words": word_count(text).cast("double"),
        "word_length": F.length(t) / words,
        "symbols": count(r"[^\p{L}\p{N}\s.,]") / chars,
        "capitals": count(r"\p{Lu}") / chars,
        "digits": count(r"[0-9]") / chars,
        "line_breaks": count(r"\n") / words,
        "distinct_words": F.when(F.length(t) > 0, F.size(F.array_distinct(pieces)) / F.size(pieces)).otherwise(0.0),
        "repeated_words": count(r"(?<!\S)(\S+)(?= \1(?!\S))") / words,
    }


@dataclass
class RuleModel:
    """Weights of the rules that the lasso kept, and the offset."""

    rules: list[tuple[Rule, float]]
    offset: float

    def score(self) -> Column:
        """The probability of label 1 from columns named like the statistics."""
        odds = F.lit(self.offset)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, greater, threshold in rule:
                holds = holds & ((F.col(name) > threshold) if greater else (F.col(name) <= threshold))
            odds = odds + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _tree_paths(x: np.ndarray, names: list[str], slope: np.ndarray, curve: np.ndarray, depth: int, least: int) -> tuple[list[Rule], np.ndarray]:
    """All paths of a regression tree on the loss's slope, and the tree's step for each row."""
    paths: list[Rule] = []
    steps = np.zeros(len(x))

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            paths.append(path)
        g, h = slope[rows].sum(), curve[rows].sum()
        steps[rows] = -g / (h + 1)
        best = (1e-6, None)
        if len(path) < depth and len(rows) >= 2 * least:
            for k in range(x.shape[1]):
                order = rows[np.argsort(x[rows, k], kind="stable")]
                values = x[order, k]
                left_g, left_h = np.cumsum(slope[order])[:-1], np.cumsum(curve[order])[:-1]
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
                gain[values[1:] == values[:-1]] = 0
                gain[: least - 1] = gain[len(gain) - least + 1 :] = 0
                at = int(gain.argmax())
                if gain[at] > best[0]:
                    best = (gain[at], (k, float((values[at] + values[at + 1]) / 2)))
        if best[1]:
            k, threshold = best[1]
            more = x[rows, k] > threshold
            grow(rows[~more], (*path, (names[k], False, threshold)))
            grow(rows[more], (*path, (names[k], True, threshold)))

    grow(np.arange(len(x)), ())
    return paths, steps


def fit_rules(x: np.ndarray, names: list[str], labels: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 0.002, seed: int = 0) -> RuleModel:
    """Fit rules to rows of statistics with labels 0 and 1; with one label only, every text gets its score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    offset = float(np.log(share / (1 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return RuleModel([], offset)
    rng, odds, rules = np.random.default_rng(seed), np.full(len(x), offset), {}
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        drawn = rng.random(len(x)) < 0.6
        paths, _ = _tree_paths(x[drawn], names, (chance - labels)[drawn], (chance * (1 - chance))[drawn], depth, max(5, len(x) // 500))
        rules |= dict.fromkeys(paths)
        _, steps = _tree_paths(x, names, chance - labels, chance * (1 - chance), depth, max(5, len(x) // 500))
        odds += 0.3 * steps
    column = {n: x[:, i] for i, n in enumerate(names)}
    holds = np.stack([np.logical_and.reduce([(column[n] > t) == greater for n, greater, t in rule]) for rule in rules], 1).astype(float)
    scale = np.maximum(holds.std(0), 0.05)
    z = (holds - holds.mean(0)) / scale
    # Accelerated proximal gradient descent on the logistic loss with an absolute penalty.
    weights = ahead = np.zeros(z.shape[1])
    base = base_ahead = offset
    rate, t = 4 / (np.linalg.norm(z, 2) ** 2 / len(z) + 1), 1.0
    for _ in range(400):
        error = 1 / (1 + np.exp(-(z @ ahead + base_ahead))) - labels
        moved = ahead - rate * (z.T @ error) / len(z)
        new, new_base = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0), base_ahead - rate * error.mean()
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, base_ahead = new + (t - 1) / later * (new - weights), new_base + (t - 1) / later * (new_base - base)
        weights, base, t = new, new_base, later
    kept = [(rule, float(w)) for rule, w in zip(rules, weights / scale) if abs(w) > 1e-4]
    return RuleModel(kept, float(base - (holds.mean(0) / scale) @ weights))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> RuleModel:
    """Fit on at most ``rows`` labelled documents; the held-out fifth of the ids is never used.

    Only the statistics of the sample's texts leave the executors.
    """
    columns = statistics()
    sample = labelled_sample(docs, labels, "quality", rows).select("doc_id", "label", *(c.alias(n) for n, c in columns.items()))
    found = sorted(tuple(r) for r in sample.collect())
    values = np.array(found, float).reshape(-1, len(columns) + 2)
    return fit_rules(values[:, 2:], list(columns), values[:, 1])


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good, for each row of ``docs``."""
    measured = docs.select("doc_id", *(c.alias(n) for n, c in statistics().items()))
    return measured.select("doc_id", model.score().alias("score"))
