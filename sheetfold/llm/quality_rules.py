"""Score the quality of texts with a sparse set of rules over text statistics.

Shallow regression trees, each fitted to what the ones before it leave
unexplained, propose rules: every path from a root is a conjunction of
conditions on statistics.  A logistic regression with an L1 penalty weighs the
rules and drops most of them.  The remaining ones are readable, and compile into
one Spark column expression, so that scoring needs no Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 32
SPACES = " \t\n\r"
SENTENCE_MARKS = ".,;:?'\"-()"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n = F.char_length(text)

    def without(characters: str) -> Column:
        return F.char_length(F.translate(text, characters, ""))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    signs = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in SENTENCE_MARKS)
    words, lines = F.split(text, "[ \t\n\r]+"), F.split(text, "\n")
    size = F.greatest(n, F.lit(1))
    return {
        "characters": n.cast("double"),
        "capitals": (n - without(upper)) / size,
        "small_letters": (n - without(lower)) / size,
        "digits": (n - without("0123456789")) / size,
        "signs": (n - without(signs)) / size,
        "sentence_marks": (n - without(SENTENCE_MARKS)) / size,
        "spaces": (n - without(SPACES)) / size,
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": n / F.size(lines),
    }


@dataclass(frozen=True)
class Condition:
    """A statistic is above a threshold, or not."""

    statistic: str
    above: bool
    threshold: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules; a text's log odds are ``intercept`` and the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self, values: dict[str, Column]) -> Column:
        odds = F.lit(self.intercept)
        for conditions, weight in self.rules:
            holds = conditions[0].column(values)
            for c in conditions[1:]:
                holds = holds & c.column(values)
            odds = odds + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def describe(self) -> list[str]:
        return [f"{weight:+.3f} if {' and '.join(map(str, conditions))}" for conditions, weight in self.rules]


def grow(binned: np.ndarray, left: np.ndarray, rows: np.ndarray, depth: int, least: int, path: tuple, paths: set) -> list[tuple[np.ndarray, float]]:
    """Split rows where the squared error of ``left`` falls most; adds all paths, and returns leaves with their means."""
    best = None
    if depth and len(rows) >= 2 * least:
        target, total = left[rows], left[rows].sum()
        for j in range(binned.shape[1]):
            sums = np.cumsum(np.bincount(binned[rows, j], target, 64))[:-1]
            counts = np.cumsum(np.bincount(binned[rows, j], minlength=64))[:-1]
            others = len(rows) - counts
            fits = (counts >= least) & (others >= least)
            gain = np.where(fits, sums**2 / np.maximum(counts, 1) + (total - sums) ** 2 / np.maximum(others, 1), -1)
            at = int(gain.argmax())
            if gain[at] > total**2 / len(rows) + 1e-9 and (best is None or gain[at] > best[0]):
                best = gain[at], j, at
    if best is None:
        return [(rows, float(left[rows].mean()))]
    _, j, at = best
    above, leaves = binned[rows, j] > at, []
    for side in (False, True):
        longer = (*path, (j, side, at))
        paths.add(longer)
        leaves += grow(binned, left, rows[above == side], depth - 1, least, longer, paths)
    return leaves


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 2000) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty on all weights but the intercept, by accelerated proximal steps."""
    rate = min(max(y.mean(), 1e-6), 1 - 1e-6)
    now = np.concatenate(([math.log(rate / (1 - rate))], np.zeros(x.shape[1])))
    x = np.hstack([np.ones((len(x), 1)), x])
    step = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    ahead, speed = now, 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -500, 500))) - y
        new = ahead - step * (x.T @ error) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        faster = (1 + math.sqrt(1 + 4 * speed**2)) / 2
        ahead, done = new + (speed - 1) / faster * (new - now), np.abs(new - now).max() < 1e-6
        now, speed = new, faster
        if done:
            break
    return float(now[0]), now[1:]


def fit_rules(names: Sequence[str], x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 5e-4) -> QualityRules:
    """Rules for labels ``y`` (0 or 1) from statistics ``x``; one kind of label gives a constant score."""
    share = (y.sum() + 1) / (len(y) + 2)
    constant = QualityRules(math.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return constant
    # Up to 63 thresholds for each statistic, between neighbouring values: some where many rows are, some where values spread.
    thresholds = []
    for column in x.T:
        known = np.unique(column)
        middle = (known[1:] + known[:-1]) / 2
        if len(middle) > 63:
            dense = np.searchsorted(middle, np.quantile(column, np.linspace(0, 1, 34)[1:-1])).clip(0, len(middle) - 1)
            middle = np.unique(middle[np.concatenate((dense, np.linspace(0, len(middle) - 1, 31).astype(int)))])
        thresholds.append(middle)
    binned = np.stack([np.searchsorted(t, c, "left") for t, c in zip(thresholds, x.T)], 1)
    odds, paths = np.full(len(y), constant.intercept), set()
    for _ in range(trees):
        left = y - 1 / (1 + np.exp(-odds))
        for rows, mean in grow(binned, left, np.arange(len(y)), depth, max(5, len(y) // 500), (), paths):
            odds[rows] += 2 * mean
    chosen, seen = [], set()
    for path in sorted(paths):
        holds = np.all([(binned[:, j] > at) == above for j, above, at in path], 0)
        if (mark := holds.tobytes()) not in seen:  # rules that agree on every row count once
            seen.add(mark)
            chosen.append((path, holds))
    if not chosen:
        return constant
    intercept, weights = lasso(np.stack([h for _, h in chosen], 1).astype(float), y, penalty)
    kept = [
        (tuple(Condition(names[j], above, float(thresholds[j][at])) for j, above, at in path), float(w))
        for (path, _), w in zip(chosen, weights) if w
    ]
    return QualityRules(intercept, tuple(kept))


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", max_rows: int = 20_000
) -> QualityRules:
    """Learn rules from about ``max_rows`` labelled texts at most.

    ``labels`` gives texts, by ``key``, the label 0 or 1; other labels and nulls are
    left out.  With more labels than ``max_rows``, a hash of the key chooses which
    ones count.  Only their statistics leave the tasks.  Without any label the
    score is one half.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("double").alias("y")).filter("key IS NOT NULL AND y IN (0, 1)")
    total = known.count()
    if total > max_rows:
        known = known.filter(F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit(5)), F.lit(HASHES)) < HASHES * max_rows // total)
    values = text_statistics(F.col("text"))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = texts.join(F.broadcast(known), "key").select("y", *[v.alias(n) for n, v in values.items()]).toPandas().sort_values([*values, "y"])
    return fit_rules(list(values), rows[list(values)].to_numpy(float), rows["y"].to_numpy(float))


def score_quality(docs: DataFrame, rules: QualityRules, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per text: ``doc`` (the kept columns) and ``score``, from 0 to 1.

    A null text counts as empty.  The whole text counts.
    """
    keep = list(docs.columns if keep is None else keep)
    used = {c.statistic for conditions, _ in rules.rules for c in conditions}
    values = {n: v for n, v in text_statistics(F.col(f"`{text}`")).items() if n in used}
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.struct(F.lit(0).alias("_"), *[v.alias(n) for n, v in values.items()]).alias("_values"))
    return found.select("doc", rules.score({n: F.col("_values")[n] for n in values}).alias("score"))
