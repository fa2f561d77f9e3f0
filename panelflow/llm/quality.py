"""Quality classifier: a sparse ensemble of readable rules over statistics of a text.

Shallow trees are grown on a bounded sample of labelled documents.  Every path in them becomes
a rule, a conjunction of bounds on statistics; a logistic regression with an L1 penalty keeps
the few rules that matter.  The rules are compiled into one Spark column, so scoring any number
of documents runs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.sources.tables import read_input

#: Labelled documents to learn from at most (those with the smallest hash of their id).
SAMPLE_DOCUMENTS = 12_000
STATISTICS = ("chars_per_word", "marks_per_word", "mark_runs", "lone_marks", "capitals", "digits",
              "repeated_words", "words_per_line")
#: A document whose score is below this is rejected.
ACCEPT = 0.3


def text_statistics(text: Column) -> Column:
    """A struct of shares and means over a whole text; none depends on its length or language."""

    def without(of: Column, part: str) -> Column:
        return F.length(F.replace(of, F.lit(part), F.lit("")))

    def measured(x: Column) -> Column:
        text, marks = x["text"], x["marks"]
        size = F.length(text)
        chars, words = F.greatest(size, F.lit(1)), size - without(text, " ") + 1
        return F.struct(*[value.cast("double").alias(name) for name, value in zip(STATISTICS, (
            chars / words,
            without(marks, " ") / words,
            F.regexp_count(marks, F.lit(r"\S{2,}")) / words,
            F.regexp_count(text, F.lit(r" [^\p{L}\p{N}\s]+ ")) / words,
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / chars,
            F.length(F.regexp_replace(text, r"\P{N}+", "")) / chars,
            F.regexp_count(text, F.lit(r" (\S+)(?= \1 )")) / words,
            words / (size - without(text, "\n") + 1),
        ))])

    # What lies between letters, digits and white space is cut out once, for two statistics.
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(text.alias("text"), F.regexp_replace(text, r"[\p{L}\p{N}\s]+", " ").alias("marks"))
    return F.transform(F.array(parts), measured)[0]


@dataclass(frozen=True)
class Rule:
    """A weight that counts if every statistic named lies above or at most at its bound."""

    weight: float
    bounds: tuple[tuple[str, bool, float], ...]  # (statistic, above, bound)


@dataclass(frozen=True)
class RuleModel:
    """The chance that a text is of good quality: the logistic function of the rules that hold."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, text: Column) -> Column:
        """The score of ``text``, 0 to 1.  A null or empty text is scored by its zero statistics."""

        def total(stats: Column) -> Column:
            value = F.lit(self.intercept)
            for rule in self.rules:
                holds = F.lit(True)
                for name, above, bound in rule.bounds:
                    holds &= stats[name] > bound if above else stats[name] <= bound
                value += F.when(holds, rule.weight).otherwise(0.0)
            return 1 / (1 + F.exp(-value))

        # Passed as a lambda's argument, the statistics are computed once, not once per rule.
        return F.transform(F.array(text_statistics(text)), total)[0]


def _grow(x: np.ndarray, residual: np.ndarray, rows: np.ndarray, depth: int, path: tuple, rng, paths: list) -> None:
    """Split ``rows`` where the residuals differ most, on a random half of the statistics."""
    if path:
        paths.append(path)
    if depth == 0 or len(rows) < 40:
        return
    best = (1e-9, None, None)
    total, n = residual[rows].sum(), len(rows)
    for j in rng.permutation(x.shape[1])[:(x.shape[1] + 1) // 2]:
        order = rows[np.argsort(x[rows, j], kind="stable")]
        values, sums = x[order, j], residual[order].cumsum()
        cut = np.flatnonzero(values[1:] > values[:-1])
        cut = cut[(cut >= 9) & (cut < n - 10)]
        if len(cut):
            left = cut + 1
            gain = sums[cut] ** 2 / left + (total - sums[cut]) ** 2 / (n - left) - total ** 2 / n
            k = gain.argmax()
            if gain[k] > best[0]:
                best = (gain[k], j, (values[cut[k]] + values[cut[k] + 1]) / 2)
    _, j, bound = best
    if j is not None:
        for above in (False, True):
            _grow(x, residual, rows[(x[rows, j] > bound) == above], depth - 1, (*path, (int(j), above, float(bound))), rng, paths)


def _holds(x: np.ndarray, path: tuple) -> np.ndarray:
    return np.logical_and.reduce([(x[:, j] > bound) == above for j, above, bound in path])


def _lasso_logistic(r: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """Minimise log loss + ``penalty`` * |w| by accelerated proximal gradient steps."""
    a = np.hstack([np.ones((len(r), 1)), r])
    rate = 4 * len(a) / np.linalg.norm(a, 2) ** 2
    w = z = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        step = z - rate * (a.T @ (1 / (1 + np.exp(-a @ z)) - y)) / len(a)
        step[1:] = np.sign(step[1:]) * np.maximum(abs(step[1:]) - rate * penalty, 0)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        z, w = step + (last - 1) / t * (step - w), step
    return float(w[0]), w[1:]


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 24, depth: int = 3,
              penalty: float = 2e-4, steps: int = 1500, seed: int = 7) -> RuleModel:
    """Fit a rule model to statistics ``x`` (one row per document) and labels ``y`` (0 or 1)."""
    if not len(y) or y.min() == y.max():  # nothing to tell apart: accept all, or reject all
        return RuleModel(5.0 if not len(y) or y[0] else -5.0, ())
    rng, paths = np.random.default_rng(seed), []
    guess = np.full(len(y), y.mean())
    for _ in range(trees):
        first = len(paths)
        rows = rng.choice(len(y), len(y) // 2, replace=False) if len(y) > 200 else np.arange(len(y))
        _grow(x, y - guess, rows, depth, (), rng, paths)
        for path in paths[first:]:
            if len(path) == 1:  # later trees look at what earlier ones left unexplained
                inside = _holds(x, path)
                guess[inside] += 0.3 * (y - guess)[inside].mean() if inside.any() else 0
    columns = {_holds(x, p).tobytes(): p for p in reversed(paths)}
    if not columns:
        return RuleModel(float(np.log(y.mean() / (1 - y.mean()))), ())
    kept = list(columns.values())
    r = np.column_stack([_holds(x, p) for p in kept]).astype(float)
    intercept, weights = _lasso_logistic(r, y, penalty, steps)
    return RuleModel(intercept, tuple(
        Rule(float(w), tuple((names[j], above, bound) for j, above, bound in p))
        for w, p in zip(weights, kept) if abs(w) > 1e-6))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> RuleModel:
    """Learn from ``labels`` (``doc_id``, ``quality``) of the documents that aren't held out.

    At most ``sample`` labels are used; rows with a null id or label are left out.  Without
    usable labels every document is accepted.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.col("quality").cast("double"), text_statistics(F.col("text")).alias("stats"))
            .select("doc_id", "quality", "stats.*").toPandas().sort_values(["doc_id", *STATISTICS]))
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["quality"].to_numpy(float), list(STATISTICS))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether the score accepts it."""
    docs = read_input(spark, folder, "documents")
    model = train(docs, read_input(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
