"""A quality classifier learned from trusted good documents and unlabelled text.

Only good examples are trusted; everything else is a mixture of good and bad.
The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning: the risk on bad text is that on unlabelled text less what its good part
causes, and when this difference falls below zero, which it cannot truly do, the
step goes against it instead of fitting it further. The share of good text, the
class prior, is estimated from the labelled documents.

Every document takes part in training. Documents with nearly the same statistics are
grouped into one weighted row of their averages first, so what reaches the driver is
bounded by the number of groups, not of documents. Scoring is one expression over
the statistics of a text, so it runs inside Spark's own operators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, written
from jobtide.llm.quality_rules import features, with_counts

CELLS = 10  # steps of each of the six statistics, so at most a million groups of documents
STEPS, RATE, DECAY = 1500, 0.05, 1e-4
GOOD_SCORE = 0.7
Rows = tuple[np.ndarray, np.ndarray]  # inputs of some rows and their weights


def inputs() -> list[Column]:
    """What the classifier sees of a text with its counts: the rules' statistics, its length, and squares."""
    values = [*features().values(), F.log(F.col("n_words") + 1) / 5]
    return [v.cast("double") for v in values] + [v * v for v in values]


@dataclass
class QualityModel:
    """A linear score over standardised inputs, as a probability."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, values: list[Column]) -> Column:
        terms = ((v - float(c)) / float(s) * float(w) for v, c, s, w in zip(values, self.centre, self.spread, self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(float(self.bias)))))


def fit_positive_unlabelled(good: Rows, unlabelled: Rows, prior: float, centre: np.ndarray, spread: np.ndarray) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss; without either kind of rows, the prior is every score.

    ``centre`` and ``spread`` are the mean and standard deviation of the inputs over single documents.
    """
    (good, of_p), (unlabelled, of_u) = good, unlabelled
    width = good.shape[1]
    odds = float(np.log(np.clip(prior, 0.01, 0.99) / (1 - np.clip(prior, 0.01, 0.99))))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), odds)
    of_p, of_u = of_p / of_p.sum(), of_u / of_u.sum()
    p, u = (np.column_stack([(x - centre) / spread, np.ones(len(x))]) for x in (good, unlabelled))
    w = np.append(np.zeros(width), odds)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        at_p, at_u = p @ w, u @ w
        risk_bad = of_u @ np.logaddexp(0, at_u) - prior * (of_p @ np.logaddexp(0, at_p))
        chance_p, chance_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        good_slope = prior * ((of_p * (chance_p - 1)) @ p)
        bad_slope = (of_u * chance_u) @ u - prior * ((of_p * chance_p) @ p)
        slope = good_slope + bad_slope if risk_bad >= 0 else -bad_slope
        slope = slope + DECAY * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w = w - RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, spread, w[:-1], w[-1])


def grouped(counted: DataFrame, cells: int = CELLS) -> Rows:
    """Average inputs of documents whose statistics fall into the same cell, and how many they are.

    All documents are in one of the cells; more of them tell documents apart more finely.
    """
    length, size = F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))) / 4, F.log(F.col("n_words") + 1) / 10
    shares = [v for name, v in features().items() if name != "word_length"]
    places = [F.greatest(F.lit(0), F.least(F.lit(cells - 1), F.floor(v * cells))).alias(f"cell{k}") for k, v in enumerate([length, size, *shares])]
    means = [F.avg(v).alias(f"x{k}") for k, v in enumerate(inputs())]
    rows = counted.groupBy(*places).agg(F.count(F.lit(1)).alias("n"), *means).toArrow()
    values = [rows[f"x{k}"].to_numpy() for k in range(len(means))]
    return np.stack(values, axis=1), rows["n"].to_numpy().astype(float)


def fit_quality(counted: DataFrame, labels: DataFrame, cells: int = CELLS) -> QualityModel:
    """Learn from documents with their counts and from ``labels`` (``doc_id``, ``quality``).

    Labelled documents must be a fair sample of all: their share of good ones is
    taken for the prior. Rows of ``labels`` with a null in either column do not
    count; repeated rows count each. Null and empty texts have counts of zero.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = grouped(counted.join(known.where("quality = 1").select("doc_id"), "doc_id"), cells)
    moments = counted.agg(*(f(v) for f in (F.avg, F.stddev_pop) for v in inputs())).first()
    centre, spread = np.array([m or 0.0 for m in moments]).reshape(2, -1)
    return fit_positive_unlabelled(good, grouped(counted, cells), 0.5 if prior is None else prior, centre, spread + 1e-3)


def held_out() -> Column:
    """A quarter of all documents, by a hash of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    docs = read_table(spark, tables_dir)
    counted = written(with_counts(docs.select("doc_id", "text")).drop("text"), "quality-counts")
    model = fit_quality(counted, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = counted.select("doc_id", held_out().alias("held_out"), model.score(inputs()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
