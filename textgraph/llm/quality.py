"""A text-quality classifier that learns from trusted good texts and unlabelled ones.

Texts marked good are positives; everything else is a mixture of good and bad. The share of
good texts in it (the class prior) is estimated: where a stretch of scores holds positives
only, the mixture has that share of them. The risk of calling a bad text good then follows
from the mixture minus the positives' part in it. That difference can go below zero when
a model fits too closely, so it is held at zero (the non-negative risk).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.batches import held_out, keep_rows, texts_of

_SIGNS = np.frombuffer(string.punctuation.encode(), np.uint8)
_UPPER = np.frombuffer(string.ascii_uppercase.encode(), np.uint8)
_LOWER = np.frombuffer(string.ascii_lowercase.encode(), np.uint8)
_DIGITS = np.frombuffer(string.digits.encode(), np.uint8)

#: Rows of each kind that training reads at most: about so many positives and unlabelled.
TRAINING_ROWS = 20_000

#: A text is accepted from this score on.
ACCEPTED_FROM = 0.3


def features(text: str) -> np.ndarray:
    """What the model sees of a whole text: signs and digits per word, shouting, repetition."""
    words = text.split()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(text.encode("utf-8"), np.uint8), minlength=256)
    upper, lower = counts[_UPPER].sum(), counts[_LOWER].sum()
    repeats = sum(map(eq, words, words[1:])) / n
    return np.array([
        *np.minimum(counts[_SIGNS] / n, 1.0), min(counts[_DIGITS].sum() / n, 1.0),
        upper / max(upper + lower, 1), repeats, len(set(words)) / n,
        np.log1p(len(words)) / 10, min(len(text) / n, 40) / 10, float(not words)])


@dataclass(frozen=True)
class QualityModel:
    """A linear model over scaled features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Per text, how likely it is good, from 0 to 1."""
        if not texts:
            return np.empty(0)
        x = (np.stack([features(t) for t in texts]) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                     steps: int = 1500, rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model by full-batch Adam."""
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 0.02
    p, u = (positive - centre) / scale, (unlabelled - centre) / scale
    theta, mean, square = np.zeros(p.shape[1] + 1), 0.0, 0.0

    def slope(x: np.ndarray, target: int) -> tuple[float, np.ndarray]:
        """Logistic loss against ``target`` and its gradient in weights and bias."""
        z = np.clip(x @ theta[:-1] + theta[-1], -30, 30) * target
        pull = -target / (1 + np.exp(z))
        return np.log1p(np.exp(-z)).mean(), np.append(pull @ x / len(x), pull.mean())

    for step in range(1, steps + 1):
        _, good = slope(p, 1)
        p_loss, p_bad = slope(p, -1)
        u_loss, u_bad = slope(u, -1)
        bad = u_bad - prior * p_bad
        # Below zero, the bad part is overfitted: step back out of it alone.
        gradient = prior * good + bad if u_loss >= prior * p_loss else -bad
        gradient[:-1] += decay * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta = theta - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, scale, theta[:-1], float(theta[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among ``unlabelled``, from the features of both.

    Models fitted to either half of the rows score the other. For the top scores down to any
    threshold, the part of the unlabelled there over the part of the positives there is at
    least the share sought, and close to it where no negative is. The threshold is the one
    with the least ratio after an allowance for chance. The result is a standard error below
    the mean of both halves, as too high a share would let bad texts pass. Under 20 rows of
    either kind give 0.5.
    """
    if min(len(positive), len(unlabelled)) < 20:
        return 0.5
    ratios = []
    for half in (0, 1):
        model = fit_non_negative(positive[half::2], unlabelled[half::2], 0.5)
        p, u = (np.sort(((x[1 - half::2] - model.centre) / model.scale) @ model.weights) for x in (positive, unlabelled))
        of_positive = 1 - np.searchsorted(p, p) / len(p)
        of_unlabelled = 1 - np.searchsorted(u, p) / len(u)
        chance = sum(np.sqrt(np.log(40) / (2 * len(x))) for x in (p, u))  # both parts are that exact in 19 of 20 cases
        best = ((of_unlabelled + chance) / of_positive).argmin()
        ratios.append(min(of_unlabelled[best] / of_positive[best], 1.0))
    share = float(np.mean(ratios))
    return max(share - np.sqrt(share * (1 - share) / len(unlabelled)), 0.01)


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = TRAINING_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit the classifier on rows outside the held-out fifth.

    Positives are ``sample_rows`` documents marked 1 in ``labels`` (``doc_id, quality``),
    and the unlabelled texts are about as many documents of any kind, both picked by a
    hash of the id. Other marks are not used: the class prior is estimated from the two.
    Without positives or documents, the model gives every text the score 0.5. Null texts
    count as empty ones, repeated rows each.
    """
    marks = (labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("mark"))
             .where(F.col("id").isNotNull() & (F.col("mark") == 1) & ~held_out("id")))
    share = min(1.0, sample_rows / max(docs.count(), 1))
    order = F.xxhash64(F.col("id").cast("string"))
    trusted = (marks.select("id").distinct().orderBy(order, "id").limit(sample_rows)
               .withColumn("trusted", F.lit(True)))
    drawn = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("unlabelled")), F.lit(1 << 53)) < share * (1 << 53)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(~held_out("id"))
            .join(F.broadcast(trusted), "id", "left")  # at most sample_rows ids
            .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"), drawn.alias("drawn"))
            .where(F.col("trusted") | F.col("drawn")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [features(t).tolist() for t in texts_of(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.list_(pa.float64())), batch.column(1), batch.column(2)],
                                             ["seen", "trusted", "drawn"])

    found = rows.mapInArrow(run, "seen array<double>, trusted boolean, drawn boolean").collect()
    positive = np.array([r.seen for r in found if r.trusted])
    unlabelled = np.array([r.seen for r in found if r.drawn])
    if not len(positive) or not len(unlabelled):
        width = len(features(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    return fit_non_negative(positive, unlabelled, estimate_prior(positive, unlabelled))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: every whole text's score; null counts as the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(texts_of(batch.column(1))), pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_accepted(docs: DataFrame, model: QualityModel, accepted_from: float = ACCEPTED_FROM,
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accepted_from``, columns unchanged; null texts score as empty ones."""
    return keep_rows(docs, text_col, lambda texts: (model.scores(texts) >= accepted_from).tolist())
