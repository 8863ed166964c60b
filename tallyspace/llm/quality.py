"""A document quality classifier: regularised quadratic discriminant analysis.

Each text becomes a few statistics that mean the same in every language and at every length.
Good and bad documents are modelled as one normal distribution each, with its own covariance,
shrunk towards its diagonal and floored so that it can always be inverted.  A document's score is
the probability of the good class by the difference of the two log densities.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspace.functions.shipping import ship_by_value

SYMBOLS = list(b"#$%&*+/<=>@[\\]^_`{|}~")
PADDING = 20
STATISTICS = (
    "length", "word_length", "capitals", "symbols", "exclamations", "repeats", "known_words", "digits", "lines", "stops"
)


def text_statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text, as square roots of shares or as logarithms.

    Shares are taken as if the text had ``PADDING`` more plain words, so that a single capital or
    number does not stand out in a short text.
    """
    data = text.encode("utf-8")
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size = len(words) + PADDING, len(data) + 6 * PADDING
    shares = (
        counts[65:91].sum() / size,
        counts[SYMBOLS].sum() / size,
        counts[33] / n,
        sum(map(eq, words, words[1:])) / n,
        (len(words) - len(set(words))) / n,
        counts[48:58].sum() / size,
        counts[10] / n,
        (counts[44] + counts[46]) / n,
    )
    return (np.log(n), np.log(size / n), *np.sqrt(shares))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """``STATISTICS`` of each text; a null text counts as empty."""
    return pa.array([text_statistics(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


class Model(NamedTuple):
    """Per class: log weight minus log determinant, mean, and inverse Cholesky factor of the covariance.

    Without rows of both classes there is nothing to tell apart: every text then scores ``share``.
    """

    classes: tuple
    share: float


def fit(labelled: DataFrame, shrinkage: float = 0.1, least_variance: float = 1e-4) -> Model:
    """Learn from rows with ``statistics`` and ``quality`` (0 or 1); other or null labels are left out.

    Spark sums up means and covariances over all rows; only those few numbers are collected.
    """
    d = range(len(STATISTICS))
    x = [F.get("statistics", F.lit(i)) for i in d]
    pairs = [(i, j) for i in d for j in d if j <= i]
    found = (
        labelled.where(F.col("quality").isin(0, 1))
        .groupBy(F.col("quality").cast("int").alias("quality"))
        .agg(F.count("*").alias("n"), *(F.avg(c) for c in x), *(F.covar_pop(x[i], x[j]) for i, j in pairs))
        .orderBy("quality")
        .collect()
    )
    total = sum(r["n"] for r in found)
    share = (sum(r["n"] for r in found if r["quality"] == 1) + 1) / (total + 2)
    classes = []
    for r in found if len(found) == 2 else []:
        mean, covariance = np.array(r[2 : 2 + len(d)]), np.zeros((len(d), len(d)))
        for (i, j), value in zip(pairs, r[2 + len(d) :]):
            covariance[i, j] = covariance[j, i] = value
        spread = np.diag(np.diag(covariance) + least_variance)
        factor = np.linalg.cholesky((1 - shrinkage) * (covariance + least_variance * np.eye(len(d))) + shrinkage * spread)
        classes.append((np.log(r["n"] / total) - np.log(np.diag(factor)).sum(), mean, np.linalg.inv(factor)))
    return Model(tuple(classes), share)


def score(stats: Column, model: Model) -> Column:
    """Probability, from 0 to 1, that a text with these statistics is of quality 1."""

    @F.arrow_udf(T.DoubleType())
    def probability(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))
        if not model.classes:
            return pa.array(np.full(len(rows), model.share))
        bad, good = (w - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for w, mean, inverse in model.classes)
        return pa.array(1 / (1 + np.exp(np.clip(bad - good, -500, 500))))

    return probability(stats)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of learning; null ids are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


ship_by_value(__name__)
