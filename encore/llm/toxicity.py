"""Toxicity scores from confirmed toxic examples and unlabelled text.

The classifiers learn from positive and unlabelled documents.  Unlabelled text holds toxic
documents too, in a share given by the class prior, so the risk of calling it toxic is
corrected by the positives' part and kept from falling below zero (non-negative PU learning).

Features are hashed words and word beginnings, present or not, weighted by how much more
often they occur in toxic than in unlabelled text.  Several linear classifiers are trained
side by side as Spark tasks, each on all positives and its own share of unlabelled text; the
scores come from their mean.  Training uses a bounded sample, ``MAX_POSITIVE`` and
``MAX_UNLABELLED`` documents picked by a hash of their id; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.words import alnum_words, bound_batches, text_bytes
from encore.session import ship_with_udfs
from encore.sources.tables import read_table

FEATURES = 1 << 20
PREFIX_BYTES = 7
CLASSIFIERS = 4
MAX_POSITIVE = 4_000
MAX_UNLABELLED = 16_000
STEPS = 200
MIN_DEVIATIONS = 4
PULL_TO_SCALE = 1e-6
# Labels of one document in so many are kept for measuring the classifier.
FOLDS = 5


def text_features(text: bytes) -> np.ndarray:
    """Sorted feature numbers of the different words and word beginnings of a text."""
    words = set(alnum_words(text))
    words |= {word[:PREFIX_BYTES] + b"*" for word in words if len(word) > PREFIX_BYTES}
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % FEATURES)


@dataclass
class Rows:
    """The features of several texts in one array, each text's part of it, and its norm."""

    features: np.ndarray
    sizes: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Rows:
        sizes = np.array([len(text) for text in texts], np.int64)
        return cls(np.concatenate([np.empty(0, np.uint32), *texts]).astype(np.int64), sizes,
                   np.sqrt(np.maximum(sizes, 1)))

    def only(self, chosen: np.ndarray) -> Rows:
        """The same texts with the ``chosen`` features alone, numbered in their order."""
        number = np.full(FEATURES, -1)
        number[chosen] = np.arange(len(chosen))
        features = number[self.features]
        texts = np.repeat(np.arange(len(self.sizes)), self.sizes)[features >= 0]
        return Rows(features[features >= 0], np.bincount(texts, minlength=len(self.sizes)),
                    self.norms)

    def counts(self) -> np.ndarray:
        """The number of texts with each feature."""
        return np.bincount(self.features, minlength=FEATURES)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the sum of its features' weights over the root of their number."""
        ends = np.cumsum(self.sizes)
        totals = np.append(0, np.cumsum(weights[self.features], dtype=np.float64))
        return (totals[ends] - totals[ends - self.sizes]) / self.norms

    def gradient(self, slopes: np.ndarray, size: int) -> np.ndarray:
        """Per feature, the gradient that belongs to these slopes of :meth:`sums`."""
        return np.bincount(self.features, np.repeat(slopes / self.norms, self.sizes), size)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def feature_scale(positive: Rows, unlabelled: Rows) -> np.ndarray:
    """How much more often each feature occurs in toxic text, as a logarithm.

    Zero unless the excess is at least ``MIN_DEVIATIONS`` standard deviations, so that chance
    words of a few toxic texts say nothing.
    """
    found = positive.counts()
    share = (unlabelled.counts() + 1) / (len(unlabelled.sizes) + 2)
    expected = len(positive.sizes) * share
    deviations = (found - expected) / np.sqrt(expected * (1 - share) + 0.25)
    return np.where(deviations >= MIN_DEVIATIONS, np.log((found + 1) / (expected + 1)), 0)


def fit_positive_unlabelled(positive: Rows, unlabelled: Rows, prior: float,
                            steps: int = STEPS) -> np.ndarray:
    """Feature weights, and the intercept at the end, that minimise the non-negative PU risk.

    The loss is logistic.  With p and u for means over positive and unlabelled texts the risk
    is prior * p(loss as toxic) + max(0, u(loss as clean) - prior * p(loss as clean)).
    """
    scale = feature_scale(positive, unlabelled)
    chosen = np.flatnonzero(scale)
    scale, positive, unlabelled = scale[chosen], positive.only(chosen), unlabelled.only(chosen)
    weights = np.append(np.ones(len(chosen)), 4 * np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_positive = sigmoid(positive.sums(scale * weights[:-1]) + weights[-1])
        on_unlabelled = sigmoid(unlabelled.sums(scale * weights[:-1]) + weights[-1])
        clean_risk = (-np.log1p(-np.minimum(on_unlabelled, 1 - 1e-12)).mean()
                      + prior * np.log1p(-np.minimum(on_positive, 1 - 1e-12)).mean())
        # The derivative of the loss is score - 1 as toxic and score as clean.
        slope_positive = prior * (on_positive - 1) / len(on_positive)
        slope_unlabelled = np.zeros_like(on_unlabelled)
        if clean_risk > 0:
            slope_positive -= prior * on_positive / len(on_positive)
            slope_unlabelled = on_unlabelled / len(on_unlabelled)
        gradient = np.append(
            scale * (positive.gradient(slope_positive, len(chosen))
                     + unlabelled.gradient(slope_unlabelled, len(chosen))),
            slope_positive.sum() + slope_unlabelled.sum())
        gradient[:-1] += PULL_TO_SCALE * (weights[:-1] - 1)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)
                          / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8))
    fitted = np.zeros(FEATURES + 1)
    fitted[chosen], fitted[-1] = scale * weights[:-1], weights[-1]
    return fitted


def _fit_share(prior: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        texts = [text_features(text) for text in text_bytes(table.column("text"))]
        toxic = table.column("toxic").to_pylist()
        sides = [Rows.of([text for text, side in zip(texts, toxic) if side is wanted])
                 for wanted in (True, False)]
        weights = (fit_positive_unlabelled(*sides, prior).astype(np.float32)
                   if all(len(side.sizes) for side in sides) else np.empty(0, np.float32))
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})
    return run


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row's label is kept from training; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % FOLDS == 0


def picked_ids(rows: DataFrame, most: int) -> DataFrame:
    """Different ids of ``rows``, thinned by a hash to about ``most`` where there are more."""
    one_in = max(1, -(-rows.count() // most))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("doc_id").distinct()


def train(docs: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE,
          max_unlabelled: int = MAX_UNLABELLED, classifiers: int = CLASSIFIERS) -> np.ndarray:
    """Weights of :func:`score_toxicity`, learnt from rows that are not :func:`held_out`.

    ``labels`` has ``doc_id`` and ``toxic``, of which 1 confirms a toxic document; its share
    among the labels is the class prior.  Without any toxic document the weights are empty.
    """
    bound_batches(docs.sparkSession)
    labels = labels.where(~held_out() & F.col("toxic").isNotNull())
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positive = picked_ids(toxic, max_positive).select(
        "doc_id", F.lit(True).alias("toxic"),
        F.explode(F.sequence(F.lit(0), F.lit(classifiers - 1))).alias("share"))
    unlabelled = picked_ids(docs.where(~held_out()), max_unlabelled).select(
        "doc_id", F.lit(False).alias("toxic"),
        F.pmod(F.hash("doc_id"), F.lit(classifiers)).alias("share"))
    # About classifiers * max_positive + max_unlabelled ids at most, so they may be broadcast.
    chosen = F.broadcast(positive.unionByName(unlabelled))
    models = (docs.select("doc_id", "text").join(chosen, "doc_id").select("share", "toxic", "text")
              .groupBy("share").applyInArrow(_fit_share(min(max(prior, 1e-3), 0.99)),
                                             "weights binary").collect())
    fitted = [np.frombuffer(model.weights, np.float32) for model in models if model.weights]
    return np.mean(fitted, axis=0) if fitted else np.empty(0, np.float32)


def score_toxicity(spark: SparkSession, weights: np.ndarray) -> Callable[[str], Column]:
    """A column function that scores whole texts from 0 to 1; with empty weights all get 0."""
    shared = spark.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, scores = shared.value, np.zeros(len(texts))
        if len(weights):
            for row, text in enumerate(text_bytes(texts)):
                found = text_features(text)
                scores[row] = (weights[found].sum(dtype=np.float64)
                               / np.sqrt(max(len(found), 1)) + weights[-1])
            scores = sigmoid(scores)
        return pa.array(scores)

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    score = score_toxicity(docs.sparkSession, train(docs, labels))
    return docs.where(score("text") < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from training.

    Null and empty texts are scored like any text without words.
    """
    docs = read_table(spark, data_dir, "documents")
    score = score_toxicity(spark, train(docs, read_table(spark, data_dir, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


ship_with_udfs(__name__)
