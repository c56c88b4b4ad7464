"""Toxicity of texts, by a linear classifier on character n-grams.

A text is described by which n-grams it holds, hashed into a fixed number of
buckets. Each bucket is scaled by its naive Bayes log-count ratio: how much more
common it is among toxic texts than among others. Buckets whose ratio could well be
chance are left out. A logistic regression is then fitted to the scaled features:
it starts from what single n-grams say and learns how they go together. Insults are
found inside longer words and with unusual endings, as no list of words is involved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import stored

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 20
# Labelled texts of each class that the classifier is fitted to, about.
SAMPLE = 8000
# Added to every count of texts before ratios are taken.
SMOOTHING = 0.5
# Standard deviations by which a ratio must differ from zero.
CERTAINTY = 4.0
REGULARIZATION, ITERATIONS = 1e-4, 100
# Characters of a text taken at a time.
_PIECE = 1 << 18
# Parts in which the sample is kept.
PARTS = 8


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, some at a time and with repeats. Case
    and the kind and number of blanks make no difference; a blank is added at
    either end."""
    letters = f" {' '.join((text or '').lower().split())} "
    for low in range(0, len(letters), _PIECE):
        piece = letters[low : low + _PIECE + LONGEST_GRAM - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(1, min(LONGEST_GRAM, len(codes)) + 1):
            mixed = (mixed[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if n >= SHORTEST_GRAM:
                yield (mixed * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS)


def marked(buckets: np.ndarray) -> np.ndarray:
    known = np.zeros(1 << BUCKET_BITS, bool)
    known[buckets] = True
    return known


def held(text: str | None, known: np.ndarray) -> np.ndarray:
    """Which of the buckets marked in ``known`` a text holds, each once."""
    return np.unique(np.concatenate([np.zeros(0, np.uint32), *(b[known[b]] for b in gram_buckets(text))]))


@dataclass
class ToxicityModel:
    """Weights of the telling buckets, and what a text without any amounts to."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Probability that a text is toxic, from 0 to 1. Texts are read whole; a
        NULL or empty text is as likely toxic as the labelled texts without any
        telling n-gram."""
        buckets, own, intercept = self.buckets, self.weights, self.intercept

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weights, known = np.zeros(1 << BUCKET_BITS), marked(buckets)
            weights[buckets] = own
            for batch in batches:
                sums = np.array([weights[held(t, known)].sum() for t in batch], np.float64) + intercept
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -500, 500))))

        return probability(text)


def _sampled(labels: DataFrame, totals: dict[int, int], sample: int) -> DataFrame:
    """Labels of about ``sample`` documents of each class, picked by a hash of
    their id, each with the number of documents it stands for."""
    space = 1 << 30

    def by_class(value) -> Column:
        return F.when(F.col("label") == 1, F.lit(value(totals[1]))).otherwise(F.lit(value(totals[0])))

    picked = F.pmod(F.xxhash64("id"), F.lit(space)) < by_class(lambda n: sample * space // max(1, n))
    return labels.filter(picked).withColumn("weight", by_class(lambda n: max(1.0, n / sample)))


def log_count_ratios(rows: DataFrame) -> DataFrame:
    """(bucket, ratio) of the buckets that tell the classes apart: the logarithm of a
    bucket's share among toxic texts over that among others, where it could hardly be
    chance. ``rows`` have the columns label and text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        every = np.ones(1 << BUCKET_BITS, bool)
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                texts[label, held(text, every)] += 1
        found = np.flatnonzero(texts.any(0))
        yield pd.DataFrame({"bucket": found, "others": texts[0, found], "toxic": texts[1, found]})

    counts = rows.select("label", "text").mapInPandas(count, "bucket int, others long, toxic long").groupBy("bucket")
    counts = stored(counts.agg(*((F.sum(c) + SMOOTHING).alias(c) for c in ("others", "toxic"))), "counts")
    totals = counts.agg(F.count("*"), F.sum("toxic"), F.sum("others")).head()
    # Buckets that no text holds have the smoothing only.
    all_toxic, all_others = ((x or 0) + SMOOTHING * ((1 << BUCKET_BITS) - totals[0]) for x in totals[1:])
    found = counts.withColumn("ratio", F.log(F.col("toxic") / all_toxic) - F.log(F.col("others") / all_others))
    return found.filter(F.abs("ratio") >= CERTAINTY * F.sqrt(1 / F.col("toxic") + 1 / F.col("others"))).select("bucket", "ratio")


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE,
) -> ToxicityModel:
    """A classifier learned from the labelled documents (label 1: toxic, 0: not).

    It is fitted to about ``sample`` documents of each class, or all where there
    are fewer; copies count once. Their number bounds what is kept of the texts, and
    the small table of their ids is sent to the documents, whose texts are not moved.
    Weights restore the true proportion of the classes. Other labels, NULL ids and
    labels of unknown documents are ignored; a NULL text is an empty one. Where
    nothing tells the classes apart, every text gets the share of toxic ones.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    labels = labels.filter("id is not null and label in (0, 1)").distinct()
    totals = {0: 0, 1: 0} | {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(_sampled(labels, totals, sample)), "id").select("label", "weight", "text")
    # The sample is bounded, so a few parts do, and each holds counts of its own.
    rows = stored(rows.withColumn("copy", F.xxhash64("text")).dropDuplicates(["label", "copy"]).repartition(PARTS, "copy"), "sample")
    found = log_count_ratios(rows).orderBy("bucket").toPandas()  # one row a bucket at most
    buckets, ratios = found["bucket"].to_numpy(), found["ratio"].to_numpy()
    if not len(buckets):
        return ToxicityModel(buckets, ratios, float(np.log((totals[1] + 1) / (totals[0] + 1))))

    @F.udf(VectorUDT())
    def features(text):
        own = np.searchsorted(buckets, held(text, marked(buckets)))
        return SparseVector(len(buckets), own, ratios[own])

    regression = LogisticRegression(
        featuresCol="features", weightCol="weight", regParam=REGULARIZATION, standardization=False, maxIter=ITERATIONS
    )
    found = regression.fit(stored(rows.select("label", "weight", features("text").alias("features")), "features"))
    return ToxicityModel(buckets, ratios * found.coefficients.toArray(), found.intercept)
