"""Toxicity scoring with two character-level Kneser-Ney models, one toxic and one non-toxic.

The models capture word spelling, so they generalize to unseen inflections and compounds. The raw
score is their per-character log-likelihood ratio. Toxic examples are scarce and consist mostly of
non-toxic words, so independently trained models would differ mainly by noise. The classes therefore
keep separate counts only for marker n-grams, which strongly indicate toxic text. All other counts,
including backoff counts, are pooled so that rare expressions favour neither class.

Logistic calibration converts the raw score to a probability. In-sample scores would bias it, so
calibration uses out-of-fold scores: examples are assigned to folds by hash, and each is scored by a
model pair trained on the other folds. The corpus is scored by a final pair trained on all examples.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import frames
from barmill.llm.kneser_ney import KneserNeyModels, NgramConfig, count_ngrams

NUM_FOLDS = 4

# Minimum lift, number of toxic texts and G-test statistic for an n-gram to be a marker. One n-gram
# in 100,000 passes the G-test by chance.
_MARKER_LIFT = 4
_MARKER_TEXTS = 3
_MARKER_G = 18.2
# Log-ratios beyond roughly this many nats per character are scaled logarithmically.
_RATIO_SCALE = 0.002
_BINS_PER_UNIT = 200


@dataclass(frozen=True)
class ToxicityScorer:
    """A non-toxic and a toxic language model, with their logistic calibration coefficients."""

    models: KneserNeyModels
    intercept: float
    slope: float

    @staticmethod
    def train(
        examples: DataFrame,
        text_col: str = "text",
        label_col: str = "toxic",
        order: int = 5,
    ) -> "ToxicityScorer":
        """Train on the distinct examples whose label is 0 or 1.

        Null text is treated as empty. If only one class is present, all scores are close to its
        label. With no examples, all scores are 0.5.
        """
        examples = examples.select(
            F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text")
        )
        examples = frames.store(examples.filter("toxic in (0, 1)").distinct())
        ngrams = NgramConfig(order, within_words=True)
        counts = _count_ngrams_by_model(examples, ngrams)
        model_id = F.col("model")
        build_model_pairs = partial(
            KneserNeyModels, ngrams=ngrams, pool_size=2, shared_orders=order - 1
        )
        fold_models = build_model_pairs(
            counts.filter(model_id < 2 * NUM_FOLDS), 2 * NUM_FOLDS
        )
        final_models = build_model_pairs(
            counts.filter(model_id >= 2 * NUM_FOLDS).withColumn("model", model_id % 2),
            2,
        )

        scaled_ratio = _scale_log_ratio(
            _log_ratio(F.col("scores"), _assign_fold("text"))
        )
        histogram = (
            fold_models.score(examples, "text", "scores")
            .groupBy(F.rint(scaled_ratio * _BINS_PER_UNIT) / _BINS_PER_UNIT)
            .agg(F.count("*"), F.sum("toxic"))
        )
        bins = np.array(sorted(histogram.collect()), float).reshape(-1, 3)
        return ToxicityScorer(final_models, *_fit_logistic(*bins.T))

    def with_toxicity(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``log_ratio`` (toxic vs. non-toxic, per character) and the probability ``score``.

        Scores depend only on the full text, so duplicate rows get the same score. Null text is
        treated as the empty string, which is scored like any other text.
        """
        temp_col = frames.temp_column_name()
        log_ratio = _log_ratio(F.col(temp_col))
        score = 1 / (
            1 + F.exp(-self.intercept - self.slope * _scale_log_ratio(log_ratio))
        )
        scored = self.models.score(documents, text_col, temp_col)
        return scored.withColumns({"log_ratio": log_ratio, "score": score}).drop(
            temp_col
        )


def _count_ngrams_by_model(examples: DataFrame, ngrams: NgramConfig) -> DataFrame:
    """Count n-grams for each model ``2 * fold + toxic``, using the texts from all other folds.

    No text is assigned to fold ``NUM_FOLDS``, so its two models are trained on all texts.
    """
    classes = ("ordinary", "toxic")
    label = F.col("label")

    def sum_by_class(metrics: dict[str, str], *keys: str) -> DataFrame:
        sums = (
            F.sum(F.when(label % 2 == class_id, F.col(metric)).otherwise(0)).alias(
                f"{class_name}_{alias}"
            )
            for alias, metric in metrics.items()
            for class_id, class_name in enumerate(classes)
        )
        other_folds = F.array_remove(
            F.lit([*range(NUM_FOLDS + 1)]), F.shiftright(label, 1)
        )
        return (
            counts.withColumn("fold", F.explode(other_folds))
            .groupBy("fold", *keys)
            .agg(*sums)
        )

    def pool(metric: str) -> Column:
        return F.col(f"toxic_{metric}") + F.col(f"ordinary_{metric}")

    def rescale(class_name: str, metric: str) -> Column:
        """Scale a class's metric up to the combined size of both classes."""
        return F.col(f"{class_name}_{metric}") * F.try_divide(
            pool("size"), f"{class_name}_size"
        )

    def compute_g_term(class_name: str) -> Column:
        log_lift = F.log(rescale(class_name, "support") / pool("support"))
        return F.zeroifnull(2 * F.col(f"{class_name}_support") * log_lift)

    labelled = examples.withColumn("label", 2 * _assign_fold("text") + F.col("toxic"))
    counts = frames.store(count_ngrams(labelled, ngrams))
    is_marker = (
        (rescale("toxic", "support") >= _MARKER_LIFT * rescale("ordinary", "support"))
        & (F.col("toxic_texts") >= _MARKER_TEXTS)
        & (compute_g_term("toxic") + compute_g_term("ordinary") >= _MARKER_G)
    )
    class_counts = (
        F.when(is_marker, F.ceil(rescale(c, "count"))).otherwise(pool("count"))
        for c in classes
    )
    return frames.store(
        sum_by_class({name: name for name in ("count", "texts", "support")}, "gram")
        .join(F.broadcast(sum_by_class({"size": "support"})), "fold")
        .select(
            "fold", "gram", F.posexplode(F.array(*class_counts)).alias("toxic", "count")
        )
        .selectExpr("2 * fold + toxic AS model", "gram", "count")
        .filter("count > 0")
    )


def _assign_fold(text_col: str) -> Column:
    return F.pmod(F.xxhash64(frames.null_to_empty(text_col)), F.lit(NUM_FOLDS)).cast(
        "int"
    )


def _log_ratio(scores: Column, pair_index: Column | int = 0) -> Column:
    non_toxic, toxic = (
        scores["log_likelihoods"][2 * pair_index + label] for label in (0, 1)
    )
    return (toxic - non_toxic) / scores["length"]


def _scale_log_ratio(log_ratio: Column) -> Column:
    return F.asinh(log_ratio / _RATIO_SCALE)


def _fit_logistic(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> list[float]:
    """Fit the intercept and slope by Newton's method, with a weak L2 penalty to keep them finite."""
    features = np.column_stack([np.ones_like(scores), scores])
    coefs = np.zeros(2)
    penalty = 0.01 * np.eye(2)
    for _ in range(200):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (counts * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (positives - counts * probs) - penalty @ coefs
        )
        coefs += step / max(1, np.abs(step).max())
    if coefs[1] <= 0:
        return [
            float(np.log((positives.sum() + 0.5) / ((counts - positives).sum() + 0.5))),
            0.0,
        ]
    return coefs.tolist()
