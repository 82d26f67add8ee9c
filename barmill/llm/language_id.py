"""Language identification using one Kneser-Ney character model per language.

A text is assigned the language whose model has the lowest cross-entropy, in bits per character.
Confidence scores and rejection thresholds are calibrated on held-out examples, scored by a separate
set of models trained without them.
"""

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm import frames
from barmill.llm.kneser_ney import KneserNeyModels, NgramConfig, count_ngrams

UNDETERMINED = "und"

# Hold out one in N examples for calibration, by text hash so that duplicates share a split.
_CALIBRATION_PARTS = 8
_TEMPERATURES = [2.0**power for power in range(-2, 7)]
# Minimum threshold margin, as a fraction of the gap between a quantile and the uniform baseline.
_MIN_MARGIN = 0.5
# Up to this length the margin is the full gap. The excess then decays like a mean's standard error.
_SHORT_TEXT_CHARS = 32


@dataclass(frozen=True)
class LanguageIdentifier:
    """Models for ``languages``, with cross-entropy thresholds for rejecting a text.

    Each language's threshold lies between its entry in ``quantiles``, which few of its own texts
    exceed, and ``guessing``, the cross-entropy of a uniform distribution over the alphabet. The
    threshold is higher for shorter texts and for more uncertain quantiles (``doubts``).
    """

    languages: list[str]
    models: KneserNeyModels
    quantiles: list[float]
    doubts: list[float]
    guessing: float
    temperature: float

    @staticmethod
    def train(
        examples: DataFrame,
        text: str = "text",
        lang: str = "lang",
        order: int = 4,
        false_rejection_rate: float = 0.001,
    ) -> "LanguageIdentifier":
        """Train on all examples that have a language and contain a letter, including duplicates.

        Each language rejects at most about ``false_rejection_rate`` of its own unseen texts.
        Regardless of sample size, it only rejects texts whose cross-entropy is closer to the
        uniform baseline than to that of its other texts.
        """
        examples = examples.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        examples = examples.where(F.isnotnull("lang") & _has_letter("text"))
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_PARTS)) == 0
        label = F.concat(F.when(is_holdout, "?").otherwise("+"), "lang")
        ngrams = NgramConfig(order)
        counts = frames.store(count_ngrams(examples.withColumn("label", label), ngrams))
        counts = counts.withColumn("lang", F.substr("label", F.lit(2)))
        languages = sorted(counts.agg(F.collect_set("lang")).first()[0])
        model_id = (
            F.array_position(F.lit([*languages, UNDETERMINED]), F.col("lang")) - 1
        )

        counts = counts.withColumn("model", model_id)
        calibration_models = KneserNeyModels(
            counts.where(F.col("label").startswith("+")), len(languages), ngrams
        )
        holdout_df = calibration_models.score(
            examples.where(is_holdout), "text", "scores"
        )
        histogram = _build_calibration_histogram(
            holdout_df.withColumn("model", model_id.cast("int"))
        )
        models = KneserNeyModels(counts, len(languages), ngrams)
        uniform_entropy = math.log2(models.alphabet_size)
        rate = false_rejection_rate
        lang_histograms = [
            histogram[histogram.model == i] for i in range(len(languages))
        ]
        quantiles = [_upper_quantile(hist, rate) for hist in lang_histograms]
        # A quantile estimate is less certain when fewer texts exceed it.
        uncertainties = [
            float(1 / (1 + rate * hist.texts.sum())) for hist in lang_histograms
        ]
        temperature = _TEMPERATURES[
            histogram.filter(like="loss").sum().to_numpy().argmin()
        ]
        return LanguageIdentifier(
            languages, models, quantiles, uncertainties, uniform_entropy, temperature
        )

    def with_language(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` and ``rejected``.

        Predictions depend only on the full text, so duplicate rows get the same result. A rejected
        text still reports its closest language, and ties are broken by language name. A text that
        is null or has no letters is labelled ``und`` and rejected with score 0, as is every text if
        there was no training data.
        """
        scores_col = frames.temp_column_name()
        scored_df = self.models.score(documents, text, scores_col)
        return frames.with_struct_fields(
            scored_df, self._verdict(F.col(scores_col), text)
        ).drop(scores_col)

    def drop_rejected(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that ``with_language`` does not reject, unchanged."""
        scores_col = frames.temp_column_name()
        scored_df = self.models.score(documents, text, scores_col)
        return scored_df.where(
            ~self._verdict(F.col(scores_col), text)["rejected"]
        ).drop(scores_col)

    def _verdict(self, scores: Column, text: str) -> Column:
        max_log_prob = F.when(_has_letter(text), F.array_max(scores["log_likelihoods"]))
        model_id = (
            F.array_position(scores["log_likelihoods"], max_log_prob).cast("int") - 1
        )
        language = F.get(F.lit(self.languages).cast("array<string>"), model_id)
        threshold = self._threshold(model_id, scores["length"])
        cross_entropy = _bits_per_character(scores, max_log_prob)
        score = F.when(
            max_log_prob.isNotNull(),
            F.exp(_log_posterior(scores, max_log_prob, self.temperature)),
        )
        return F.struct(
            F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
            F.coalesce(score, F.lit(0.0)).alias("score"),
            cross_entropy.alias("cross_entropy"),
            F.coalesce(cross_entropy > threshold, F.lit(True)).alias("rejected"),
        )

    def _threshold(self, model_id: Column, length: Column) -> Column:
        quantile, uncertainty = (
            F.get(F.lit(values).cast("array<double>"), model_id)
            for values in (self.quantiles, self.doubts)
        )
        noise = F.sqrt(F.least(_SHORT_TEXT_CHARS / length, F.lit(1.0)))
        margin = F.greatest(uncertainty, _MIN_MARGIN + (1 - _MIN_MARGIN) * noise)
        return quantile + margin * F.greatest(self.guessing - quantile, F.lit(0.0))


def _has_letter(text: str) -> Column:
    return frames.null_to_empty(text).rlike(r"\p{L}")


def _bits_per_character(scores: Column, log_likelihood: Column) -> Column:
    return -log_likelihood / scores["length"] / math.log(2)


def _log_posterior(
    scores: Column, log_likelihood: Column, temperature: float
) -> Column:
    """Compute a temperature-scaled log-softmax over the languages.

    Characters are not independent, so logits are also divided by the square root of the length.
    """
    logits = scores["log_likelihoods"]
    scale = temperature * F.sqrt(scores["length"])
    max_logit = F.array_max(logits)
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, x: acc + F.exp((x - max_logit) / scale)
    )
    return (log_likelihood - max_logit) / scale - F.log(sum_exp)


def _build_calibration_histogram(holdout_df: DataFrame) -> pd.DataFrame:
    """Aggregate text counts and log loss at each temperature, by language and 0.01-bit bucket."""
    scores = F.col("scores")
    label_log_likelihood = F.get(scores["log_likelihoods"], F.col("model"))
    losses = (
        F.sum(-_log_posterior(scores, label_log_likelihood, temperature)).alias(
            f"loss_{i}"
        )
        for i, temperature in enumerate(_TEMPERATURES)
    )
    bucket = (
        F.ceil(100 * _bits_per_character(scores, label_log_likelihood)) / 100
    ).alias("bits")
    histogram = holdout_df.groupBy("model", bucket).agg(
        F.count("*").alias("texts"), *losses
    )
    return histogram.toArrow().to_pandas()


def _upper_quantile(histogram: pd.DataFrame, rate: float) -> float:
    """Return the lowest cross-entropy that at most a fraction ``rate`` of the texts exceed."""
    descending = histogram.sort_values("bits", ascending=False)
    max_tail_count = rate * histogram.texts.sum()
    return float(
        max(descending.bits[descending.texts.cumsum() > max_tail_count], default=0.0)
    )
