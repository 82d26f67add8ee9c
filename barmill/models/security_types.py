"""Impute security types that are missing from the feed.

A security's name usually indicates its type; currency and trading behaviour help when it does not.
All of these are encoded as tokens for a naive Bayes classifier, whose counts stay in a DataFrame.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.clock import is_valid_time, second_of_day
from barmill.session import materialize

_SMOOTHING = 0.1


def build_security_features(bars: DataFrame) -> DataFrame:
    """Return each security's most frequent type (``known_type``) and feature tokens (``words``)."""
    bars_with_isin = bars.filter(F.isnotnull("isin"))
    spread = F.try_divide(F.col("max_price") - F.col("min_price"), "start_price")
    plausible_spread = F.when(spread.between(0, 0.1), spread)
    time = F.col("bar_time")
    hour = F.when(is_valid_time(time), second_of_day(time) / 3600)
    attribute_stats = materialize(
        bars_with_isin.groupBy(
            "isin", "security_type", "security_desc", "currency"
        ).agg(
            F.count("*").alias("bars"),
            F.sum(plausible_spread).alias("spread_sum"),
            F.count(plausible_spread).alias("spreads"),
            F.sum(hour).alias("hour_sum"),
            F.count(hour).alias("hours"),
        )
    )
    features = attribute_stats.groupBy("isin").agg(
        _to_feature_token("activity", F.log2(F.sum("bars"))),
        _to_feature_token(
            "spread", F.log2(F.try_divide(F.sum("spread_sum"), F.sum("spreads")))
        ),
        _to_feature_token("hour", F.try_divide(F.sum("hour_sum"), F.sum("hours"))),
    )
    for column in ("security_type", "security_desc", "currency"):
        features = features.join(
            _get_mode_per_security(attribute_stats, column), "isin", "left"
        )
    description = F.lower(F.coalesce("security_desc", F.lit("")))
    trading_tokens = F.array(
        "activity", "spread", "hour", F.concat_ws(":", F.lit("currency"), "currency")
    )
    tokens = F.array_union(
        F.regexp_extract_all(description, F.lit(r"([\p{L}\p{N}]+)")), trading_tokens
    )
    return features.select(
        "isin", F.col("security_type").alias("known_type"), tokens.alias("words")
    )


def impute_types(bars: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Return a ``predicted_type`` for each security whose type is missing.

    ``held_out`` is a predicate on ``isin``. Matching securities are excluded from training and
    also predicted, so accuracy can be measured against their ``known_type``.
    """
    features = materialize(build_security_features(bars))
    needs_prediction = F.isnull("known_type") | (
        F.lit(False) if held_out is None else held_out
    )
    training = features.filter(~needs_prediction)
    to_predict = features.filter(needs_prediction)
    token_counts = materialize(
        training.select("known_type", F.explode("words").alias("word"))
        .groupBy("word", "known_type")
        .count()
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("known_type", "count"))).alias(
                "by_type"
            )
        )
    )
    vocab_size = token_counts.count()
    type_stats = sorted(
        training.groupBy("known_type")
        .agg(F.count("*"), F.sum(F.size("words")))
        .collect()
    )

    def compute_cost(type_name: str, num_securities: int, num_tokens: int) -> Column:
        smoothed_count = F.zeroifnull(F.col("by_type")[type_name]) + _SMOOTHING
        log_likelihood = F.when(
            F.isnotnull("by_type"),
            F.log(smoothed_count / (num_tokens + _SMOOTHING * vocab_size)),
        )
        cost = F.round(
            -F.zeroifnull(F.sum(log_likelihood)) - math.log(num_securities), 9
        )
        return F.struct(cost.alias("cost"), F.lit(type_name).alias("name"))

    prediction = (
        F.array_min(F.array(*(compute_cost(*row) for row in type_stats)))["name"]
        if type_stats
        else F.lit(None)
    )
    return (
        to_predict.withColumn("word", F.explode("words"))
        .join(token_counts, "word", "left")
        .groupBy("isin", "known_type")
        .agg(prediction.cast("string").alias("predicted_type"))
    )


def _get_mode_per_security(attribute_stats: DataFrame, column: str) -> DataFrame:
    """Return each security's most frequent non-null value by bar count, or the smallest if tied."""
    return (
        attribute_stats.filter(F.isnotnull(column))
        .groupBy("isin", column)
        .agg(F.sum("bars").alias("bars"))
        .groupBy("isin")
        .agg(F.min(F.struct(-F.col("bars"), column))[column].alias(column))
    )


def _to_feature_token(name: str, value: Column) -> Column:
    """Floor a numeric value and format it as a token, such as ``activity:9``."""
    return F.concat_ws(":", F.lit(name), F.floor(value).cast("string")).alias(name)
