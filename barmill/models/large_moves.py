"""Predict the probability of a large price move in a security's next report.

``pct`` is an open-to-open return, so much of it is already realized by the previous close. That
drift and the security's recent surprises (returns in excess of the drift) are the features of a
single logistic regression across all securities.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.prices import pct_change, round_cents
from barmill.operators.reports import previous_workday_open
from barmill.operators.rollup import daily_ohlcv
from barmill.session import materialize

LARGE_MOVE_PCT = 2.0

_FEATURES = [
    "drift",
    "drift_squared",
    "thinness",
    "last_move",
    "recent_moves",
    "usual_moves",
    "recent_surprises",
    "usual_surprises",
]


def build_move_features(bars: DataFrame) -> DataFrame:
    """Build features and labels for report rows with a ``pct``. Features use only earlier days."""
    security_window = Window.partitionBy("isin").orderBy("date")

    def trailing_mean(days: int, value: Column, default: float) -> Column:
        return F.coalesce(
            F.avg(value).over(security_window.rowsBetween(-days, -1)), F.lit(default)
        )

    def scale_magnitude(change: Column) -> Column:
        """Scale the absolute change to [0, 1], so one bad tick cannot dominate a month of data."""
        return F.tanh(F.abs(change) / (2 * LARGE_MOVE_PCT))

    prev_open = F.col("base")
    pct = F.col("pct")
    drift = F.col("drift_pct")
    return (
        daily_ohlcv(bars)
        .withColumn("base", previous_workday_open())
        .withColumns(
            {
                "pct": round_cents(pct_change(F.col("opening_price"), prev_open)),
                "drift_pct": pct_change(
                    F.lag("closing_price").over(security_window), prev_open
                ),
            }
        )
        .select(
            "isin",
            "date",
            (F.abs(pct) > LARGE_MOVE_PCT).alias("large_move"),
            scale_magnitude(drift).alias("drift"),
            (scale_magnitude(drift) ** 2).alias("drift_squared"),
            # The fewer bars the previous day had, the less of the move its close reflects.
            trailing_mean(1, 1 / F.sqrt("bar_count"), 1.0).alias("thinness"),
            trailing_mean(1, scale_magnitude(pct), 0.25).alias("last_move"),
            trailing_mean(5, scale_magnitude(pct), 0.25).alias("recent_moves"),
            trailing_mean(40, scale_magnitude(pct), 0.25).alias("usual_moves"),
            trailing_mean(5, scale_magnitude(pct - drift), 0.2).alias(
                "recent_surprises"
            ),
            trailing_mean(40, scale_magnitude(pct - drift), 0.2).alias(
                "usual_surprises"
            ),
        )
        .dropna(subset="large_move")
    )


def train(features: DataFrame, model_path: str) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist.

    If either class is missing, the saved model predicts the smoothed base rate for every row.
    """
    num_rows, num_positives = features.agg(
        F.count("*"), F.count_if("large_move")
    ).first()
    if 0 < num_positives < num_rows:
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4),
        ]
    else:
        base_rate = (num_positives + 1) / (num_rows + 2)
        baseline_sql = (
            f"SELECT *, {1 - base_rate}D AS no, {base_rate}D AS yes FROM __THIS__"
        )
        stages = [
            SQLTransformer(statement=baseline_sql),
            VectorAssembler(inputCols=["no", "yes"], outputCol="probability"),
        ]
    labelled = features.withColumn("label", F.col("large_move").cast("double"))
    Pipeline(stages=stages).fit(labelled).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's predicted ``probability`` alongside the actual label."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select("isin", "date", "large_move", probability)


def recalibrate_for_drift(
    scored: DataFrame, lookback: int = 10, damping: float = 50.0
) -> DataFrame:
    """Adjust each date's odds using the prediction error over the previous ``lookback`` dates.

    This corrects for market-wide volatility shifts that a static model cannot capture. The
    adjustment is one Newton step on the intercept, which ``damping`` shrinks when few outcomes
    have been observed.
    """
    probability = F.col("probability")
    # There is only one row per date, so the unpartitioned window and the broadcast stay small.
    lookback_window = Window.orderBy("date").rowsBetween(-lookback, -1)
    step = F.sum("miss").over(lookback_window) / (
        F.sum("variance").over(lookback_window) + damping
    )
    odds_factors = (
        scored.groupBy("date")
        .agg(
            F.sum(F.col("large_move").cast("double") - probability).alias("miss"),
            F.sum(probability * (1 - probability)).alias("variance"),
        )
        .select("date", F.exp(F.zeroifnull(step)).alias("odds_factor"))
    )
    weighted_prob = probability * F.col("odds_factor")
    return (
        scored.join(F.broadcast(odds_factors), "date")
        .withColumn("probability", weighted_prob / (weighted_prob + (1 - probability)))
        .select(*scored.columns)
    )


def backtest(bars: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on dates before ``cutoff`` and score dates on or after it."""
    features = materialize(build_move_features(bars))
    train(features.filter(F.col("date") < cutoff), model_path)
    return recalibrate_for_drift(
        score(features.filter(F.col("date") >= cutoff), model_path)
    )
