"""Forecast each security's next-day log volume.

Volume reverts to a per-security rolling mean (``level``), so a single linear model covers all
securities: it predicts each day's deviation from that level using the deviations of previous days.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.calendar import is_workday
from barmill.operators.rollup import daily_volumes
from barmill.session import materialize

MIN_HISTORY = 5

_WEEKDAYS = {"monday": 0, "tuesday": 1, "wednesday": 2, "thursday": 3}
_FEATURES = ["last_day", "last_week", "last_month", "last_activity", *_WEEKDAYS]


def build_volume_features(bars: DataFrame) -> DataFrame:
    """Build features for workdays with positive volume and enough history, without look-ahead."""
    history_window = Window.partitionBy("isin").orderBy("date")

    def trailing_mean(days: int, column: str = "actual") -> Column:
        return F.avg(column).over(history_window.rowsBetween(-days, -1))

    level = trailing_mean(60)
    return (
        daily_volumes(bars)
        .filter(is_workday(F.col("date")) & (F.col("traded_volume") > 0))
        .withColumns({"actual": F.log("traded_volume"), "activity": F.log("bar_count")})
        .select(
            "isin",
            "date",
            "actual",
            F.lag("actual").over(history_window).alias("naive"),
            (F.row_number().over(history_window) - 1).alias("history_days"),
            level.alias("level"),
            (trailing_mean(1) - level).alias("last_day"),
            (trailing_mean(5) - level).alias("last_week"),
            (trailing_mean(20) - level).alias("last_month"),
            (trailing_mean(1, "activity") - trailing_mean(60, "activity")).alias(
                "last_activity"
            ),
            *(
                (F.weekday("date") == n).cast("double").alias(day)
                for day, n in _WEEKDAYS.items()
            ),
        )
        .filter(F.col("history_days") >= MIN_HISTORY)
    )


def train(features: DataFrame, model_path: str) -> None:
    """Fit the model and save it to a new path. With fewer than two rows, it forecasts ``level``."""
    if features.limit(2).count() < 2:
        stages = [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
    else:
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LinearRegression(solver="normal", regParam=0.01),
        ]
    labelled = features.withColumn("label", F.col("actual") - F.col("level"))
    Pipeline(stages=stages).fit(labelled).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's predictions with actuals and the previous-day ``naive`` baseline."""
    predicted = (F.col("level") + F.col("prediction")).alias("predicted")
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select("isin", "date", "actual", "naive", predicted)


def backtest(bars: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on dates before the cutoff and forecast dates on or after it."""
    features = materialize(build_volume_features(bars))
    train(features.filter(F.col("date") < cutoff), model_path)
    return score(features.filter(F.col("date") >= cutoff), model_path)
