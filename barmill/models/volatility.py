"""GARCH(1,1) model of each security's daily price changes (Bollerslev, 1986).

Next-day variance is ``omega + alpha * shock ** 2 + beta * variance``, given today's shock and
variance, so a large move raises volatility and the effect decays. ``omega`` is set by variance
targeting. ``alpha`` and ``beta`` are maximum a posteriori estimates under a normal likelihood,
found by a coarse-to-fine grid search vectorized over a batch of securities. Without the prior, a
fit on a few months of data forecasts worse than a constant variance.
"""

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.calendar import is_workday
from barmill.operators.histories import map_security_histories
from barmill.operators.risk import MIN_DAYS, filter_valid_changes
from barmill.session import materialize

VOLATILITY_MODEL_SCHEMA = {
    "isin": "string",
    "status": "string",
    "days": "bigint",
    "last_date": "date",
    "mean_pct": "double",
    "omega": "double",
    "alpha": "double",
    "beta": "double",
    "likelihood_gain": "double",
    "long_run_volatility": "double",
    "next_volatility": "double",
    "next_value_at_risk": "double",
}

# Keeping alpha + beta below 1 keeps the variance finite.
_MAX_PERSISTENCE = 0.995
# Prior means and standard deviations, based on typical daily equity returns.
_ALPHA_PRIOR = NormalDist(0.05, 0.03)
_PERSISTENCE_PRIOR = NormalDist(0.95, 0.05)
_GRID = np.linspace(-1, 1, 5)
_GRID_REFINEMENTS = 6


def fit_volatility_models(
    report: DataFrame, tail_probability: float = 0.05
) -> DataFrame:
    """Fit one volatility model per security in the report.

    ``status`` is ``fitted`` if the security has enough valid workday changes, not all equal.
    Otherwise it is ``pooled``: prior mean parameters, zero drift, and a variance that imputes the
    missing days with the market variance. That variance is null if there are no changes at all.

    ``next_volatility`` and ``next_value_at_risk`` are in percent, for the day after ``last_date``;
    losses are negative. ``likelihood_gain`` is the best log-likelihood found minus that of a
    constant variance: below about 3, the data shows little evidence of volatility clustering.
    """
    quantile = NormalDist().inv_cdf(tail_probability)

    def fit_batch(batch: pd.DataFrame) -> pd.DataFrame:
        histories = batch.groupby("security")
        models = histories.agg(
            isin=("isin", "first"),
            days=("pct", "size"),
            last_date=("date", "last"),
            mean_pct=("pct", "mean"),
        )
        squared_shocks = np.full((len(models), models["days"].max()), np.nan)
        shocks = batch["pct"] - histories["pct"].transform("mean")
        squared_shocks[batch["security"], histories.cumcount()] = shocks**2
        can_fit = (models["days"] >= MIN_DAYS) & (histories["pct"].nunique() > 1)
        models = models[can_fit]
        squared_shocks = squared_shocks[can_fit]
        variance = np.nanmean(squared_shocks, axis=1)
        alpha, beta, gain, next_ratio = _grid_search_garch(
            squared_shocks / variance[:, None]
        )
        next_volatility = np.sqrt(variance * next_ratio)
        return models.assign(
            status="fitted",
            omega=variance * (1 - alpha - beta),
            alpha=alpha,
            beta=beta,
            likelihood_gain=gain,
            long_run_volatility=np.sqrt(variance),
            next_volatility=next_volatility,
            next_value_at_risk=models["mean_pct"] + quantile * next_volatility,
        )

    report = materialize(report.select("isin", "date", "pct"))
    # Exclude weekend changes: they overlap with Monday's, as both are measured from Friday.
    changes = filter_valid_changes(report).where(is_workday(F.col("date")))
    fitted = materialize(
        map_security_histories(changes, fit_batch, VOLATILITY_MODEL_SCHEMA)
    )
    unfitted = report.select("isin").distinct().join(fitted, "isin", "left_anti")
    return fitted.unionByName(
        _build_pooled_models(unfitted, changes, quantile), allowMissingColumns=True
    )


def _build_pooled_models(
    securities: DataFrame, changes: DataFrame, quantile: float
) -> DataFrame:
    squared_change = F.col("pct") ** 2
    num_days = F.count("pct")
    market_variance = F.lit(changes.agg(F.avg(squared_change)).first()[0]).cast(
        "double"
    )
    imputed_days = F.greatest(MIN_DAYS - num_days, F.lit(1))
    variance = (
        F.zeroifnull(F.sum(squared_change)) + imputed_days * market_variance
    ) / (num_days + imputed_days)
    return (
        securities.join(changes, "isin", "left")
        .groupBy("isin")
        .agg(
            F.lit("pooled").alias("status"),
            num_days.alias("days"),
            F.max("date").alias("last_date"),
            F.lit(0.0).alias("mean_pct"),
            (variance * (1 - _PERSISTENCE_PRIOR.mean)).alias("omega"),
            F.lit(_ALPHA_PRIOR.mean).alias("alpha"),
            F.lit(_PERSISTENCE_PRIOR.mean - _ALPHA_PRIOR.mean).alias("beta"),
            F.sqrt(variance).alias("long_run_volatility"),
            F.sqrt(variance).alias("next_volatility"),
            (quantile * F.sqrt(variance)).alias("next_value_at_risk"),
        )
    )


def _grid_search_garch(squared_shocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return alpha, beta, likelihood gain and next variance per row of unit-mean squared shocks.

    The search space is the unit square of persistence and alpha's share of persistence.
    """
    rows = np.arange(len(squared_shocks))
    offsets = np.stack(np.meshgrid(_GRID, _GRID)).reshape(2, 1, -1)
    centre = np.full((2, len(squared_shocks), 1), 0.5)
    radius = 0.5
    best_gain = np.zeros(len(squared_shocks))
    for _ in range(_GRID_REFINEMENTS):
        points = np.clip(centre + radius * offsets, 0, 1)
        # Squaring concentrates the grid on typical market values: high persistence, small alpha.
        persistence = _MAX_PERSISTENCE * (1 - (1 - points[0]) ** 2)
        alpha = persistence * points[1] ** 2
        beta = persistence - alpha
        gain, variance = _run_garch_filter(squared_shocks, alpha, beta)
        best_gain = np.maximum(best_gain, gain.max(axis=1))
        prior_penalty = (
            _ALPHA_PRIOR.zscore(alpha) ** 2
            + _PERSISTENCE_PRIOR.zscore(persistence) ** 2
        )
        best = (gain - prior_penalty / 2).round(9).argmax(axis=1)
        centre = points[:, rows, best, None]
        radius = radius / 2
    return alpha[rows, best], beta[rows, best], best_gain, variance[rows, best]


def _run_garch_filter(
    squared_shocks: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the variance recursion for each row and candidate. Short histories are NaN-padded."""
    variance = np.ones_like(alpha)
    gain = np.zeros_like(alpha)
    for shock_sq in squared_shocks.T[:, :, None]:
        is_observed = ~np.isnan(shock_sq)
        gain += (
            np.where(is_observed, shock_sq - shock_sq / variance - np.log(variance), 0)
            / 2
        )
        variance = np.where(
            is_observed, 1 + alpha * (shock_sq - 1) + beta * (variance - 1), variance
        )
    return gain, variance
