"""Forecasting the number of new adverts per day for each position and country."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.literals import nested_literal
from hirelens.operators.market import build_daily_series
from hirelens.operators.selections import SELECTION, Selections
from hirelens.scratch import checkpointed

# Prior strengths: the number of adverts at which an estimate and its prior have equal weight.
_MARKET_WEEKDAY_PRIOR = 20
_SERIES_WEEKDAY_PRIOR = 200
_TREND_PRIOR = 2000


def forecast_volume(
    postings: DataFrame,
    selections: Selections,
    train_start: date,
    train_end: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Fit on the training period and return ``forecast`` and ``actual`` counts for the days after it.

    Individual series are too sparse to model, so weekly seasonality and trend are fitted to their
    sum. Each series is then allocated its share of that market forecast. Every estimate is shrunk
    towards "no effect", more strongly when it is based on fewer adverts.
    """
    is_training = F.col("day") <= train_end
    series = checkpointed(
        build_daily_series(
            postings, selections, train_start, train_end + timedelta(horizon_days)
        ).withColumn("known", F.when(is_training, F.col("jobs")).otherwise(0))
    )
    # Safe to collect: one row per day of the period.
    totals = np.array(
        [n for _, n in sorted(series.groupBy("day").sum("known").collect())]
    )

    def lookup_by_day(values: np.ndarray) -> Column:
        return F.get(
            nested_literal(values.tolist(), "array<double>"),
            F.datediff("day", F.lit(train_start)),
        )

    series_window = Window.partitionBy(*SELECTION)
    weekday_window = Window.partitionBy(*SELECTION, F.weekday("day"))
    share = F.try_divide(
        F.sum("known").over(series_window),
        F.sum(lookup_by_day(totals)).over(series_window),
    )
    series_seasonality = _smoothed_ratio(
        F.sum("known").over(weekday_window),
        share * F.sum(lookup_by_day(totals)).over(weekday_window),
        _SERIES_WEEKDAY_PRIOR,
    )
    return (
        series.withColumn(
            "forecast",
            lookup_by_day(_forecast_market_totals(totals)) * share * series_seasonality,
        )
        .filter(~is_training)
        .select(*SELECTION, "day", F.col("jobs").alias("actual"), "forecast")
        .fillna(0.0, "forecast")
    )


def _smoothed_ratio(observed, expected, prior: int):
    return (observed + prior) / (expected + prior)


def _forecast_market_totals(totals: np.ndarray) -> np.ndarray:
    """Forecast each day's total as a linear trend multiplied by weekly seasonality.

    The model is fitted only to days with adverts. The others are missed loads or future dates.
    """
    observed_days = np.flatnonzero(totals)
    if not observed_days.size:
        return totals
    days = np.arange(len(totals))
    observed = np.bincount(observed_days % 7, totals[observed_days], minlength=7)
    expected = (
        np.bincount(observed_days % 7, minlength=7) * totals[observed_days].mean()
    )
    seasonality = _smoothed_ratio(observed, expected, _MARKET_WEEKDAY_PRIOR)[days % 7]

    deseasonalized = totals[observed_days] / seasonality[observed_days]
    slope = (
        np.polyfit(observed_days, deseasonalized, 1)[0]
        if observed_days.size > 1
        else 0.0
    )
    slope *= totals.sum() / (totals.sum() + _TREND_PRIOR)
    return (
        np.maximum(deseasonalized.mean() + slope * (days - observed_days.mean()), 0)
        * seasonality
    )
