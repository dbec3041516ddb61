"""Rolling-origin backtests: predict every seventh day of a series' last 90 days using only earlier data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_sub,
    element_at,
    explode,
    get,
    lit,
    sequence,
    size,
    sqrt,
    when,
)

from mandilake.forecasting import fitting, marketplace
from mandilake.forecasting.models import WEEK
from mandilake.forecasting.series import pack
from mandilake.functions.logic import alias_columns
from mandilake.functions.rates import as_double, ratio
from mandilake.operators.reshape import melt, union_by_name
from mandilake.sources.scratch import checkpoint

TEST_DAYS = 90
STEP_DAYS = 7
MIN_TRAINING_DAYS = 60

# Fitted inside executor tasks. Gradient boosting in Spark ML would run one job per tree level, about 900 per origin.
CHALLENGERS = ("holt_winters", "gbm")


def baseline_scores(
    series: DataFrame, key: str, test_days: int = TEST_DAYS, step_days: int = STEP_DAYS
) -> DataFrame:
    """Compute error metrics for three baseline forecasts on each gap-free series, as a benchmark for the models."""
    predictions = _baseline_predictions(
        _rolling_origins(series, key, WEEK, test_days, step_days), key
    )
    return predictions.groupBy(key, "model").agg(*alias_columns(_error_metrics(avg)))


def scoreboard(
    series: DataFrame, key: str, test_days: int = TEST_DAYS, step_days: int = STEP_DAYS
) -> DataFrame:
    """Backtest all baselines and models on one series, returning per-origin predictions and per-model error metrics."""
    series = checkpoint(series)
    origins = _rolling_origins(series, key, MIN_TRAINING_DAYS, test_days, step_days)
    cutoff_dates = [
        day for (day,) in origins.select(date_sub("origin_date", 1)).collect()
    ]
    production_forecasts = marketplace.forecast(series, key, cutoff_dates, horizon=1)
    predictions = [
        _baseline_predictions(origins, key),
        fitting.predict(origins, CHALLENGERS, horizon=1).withColumn(
            "predicted", col("forecast")[0]
        ),
        production_forecasts.withColumnsRenamed(
            {"target_date": "origin_date", "yhat": "predicted"}
        ),
    ]
    metrics = _error_metrics(
        lambda error: avg(error).over(Window.partitionBy(key, "model"))
    )
    actuals = series.select(
        key, col("order_date").alias("origin_date"), col("revenue").alias("actual")
    )
    return (
        union_by_name(
            df.select("model", "origin_date", "predicted") for df in predictions
        )
        .join(actuals, "origin_date")
        .select(
            key, "model", "origin_date", "actual", "predicted", *alias_columns(metrics)
        )
    )


def _rolling_origins(
    series: DataFrame, key: str, min_history: int, test_days: int, step_days: int
) -> DataFrame:
    """Return the ``actual`` revenue and prior ``history`` per series and origin, skipping series that are too short."""
    num_days = size("history")
    origins = when(
        num_days >= test_days + min_history,
        sequence(num_days - test_days, num_days - 1, lit(step_days)),
    )
    return (
        pack(series, key)
        .withColumn("origin", explode(origins))
        .select(
            key,
            "first_day",
            date_add("first_day", "origin").alias("origin_date"),
            get("history", "origin").alias("actual"),
            F.slice("history", 1, "origin").alias("history"),
        )
    )


def _baseline_predictions(origins: DataFrame, key: str) -> DataFrame:
    last_week = [element_at("history", offset) for offset in range(-WEEK, 0)]
    baselines = {
        "naive": last_week[-1],
        "seasonal_naive_7": last_week[0],
        "ma_7": sum(last_week) / WEEK,
    }
    return melt(origins, baselines, "model", "predicted", key, "origin_date", "actual")


def _error_metrics(mean: Callable[[Column], Column]) -> dict[str, Column]:
    error = as_double("actual") - col("predicted")
    return {
        "mape": 100 * mean(F.abs(ratio(error, "actual"))),
        "rmse": sqrt(mean(error * error)),
        "mae": mean(F.abs(error)),
    }
