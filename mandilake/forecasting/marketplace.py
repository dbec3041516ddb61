"""The two production models for a single series, fitted with Spark ML on its full, unadjusted history.

Each model takes a ``History`` and a horizon, and returns one prediction per day of the horizon.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from math import pi

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    cos,
    datediff,
    greatest,
    lit,
    sin,
    stddev_pop,
    transform,
)

from mandilake.forecasting.models import MEMORY, SEED, WEEK, feature_rows
from mandilake.forecasting.series import lag_features
from mandilake.functions.rates import as_double
from mandilake.operators.reshape import create_literal_df
from mandilake.session import run_in_parallel
from mandilake.sources.scratch import checkpoint

YEAR = 365.25

# The maximum depth Spark ML supports, so that only the minimum leaf size limits tree growth.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class History:
    """Training data through ``last_day``: daily ``revenue`` in ``days`` and lag-feature rows in ``examples``."""

    days: DataFrame
    examples: DataFrame
    first_day: date
    last_day: date


def random_forest(
    history: History, horizon: int, trees: int = 200, min_leaf_days: int = 10
) -> list[float]:
    """Fit a random forest on lag features and forecast recursively, feeding each prediction into the next step."""
    model = RandomForestRegressor(
        labelCol="revenue",
        numTrees=trees,
        minInstancesPerNode=min_leaf_days,
        maxDepth=MAX_TREE_DEPTH,
        seed=SEED,
    ).fit(history.examples)
    lookback_start = history.last_day - timedelta(MEMORY - 1)
    revenue = [
        revenue
        for _, revenue in sorted(
            history.days.filter(col("order_date") >= lookback_start).collect()
        )
    ]
    for step in range(horizon):
        day_offset = (lookback_start - history.first_day).days + step
        (next_features,) = feature_rows(
            np.array(revenue[-MEMORY:]), history.first_day, day_offset
        )
        revenue.append(max(model.predict(Vectors.dense(next_features)), 0.0))
    return revenue[MEMORY:]


def trend_and_seasons(
    history: History, horizon: int, yearly_harmonics: int = 10, ridge: float = 5.0
) -> list[float]:
    """Forecast with ridge regression on a linear trend plus weekly and yearly Fourier terms.

    Sample weights decay with a one-year half-life, so the trend follows recent growth. The L2 penalty shrinks the
    seasonal terms on a short history, but barely affects the trend because that feature is scaled by 10.
    """
    frequencies = [k / WEEK for k in range(1, WEEK // 2 + 1)] + [
        k / YEAR for k in range(1, yearly_harmonics + 1)
    ]

    def build_features(t: Column) -> Column:
        angles = transform(lit(frequencies), lambda frequency: 2 * pi * frequency * t)
        terms = concat(
            array(10 * t / YEAR), transform(angles, sin), transform(angles, cos)
        )
        return array_to_vector(terms).alias("features")

    t = datediff("order_date", lit(history.last_day))
    train_df = history.days.withColumn("weight", F.pow(2, t / YEAR))
    # Spark ML scales the penalty by the label's standard deviation, so scale revenue to unit variance first.
    total_weight, label_scale = train_df.agg(
        F.sum("weight"), greatest(stddev_pop("revenue"), lit(1.0))
    ).first()
    regression = LinearRegression(
        regParam=ridge / total_weight,
        weightCol="weight",
        standardization=False,
        solver="normal",
    )
    model = regression.fit(
        train_df.select(
            build_features(t), (col("revenue") / label_scale).alias("label"), "weight"
        )
    )
    future_df = train_df.sparkSession.range(1, horizon + 1, numPartitions=1).select(
        build_features(col("id"))
    )
    return [
        max(label_scale * model.predict(row.features), 0.0)
        for row in future_df.collect()
    ]


# The random forest is the primary forecast; the seasonal regression serves as a cross-check.
PRODUCTION_MODELS = {"rf": random_forest, "seasonal": trend_and_seasons}


def forecast(
    series: DataFrame, key: str, as_of_dates: Sequence[date], horizon: int
) -> DataFrame:
    """Return each production model's ``yhat`` for the ``horizon`` days after each as-of date of one gap-free series.

    Each fit uses only data up to its as-of date. All fits run in parallel.
    """
    features = lag_features(series, key)
    feature_array = array(
        *map(as_double, features.drop(key, "order_date", "revenue").columns)
    )
    revenue = as_double("revenue").alias("revenue")
    daily_revenue = _sort_by_date(series.select("order_date", revenue))
    examples = _sort_by_date(
        features.select(
            "order_date", revenue, array_to_vector(feature_array).alias("features")
        )
    )
    (first_day,) = daily_revenue.agg(F.min("order_date")).first()

    def get_history_as_of(day: date) -> History:
        in_training_window = col("order_date") <= day
        return History(
            daily_revenue.filter(in_training_window),
            examples.filter(in_training_window),
            first_day,
            day,
        )

    fit_jobs = {
        (name, day): partial(model, get_history_as_of(day), horizon)
        for name, model in PRODUCTION_MODELS.items()
        for day in as_of_dates
    }
    rows = [
        {
            "model": name,
            "horizon_d": step,
            "asof_date": day,
            "target_date": day + timedelta(step),
            "yhat": yhat,
        }
        for (name, day), predictions in run_in_parallel(
            series.sparkSession, fit_jobs
        ).items()
        for step, yhat in enumerate(predictions, 1)
    ]
    schema = (
        "model string, horizon_d int, asof_date date, target_date date, yhat double"
    )
    return create_literal_df(series.sparkSession, rows, schema)


def _sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by date into a single partition, which is enough for one row per day, and checkpoint.

    Random forest bootstrap sampling depends on partitioning and row order, so this makes training reproducible.
    """
    return checkpoint(df.repartition(1).sortWithinPartitions("order_date"))
