"""Tail probabilities and confidence intervals for test statistics, applied to one row per test."""

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, sqrt

MIN_P_VALUE = 1e-9
Z_95 = 1.96


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square survival function P(X > statistic), using the finite series for integer ``dof``."""
    if statistic <= 0 or dof < 1:
        return 1.0
    half_stat = statistic / 2
    first_power = (dof % 2) / 2
    powers = (first_power + i for i in range(dof // 2))
    series_sum = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(
        series_sum + (math.erfc(math.sqrt(half_stat)) if first_power else 0.0), 1.0
    )


def _p_values(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    p_values = pd.Series(
        [
            math.nan if pd.isna(x) else chi_square_tail(x, int(k))
            for x, k in zip(statistic, dof)
        ]
    )
    return p_values.mask(p_values < MIN_P_VALUE, 0.0)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic. Values below ``MIN_P_VALUE`` are reported as 0."""
    return pandas_udf(_p_values, "double")(statistic, dof)


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_p_value(z * z, lit(1))


def wilson_interval(rate: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion observed in ``n`` trials, or nulls if there are no trials."""
    centre = rate * n + z * z / 2
    margin = z * sqrt(rate * (1 - rate) * n + z * z / 4)
    return (centre - margin) / (n + z * z), (centre + margin) / (n + z * z)
