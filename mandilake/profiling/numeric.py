"""Distribution statistics for the feed's numeric columns."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from mandilake.business import DEFAULT_POLICY, RETURNED, Policy
from mandilake.functions.money import MONEY_TYPE, price_error
from mandilake.functions.rates import as_double, has_status, ratio, ratio_or_zero
from mandilake.operators.quantiles import (
    with_cumulative_counts,
    interpolated_value_at,
    value_at,
)
from mandilake.operators.reshape import filter_computed, melt, with_all_labels
from mandilake.sources.schemas import NUMERIC_COLUMNS

# Wide enough to hold any numeric feed column without loss of precision.
_COMMON_NUMERIC_TYPE = "decimal(12,2)"


def value_counts(purchases: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``returned`` purchases per numeric ``column_name`` and non-null ``value``."""
    values = {name: col(name).cast(_COMMON_NUMERIC_TYPE) for name in NUMERIC_COLUMNS}
    return (
        melt(purchases, values, "column_name", "value", "delivery_status")
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("occurrences"),
            count_if(has_status(RETURNED)).alias("returned"),
        )
    )


def describe(purchases: DataFrame) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max, exact quartiles and bias-adjusted skewness."""
    mean = ratio(F.sum(col("value") * col("occurrences")), F.sum("occurrences"))
    histogram = with_cumulative_counts(
        value_counts(purchases).drop("returned"), ["column_name"], {"mean": mean}
    )

    n = as_double(F.max("n"))
    deviation = as_double("value") - col("mean")
    # Force zero variance for a constant column, since its mean may have floating-point rounding error.
    sum_squares = when(
        count("*") > 1, F.sum(col("occurrences") * deviation**2)
    ).otherwise(0.0)
    sum_cubes = F.sum(col("occurrences") * deviation**3)
    skewness = ratio_or_zero(sum_cubes / n, (sum_squares / n) ** 1.5)

    stats_df = histogram.groupBy("column_name").agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        sqrt(ratio(sum_squares, n - 1)).alias("std"),
        as_double(F.min("value")).alias("minimum"),
        *[
            interpolated_value_at((col("n") - 1) * (p / 100)).alias(f"p{p}")
            for p in (25, 50, 75)
        ],
        as_double(F.max("value")).alias("maximum"),
        when(n > 2, skewness * ratio(sqrt(n * (n - 1)), n - 2)).alias("skew"),
    )
    return with_all_labels(
        stats_df, [{"column_name": name} for name in NUMERIC_COLUMNS]
    ).fillna(0, "n")


def estimate_quantiles(
    purchases: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate each column's percentiles in one pass with mergeable sketches. Rank error is at most ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            percentile_approx(as_double(name), fractions, accuracy).alias("quantiles"),
        )
        for name in NUMERIC_COLUMNS
    ]
    return (
        purchases.agg(array(*sketches).alias("columns"))
        .select(inline("columns"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .select(
            "column_name", "percentile", "n", get("quantiles", "place").alias("value")
        )
    )


def summarize_price_errors(
    purchases: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute exact quantiles of paid vs. formula price errors, and count those above 0.01 and the tolerance."""
    thresholds = {
        "over_one_paisa": Decimal("0.01"),
        "over_tolerance": policy.money_tolerance,
    }
    return with_cumulative_counts(_count_price_errors(purchases)).agg(
        zeroifnull(F.max("n")).alias("n"),
        value_at(expr("n DIV 2")).alias("p50"),
        value_at(expr("(n * 99) DIV 100")).alias("p99"),
        F.max("value").alias("max_error"),
        *[
            zeroifnull(F.sum(when(col("value") > threshold, col("occurrences")))).alias(
                name
            )
            for name, threshold in thresholds.items()
        ],
        ratio(F.sum("discount_sum"), F.max("n")).alias("mean_discount"),
        F.max("max_discount").alias("max_discount"),
    )


def price_error_histogram(
    purchases: DataFrame, bins: int = 60, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count price errors in ``bins`` equal-width bins from 0 through the tolerance, plus one overflow bin."""
    tolerance = policy.money_tolerance
    clamped_bin = least(floor(col("value") * bins / tolerance), lit(bins - 1))
    bin_index = when(col("value") <= tolerance, clamped_bin).otherwise(bins).cast("int")
    bin_width = float(tolerance) / bins
    return (
        _count_price_errors(purchases)
        .groupBy(bin_index.alias("bin"))
        .agg(F.sum("occurrences").alias("row_count"), F.max("value").alias("max_error"))
        .select(
            "bin", (col("bin") * bin_width).alias("bin_start"), "row_count", "max_error"
        )
    )


def _count_price_errors(purchases: DataFrame) -> DataFrame:
    error = price_error(col("final_price"), col("price"), 1, col("discount")).cast(
        MONEY_TYPE
    )
    return (
        filter_computed(
            purchases.select(error.alias("value"), "discount"), col("value").isNotNull()
        )
        .groupBy("value")
        .agg(
            count("*").alias("occurrences"),
            F.sum("discount").alias("discount_sum"),
            F.max("discount").alias("max_discount"),
        )
    )
