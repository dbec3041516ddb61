"""Factors associated with returns: return rates by dimension and statistical significance tests.

Every test is computed from aggregated counts, so purchases are read once, with no row-level ranking or pairing.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from mandilake.business import RETURNED, STATUSES
from mandilake.functions.distributions import (
    chi_square_p_value,
    two_sided_p_value,
    wilson_interval,
)
from mandilake.functions.logic import first_match, alias_columns
from mandilake.functions.rates import (
    as_double,
    has_status,
    ratio,
    ratio_or_zero,
    return_rate,
)
from mandilake.operators.ordering import with_running_totals
from mandilake.operators.reshape import (
    create_literal_df,
    melt,
    with_all_labels,
    with_group_totals,
    with_summary,
)
from mandilake.profiling.numeric import value_counts
from mandilake.sources.schemas import NUMERIC_COLUMNS

# The features that each target is tested against.
ASSOCIATION_TESTS = {
    "returned": (
        "category",
        "subcategory",
        "brand",
        "location",
        "device",
        "payment_method",
        "shipping_time_days",
    ),
    "delivery_status": ("device", "payment_method", "shipping_time_days"),
}


def compute_rate_by_dimension(valid_df: DataFrame) -> DataFrame:
    """Compute the return rate per level of ten dimensions, and flag dimensions whose spread exceeds sampling error."""
    stock = col("stock")
    categorical_columns = (
        "category",
        "brand",
        "location",
        "device",
        "payment_method",
        "shipping_time_days",
    )
    band_widths = {"price": 5000, "discount": 10, "rating": 1}
    dimensions = {
        **{name: col(name).cast("string") for name in categorical_columns},
        **{
            name: (floor(col(name) / width) * width).cast("string")
            for name, width in band_widths.items()
        },
        "stock": first_match(
            {
                "0": stock == 0,
                "<20": stock < 20,
                "20-100": stock <= 100,
                ">100": stock > 100,
            }
        ),
    }
    rates_df = (
        melt(valid_df, dimensions, "dimension", "level", "delivery_status")
        .dropna(subset="level")
        .groupBy("dimension", "level")
        .agg(
            count("*").alias("orders"), count_if(has_status(RETURNED)).alias("returns")
        )
        .withColumn("return_rate", ratio("returns", "orders"))
    )
    dimension_aggs = {
        "spread": F.max("return_rate") - F.min("return_rate"),
        "smallest": F.min("orders"),
    }
    rates_df = with_group_totals(rates_df, ["dimension"], dimension_aggs)

    # Every valid purchase has a category, so summing over that dimension gives the overall totals.
    overall_df = rates_df.filter(col("dimension") == "category").agg(
        ratio(F.sum("returns"), F.sum("orders")).alias("p")
    )
    margin_of_error = 2 * sqrt(col("p") * (1 - col("p")) / col("smallest"))
    return (
        with_summary(rates_df, overall_df)
        .select(
            "dimension",
            "level",
            "orders",
            "return_rate",
            "spread",
            margin_of_error.alias("noise"),
        )
        .withColumn("real_spread", col("spread") >= 2 * col("noise"))
    )


def compute_rate_by_band(
    valid_df: DataFrame, column: str, edges: Sequence[float]
) -> DataFrame:
    """Compute the return rate and Wilson interval for each right-inclusive band of ``column`` defined by ``edges``."""
    value = col(column)
    bands = {
        f"({start}, {end}]": (value > start) & (value <= end)
        for start, end in pairwise(edges)
    }
    low, high = wilson_interval(col("return_rate"), col("orders"))
    return (
        valid_df.groupBy(first_match(bands, otherwise="other").alias("band"))
        .agg(count("*").alias("orders"), return_rate().alias("return_rate"))
        .withColumns({"low": low, "high": high})
    )


def run_association_tests(valid_df: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test and compute Cramer's V for each of ``ASSOCIATION_TESTS``.

    Each contingency table has one row per feature value and one count column per target value, so zero-count cells are
    included without a cross join of feature and target values.
    """
    tests = [
        {"target": target, "feature": name}
        for target, names in ASSOCIATION_TESTS.items()
        for name in names
    ]
    cells = [f"cell_{i}" for i in range(len(STATUSES))]
    contingency_df = _build_contingency_rows(valid_df, tests, cells)

    column_totals = {f"all_{cell}": F.sum(cell) for cell in cells}
    shape_aggs = {
        "n": F.sum("row_total"),
        "r": count("*"),
        "k": sum((F.sum(cell) > 0).cast("int") for cell in cells),
    }
    dof = (col("r") - 1) * (col("k") - 1)

    def compute_chi_square_term(cell: str) -> Column:
        expected = as_double("row_total") * col(f"all_{cell}") / col("n")
        yates_correction = when(dof == 1, 0.5).otherwise(0.0)
        return ratio_or_zero(
            greatest(F.abs(col(cell) - expected) - yates_correction, lit(0.0)) ** 2,
            expected,
        )

    results = (
        with_group_totals(
            contingency_df, ["target", "feature"], {**column_totals, **shape_aggs}
        )
        .groupBy(
            "target", "feature", "n", dof.alias("dof"), (least("r", "k") - 1).alias("m")
        )
        .agg(
            F.sum(
                when(dof > 0, sum(compute_chi_square_term(cell) for cell in cells))
            ).alias("chi2")
        )
    )
    return (
        with_all_labels(results, tests)
        .fillna(0)
        .withColumn("p_value", chi_square_p_value(col("chi2"), col("dof")))
        .withColumn("cramers_v", sqrt(ratio_or_zero("chi2", col("n") * col("m"))))
        .drop("m")
    )


def _build_contingency_rows(
    valid_df: DataFrame, tests: list[dict], cells: list[str]
) -> DataFrame:
    features = {test["feature"]: col(test["feature"]).cast("string") for test in tests}
    status_index = array_position(lit(list(STATUSES)), col("delivery_status")) - 1
    outcome = when(
        col("target") == "returned", has_status(RETURNED).cast("bigint")
    ).otherwise(status_index)
    return (
        melt(valid_df, features, "feature", "level", "delivery_status")
        .dropna(subset="level")
        .groupBy("feature", "level", "delivery_status")
        .count()
        .join(broadcast(create_literal_df(valid_df.sparkSession, tests)), "feature")
        .groupBy("target", "feature", "level")
        .agg(
            F.sum("count").alias("row_total"),
            *[
                F.sum(when(outcome == i, col("count")).otherwise(0)).alias(cell)
                for i, cell in enumerate(cells)
            ],
        )
    )


def run_group_difference_tests(valid_df: DataFrame) -> DataFrame:
    """Compare returned and non-returned purchases per numeric column: means, Cohen's d and the Mann-Whitney U test."""
    groups = ("returned", "kept")
    histogram = with_running_totals(
        value_counts(valid_df).withColumn("kept", col("occurrences") - col("returned")),
        ["value"],
        {"kept_through": "kept"},
        ["column_name"],
        overall={
            f"mean_{group}": ratio(F.sum(col("value") * col(group)), F.sum(group))
            for group in groups
        },
    )

    def compute_variance(group: str) -> Column:
        sum_squares = F.sum(
            col(group) * (as_double("value") - col(f"mean_{group}")) ** 2
        )
        return when(
            count_if(col(group) > 0) > 1, ratio(sum_squares, F.sum(group))
        ).otherwise(0.0)

    n = as_double(F.sum("occurrences"))
    pair_count = as_double(F.sum("returned")) * F.sum("kept")
    u = when(
        pair_count > 0, F.sum(col("returned") * (col("kept_through") - col("kept") / 2))
    )
    tie_term = F.sum(as_double("occurrences") ** 3 - col("occurrences"))
    u_stddev = when(
        count("*") > 1, sqrt(pair_count / 12 * (n + 1 - ratio(tie_term, n * (n - 1))))
    )
    pooled_stddev = sqrt((compute_variance("returned") + compute_variance("kept")) / 2)

    results = histogram.groupBy("column_name").agg(
        *[F.sum(group).alias(f"n_{group}") for group in groups],
        *[F.max(f"mean_{group}").alias(f"mean_{group}") for group in groups],
        ratio(F.max("mean_returned") - F.max("mean_kept"), pooled_stddev).alias(
            "cohens_d"
        ),
        u.alias("u"),
        ratio(greatest(F.abs(u - pair_count / 2) - 0.5, lit(0.0)), u_stddev).alias("z"),
    )
    return (
        with_all_labels(results, [{"column_name": name} for name in NUMERIC_COLUMNS])
        .fillna(0, ["n_returned", "n_kept"])
        .withColumn("p_value", two_sided_p_value(col("z")))
        .drop("z")
    )


def run_threshold_effect_tests(valid_df: DataFrame) -> DataFrame:
    """Test whether six-day shipping and ratings below 3 raise the return rate, using Wilson intervals and a z-test."""
    threshold_conditions = {
        "ship_6_days": col("shipping_time_days") == 6,
        "rating_below_3": col("rating") < 3,
    }
    groups = {1: col("beyond"), 2: ~col("beyond")}

    group_aggs, output_columns, variances = {}, [], []
    for group, in_group in groups.items():
        group_aggs[f"n{group}"] = count_if(in_group)
        group_aggs[f"rate{group}"] = ratio(
            count_if(in_group & has_status(RETURNED)), count_if(in_group)
        )
        n = col(f"n{group}")
        rate = col(f"rate{group}")
        low, high = wilson_interval(rate, n)
        output_columns += [
            zeroifnull(n).alias(f"n{group}"),
            rate,
            low.alias(f"low{group}"),
            high.alias(f"high{group}"),
        ]
        variances.append(ratio(rate * (1 - rate), n))

    rates_df = (
        melt(valid_df, threshold_conditions, "cliff", "beyond", "delivery_status")
        .groupBy("cliff")
        .agg(*alias_columns(group_aggs))
    )
    return (
        with_all_labels(rates_df, [{"cliff": name} for name in threshold_conditions])
        .select(
            "cliff",
            *output_columns,
            ratio(col("rate1") - col("rate2"), sqrt(sum(variances))).alias("z"),
        )
        .withColumn("p_value", two_sided_p_value(col("z")))
    )
