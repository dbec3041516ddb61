"""Compare the profiling statistics with their textbook definitions, computed with pandas and NumPy."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from mandilake.functions.distributions import chi_square_tail
from mandilake.lakehouse.staging import valid_purchases
from mandilake.profiling import components, queries, returns
from mandilake.sources.schemas import NUMERIC_COLUMNS
from mandilake.sources.tables import read_feed
from mandilake.sql_specs import load_statement
from tests.builders import make_feed, purchase
from tests.comparison import assert_same_rows, run_sql


def load_pandas_df(name, data_dir):
    columns, rows = run_sql(load_statement(name), data_dir)
    return pd.DataFrame(rows, columns=columns).astype(
        dict.fromkeys(NUMERIC_COLUMNS, float)
    )


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def valid(data_dir):
    return load_pandas_df("valid_purchases", data_dir).assign(
        returned=lambda pdf: pdf.delivery_status == "RETURNED"
    )


def normalize_p_value(p_value):
    return min(p_value, 1.0) if p_value >= 1e-9 else 0.0


def test_chi_square_matches_reference(spark, data_dir, valid):
    expected = []
    for target, features in returns.ASSOCIATION_TESTS.items():
        for feature in features:
            observed = pd.crosstab(valid[feature], valid[target]).to_numpy()
            n, (r, k) = int(observed.sum()), observed.shape
            expected_counts = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
            dof = (r - 1) * (k - 1)
            deviations = (np.abs(observed - expected_counts) - 0.5 * (dof == 1)).clip(
                min=0
            )
            chi2 = float((deviations**2 / expected_counts).sum())
            cramers_v = math.sqrt(chi2 / n / (min(r, k) - 1)) if dof else 0.0
            expected.append(
                (
                    target,
                    feature,
                    n,
                    dof,
                    chi2,
                    normalize_p_value(chi_square_tail(chi2, dof)),
                    cramers_v,
                )
            )
    assert_same_rows(queries.chi_square_tests(spark, data_dir).collect(), expected)


@pytest.mark.usefixtures("many_slices")
def test_mann_whitney_u_and_cohens_d_match_reference(spark, data_dir, valid):
    expected = []
    for name in NUMERIC_COLUMNS:
        returned, not_returned = (
            valid[name][valid.returned == flag].dropna().to_numpy()
            for flag in (True, False)
        )
        u = float(
            (returned[:, None] > not_returned).sum()
            + (returned[:, None] == not_returned).sum() / 2
        )
        n = len(returned) + len(not_returned)
        num_pairs = len(returned) * len(not_returned)
        u_std = math.sqrt(num_pairs / n * valid[name].rank().var())
        p_value = normalize_p_value(
            math.erfc((abs(u - num_pairs / 2) - 0.5) / u_std / math.sqrt(2))
        )
        cohens_d = (returned.mean() - not_returned.mean()) / math.sqrt(
            (returned.var() + not_returned.var()) / 2
        )
        expected.append(
            (
                name,
                len(returned),
                len(not_returned),
                returned.mean(),
                not_returned.mean(),
                cohens_d,
                u,
                p_value,
            )
        )
    assert_same_rows(queries.numeric_gap_tests(spark, data_dir).collect(), expected)


def test_threshold_effects_match_reference(spark, data_dir, valid):
    def summarize_group(group):
        n, rate = len(group), group.mean()
        wilson_bounds = np.roots([1 + 1.96**2 / n, -2 * rate - 1.96**2 / n, rate**2])
        return n, rate, wilson_bounds.min(), wilson_bounds.max()

    days = valid.shipping_time_days
    rating = valid.rating
    expected = []
    threshold_masks = {
        "ship_6_days": (days == 6, days.notna() & (days != 6)),
        "rating_below_3": (rating < 3, rating >= 3),
    }
    for name, masks in threshold_masks.items():
        group1, group2 = (valid.returned[mask] for mask in masks)
        z = (group1.mean() - group2.mean()) / math.sqrt(
            group1.var(ddof=0) / len(group1) + group2.var(ddof=0) / len(group2)
        )
        expected.append(
            (
                name,
                *summarize_group(group1),
                *summarize_group(group2),
                z,
                normalize_p_value(math.erfc(abs(z) / math.sqrt(2))),
            )
        )
    assert_same_rows(queries.return_cliff_tests(spark, data_dir).collect(), expected)


def test_pca_matches_svd_and_sample_is_deterministic(spark, data_dir, valid):
    complete_pdf = valid.dropna(subset=list(NUMERIC_COLUMNS))
    features_pdf = complete_pdf[list(NUMERIC_COLUMNS)]
    standardized = (
        (features_pdf - features_pdf.mean()) / features_pdf.std()
    ).to_numpy()
    _, singular_values, axes = np.linalg.svd(standardized, full_matrices=False)
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:2]])
    scores = standardized @ axes.T

    expected = {
        f"explained_{i}": ratio
        for i, ratio in enumerate(singular_values**2 / sum(singular_values**2), 1)
    }
    expected |= {
        f"pc{i}_{name}": v
        for i, axis in enumerate(axes, 1)
        for name, v in zip(NUMERIC_COLUMNS, axis)
    }
    expected["centroid_distance"] = math.dist(
        scores[complete_pdf.returned].mean(0), scores[~complete_pdf.returned].mean(0)
    )
    assert dict(queries.pca_numeric(spark, data_dir).collect()) == pytest.approx(
        expected, abs=1e-9
    )

    purchases_df = valid_purchases(read_feed(spark, data_dir))
    sample = components.sample_for_plotting(purchases_df, size=50).collect()
    assert_same_rows(
        components.sample_for_plotting(purchases_df.repartition(5), size=50).collect(),
        sample,
    )
    population = np.column_stack([features_pdf, complete_pdf.returned, scores]).round(6)
    assert len(sample) == 50
    assert Counter(map(tuple, np.array(sample, float).round(6))) <= Counter(
        map(tuple, population)
    )


def test_undefined_statistics_are_null(spark):
    constant_df = valid_purchases(
        make_feed(
            spark,
            *[
                purchase(rating=None, delivery_status=s)
                for s in ("Returned", "Delayed")
            ],
        )
    )
    differences = {
        row.column_name: row[1:]
        for row in returns.run_group_difference_tests(constant_df).collect()
    }
    assert differences["seller_rating"] == (1, 1, 4.4, 4.4, None, 0.5, None)
    assert differences["rating"] == (0, 0, None, None, None, None, None)
    assert {
        row[3:] for row in returns.run_association_tests(constant_df).collect()
    } == {(0, 0.0, 1.0, 0.0)}
    threshold_effects_df = returns.run_threshold_effect_tests(constant_df).select(
        "n1", "rate1", "low1", "n2", "z", "p_value"
    )
    assert_same_rows(
        threshold_effects_df.collect(),
        [(0, None, None, 0, None, None), (0, None, None, 2, None, None)],
    )


def test_pca_is_empty_with_constant_column(spark):
    constant_df = valid_purchases(make_feed(spark, purchase(), purchase(stock="3")))
    assert (
        components.build_pca_report(constant_df).isEmpty()
        and components.sample_for_plotting(constant_df).isEmpty()
    )


def test_estimates_stay_within_error_bounds(spark, medium_data):
    staging_pdf = load_pandas_df("silver_staging", medium_data)
    months = staging_pdf.purchase_date.map(lambda day: day and f"{day:%Y-%m}")
    estimates = queries.profile_distinct_approx(spark, medium_data).collect()
    assert {row.period for row in estimates} == {"all", *months.dropna()}
    for period, row_count, *approx_counts in estimates:
        period_pdf = staging_pdf if period == "all" else staging_pdf[months == period]
        assert row_count == len(period_pdf)
        assert approx_counts == pytest.approx(
            period_pdf[["user_id", "product_id", "seller_id"]].nunique().tolist(),
            0.05,
            2,
        )

    valid_pdf = load_pandas_df("valid_purchases", medium_data)
    quantiles = queries.profile_quantiles_approx(spark, medium_data).collect()
    assert len(quantiles) == 32
    for name, percentile, n, value in quantiles:
        ranks = np.flatnonzero(np.sort(valid_pdf[name].dropna()) == value) + 1
        assert n == valid_pdf[name].count()
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


def test_estimates_handle_empty_feed(spark, empty_data):
    assert queries.profile_distinct_approx(spark, empty_data).collect() == [
        ("all", 0, 0, 0, 0)
    ]
    assert [
        row[2:] for row in queries.profile_quantiles_approx(spark, empty_data).collect()
    ] == [(0, None)] * 32
