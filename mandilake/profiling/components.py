"""Principal component analysis (PCA) of the standardised numeric columns.

Means and covariances come from a single aggregation; only the 8 x 8 correlation matrix is decomposed on the driver.
"""

import math
import random
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, lit

from mandilake.business import RETURNED, require_between
from mandilake.functions.logic import any_null
from mandilake.functions.rates import as_double, has_status
from mandilake.operators.ordering import with_row_number
from mandilake.operators.reshape import filter_computed, create_literal_df
from mandilake.sources.schemas import NUMERIC_COLUMNS
from mandilake.sources.scratch import materialize

MAX_SAMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class PcaResult:
    """A fitted PCA model. ``loadings`` has one row per component, by descending ``explained`` variance ratio."""

    rows: int
    means: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    loadings: np.ndarray
    centroid_distance: float | None

    def score(self, component: int) -> Column:
        """Project a purchase onto the principal component at the given zero-based index."""
        weights = self.loadings[component] / self.deviations
        terms = zip(NUMERIC_COLUMNS, self.means.tolist(), weights.tolist())
        return sum((as_double(name) - mean) * weight for name, mean, weight in terms)


def select_complete_rows(valid_df: DataFrame) -> DataFrame:
    """Select the numeric columns and ``is_returned``, dropping rows with any null numeric value."""
    features_df = valid_df.select(
        *NUMERIC_COLUMNS, has_status(RETURNED).cast("int").alias("is_returned")
    )
    return filter_computed(features_df, ~any_null(*NUMERIC_COLUMNS))


def fit(features_df: DataFrame) -> PcaResult | None:
    """Fit PCA on ``select_complete_rows`` output. Return None if empty or a constant column prevents standardising."""
    reference_row = features_df.first()
    if reference_row is None:
        return None
    # Shifting by a reference row keeps the sums of products numerically stable, and exactly 0 for a constant column.
    offsets = [as_double(name) - float(reference_row[name]) for name in NUMERIC_COLUMNS]
    group_stats = (
        features_df.groupBy("is_returned")
        .agg(
            count("*").alias("rows"),
            array(*[F.sum(offset) for offset in offsets]).alias("sums"),
            array(
                *[F.sum(a * b) for a, b in combinations_with_replacement(offsets, 2)]
            ).alias("products"),
        )
        .collect()
    )
    row_count = sum(group.rows for group in group_stats)
    mean_offsets = np.sum([group.sums for group in group_stats], axis=0) / row_count
    scatter = -row_count * np.outer(mean_offsets, mean_offsets)
    scatter[np.triu_indices(len(offsets))] += np.sum(
        [group.products for group in group_stats], axis=0
    )
    if not np.diag(scatter).all():
        return None
    covariance = scatter / (row_count - 1)
    stddevs = np.sqrt(np.diag(covariance))

    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="U"
    )
    eigenvalues, loadings = eigenvalues[::-1].clip(min=0), eigenvectors.T[::-1]
    # A component's sign is arbitrary, so make its largest-magnitude loading positive.
    loadings = loadings * np.sign(
        np.take_along_axis(loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1)
    )

    centroids = [
        loadings[:2] @ (np.array(group.sums) / group.rows / stddevs)
        for group in group_stats
    ]
    centroid_distance = math.dist(*centroids) if len(centroids) == 2 else None
    means = mean_offsets + [float(reference_row[name]) for name in NUMERIC_COLUMNS]
    return PcaResult(
        row_count,
        means,
        stddevs,
        eigenvalues / eigenvalues.sum(),
        loadings,
        centroid_distance,
    )


def build_pca_report(valid_df: DataFrame) -> DataFrame:
    """Report explained variance, and the loadings and returned/non-returned centroid distance for PC1 and PC2."""
    metrics: dict[str, float | None] = {}
    if pca := fit(select_complete_rows(valid_df)):
        metrics |= {
            f"explained_{component}": share
            for component, share in enumerate(pca.explained.tolist(), 1)
        }
        for component, loadings in enumerate(pca.loadings[:2].tolist(), 1):
            metrics |= {
                f"pc{component}_{name}": loading
                for name, loading in zip(NUMERIC_COLUMNS, loadings)
            }
        metrics["centroid_distance"] = pca.centroid_distance
    rows = [{"metric": name, "value": value} for name, value in metrics.items()]
    return create_literal_df(valid_df.sparkSession, rows, "metric string, value double")


def sample_for_plotting(
    valid_df: DataFrame, size: int = 20_000, seed: int = 42
) -> DataFrame:
    """Sample exactly ``size`` purchases, or all if there are fewer, with their scores on the first two components.

    Rows are numbered in sorted order and sampled by row number, so the same seed gives the same sample regardless of
    input order or partitioning.
    """
    require_between("size", size, 1, MAX_SAMPLE_ROWS)
    features_df = materialize(select_complete_rows(valid_df))
    indexed_df = with_row_number(features_df, features_df.columns, "position", first=0)
    pca = fit(indexed_df)
    if pca is None:
        return features_df.limit(0).withColumns(
            {name: lit(None).cast("double") for name in ("pc1", "pc2")}
        )
    positions = random.Random(seed).sample(range(pca.rows), min(size, pca.rows))
    positions_df = create_literal_df(
        valid_df.sparkSession, [{"position": position} for position in positions]
    )
    return indexed_df.join(broadcast(positions_df), "position", "left_semi").select(
        *features_df.columns, pca.score(0).alias("pc1"), pca.score(1).alias("pc2")
    )
