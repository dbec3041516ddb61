"""Near-duplicate detection for embeddings, using spherical k-means cells and blockwise cosine similarity per cell.

Exact duplicates are collapsed first. Each remaining vector is assigned to its few nearest cells, so pairs that cross a
cell boundary are still compared, and each pair is counted in its lowest-numbered shared cell. Tasks emit a link count
and one edge per vector instead of all matching pairs. With sqrt(n) cells, the cost is O(n^1.5).

A dense cluster of near-duplicates must not be split across centroids, which would lose links, or take quadratic time.
Centroids are therefore kept more than twice the threshold angle apart, and the vectors within half the threshold angle
of a centroid form its core. By the triangle inequality, vectors in the same core are always linked and vectors in
different cores never are, so neither case needs a dot product.
"""

from dataclasses import dataclass
from functools import partial
from math import inf, isqrt, nan, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mandilake.llm.corpus import enrich_by_key
from mandilake.llm.tiles import UnionFind, compare_in_tiles
from mandilake.operators.components import find_roots, with_component_minimum
from mandilake.operators.reshape import prepare_for_skew_join
from mandilake.sources.scratch import materialize, stored_result

MAX_DOT_PRODUCTS_PER_BATCH = 1 << 21

# Margin for rounding error in float32 dot products with the centroids.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for embedding deduplication.

    Two vectors are linked if their cosine similarity is at least ``threshold`` and they share one of their
    ``cells_per_vector`` nearest cells. Centroids are fitted for ``iterations`` iterations on a sample of about
    ``training_rows_per_cell`` vectors per cell. They are broadcast, so their total size is capped at
    ``max_centre_values`` elements. Each task compares two blocks of ``block_rows`` rows.
    """

    threshold: float = 0.98
    cells_per_vector: int = 4
    iterations: int = 4
    training_rows_per_cell: int = 64
    max_centre_values: int = 1 << 23
    block_rows: int = 2048

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def embedding_groups(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id``, ``embedding`` and ``label``.

    Vectors with the same label and dimension are compared in double precision. ``n_links`` is the number of other rows
    directly linked to the row, ``component_id`` is the minimum id in its connected component, and ``kept`` flags the
    rows with that id. A row is never linked if its label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Duplicate rows are linked to each other. A null id is never the minimum, and
    its row is kept only if every id in the component is null.
    """
    vector = col("embedding")
    # If the array contains a null, array_contains returns null rather than false when it finds no NaN.
    is_finite = (
        ~array_contains(vector, nan)
        & (array_min(vector) > -inf)
        & (array_max(vector) < inf)
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & ((array_min(vector) != 0) | (array_max(vector) != 0))
    )
    key = struct(
        xxhash64("label", vector).alias("high"), xxhash64(vector, "label").alias("low")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["component_id"], "vec_id")
        is_kept = component_id.eqNullSafe(col("vec_id"))
        return {
            "n_links": zeroifnull(result["n_links"]),
            "component_id": component_id,
            "kept": is_kept,
        }

    components = _groups(
        vectors.filter(is_valid).select(key.alias("key"), "vec_id", "label", vector),
        settings,
    )
    return enrich_by_key(vectors, when(is_valid, key), components, build_output_columns)


def fit_centroids(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> np.ndarray:
    """Fit unit-norm centroids to ``embedding`` with Lloyd's algorithm on Spark, using the most common dimension."""
    dim_counts = vectors.groupBy(size("embedding")).count().collect()
    dim, _ = max(dim_counts, key=lambda row: (row[1], row[0]), default=(1, 0))
    n_rows = sum(count for _, count in dim_counts)
    n_cells = max(1, min(isqrt(n_rows), settings.max_centre_values // dim))
    sample_hash = xxhash64("embedding")
    is_sampled = (
        pmod(sample_hash, lit(max(n_rows, 1)))
        < n_cells * settings.training_rows_per_cell
    )
    sample = materialize(
        vectors.filter(is_sampled).select("embedding").hint("rebalance")
    )
    centroids = _unit_vectors(
        sample.orderBy(sample_hash)
        .limit(n_cells)
        .toArrow()["embedding"]
        .combine_chunks(),
        dim,
    )

    @arrow_udf("array<double>")
    def normalise(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(_unit_vectors(embeddings, dim))

    centroids = _prune_close_centroids(centroids, settings.threshold)
    for _ in range(settings.iterations):
        nearest_cell = _assign_cells(sample, centroids, 1, settings.threshold)["cells"][
            0
        ]
        assigned = sample.select(
            nearest_cell.alias("cell"), normalise("embedding").alias("unit")
        )
        sums = (
            assigned.select("cell", posexplode("unit"))
            .groupBy("cell", "pos")
            .sum("col")
            .toArrow()
        )
        cell, position, total = (column.to_numpy() for column in sums.columns)
        centroids[cell, position] = total
        centroids = _prune_close_centroids(
            _normalise_rows(centroids), settings.threshold
        )
    return centroids


@stored_result
def _groups(vectors: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return ``key``, ``n_links`` and ``component_id`` for each distinct vector."""
    aggregations = [F.min("vec_id").alias("first_id"), F.count("*").alias("copies")]
    distinct = vectors.groupBy("key", "label", "embedding").agg(*aggregations)
    distinct = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    assignment = _assign_cells(
        distinct,
        fit_centroids(distinct, settings),
        settings.cells_per_vector,
        settings.threshold,
    )
    assigned = materialize(
        distinct.select(
            "node", "copies", "label", "embedding", assignment.alias("placement")
        )
    )
    assigned = assigned.select("*", "placement.*").drop("placement")

    cell_members = (
        assigned.withColumn("number", explode("cells"))
        .withColumn("cell", struct("number", "label", size("embedding").alias("width")))
        .drop("number", "label")
    )
    compare = partial(_link_tile, settings.threshold)
    in_core = col("core") >= 0
    tile_edges = compare_in_tiles(
        cell_members,
        settings.block_rows,
        compare,
        "a long, b long, links long",
        passive=in_core,
    )
    edges = materialize(tile_edges.unionByName(_core_links(assigned.filter(in_core))))

    link_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = distinct.drop("label", "embedding").join(link_counts, "node", "left")
    components = with_component_minimum(
        nodes, find_roots(edges), "first_id", "component_id"
    )
    return components.select(
        "key",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        "component_id",
    )


def _core_links(core_vectors: DataFrame) -> DataFrame:
    """Link each vector ``a`` to the minimum node ``b`` of its core and label, and count its ``links`` in that group."""
    totals = core_vectors.groupBy("core", "label").agg(
        F.min("node").alias("b"), F.sum("copies").alias("total")
    )
    return core_vectors.join(
        prepare_for_skew_join(totals), ["core", "label"]
    ).selectExpr("node AS a", "b", "total - copies AS links")


def _prune_close_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids that are within twice the threshold angle of an earlier centroid."""
    cutoff = 2 * threshold**2 - 1 - _TOLERANCE
    blocks = _row_blocks(len(centroids), len(centroids))
    first_match = np.concatenate(
        [(centroids[rows] @ centroids.T >= cutoff).argmax(axis=1) for rows in blocks]
        or [[]]
    )
    return centroids[first_match == np.arange(len(centroids))]


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, n_nearest: int, threshold: float
) -> Column:
    """Return a struct of each vector's ``n_nearest`` closest ``cells`` and the ``core`` containing it (-1 if none)."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        centroids.astype(np.float32)
    )
    n_nearest, dim = min(n_nearest, len(centroids)), centroids.shape[1]
    core_threshold = sqrt((1 + threshold) / 2) + _TOLERANCE

    @arrow_udf("cells array<long>, core long")
    def assign_batch(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _unit_vectors(embeddings, dim).astype(np.float32)
        cells = np.empty((len(unit_vectors), n_nearest), np.int64)
        core = np.empty(len(unit_vectors), np.int64)
        for rows in _row_blocks(len(unit_vectors), len(broadcast_centroids.value)):
            similarities = unit_vectors[rows] @ broadcast_centroids.value.T
            cells[rows] = np.argpartition(similarities, -n_nearest, axis=1)[
                :, -n_nearest:
            ]
            core[rows] = np.where(
                similarities.max(axis=1) >= core_threshold,
                similarities.argmax(axis=1),
                -1,
            )
        core[pc.list_value_length(embeddings).to_numpy() != dim] = -1
        return pa.StructArray.from_arrays(
            [_to_list_array(cells), core], ["cells", "core"]
        )

    return assign_batch("embedding")


def _row_blocks(n_rows: int, products_per_row: int) -> list[np.ndarray]:
    block_size = max(1, MAX_DOT_PRODUCTS_PER_BATCH // max(products_per_row, 1))
    return [
        np.arange(start, min(start + block_size, n_rows))
        for start in range(0, n_rows, block_size)
    ]


def _link_tile(threshold: float, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return each linked vector ``a`` with its root ``b`` and its number of linked rows (``links``) within the tile."""
    tile = left if left is right else pa.concat_tables([left, right])
    cell = tile["cell"][0].as_py()
    unit_vectors = _unit_vectors(tile["embedding"].combine_chunks(), cell["width"])
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    nodes, copies, core = (tile[name].to_numpy() for name in ("node", "copies", "core"))
    union_find = UnionFind(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    right_start = len(tile) - len(right)
    for rows in _row_blocks(len(left), cells.size):
        src, dst = np.nonzero(
            unit_vectors[rows] @ unit_vectors[right_start:].T >= threshold
        )
        src, dst = rows[src], dst + right_start
        counted_elsewhere = (core[src] >= 0) & (core[dst] >= 0)
        for src_cell in cells[src].T:
            counted_elsewhere |= (src_cell < cell["number"]) & (
                cells[dst] == src_cell[:, None]
            ).any(axis=1)
        is_new = (src < dst) & ~counted_elsewhere
        src, dst = src[is_new], dst[is_new]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        union_find.link(src, dst)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "a": nodes[linked],
            "b": nodes[union_find.root[linked]],
            "links": link_counts[linked],
        }
    )


def _unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Truncate or zero-pad the embeddings to ``dim`` dimensions, then L2-normalise them."""
    values = pc.list_slice(embeddings, 0, dim, return_fixed_size_list=True).flatten()
    return _normalise_rows(
        values.fill_null(0).to_numpy().astype(np.float64).reshape(-1, dim)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
