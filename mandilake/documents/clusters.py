"""Inverted file (IVF) index for approximate nearest neighbor search in libraries too large for a full scan.

Chunks are stored by cluster (cell), and each search probes only a few cells. Each embedding dimension is clustered
separately with spherical k-means, using about sqrt(n) clusters for n vectors. This keeps the centroids small enough to
broadcast and makes search cost grow with sqrt(n). Once built, the index is updated incrementally during ingestion.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from mandilake.business import require_between
from mandilake.documents.search import (
    CHUNK_KEY,
    DEFAULT_TOP_K,
    MAX_TOP_K,
    valid_searches,
    as_hits,
)
from mandilake.operators.nearest import (
    is_valid_embedding,
    find_nearest_neighbors_in_cells,
)
from mandilake.operators.reshape import union_by_name
from mandilake.sources.layout import CLUSTERED_CHUNKS, DOCUMENT_CLUSTERS
from mandilake.sources.scratch import materialize
from mandilake.sources.warehouse import Transaction, Warehouse

DEFAULT_PROBE_CELLS = 8
MAX_DOT_PRODUCTS_PER_BATCH = 1 << 22


def build_index(warehouse: Warehouse, candidates: DataFrame, steps: int = 3) -> None:
    """Rebuild the index from the given chunks. Runs ``steps`` k-means iterations, each a full pass over the chunks."""
    candidates = materialize(candidates.select(*CHUNK_KEY, "embedding"))
    centres = _init_centroids(candidates)
    for _ in range(steps):
        centres = _update_centroids(candidates, centres)
    centres = materialize(centres)
    with warehouse.transaction() as transaction:
        transaction.replace(CLUSTERED_CHUNKS, _partition_by_cell(candidates, centres))
        update_cell_counts(transaction, centres)


def upsert_index(transaction: Transaction, chunks: DataFrame) -> None:
    """Upsert chunks by document into their nearest cells, adding centroids for any new embedding dimension."""
    chunks = chunks.where(is_valid_embedding("embedding")).select(
        *CHUNK_KEY, "embedding"
    )
    centres = transaction.read(DOCUMENT_CLUSTERS).drop("population")
    new_dim_chunks = chunks.join(
        centres, size("embedding") == size("centre"), "left_anti"
    )
    centres = materialize(centres.unionByName(_init_centroids(new_dim_chunks)))
    transaction.upsert(CLUSTERED_CHUNKS, _partition_by_cell(chunks, centres))
    update_cell_counts(transaction, centres)


def update_cell_counts(transaction: Transaction, centres: DataFrame) -> None:
    """Write the centroids with each cell's chunk count, including the transaction's uncommitted changes."""
    cell_counts = (
        transaction.read(CLUSTERED_CHUNKS)
        .groupBy("cell")
        .agg(F.count("*").alias("population"))
    )
    transaction.replace(
        DOCUMENT_CLUSTERS, centres.select("cell", "centre").join(cell_counts, "cell")
    )


def search_index(
    warehouse: Warehouse,
    searches: DataFrame,
    k: int = DEFAULT_TOP_K,
    cells: int = DEFAULT_PROBE_CELLS,
) -> DataFrame:
    """Return the approximate top ``k`` chunks per search with exact scores. Probing more ``cells`` improves recall."""
    require_between("k", k, 1, MAX_TOP_K)
    probes = materialize(select_probe_cells(warehouse, searches, k, cells))
    probed_cells = [cell for (cell,) in probes.select("cell").distinct().collect()]
    chunks = warehouse.read(CLUSTERED_CHUNKS).where(col("cell").isin(probed_cells))
    return as_hits(
        find_nearest_neighbors_in_cells(probes, chunks, "search_id", CHUNK_KEY, k)
    )


def select_probe_cells(
    warehouse: Warehouse,
    searches: DataFrame,
    k: int = DEFAULT_TOP_K,
    cells: int = DEFAULT_PROBE_CELLS,
) -> DataFrame:
    """Return one row per search and probed ``cell``: the nearest ``cells``, or more if needed to cover ``k`` chunks."""
    broadcast_centroids = _shared_by_size(
        warehouse.spark, warehouse.read(DOCUMENT_CLUSTERS).toArrow()
    )

    def find_nearest_cells(query: np.ndarray) -> np.ndarray:
        if len(query) not in broadcast_centroids.value:
            return np.zeros(0, int)
        clusters, unit_centroids = broadcast_centroids.value[len(query)]
        ranked = clusters.iloc[np.argsort(-(unit_centroids @ query), kind="stable")]
        return ranked.cell.to_numpy()[
            : max(cells, ranked.population.cumsum().searchsorted(k) + 1)
        ]

    @pandas_udf("array<bigint>")
    def probe_cells_udf(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(find_nearest_cells)

    return valid_searches(searches).withColumn(
        "cell", explode(probe_cells_udf("embedding"))
    )


def _init_centroids(chunks: DataFrame) -> DataFrame:
    """Sample sqrt(n) initial centroids per embedding dimension by chunk key hash, which also serves as the cell ID."""
    centres = chunks.select(
        xxhash64(*CHUNK_KEY), col("embedding").cast("array<double>")
    ).toDF("cell", "centre")
    counts = centres.groupBy(size("centre")).count().collect()
    samples = [
        centres.where(size("centre") == dim).orderBy("cell").limit(math.isqrt(count))
        for dim, count in counts
    ]
    return union_by_name([centres.limit(0), *samples])


def _update_centroids(chunks: DataFrame, centres: DataFrame) -> DataFrame:
    """Recompute each centroid as the sum of its assigned vectors. Each task shuffles only one partial sum per cell."""
    broadcast_centroids = _shared_by_size(centres.sparkSession, centres.toArrow())

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.embedding.to_numpy()
            for cell, indices in batch.groupby(
                _assign_cells(batch.embedding, broadcast_centroids.value)
            ).indices.items():
                totals[cell] = totals.get(cell, 0) + np.stack(vectors[indices]).sum(
                    axis=0, dtype=float
                )
        if totals:
            yield pd.DataFrame({"cell": list(totals), "total": list(totals.values())})

    partial_sums = chunks.select("embedding").mapInPandas(
        sum_partition, "cell bigint, total array<double>"
    )
    sums = (
        partial_sums.select("cell", posexplode("total"))
        .groupBy("cell", "pos")
        .agg(F.sum("col").alias("total"))
    )
    return sums.groupBy("cell").agg(
        sort_array(collect_list(struct("pos", "total"))).total.alias("centre")
    )


def _partition_by_cell(chunks: DataFrame, centres: DataFrame) -> DataFrame:
    return (
        chunks.withColumn("cell", _nearest_cell(centres))
        .hint("rebalance", "cell")
        .sortWithinPartitions("cell")
    )


def _nearest_cell(centres: DataFrame) -> Column:
    broadcast_centroids = _shared_by_size(centres.sparkSession, centres.toArrow())

    @pandas_udf("bigint")
    def nearest_cell_udf(embeddings: pd.Series) -> pd.Series:
        return pd.Series(_assign_cells(embeddings, broadcast_centroids.value))

    return nearest_cell_udf("embedding")


def _assign_cells(embeddings: pd.Series, centroids_by_dim: dict) -> np.ndarray:
    """Return the cell ID of each embedding's nearest centroid of the same dimension."""
    cell_ids = np.zeros(len(embeddings), np.int64)
    for dim, indices in embeddings.groupby(embeddings.map(len)).indices.items():
        clusters, unit_centroids = centroids_by_dim[dim]
        for batch in np.array_split(
            indices,
            min(
                len(indices),
                len(indices) * len(unit_centroids) // MAX_DOT_PRODUCTS_PER_BATCH + 1,
            ),
        ):
            similarities = np.stack(embeddings.iloc[batch].tolist()) @ unit_centroids.T
            cell_ids[batch] = clusters.cell.to_numpy()[similarities.argmax(axis=1)]
    return cell_ids


def _shared_by_size(spark: SparkSession, centres: pa.Table):
    """Broadcast the cluster metadata and L2-normalised centroids, keyed by embedding dimension."""
    clusters = centres.to_pandas().sort_values("cell")
    centroids_by_dim = {}
    for dim, group in clusters.groupby(clusters.centre.map(len)):
        vectors = np.stack(group.centre.tolist())
        unit_centroids = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )
        centroids_by_dim[dim] = group.drop(columns="centre"), unit_centroids.astype(
            np.float32
        )
    return spark.sparkContext.broadcast(centroids_by_dim)
